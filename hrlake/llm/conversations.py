"""Prefix trie of conversations: how often conversations share their opening turns, and what sharing them saves.

A turn is known by a hash, and a sequence of turns by a hash of its last turn and the sequence before it. Tasks insert
conversations in batches into Z-fast tries: compacted nodes lie in a hash table under the depth of their edge that is
divisible by the highest power of two, so a binary search over depths finds the node where a conversation leaves the
trie. Each batch then expands its edges into one row per distinct sequence, and equal sequences are summed over batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.llm.common import cut, words

#: Bytes of a sequence's hash; the empty sequence is all zeros.
SIZE = 16
ROOT = bytes(SIZE)
#: A batch ends after so many turns.
BATCH_TURNS = 200_000


def turn_digests(turns: DataFrame) -> DataFrame:
    """Per row of ``turns`` (conv_id, turn, role, text): conv_id, turn, a digest of role and text, and the text's words.

    NULL roles and texts count as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select("conv_id", "turn", F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("digest"), F.size(words(text)).alias("words"))


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that is divisible by the highest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """A compacted node with the edge above it: sequences longer than ``low`` and up to ``high`` turns.

    ``path`` holds the hashes of a conversation through the node, by depth, and ``words`` its words up to each depth.
    ``ends`` counts the conversations that end here, ``sums`` adds up what conversations bring, and ``first`` belongs to the
    one with the smallest id.
    """

    __slots__ = ("low", "high", "path", "words", "parent", "first", "ends", "sums")

    def __init__(self, low: int, high: int, path: bytes, so_far: np.ndarray, parent: Node | None):
        self.low, self.high, self.path, self.words, self.parent = low, high, path, so_far, parent
        self.first, self.ends, self.sums = None, 0, (0, 0)

    def add(self, first: tuple[int, int] | None, sums: tuple[int, int]) -> None:
        if first is not None and (self.first is None or first < self.first):
            self.first = first
        self.sums = (self.sums[0] + sums[0], self.sums[1] + sums[1])


def at(path: bytes, depth: int) -> bytes:
    return path[SIZE * depth : SIZE * (depth + 1)]


class Trie:
    """Z-fast trie over sequences of turns."""

    def __init__(self):
        self.root = Node(-1, 0, ROOT, np.zeros(1, np.int64), None)
        self.nodes, self.turns = [self.root], 0
        self.handles: dict[bytes, Node] = {}
        self.edges: dict[bytes, Node] = {}  # by the first sequence on the edge

    def exit_node(self, path: bytes, length: int) -> Node:
        """The node on whose edge, or at whose end, a conversation leaves the trie."""
        node, low, high = self.root, 0, length
        while low < high:
            depth = two_fattest(low, high)
            found = self.handles.get(at(path, depth))
            if found is None:
                high = depth - 1
            else:
                node, low = found, found.high
        if node.high < length and at(node.path, node.high) == at(path, node.high):
            return self.edges.get(at(path, node.high + 1), node)
        return node

    def place(self, node: Node) -> None:
        self.handles[at(node.path, two_fattest(node.low, node.high))] = node
        self.edges[at(node.path, node.low + 1)] = node

    def insert(self, path: bytes, so_far: np.ndarray, first: tuple[int, int], sums: tuple[int, int]) -> None:
        """Add a conversation by the hashes of its sequences, the empty one first."""
        length = len(path) // SIZE - 1
        node = self.exit_node(path, length)
        low, high = max(node.low, 0), min(node.high, length)
        while low < high:  # the deepest sequence that both have
            middle = (low + high + 1) // 2
            low, high = (middle, high) if at(node.path, middle) == at(path, middle) else (low, middle - 1)
        if low < node.high:
            upper = Node(node.low, low, node.path, node.words, node.parent)
            node.low, node.parent = low, upper
            self.nodes.append(upper)
            self.place(upper)
            self.place(node)
            node = upper
        if low < length:
            node = Node(low, length, path, so_far, node)
            self.nodes.append(node)
            self.place(node)
        node.ends += 1
        node.add(first, sums)
        self.turns += length + 1

    def rows(self) -> pa.RecordBatch:
        """One row per distinct sequence of the trie."""
        nodes = sorted(self.nodes, key=lambda n: -n.high)
        for node in nodes:
            if node.parent is not None:
                node.parent.add(node.first, node.sums)
        keys = lambda parts: np.frombuffer(b"".join(parts), np.int64).reshape(-1, 2)
        own = keys(n.path[SIZE * (n.low + 1) : SIZE * (n.high + 1)] for n in nodes)
        parent = keys(n.path[SIZE * n.low : SIZE * n.high] if n.parent else ROOT for n in nodes)
        so_far = np.concatenate([n.words[n.low + 1 : n.high + 1] for n in nodes])
        before = np.concatenate([n.words[n.low : n.high] if n.parent else n.words[:1] for n in nodes])
        lengths = np.array([n.high - n.low for n in nodes])
        each = lambda values: np.repeat(np.array(values, np.int64), lengths)
        ends = np.zeros(len(own), np.int64)
        ends[np.cumsum(lengths) - 1] = [n.ends for n in nodes]
        return pa.RecordBatch.from_pydict({
            "key1": own[:, 0], "key2": own[:, 1], "parent1": parent[:, 0], "parent2": parent[:, 1],
            "depth": np.concatenate([np.arange(n.low + 1, n.high + 1) for n in nodes]), "before": before, "words": so_far - before,
            "conv_id": each([n.first[0] for n in nodes]), "mark": each([n.first[1] for n in nodes]),
            "ends": ends, "one": each([n.sums[0] for n in nodes]), "two": each([n.sums[1] for n in nodes]),
        })


TRIE_ROWS = ", ".join(f"{name} long" for name in ("key1", "key2", "parent1", "parent2", "depth", "before", "words", "conv_id", "mark", "ends", "one", "two"))


def trie_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert conversations (conv_id, path, words, mark, one, two) in batches and give the rows of each batch's trie."""
    trie = Trie()
    for batch in batches:
        found = batch.to_pydict()
        for conv, path, so_far, mark, one, two in zip(*(found[c] for c in ("conv_id", "path", "words", "mark", "one", "two")), strict=True):
            trie.insert(path, np.frombuffer(so_far, np.int64), (conv, mark), (one, two))
            if trie.turns >= BATCH_TURNS:
                yield trie.rows()
                trie = Trie()
    if trie.turns:
        yield trie.rows()


def conversation_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From turns in order (conv_id, digest, words), one row per conversation with the hashes of its sequences."""

    def packed(rows: list[tuple[int, list[bytes], list[int]]]) -> pa.RecordBatch:
        last = np.frombuffer(b"".join(path[-1] for _, path, _ in rows), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_pydict({
            "conv_id": pa.array([c for c, _, _ in rows], pa.int64()), "path": pa.array([b"".join(p) for _, p, _ in rows], pa.binary()),
            "words": pa.array([np.cumsum(w, dtype=np.int64).tobytes() for _, _, w in rows], pa.binary()),
            "total": pa.array([sum(w) for _, _, w in rows], pa.int64()), "end1": last[:, 0], "end2": last[:, 1],
        })

    rows, turns, now = [], 0, None
    for batch in batches:
        for conv, digest, count in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "words")), strict=True):
            if conv != now:
                if turns >= BATCH_TURNS // 4:
                    yield packed(rows)
                    rows, turns = [], 0
                now, path, sizes = conv, [ROOT], [0]
                rows.append((conv, path, sizes))
            if digest is not None:
                path.append(hashlib.blake2b(path[-1] + digest, digest_size=SIZE).digest())
                sizes.append(count)
                turns += 1
    if rows:
        yield packed(rows)


def digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (end1, end2, conv_id) in order, the SHA-256 of each end's ids, joined by commas; ids pass by one at a time."""
    now, digest = None, None
    for batch in batches:
        done = []
        for one, two, conv in zip(*(batch.column(c).to_pylist() for c in ("end1", "end2", "conv_id")), strict=True):
            if now == (one, two):
                digest.update(b",%d" % conv)
            else:
                if now:
                    done.append((*now, digest.hexdigest()))
                now, digest = (one, two), hashlib.sha256(b"%d" % conv)
        yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))], ["key1", "key2", "ends_sha256"])
    if now:
        yield pa.RecordBatch.from_arrays([pa.array([now[0]]), pa.array([now[1]]), pa.array([digest.hexdigest()])], ["key1", "key2", "ends_sha256"])


def summed(paths: DataFrame) -> DataFrame:
    """The tries' rows, summed over equal sequences; ``mark`` is that of the conversation with the smallest id."""
    rows = paths.select("conv_id", "path", "words", "mark", "one", "two").mapInArrow(trie_rows, TRIE_ROWS)
    same = [F.min(c).alias(c) for c in ("parent1", "parent2", "depth", "before", "words")]
    return rows.groupBy("key1", "key2").agg(*same, F.min_by("mark", "conv_id").alias("mark"), F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("ends", "one", "two")])


def prefix_trie(digests: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included, from ``turn_digests`` rows.

    Members of a node are the conversations that start with its sequence. Columns: conv_id (smallest member), depth,
    parent_conv_id, n_convs, n_children, n_leaves (childless nodes at or below it), saved_tokens (words that need not be
    stored again when each shared turn at or below it is stored once) and ends_sha256 (of its members with no further turn).

    Turns count in the order of ``turn``, NULL first, equal ones by digest; a repeated row is a turn of its own.
    ``conversations`` (conv_id) may add some without turns. Rows without a conv_id belong to no conversation and are left
    out; without any conversation the result is empty.
    """
    turns = digests.select("conv_id", "turn", "digest", "words")
    if conversations is not None:
        none = lambda name, kind: F.lit(None).cast(kind).alias(name)
        turns = turns.unionByName(conversations.select("conv_id", none("turn", "long"), none("digest", "binary"), none("words", "int")))
    ordered = turns.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
    paths = cut(ordered.select("conv_id", "digest", "words").mapInArrow(conversation_paths, "conv_id long, path binary, words binary, total long, end1 long, end2 long"))

    number = lambda value, name: F.lit(value).cast("long").alias(name)
    nodes = cut(summed(paths.select("conv_id", "path", "words", number(0, "mark"), number(1, "one"), F.col("total").alias("two"))))
    # The nodes whose smallest member is the same conversation form a chain down to that conversation's end. Each chain adds
    # its words, and a leaf if nothing follows it, to all nodes above.
    chains = nodes.groupBy("conv_id").agg(
        F.min("before").alias("mark"), F.max_by((F.col("ends") == F.col("one")).cast("long"), "depth").alias("one"), F.sum("words").alias("two")
    )
    below = summed(paths.select("conv_id", "path", "words").join(chains, "conv_id")).select("key1", "key2", F.col("mark").alias("start"), F.col("one").alias("n_leaves"), F.col("two").alias("distinct_words"))

    held = nodes.where("depth > 0")
    children = held.groupBy(F.col("parent1").alias("key1"), F.col("parent2").alias("key2")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("key1").alias("parent1"), F.col("key2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"))
    ends = paths.select("end1", "end2", "conv_id").repartition("end1", "end2").sortWithinPartitions("end1", "end2", "conv_id")
    ends = ends.mapInArrow(digest_members, "key1 long, key2 long, ends_sha256 string")
    key = ["key1", "key2"]
    found = nodes.join(below, key).join(children, key, "left").join(ends, key, "left").join(parents, ["parent1", "parent2"])
    every = F.col("two") - F.col("one") * F.col("before")  # words at or below the node, counted once for each conversation
    once = F.col("distinct_words") - (F.col("before") - F.col("start"))
    return found.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), F.col("one").alias("n_convs"),
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", (every - once).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

"""The prefix trie against counting every sequence in plain Python, on turns made up for the test."""

import hashlib
import random
import re

from hrlake.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, words string, digest string"


def plain_trie(turns, extra=()):
    """Every distinct sequence of first turns with its figures, by listing all of them."""
    sequences = {c: () for c in extra}
    for conv, turn, role, text, *_ in sorted((r for r in turns if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        sequences[conv] = (*sequences.get(conv, ()), (role or "", text or ""))
    members = {}
    for conv, whole in sequences.items():
        for depth in range(len(whole) + 1):
            members.setdefault(whole[:depth], []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [s for s in members if s[: len(node)] == node]
        children = lambda s: [t for t in members if len(t) == len(s) + 1 and t[:-1] == s]
        saved = sum((len(members[s]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", s[-1][1])) for s in below if s)
        ended = ",".join(str(c) for c in sorted(convs) if sequences[c] == node)
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), len(children(node)), sum(not children(s) for s in below), saved, hashlib.sha256(ended.encode()).hexdigest()))
    return rows


def found_trie(spark, turns, extra=None):
    digests = conversations.turn_digests(spark.createDataFrame(turns, SCHEMA).repartition(5))
    more = None if extra is None else spark.createDataFrame([(c,) for c in extra], "conv_id long")
    rows = [tuple(r) for r in conversations.prefix_trie(digests, more).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def made_up_turns(n, seed):
    rng = random.Random(seed)
    turns = []
    for conv in range(n):
        for turn in range(rng.choice([1, 2, 3, 5, 9])):
            text = rng.choice(["yes", "no", "tell me more", "", None]) if rng.random() < 0.8 else f"reply {rng.randint(0, 9)}"
            turns.append((conv, turn or rng.choice([0, None]), "user" if turn % 2 == 0 else None, text, "x", "y"))
    return turns


def test_trie_matches_listing_all_sequences(spark, monkeypatch):
    turns = made_up_turns(120, 1)
    long = [(1000 + k, t, "user", f"word {t}" if t < 150 + k else "other end", None, None) for k in range(3) for t in range(160)]
    same = [(2000 + k, 1, "system", "one opening for all", None, None) for k in range(40)]
    turns += long + same + [(None, 1, "user", "belongs to none", None, None)]
    extra = [0, 5000, 5001]
    wanted = plain_trie(turns, extra)
    assert found_trie(spark, turns, extra) == wanted
    assert found_trie(spark, turns) == plain_trie(turns)


def test_trie_rows_of_small_batches_add_up():
    """Fat binary search finds the same nodes as looking at every depth, whatever order conversations come in."""
    rng = random.Random(2)
    trie, seen = conversations.Trie(), set()
    for conv in range(400):
        steps = [rng.choice("ab") if rng.random() < 0.3 else "a" for _ in range(rng.randint(0, 30))]
        path = [conversations.ROOT]
        for step in steps:
            path.append(hashlib.md5(path[-1] + step.encode()).digest())
        seen |= set(path)
        length = len(steps)
        node = trie.exit_node(b"".join(path), length)
        shared = max(k for k in range(length + 1) if k == 0 or path[k] in {conversations.at(n.path, d) for n in trie.nodes for d in range(n.low + 1, n.high + 1)})
        assert node.low < shared <= node.high or node.high == shared
        trie.insert(b"".join(path), conversations.np.arange(length + 1), (conv, 0), (1, length))
    rows = trie.rows().to_pydict()
    assert len(rows["depth"]) == len(seen) and max(rows["one"]) == 400 and sum(rows["ends"]) == 400


def test_empty_table_and_conversations_without_turns(spark):
    assert found_trie(spark, []) == set()
    assert found_trie(spark, [], [4, 3]) == plain_trie([], [4, 3])

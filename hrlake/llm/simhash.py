"""Find near copies of documents by SimHash fingerprints that differ in few bits.

Fingerprints are cut into one block more than the bits that may differ, so two near ones have an unchanged block. The rest
is embedded as the number of set bits in each of three segments. Two fingerprints that differ in d bits are at most d apart
there in Manhattan distance, so each is joined to the grid cells within that distance that have the same unchanged block,
and the candidates' bits are then compared.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.llm.common import cut, free_name, small
from hrlake.llm.components import components

#: Segments of the grid, and bits of a cell's number that hold one segment's count.
SEGMENTS, COUNT_BITS = 3, 8
#: Shingles whose bits are unpacked at a time.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 without words.

    Hashes shingles of lower-cased (A-Z) words joined by a space, repeats included, or the whole sequence if shorter.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    line, n = b" ".join(found), min(shingle_words, len(found))
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(found) - n + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends[n - 1 :].tolist(), strict=True)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        ones += np.unpackbits(hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """``fingerprint`` of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def mask(bits: range) -> int:
    """The given bits as a signed 64-bit integer."""
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def cell(bits: Column, block: range) -> Column:
    """Grid cell of a fingerprint outside of ``block``: the set bits of each segment, side by side in one number."""
    rest = [b for b in range(64) if b not in block]
    counts = [F.bit_count(bits.bitwiseAND(F.lit(mask(rest[k::SEGMENTS])))).cast("long") * (1 << COUNT_BITS * k) for k in range(SEGMENTS)]
    return sum(counts[1:], counts[0])


def cell_steps(most_bits: int) -> list[int]:
    """Differences between cells at most ``most_bits`` apart in Manhattan distance, one of each pair +x and -x."""
    steps = {0}
    for length in range(1, most_bits + 1):
        for axes in combinations_with_replacement(range(SEGMENTS), length):
            for signs in product((1, -1), repeat=length):
                steps.add(sum(s << COUNT_BITS * k if s > 0 else -(1 << COUNT_BITS * k) for s, k in zip(signs, axes, strict=True)))
    return sorted(s for s in steps if s >= 0)


def near_links(prints: DataFrame, most_bits: int) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints ``prints`` (bits) that differ in at most ``most_bits`` bits.

    A fingerprint has only so many others within that distance (2,080 for 2 bits), so links grow with fingerprints.
    """
    count = most_bits + 1
    blocks = [range(64 * k // count, 64 * (k + 1) // count) for k in range(count)]
    bits, steps = F.col("bits"), F.array(*[F.lit(s).cast("long") for s in cell_steps(most_bits)])
    spot = lambda block, k, at: F.struct(F.lit(k).alias("block"), bits.bitwiseAND(F.lit(mask(block))).alias("same"), at.alias("cell"))

    def around(block: range, k: int) -> Column:
        return F.transform(steps, lambda step: F.struct(spot(block, k, cell(bits, block) + step).alias("spot"), (step == 0).alias("level")))

    left = prints.select(bits.alias("a"), F.inline(F.flatten(F.array(*[around(block, k) for k, block in enumerate(blocks)]))))
    right = prints.select(bits.alias("b"), F.explode(F.array(*[spot(block, k, cell(bits, block)) for k, block in enumerate(blocks)])).alias("spot"))
    joined = left.join(right, "spot")
    changed = F.col("a").bitwiseXOR(F.col("b"))
    first = F.coalesce(*[F.when(changed.bitwiseAND(F.lit(mask(block))) == 0, k) for k, block in enumerate(blocks)])
    # A pair counts in its first unchanged block, and once if both have the same cell.
    return joined.where((changed != 0) & (F.bit_count(changed) <= most_bits) & (first == F.col("spot.block")) & (~F.col("level") | (F.col("a") < F.col("b")))).select("a", "b")


def near_copies(docs: DataFrame, shingle_words: int = 3, most_bits: int = 2) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its bits and component_id, the smallest id that links lead to, its own included.

    Only distinct fingerprints are compared, so large groups of copies cost one fingerprint. Texts without words have
    fingerprint 0 and link like any other; rows without an id get an id only from what they link to.
    """
    marked = cut(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprints(F.col("text"), shingle_words).alias("bits")))
    prints = cut(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = components(near_links(prints.select("bits"), most_bits)).withColumnRenamed("node", "bits")
    placed = cut(prints.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits")))
    firsts = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(placed.join(firsts, "root").select("bits", "component_id"), "bits")


def near_copy_report(docs: DataFrame, **options) -> DataFrame:
    """``near_copies`` with the fingerprint as 16 hexadecimal digits."""
    text = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return near_copies(docs, **options).select("doc_id", text.alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id; columns unchanged.

    Rows are told apart by id and text, and of equal ones a single row stays. A component in which no row has an id
    keeps one row of each text.
    """
    stays = F.col("doc_id").eqNullSafe(F.col("component_id"))
    found = cut(near_copies(docs, **options).groupBy("doc_id", "text_hash", stays.alias("stays")).agg(F.count("*").alias("rows")))
    key, hash_ = free_name(docs, "near_key"), free_name(docs, "near_hash")
    dropped = small(found.where(~F.col("stays")).select(F.col("doc_id").alias(key), F.col("text_hash").alias("dropped_hash")))
    same = docs["doc_id"].eqNullSafe(F.col(key)) & (F.col(hash_) == F.col("dropped_hash"))
    left = docs.withColumn(hash_, F.xxhash64("text")).join(dropped, same, "left_anti")
    repeated = not found.where("stays and rows > 1").isEmpty()
    return (left.dropDuplicates(["doc_id", hash_]) if repeated else left).drop(hash_)

"""Shard documents by weighted rendezvous hashing of their ids.

Each shard scores each id by a hash of both, and the highest score wins. A shard's scores do not depend on the other
shards, so a new shard takes documents only into itself and a removed one gives away only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlake.llm.common import cut, free_name, let

#: Parts of all shards together. Rows are numbered by part, so no task numbers a whole shard and the table of parts stays small.
PARTS = 160 * 1024


def shard_score(key: Column, shard: int, weight: float = 1.0) -> Column:
    """Score of a key in one shard; shards win keys in proportion to their weights."""
    unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.lit(float(weight)) / -F.log(unit)


def best_shard(key: Column, weights: Sequence[float]) -> Column:
    """Struct (score, shard) of the winning shard; shards are numbered from 0, and ids that are NULL share one."""
    return F.array_max(F.array(*[F.struct(shard_score(key, j, w).alias("score"), F.lit(j).alias("shard")) for j, w in enumerate(weights)]))


def assign_shards(docs: DataFrame, weights: Sequence[float], new_weight: float = 1.0) -> DataFrame:
    """Shard, slot within the shard and next shard of every row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus 16 for the row, a NULL text has none; ``text_crc32`` covers the same bytes.
    Slots number each shard's rows without gaps from 0, ordered by part and id; repeated rows get a slot each.
    Rows without an id share a shard, where they are spread over all parts.
    ``grown_shard`` is the shard once one more of ``new_weight`` exists.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    best = best_shard(F.col("doc_id"), weights)
    new = shard_score(F.col("doc_id"), len(weights), new_weight)
    grown = let(best, lambda b: F.struct(b["shard"].alias("shard"), F.when(new > b["score"], len(weights)).otherwise(b["shard"]).alias("grown")))
    numbers = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), grown.alias("to"))
    # Any number of rows may lack an id; they are spread over their shard's parts by their place in the input.
    place = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    part = F.pmod(F.xxhash64("doc_id", "text_crc32", "size", place), F.lit(max(1, PARTS // len(weights)))).cast("int")
    placed = cut(numbers.select("doc_id", "size", "text_crc32", F.col("to.shard").alias("shard"), F.col("to.grown").alias("grown_shard"), part.alias("part")))
    # One row per shard and part at most, whatever the corpus size, so this side can be broadcast.
    counts = placed.groupBy(F.col("shard").alias("s"), F.col("part").alias("p")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("s").orderBy("p")) - F.col("n")
    starts = F.broadcast(counts.select("s", "p", before.alias("start")))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")) - 1
    numbered = placed.withColumn("within", within).join(starts, (F.col("shard") == F.col("s")) & (F.col("part") == F.col("p")))
    return numbered.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("start") + F.col("within")).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, path: str, weights: Sequence[float]) -> None:
    """Write ``docs`` as Parquet with one folder per shard; ``path`` must not exist."""
    shard = free_name(docs, "shard")
    docs.withColumn(shard, best_shard(F.col("doc_id"), weights)["shard"]).write.partitionBy(shard).parquet(path)

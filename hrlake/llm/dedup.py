"""Drop exact copies of documents: group by a 128-bit hash of the text and rule out collisions by comparing bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.llm.common import SPACE, cut, free_name, small


def normal_text(text: Column) -> Column:
    """Text with each run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE + "+", " ")


def text_digest(text: Column) -> Column:
    """128-bit content hash."""
    return F.unhex(F.md5(text))


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = text_digest) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its digest, text_sha256, group_size and keep_id, the smallest id of its text.

    The least and greatest text of each digest are found with map-side aggregation; if they are the same bytes, so is
    all between. Digests where they differ are grouped by the text itself.
    """
    texts = docs.select("doc_id", normal_text(F.col("text")).alias("text")).withColumn("digest", digest(F.col("text")))
    size, keep = F.count("*").alias("group_size"), F.min("doc_id").alias("keep_id")
    groups = cut(texts.groupBy("digest").agg(keep, size, (F.min("text") == F.max("text")).alias("same")))
    rows = texts.select("doc_id", "digest", F.sha2("text", 256).alias("text_sha256"))
    found = rows.join(groups.where("same").drop("same"), "digest")
    collided = groups.where(~F.col("same")).select("digest")
    if not collided.isEmpty():
        mixed = texts.join(small(collided), "digest")
        exact = mixed.groupBy("digest", "text").agg(keep, size)
        more = mixed.join(exact, ["digest", "text"]).select("digest", "doc_id", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
        found = found.unionByName(more)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def copy_report(docs: DataFrame) -> DataFrame:
    """One row per document, dropped ones too: which document of its text stays.

    Empty and NULL texts are copies of each other. A row without an id stays only if its text has no row with one.
    Rows that repeat the id and the text of the one that stays are all marked kept; ``drop_copies`` leaves one of them.
    """
    return find_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, the one with the smallest id; columns unchanged."""
    found = cut(find_copies(docs).select("doc_id", "text_sha256", "kept"))
    key, sha = free_name(docs, "copy_key"), free_name(docs, "copy_sha")
    hashed = docs.withColumn(sha, F.sha2(normal_text(F.col("text")), 256))
    dropped = small(found.where(~F.col("kept")).select(F.col("doc_id").alias(key), F.col("text_sha256").alias("dropped_sha")))
    left = hashed.join(dropped, hashed["doc_id"].eqNullSafe(F.col(key)) & (F.col(sha) == F.col("dropped_sha")), "left_anti")
    repeated = not found.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1").isEmpty()
    return (left.dropDuplicates(["doc_id", sha]) if repeated else left).drop(sha)

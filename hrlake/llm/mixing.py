"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed hash. A source gives whole copies of all its documents and one more copy of those whose
hash is below the source's threshold, so a larger budget only ever adds to a smaller one. Thresholds come from
histograms: words are summed by source and hash bucket, and only the bucket in which the budget runs out is divided
again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlake.llm.common import cut, free_name, small, words

#: The hash has 60 bits, of which each histogram resolves 12.
HASH_BITS, LEVEL_BITS = 60, 12


def mix_hash(doc_id: Column, text: Column) -> Column:
    """Position of a document on the hash line, from 0 to 2**60 - 1; texts that share an id or have none differ in it."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text, F.lit("mix")), 64 - HASH_BITS)


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most_copies: int) -> DataFrame:
    """Words to take from each source: (source, source_size) -> the same with ``target``.

    ``share`` times all words is divided by weight; weights repeat over the sources in code point order, NULL last.
    No target exceeds ``most_copies`` times its source; what is above goes to the others by weight.
    The table has one row per source, so it is ranked in one window.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (rank % len(weights) + 1).cast("int"))
    ranked = cut(sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most_copies))))
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level = None
    while True:  # raise the words per unit of weight until no further source is full
        full = F.lit(False) if level is None else F.col("weight") * level >= F.col("most")
        given, open_weight = ranked.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        higher = (share * total - (given or 0.0)) / open_weight
        if level is not None and higher <= level:
            break
        level = higher
    return ranked.select("source", "source_size", F.least("most", F.col("weight") * F.lit(level or 0.0)).alias("target"))


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Copies and hash threshold of each source, from documents (source, size, hash) and ``source_targets``.

    Divides the boundary bucket until it holds one hash; that last document is taken if this brings the source
    nearer to its target. Rows with one hash (the same id and text) are taken alike.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    open_ = targets.withColumn("copies", copies).select(
        "source", "source_size", "target", "copies",
        (F.col("target") - F.col("copies") * F.col("source_size")).alias("need"), F.lit(0).cast("long").alias("low"),
    )
    done, keep = None, ["source", "source_size", "target", "copies"]
    for level in range(1, HASH_BITS // LEVEL_BITS + 1):
        width = 1 << (HASH_BITS - LEVEL_BITS * level)
        bounds = small(open_.select(F.col("source").alias("of"), "low"))
        inside = (F.col("hash") >= F.col("low")) & (F.col("hash") < F.col("low") + (width << LEVEL_BITS))
        buckets = (
            sized.join(bounds, F.col("source").eqNullSafe(F.col("of")) & inside)
            .groupBy("of", F.shiftleft(F.shiftright("hash", HASH_BITS - LEVEL_BITS * level), HASH_BITS - LEVEL_BITS * level).alias("start"))
            .agg(F.sum("size").alias("words"), (F.min("hash") == F.max("hash")).alias("single"))
            .withColumn("upto", F.sum("words").over(Window.partitionBy("of").orderBy("start")))
        )
        edge = buckets.join(small(open_.select(F.col("source").alias("s"), "need")), F.col("of").eqNullSafe(F.col("s")) & (F.col("upto") >= F.col("need")) & (F.col("upto") - F.col("words") < F.col("need")))
        edge = edge.select("of", "start", "words", "single", (F.col("need") - F.col("upto") + F.col("words")).alias("rest"))
        found = cut(open_.join(edge, F.col("source").eqNullSafe(F.col("of")), "left"))
        last = F.col("single") | F.col("of").isNull() | F.lit(width == 1)
        end = F.when(F.col("of").isNull(), F.col("low")).when(F.col("rest") * 2 > F.col("words"), F.col("start") + width).otherwise(F.col("start"))
        ended = found.where(last).select(*keep, end.alias("threshold"))
        done = ended if done is None else done.unionByName(ended)
        open_ = found.where(~last).select(*keep, F.col("rest").alias("need"), F.col("start").alias("low"))
        if open_.isEmpty():
            break
    return cut(done)


def mixture(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_copies: int = 2) -> tuple[DataFrame, DataFrame]:
    """(documents with their size and hash, thresholds of the sources) for ``docs`` (doc_id, text, source)."""
    sized = cut(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"), mix_hash(F.col("doc_id"), F.col("text")).alias("hash")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sized, thresholds(sized, source_targets(sources, weights, share, most_copies))


def copies_taken(hash_: Column) -> Column:
    """Copies that the mix takes of a document joined to its source's thresholds."""
    return F.col("copies") + (hash_ < F.col("threshold")).cast("long")


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """Per document: size in words, its source's size and target, and the words taken, repeats counted.

    NULL texts have size 0, a NULL source is a source of its own, and an empty table gives no rows.
    """
    sized, sources = mixture(docs, **options)
    sources = small(sources.withColumnRenamed("source", "of"))
    return sized.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies_taken(F.col("hash"))).alias("taken")
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, columns unchanged.

    Documents without words weigh nothing and are kept or left by their hash like any other.
    """
    _, sources = mixture(docs, **options)
    of, n = free_name(docs, "mix_source"), free_name(docs, "mix_copies")
    clear = sources.select(F.col("source").alias(of), F.struct("copies", "threshold").alias(n))
    taken = F.col(f"{n}.copies") + (mix_hash(F.col("doc_id"), F.col("text")) < F.col(f"{n}.threshold")).cast("long")
    joined = docs.join(small(clear), docs["source"].eqNullSafe(F.col(of)))
    times = F.array_repeat(F.lit(1), taken.cast("int"))
    return joined.withColumn(n, F.explode(times)).select(*[docs[c] for c in docs.columns])

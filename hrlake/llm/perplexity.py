"""Classify documents by their perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over the bytes of UTF-8 texts, so it needs no alphabet. Counts
and chances are tables with one row per n-gram and grow with the corpus. N-grams that only other documents have are
counted as never seen, so every n-gram that a document can ask for has its row.

Documents stay where they lie. A table of fixed size with the most used n-grams goes to every task, and only what it
lacks is joined to the chances by n-gram, so the join has no hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlake.llm.common import cut, small

#: Bytes of an n-gram; up to seven fit a long.
ORDER = 5
#: Slots of the table of frequent n-grams, and n-grams of 16 bytes in each. N-grams are placed by remainder, which spreads
#: them evenly only over a prime that is not next to a power of two.
SLOTS, WAYS = 60_013, 4
#: Bytes of text handled at a time.
BLOCK = 1 << 22


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Number of the n-gram that ends at each byte of a text, in blocks; zero bytes stand before the text."""
    raw = np.frombuffer(bytes(ORDER - 1) + text.encode("utf-8", "replace"), np.uint8)
    for at in range(0, len(raw) - ORDER + 1, BLOCK):
        part = raw[at : at + BLOCK + ORDER - 1].astype(np.int64)
        size = len(part) - ORDER + 1
        code = part[:size].copy()
        for k in range(1, ORDER):
            code <<= 8
            code |= part[k : k + size]
        yield code


def count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Uses of n-grams in texts (text, trusted), and ``n``, those in trusted ones; an n-gram may have several rows."""
    held, size = {False: [], True: []}, 0

    def counted() -> Iterator[pd.DataFrame]:
        for trusted, parts in held.items():
            if parts:
                ngram, uses = np.unique(np.concatenate(parts), return_counts=True)
                parts.clear()
                yield pd.DataFrame({"ngram": ngram, "uses": uses, "n": uses * trusted})

    for batch in batches:
        for text, trusted in zip(batch["text"], batch["trusted"], strict=True):
            for part in ngrams(text or ""):
                held[bool(trusted)].append(part)
                size += len(part)
                if size >= BLOCK:
                    yield from counted()
                    size = 0
    yield from counted()


def discounts(order: DataFrame) -> list[float]:
    """What modified Kneser-Ney smoothing takes from n-grams seen once, twice and more often."""
    n1, n2, n3, n4 = [max(float(n), 1.0) for n in order.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()]
    y = n1 / (n1 + 2 * n2)
    free = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return [min(max(d, 0.01), k - 0.01) for k, d in enumerate(free, start=1)]


def kneser_ney(counts: DataFrame) -> DataFrame:
    """(ngram, uses, chance) from (ngram, uses, n): the chance of each n-gram's last byte after those before it.

    Lower orders count after how many bytes an n-gram was seen. Each order gives what its discounts free to the order
    below, and the lowest mixes with equal chances. A context never seen leaves all to the order below.
    """
    orders = [counts]
    for length in range(ORDER - 1, 0, -1):
        ending = F.col("ngram").bitwiseAND(F.lit((1 << 8 * length) - 1))
        orders.append(cut(orders[-1].groupBy(ending.alias("ngram")).agg(F.sum("uses").alias("uses"), F.count_if(F.col("n") > 0).alias("n"))))
    below = None
    for length, order in enumerate(reversed(orders), start=1):
        once, twice, more = discounts(order)
        taken = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        context = Window.partitionBy(F.shiftright("ngram", 8))  # at most 256 rows
        order = order.withColumn("taken", taken).withColumns({"total": F.sum("n").over(context), "freed": F.sum("taken").over(context)})
        order = order.withColumn("ending", F.col("ngram").bitwiseAND(F.lit((1 << 8 * (length - 1)) - 1)))
        order = order.withColumn("lower", F.lit(1 / 256)) if below is None else order.join(below, "ending")
        chance = F.when(F.col("total") > 0, (F.col("n") - F.col("taken") + F.col("freed") * F.col("lower")) / F.col("total")).otherwise(F.col("lower"))
        chances = order.select("ngram", "uses", chance.alias("chance"))
        below = chances.select(F.col("ngram").alias("ending"), F.col("chance").alias("lower"))
    return chances


def train(docs: DataFrame) -> DataFrame:
    """Model (ngram, uses, chance) of the trusted rows of ``docs`` (text, trusted), with all n-grams of all its rows."""
    found = docs.select("text", "trusted").mapInPandas(count_ngrams, "ngram long, uses long, n long")
    return cut(kneser_ney(cut(found.groupBy("ngram").agg(F.sum("uses").alias("uses"), F.sum("n").alias("n")))))


def frequent_table(model: DataFrame, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams and their log-chances by place and slot; a slot holds the ``WAYS`` most used of its n-grams."""
    slot = F.col("ngram") % slots
    place = F.row_number().over(Window.partitionBy(slot).orderBy(F.desc("uses"), "ngram"))
    found = model.select("ngram", "chance", slot.cast("int").alias("slot"), place.alias("place")).where(F.col("place") <= WAYS).toPandas()
    keys, scores = np.full((WAYS, slots), -1, np.int64), np.zeros((WAYS, slots))
    at = found["place"].to_numpy(np.int64) - 1, found["slot"].to_numpy(np.int64)
    keys[at], scores[at] = found["ngram"], np.log(found["chance"].to_numpy(np.float64))
    return keys, scores


def frequent_scorer(docs: DataFrame, table: tuple[np.ndarray, np.ndarray]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Function for ``mapInPandas`` that adds up the log-chances in ``table`` and lists the n-grams it lacks."""
    sent = docs.sparkSession.sparkContext.broadcast(table)

    def of(text: str | None) -> tuple[int, float, np.ndarray]:
        size, score, rare = 0, 0.0, [np.zeros(0, np.int64)]
        for part in ngrams(text or ""):
            size += len(part)
            for keys, scores in zip(*sent.value, strict=True):
                slot = part % len(keys)
                known = keys[slot] == part
                score += float(scores[slot[known]].sum())
                part = part[~known]
            rare.append(part)
        return size, score, np.concatenate(rare)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([of(t) for t in batch["text"]], columns=["size", "score", "rare"])
            yield pd.concat([batch[["row"]].reset_index(drop=True), found], axis=1)

    return apply


def score(docs: DataFrame, model: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``docs`` with the perplexity of ``text`` in its place; NULL for texts without characters.

    ``model`` must have all n-grams of ``docs``. ``slots`` changes how many are joined, never the result.
    """
    others = [c for c in docs.columns if c != "text"]
    row = F.struct(F.monotonically_increasing_id().alias("number"), *others).alias("row")
    rows = docs.select(row, "text")
    scorer = frequent_scorer(docs, frequent_table(model, slots))
    known = cut(rows.mapInPandas(scorer, f"row {rows.schema['row'].dataType.simpleString()}, size long, score double, rare array<long>"))
    rare = known.select("row.number", F.explode("rare").alias("ngram")).groupBy("number", "ngram").agg(F.count("*").alias("times"))
    joined = rare.join(model.select("ngram", F.log("chance").alias("each")), "ngram")
    rest = joined.groupBy("number").agg(F.sum(F.col("times") * F.col("each")).alias("rest"))
    total = F.col("score") + F.coalesce("rest", F.lit(0.0))
    scored = known.select("row.*", "size", "score").join(rest, "number", "left")
    return scored.select(*others, F.when(F.col("size") > 0, F.exp(-total / F.col("size"))).alias("perplexity"))


def classify(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Per row of ``docs`` (doc_id, lang, text): perplexity, its language's threshold and whether it is kept.

    ``trusted_ids`` (doc_id) names the trusted documents. The model learns from one half of them, and the threshold is the
    given quantile of the other half's perplexities in each language, as texts that a model learned from score too low for
    that. A hash of the text tells the halves apart, so copies of a text are in one. Languages without documents in both
    halves have no threshold, and all their texts are kept, except those without characters, which have no perplexity.
    """
    trusted = small(trusted_ids.select(F.col("doc_id").alias("trusted_id")).where("trusted_id IS NOT NULL").distinct(), 1_000_000)
    docs = docs.select("doc_id", "lang", "text", (F.xxhash64("text") % 2 == 0).alias("aside"))
    marked = docs.join(trusted, F.col("doc_id") == F.col("trusted_id"), "left")
    learned = F.col("trusted_id").isNotNull() & ~F.col("aside")
    scored = cut(score(docs, train(marked.select("text", learned.alias("trusted")))))
    known = scored.join(trusted, F.col("doc_id") == F.col("trusted_id"), "left_semi").where("perplexity IS NOT NULL")
    unseen = F.percentile_approx(F.when(F.col("aside"), F.col("perplexity")), F.lit(quantile), F.lit(100_000))
    threshold = F.when(F.count_if(~F.col("aside")) > 0, unseen).alias("threshold")
    limits = small(known.groupBy(F.col("lang").alias("of")).agg(threshold))
    joined = scored.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left").drop("of", "aside")
    return joined.withColumn("kept", F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)))

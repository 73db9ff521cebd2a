"""Keep documents that pass quality rules, cheapest and most telling rule first.

Rules are SQL expressions that are true for a text to reject. Their cost and the share they reject are measured on a
sample, and the rules run in the order of rejections per cost; a document meets no further rule once one rejects it.
The order changes only the time taken, never which documents are kept.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.llm.common import SPACE, cut, let, words

#: Words in a window that counts as repeated when a text has it twice.
WINDOW = 5
Rule = Callable[[Column], Column]


def symbol_count(text: Column) -> Column:
    """Characters that markup and tables are made of."""
    return F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return let(lines, lambda found: (F.size(found) - F.size(F.array_distinct(found))).cast("long"))


def repeated_words(found: Column) -> Column:
    """Words in windows of five words that stand in the text twice or more, the first place included.

    Windows are told apart by a 64-bit hash.
    """
    hashes = F.transform(F.sequence(F.lit(1), F.size(found) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(found, i, WINDOW)))

    def covered(sorted_: Column) -> Column:
        last = F.size(sorted_) - 1
        hash_at = lambda k: F.get(sorted_, k)["hash"]
        twin = lambda s, k: ((k > 0) & (hash_at(k - 1) == s["hash"])) | ((k < last) & (hash_at(k + 1) == s["hash"]))
        starts = F.array_sort(F.transform(F.filter(sorted_, twin), lambda s: s["at"]))
        start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW).alias("last"))
        step = lambda done, at: F.struct((done["words"] + F.least(F.lit(WINDOW), at - done["last"])).alias("words"), at.alias("last"))
        return F.aggregate(starts, start, step, lambda done: done["words"])

    def count(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(ordered, covered)).otherwise(0)

    return F.when(F.size(found) >= WINDOW, let(hashes, count)).otherwise(0).cast("long")


def measures(text: Column) -> Column:
    """Struct of a text's counts: words, their characters, symbols, repeated lines and repeated words; 0 for NULL."""
    text = F.coalesce(text, F.lit(""))
    return let(
        words(text),
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
            symbol_count(text).alias("n_symbols"),
            repeated_lines(text).alias("n_dup_lines"),
            repeated_words(found).alias("n_repeat_words"),
        ),
    )


def few_words(text: Column) -> Column:
    """Fewer than ten words."""
    return F.size(words(text)) < 10


def repetitive(text: Column) -> Column:
    """More than a fifth of the words stand in repeated windows."""
    return let(words(text), lambda found: 100 * repeated_words(found) > 20 * F.size(found))


def many_symbols(text: Column) -> Column:
    """More than one markup symbol in ten words."""
    return 10 * symbol_count(text) > F.size(words(text))


def shouting(text: Column) -> Column:
    """More than half of the letters are capitals; letters of scripts without case count as well."""
    count = lambda kind: F.length(F.regexp_replace(text, rf"\P{{{kind}}}+", ""))
    return 2 * count("Lu") > count("L")


def repeated_text(text: Column) -> Column:
    """Most lines equal an earlier one."""
    return 2 * repeated_lines(text) > F.size(F.split(text, "\n"))


def stuttering(text: Column) -> Column:
    """Nearly a third of the words equal the word before."""
    same = lambda found: F.size(F.filter(found, lambda w, k: (k > 0) & (F.get(found, k - 1) == w)))
    return let(words(text), lambda found: 10 * same(found) > 3 * F.size(found))


def few_letters(text: Column) -> Column:
    """Less than four tenths of the characters that are not white space are letters."""
    count = lambda kept: F.length(F.regexp_replace(text, kept, ""))
    return 10 * count(r"\P{L}+") < 4 * count(SPACE + "+")


#: Rules that any caller can replace; the first two alone make a document fail whatever the others say.
BASE_RULES: tuple[Rule, ...] = (few_words, repetitive)
MORE_RULES: tuple[Rule, ...] = (many_symbols, shouting, repeated_text, stuttering, few_letters)


#: Files that the sample for measuring rules is taken from.
SAMPLE_FILES = 4


def few_files(docs: DataFrame) -> DataFrame:
    """Rows from at most ``SAMPLE_FILES`` files; all rows if ``docs`` is no plain table of files, such as a join."""
    files = sorted(unquote(path.rsplit("/", 1)[-1]) for path in docs.inputFiles())
    if len(files) <= SAMPLE_FILES:
        return docs
    try:
        return docs.where(F.col("_metadata.file_name").isin(files[:: -(-len(files) // SAMPLE_FILES)]))
    except AnalysisException:
        return docs


def sampled_texts(docs: DataFrame, sample_rows: int) -> DataFrame:
    """Texts of ``sample_rows`` documents, chosen by a hash of their ids from a few files of the table, in one partition."""
    docs = few_files(docs)
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    return cut(texts.select("text").coalesce(1))


def rule_order(docs: DataFrame, rules: tuple[Rule, ...], sample_rows: int = 400) -> list[Rule]:
    """``rules`` by rejected share per second, measured on a sample; of equal ones, the rule given first comes first.

    A rule's time is the shorter of two runs, less that of a rule that looks at nothing. Rates are compared by their
    power of two, as smaller differences are within the noise.
    """
    sample = sampled_texts(docs, sample_rows)

    def run(rule: Rule) -> tuple[float, float]:
        began = time.perf_counter()
        rejected, rows = sample.agg(F.count_if(rule(F.col("text"))), F.count("*")).first()
        return time.perf_counter() - began, (rejected + 1) / (rows + 1)

    def measure(rule: Rule) -> tuple[float, float]:
        runs = [run(rule) for _ in range(2)]
        return min(t for t, _ in runs), runs[0][1]

    start, _ = measure(lambda text: text.isNull())
    measured = [measure(rule) for rule in rules]
    rate = {rule: round(math.log2(share / max(taken - start, 0.002))) for rule, (taken, share) in zip(rules, measured, strict=True)}
    return sorted(rules, key=rate.__getitem__, reverse=True)


def rejects(text: Column, rules: list[Rule]) -> Column:
    """True if any rule rejects the text; rules after the first that does are not evaluated."""
    text, verdict = F.coalesce(text, F.lit("")), F.lit(False)
    for rule in reversed(rules):
        verdict = F.when(rule(text), True).otherwise(verdict)
    return verdict


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = MORE_RULES) -> DataFrame:
    """Counts and verdict of every document; NULL and empty texts have no words and fail.

    Repeated rows give a row each; an empty table gives none.
    """
    found = docs.select("doc_id", "text", measures(F.col("text")).alias("m")).select("doc_id", "text", "m.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    order = rule_order(docs, rules)
    kept = F.when(F.col("base_failed"), False).otherwise(~rejects(F.col("text"), order))
    return found.withColumn("base_failed", failed).withColumn("kept", kept).drop("text")


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects; columns unchanged."""
    return docs.where(~rejects(F.col("text"), rule_order(docs, rules)))

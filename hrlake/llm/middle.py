"""Rearrange texts for fill-in-middle training: a prefix, a suffix and the middle between them, each behind a mark.

Cuts are drawn in characters, but texts are cut as UTF-8. A sparse index of the characters that take more than one byte
converts between the two; between such characters both counts run in step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Texts that a task rearranges at a time.
ROWS = 256


@dataclass
class Characters:
    """Characters of a UTF-8 text: how many there are, and where those of several bytes stand.

    ``places`` are their positions in characters, ``excess`` the bytes beyond one a character before each, and last in all.
    """

    count: int
    places: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> Characters:
        found = np.frombuffer(text, np.uint8)
        first = np.flatnonzero(found >= 0xC0)
        lead = found[first]
        excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0).astype(np.int64))])
        return cls(len(text) - int(excess[-1]), first - excess[:-1], excess)

    def to_byte(self, character: int) -> int:
        """The byte at which a character starts."""
        return character + int(self.excess[np.searchsorted(self.places, character)])

    def to_character(self, byte: int) -> int:
        """The character that starts at a byte."""
        return byte - int(self.excess[np.searchsorted(self.places + self.excess[:-1], byte)])


def draws(key: str) -> list[int]:
    """Four numbers below 2**32 that depend on ``key`` alone."""
    digest = hashlib.sha256(key.encode()).digest()
    return [int.from_bytes(digest[k : k + 4], "big") for k in (0, 4, 8, 12)]


def rearrange(text: bytes, key: str, plain_percent: int, suffix_first_percent: int) -> tuple[int, str, int | None, int | None, bytes]:
    """Characters of a text, its form, the characters of its prefix and its middle, and the rearranged text."""
    index = Characters.of(text)
    one, two, plain, order = draws(key)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or plain % 100 >= 100 - plain_percent:
        return index.count, "plain", None, None, text
    start, end = sorted((one % (index.count + 1), two % (index.count + 1)))
    a, b = index.to_byte(start), index.to_byte(end)
    prefix, suffix, middle = PREFIX + text[:a], SUFFIX + text[b:], MIDDLE + text[a:b]
    if order % 100 < suffix_first_percent:
        return index.count, "spm", start, end - start, suffix + prefix + middle
    return index.count, "psm", start, end - start, prefix + suffix + middle


def put_back(output: bytes, form: str) -> tuple[bytes, int | None, int | None]:
    """The text that was rearranged, with the characters of its prefix and its middle."""
    if form == "plain":
        return output, None, None
    first, second = (PREFIX, SUFFIX) if form == "psm" else (SUFFIX, PREFIX)
    a, b = output.index(second), output.index(MIDDLE)
    parts = {first: output[len(first) : a], second: output[a + len(second) : b]}
    text = parts[PREFIX] + output[b + len(MIDDLE) :] + parts[SUFFIX]
    index = Characters.of(text)
    start, end = index.to_character(len(parts[PREFIX])), index.to_character(len(text) - len(parts[SUFFIX]))
    return text, start, end - start


def add_columns(df: DataFrame, inputs: list[str], columns: str, of: Callable[..., tuple]) -> DataFrame:
    """``df`` with the ``columns`` that ``of`` makes of a row's ``inputs``; texts are handled ``ROWS`` at a time."""
    names = [column.split()[0] for column in columns.split(", ")]
    types = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    kinds, given = [types[column.split()[1]] for column in columns.split(", ")], df.columns

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                made = zip(*(of(*row) for row in zip(*(part[i].to_pylist() for i in inputs), strict=True)), strict=True)
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(m, k) for m, k in zip(made, kinds, strict=True))], [*given, *names])

    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInArrow(apply, f"{own}, {columns}")


def fill_in_middle(docs: DataFrame, seed: str = "1", plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n, form, prefix_chars, middle_chars and output, the rearranged text.

    Form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain`` (unchanged). Empty texts, NULL among them,
    and texts that hold a mark are plain. Cuts depend on seed and doc_id alone, so repeated rows get the same ones; a row
    without an id is cut as if its id were empty. An empty table gives an empty one.
    """
    arranged = lambda key, text: rearrange(text or b"", f"{seed}:{'' if key is None else key}", plain_percent, suffix_first_percent)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    made = add_columns(texts, ["doc_id", "text"], "n long, form string, prefix_chars long, middle_chars long, output binary", arranged)
    return made.drop("text").withColumn("output", F.col("output").cast("string"))


def restore(rows: DataFrame) -> DataFrame:
    """``rows`` (form, output) with restored, the text before it was rearranged, and the cuts found in it.

    ``restored_prefix_chars`` and ``restored_middle_chars`` are NULL for plain texts.
    """
    binary = rows.withColumn("output", F.col("output").cast("binary"))
    back = add_columns(binary, ["output", "form"], "restored binary, restored_prefix_chars long, restored_middle_chars long", put_back)
    return back.withColumn("output", F.col("output").cast("string")).withColumn("restored", F.col("restored").cast("string"))


def middle_report(docs: DataFrame, **options) -> DataFrame:
    """Form and cuts of every document, with SHA-256 digests of the rearranged and the restored text."""
    digest = lambda name: F.sha2(F.col(name).cast("binary"), 256)
    found = restore(fill_in_middle(docs, **options))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest("output").alias("output_sha256"), digest("restored").alias("restored_sha256"))

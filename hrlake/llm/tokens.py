"""Encode texts with a byte-level BPE vocabulary and decode them again.

The vocabulary's ranks are serialised as a sentencepiece BPE model: each byte stands for one letter, a piece's score is
its negative rank and nothing is normalised, so the best merge there is the one of lowest rank. Texts are split by the
vocabulary's pattern, and each part is encoded on its own.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

#: Split pattern of the vocabularies that come as rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Byte b is written as the letter U+0100 + b, so that no piece has white space or control characters.
LETTERS = {b: 0x100 + b for b in range(256)}
#: Parts whose ids a Python worker remembers before it starts anew.
REMEMBERED = 150_000
#: Documents encoded at a time.
ROWS = 256


def read_ranks(path: str) -> list[bytes]:
    """Token bytes in the order of their ids, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks are not 0 to {len(ranks) - 1}")
    return [ranks[i] for i in range(len(ranks))]


def as_letters(part: bytes) -> str:
    return part.decode("latin-1").translate(LETTERS)


def serialise(tokens: list[bytes]) -> bytes:
    """The vocabulary as a sentencepiece model file (protocol buffer), with an unknown piece after the last token."""

    def number(value: int) -> bytes:
        out = bytearray()
        while value > 127:
            out.append(value & 127 | 128)
            value >>= 7
        return bytes([*out, value])

    field = lambda key, body: number(key << 3 | 2) + number(len(body)) + body
    plain = lambda key, value: number(key << 3) + number(value)
    score = lambda value: number(2 << 3 | 5) + struct.pack("<f", value)
    pieces = [field(1, field(1, as_letters(t).encode()) + score(-i) + plain(3, 1)) for i, t in enumerate(tokens)]
    unknown = field(1, field(1, b"<unk>") + score(0.0) + plain(3, 2))
    trainer = field(2, plain(3, 2) + plain(4, len(tokens) + 1) + plain(40, len(tokens)))
    normalizer = field(3, field(1, b"identity") + plain(3, 0) + plain(4, 0) + plain(5, 0))
    return b"".join([*pieces, unknown, trainer, normalizer])


class Codec:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN):
        self.tokens = tokens
        self.decimal = list(map(str, range(len(tokens))))
        self.whole = {t: (i,) for i, t in enumerate(tokens)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise(tokens))
        self.split = regex.compile(pattern).findall
        self.known: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        parts = self.split(text)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := list(set(parts).difference(self.known)):
            raw = [p.encode("utf-8", "replace") for p in new]
            rest = [k for k, r in enumerate(raw) if r not in self.whole]
            self.known.update((p, self.whole.get(r)) for p, r in zip(new, raw, strict=True))
            merged = self.model.encode([as_letters(raw[k]) for k in rest], num_threads=1) if rest else []
            self.known.update((new[k], ids) for k, ids in zip(rest, merged, strict=True))
        return list(chain.from_iterable(map(self.known.__getitem__, parts)))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(tokens: tuple[bytes, ...], pattern: str) -> Codec:
    return Codec(list(tokens), pattern)


def encoded(docs: DataFrame, path: str, of: Callable[[Codec, str], tuple], columns: str) -> DataFrame:
    """(doc_id, *columns) with what ``of`` makes of each text and the vocabulary, which the driver reads and sends out.

    Rows are handled ``ROWS`` at a time, so a task holds the ids of few documents.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(path)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, schema = codec(sent.value, PATTERN), None
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                made = [pa.array(values) for values in zip(*[of(own, t or "") for t in part["text"].to_pylist()], strict=True)]
                schema = schema or pa.schema([("doc_id", part["doc_id"].type), *zip(names, [m.type for m in made], strict=True)])
                yield pa.RecordBatch.from_arrays([part["doc_id"], *[m.cast(f.type) for m, f in zip(made, list(schema)[1:], strict=True)]], schema=schema)

    names = [column.split()[0] for column in columns.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}")


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its token ids and whether they decode to the same text.

    Empty and NULL texts have no ids. Repeated rows give a row each; an empty table gives none.
    """

    def of(own: Codec, text: str) -> tuple:
        ids = own.encode(text)
        return np.array(ids, np.int32), own.decode(ids) == text.encode("utf-8", "replace")

    return encoded(docs, path, of, "ids array<int>, same boolean")


def token_report(docs: DataFrame, path: str) -> DataFrame:
    """Per document the number of tokens and the SHA-256 of its ids (decimal, joined by commas) and of the decoded bytes."""

    def of(own: Codec, text: str) -> tuple:
        ids = own.encode(text)
        return len(ids), sha256(",".join(map(own.decimal.__getitem__, ids)).encode()).hexdigest(), sha256(own.decode(ids)).hexdigest()

    return encoded(docs, path, of, "n_tokens long, ids_sha256 string, decoded_sha256 string")

"""Find license phrases and notices in texts by an exact set-similarity join with templates.

Texts are cut into overlapping blocks of words. A template is found in a block that holds at least the given share of
its distinct words. Template words are ordered by how many documents have them, rarest first: a block that meets the
share must hold one of the first few (prefix), have enough words (length), and the words of the template from the first
shared one on must suffice (position). Only blocks that pass are compared in full.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.llm.common import let


@dataclass(frozen=True)
class Template:
    """Words of a license text; a phrase must also stand in one piece."""

    label: str
    text: str
    phrase: bool = False


#: Names by which texts refer to licenses, and the notices that the licenses ask to be copied.
TEMPLATES = (
    Template("gpl", "gnu general public license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("cc-by", "cc by", phrase=True),
    Template("mit", "mit license", phrase=True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)
#: Words at which a block starts anew; no template is longer.
STRIDE = 32
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_words(text: Column) -> Column:
    """Words of ASCII letters, digits and all other characters beyond ASCII, with A-Z in lower case.

    Two characters beyond ASCII have ASCII letters in lower case; texts with one of them are translated letter by letter.
    """
    text = F.coalesce(text, F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.when(text.contains("K") | text.contains("İ"), F.translate(text, capitals, capitals.lower())).otherwise(F.lower(text))
    return F.array_remove(F.split(lowered, NOT_WORD), "")


def word_frequencies(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Number of documents with each word of ``vocabulary``, over all documents."""
    shared = F.array_intersect(license_words(F.col("text")), F.array(*map(F.lit, vocabulary)))
    counted = docs.select(F.explode(shared).alias("word")).groupBy("word").count()
    return {word: 0 for word in vocabulary} | {row["word"]: row["count"] for row in counted.collect()}


def ordered_templates(templates: tuple[Template, ...], frequencies: dict[str, int], share: float) -> tuple[Column, list[str]]:
    """Array of template structs for expressions, and all their prefix words."""
    rows, prefixes = [], set()
    for t in templates:
        tokens = sorted(set(t.text.split()), key=lambda w: (frequencies[w], w))
        need = len(tokens) if t.phrase else math.ceil(share * len(tokens))
        prefix = tokens[: len(tokens) - need + 1]
        prefixes.update(prefix)
        text = lambda found: F.array(*map(F.lit, found))
        phrase = text(t.text.split()) if t.phrase else F.lit(None).cast("array<string>")
        rows.append(F.struct(F.lit(t.label).alias("label"), text(tokens).alias("tokens"), text(prefix).alias("prefix"), F.lit(need).alias("need"), phrase.alias("phrase")))
    return F.array(*rows), sorted(prefixes)


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, share: float = 0.8) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_words and ``found``, one struct for each template and block that match.

    A struct has the template's label and whether it is a phrase, its score (the share of its words that the block has)
    and, for phrases, the word positions at which they start. Blocks overlap so that each place lies whole in the one
    in which it starts. NULL texts have no words.
    """
    vocabulary = sorted({w for t in templates for w in t.text.split()})
    reach = max(len(t.text.split()) for t in templates)
    if reach > STRIDE:
        raise ValueError(f"a template has {reach} words; blocks allow {STRIDE}")
    known, prefixes = ordered_templates(templates, word_frequencies(docs, vocabulary), share)
    rare = F.array(*map(F.lit, prefixes))

    def matches(block: Column, number: Column) -> Column:
        possible = lambda t: (F.size(block) >= t["need"]) & F.arrays_overlap(t["prefix"], block)

        def compare(t: Column) -> Column:
            shared = F.array_intersect(t["tokens"], block)
            first = F.array_position(t["tokens"], F.get(shared, F.lit(0)))
            enough = (F.size(t["tokens"]) - first + 1 >= t["need"]) & (F.size(shared) >= t["need"])
            starts = F.filter(F.sequence(F.lit(1), F.lit(STRIDE)), lambda i: F.slice(block, i, F.size(t["phrase"])) == t["phrase"])
            places = F.when(t["phrase"].isNotNull(), F.transform(starts, lambda i: (i - 1 + number * STRIDE).cast("long")))
            score = F.size(shared) / F.size(t["tokens"])
            return F.when(enough, F.struct(t["label"].alias("label"), t["phrase"].isNotNull().alias("phrase"), score.alias("score"), places.alias("places")))

        found = F.transform(F.filter(known, possible), compare)
        return F.filter(found, lambda m: m.isNotNull() & (~m["phrase"] | (F.size(m["places"]) > 0)))

    def scan(found: Column) -> Column:
        last = F.floor((F.size(found) - 1) / STRIDE).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda b: F.struct(b.alias("number"), F.slice(found, b * STRIDE + 1, STRIDE + reach - 1).alias("words")))
        inside = F.filter(blocks, lambda b: F.arrays_overlap(b["words"], rare))
        hits = F.when(F.arrays_overlap(found, rare), F.flatten(F.transform(inside, lambda b: let(b, lambda x: matches(x["words"], x["number"])))))
        return F.struct(F.size(found).cast("long").alias("n_words"), hits.alias("found"))

    return docs.select("doc_id", let(license_words(F.col("text")), scan).alias("scan")).select("doc_id", "scan.n_words", "scan.found")


def license_report(docs: DataFrame, **options) -> DataFrame:
    """Per document: words, places of phrases with the first and last start, labels of phrases and of all templates.

    ``score`` is the highest share of a template's words found, 0 without a match. Label lists are sorted and distinct.
    Repeated rows give a row each; an empty table gives none.
    """
    none = F.array().cast("array<struct<label:string,phrase:boolean,score:double,places:array<bigint>>>")
    found = find_licenses(docs, **options).withColumn("found", F.coalesce("found", none))
    phrases = F.filter("found", lambda m: m["phrase"])
    labels = lambda matched: F.array_join(F.array_sort(F.array_distinct(F.transform(matched, lambda m: m["label"]))), ",")
    places = F.flatten(F.transform(phrases, lambda m: m["places"]))
    return found.withColumn("places", places).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda m: m["score"])), F.lit(0.0)).alias("score"),
    )

"""Ready-made corpus jobs: each takes a session and the folder of the Parquet tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hrlake.llm import dedup, licenses, middle, mixing, pages, perplexity, quality, sharding, simhash, tokens, vectors

#: Shards of the training corpus.
SHARDS = 40
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def vocabulary_path(folder: str | None = None) -> str:
    """Vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of half as many words again takes from each document, sources weighing 5, 2 and 1."""
    return mixing.mix_report(documents(spark, sf_dir), weights=(5, 2, 1), share=1.5, most_copies=2)


def shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.assign_shards(documents(spark, sf_dir), [1.0] * SHARDS)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_copy_report(documents(spark, sf_dir), shingle_words=3, most_bits=2)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the one of its text that stays."""
    return dedup.copy_report(documents(spark, sf_dir))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.license_report(documents(spark, sf_dir))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.quality_report(documents(spark, sf_dir))


def text_perplexity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity and verdict of every document under a model of the text labelled good."""
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    return perplexity.classify(documents(spark, sf_dir), good)


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return tokens.token_report(documents(spark, sf_dir), vocabulary_path())


def page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"), pages.train(list(pages.labelled_pages())))


def fill_in_middle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-middle training, as digests."""
    return middle.middle_report(documents(spark, sf_dir))


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of near copies of every embedding."""
    return vectors.near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), least_cosine=0.95)

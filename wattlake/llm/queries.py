"""The corpus jobs over a folder of tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    lm_scoring,
    pieces,
    secret_scan,
    simhash_dedup,
    substring_dedup,
    suffix_dedup,
    token_counts,
)


# Segmentations of each document that are kept, the best one included.
SEGMENTATIONS = 8


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with its links at a cosine of 0.95, its group, and whether it is kept."""
    return embedding_dedup.near_duplicates(_table(spark, root, "embeddings"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, to plan data mixtures and training length."""
    counted = token_counts.count_tokens(_table(spark, root, "documents"), pieces.default_model())
    return counted.select("doc_id", "n_tokens", "n_pre_tokens")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    return language_id.predicted_languages(_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document; groups link at three bits or fewer."""
    return simhash_dedup.near_duplicates(_table(spark, root, "documents"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes seen earlier."""
    return suffix_dedup.without_repeated_strings(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return decontamination.contained_items(
        _table(spark, root, "documents"), _table(spark, root, "benchmark")
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of each fixed kind, and all spans as text.

    ``verdicts`` says of each span whether its value is live or copied, with the number of
    its owners and of the documents that have it.
    """
    found = secret_scan.scan_secrets(_table(spark, root, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    def verdict(s):
        return F.concat_ws(":", F.when(s["live"], "live").otherwise("copied"), s["owners"], s["copies"])

    fixed = F.filter("found", lambda s: s["kind"] != secret_scan.RANDOM)
    counts = [count(kind).alias(f"n_{kind}") for kind, *_ in secret_scan.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"),
        F.array_join(F.transform("found", verdict), ",").alias("verdicts"),
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 13 words seen earlier."""
    return substring_dedup.without_repeated_passages(_table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as piece ids, in its best segmentations with their scores.

    Training with sampled segmentations draws from them.
    """
    encoded = pieces.encode_texts(_table(spark, root, "documents"), pieces.default_model(), n_best=SEGMENTATIONS)
    return encoded.select("doc_id", "ids", "other_ids", "scores", "exact")


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """How probable a language model finds every document; a seventh of them is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return lm_scoring.score_documents(_table(spark, root, "documents"), held_out)

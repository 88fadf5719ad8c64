"""Intermediate tables and text batches shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake import session

# Spark can delete a query's shuffle files as soon as the query has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# UTF-8 bytes of text that one Python call works on at a time.
BATCH_BYTES = 4_000_000


@contextmanager
def _shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a step's result to the shared folder, free its shuffle files, read it back.

    A job of several steps then needs disk for its largest step, not for all of
    them, and a lost executor costs a re-read.
    """
    with _shuffle_files_freed(df.sparkSession):
        return session.stage(df, name)


def free_name(docs: DataFrame, name: str) -> str:
    """The name, behind as many underscores as it takes to differ from all columns."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_bytes(docs: DataFrame, text: str) -> int:
    """UTF-8 bytes of all texts."""
    return docs.agg(F.sum(F.octet_length(text)).alias("n")).first().n or 0


def text_batches(docs: DataFrame, doc_id: str, text: str, total_bytes: int) -> DataFrame:
    """Columns ``batch``, ``doc_id`` and ``text`` (UTF-8 bytes, null as empty).

    Documents are dealt to batches of about ``BATCH_BYTES`` by their id, so a
    batch has the same documents each time it is computed.
    """
    n_batches = 1 + total_bytes // BATCH_BYTES
    return docs.select(
        F.pmod(F.xxhash64(F.col(doc_id).cast("long")), F.lit(n_batches)).alias("batch"),
        F.col(doc_id).cast("long").alias("doc_id"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
    )

"""A training corpus from raw documents, in stages that each write a table.

Each stage takes the documents that the one before kept, with the folder of tables, and
returns the documents to go on with. The last one returns them encoded.

The documents need the columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
Others may have any name and stay as they are. Ids may be null or repeated. A stage that
gets no documents returns none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm import decontamination, language_id, pieces, secret_scan, simhash_dedup
from wattlake.llm.staging import free_name
from wattlake.session import stage


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language, and correct the language of the others.

    Null and empty texts, and those without a letter, are in no language. Unlabelled
    documents stay and get a label. Repeated rows are treated alike. Of equally good
    languages, the first by name is taken.
    """
    lang, score = free_name(docs, "lang_pred"), free_name(docs, "score")
    found = language_id.identify(docs, language_id.learn(docs), lang_pred=lang, score=score)
    known = found.where(F.col(lang) != language_id.UNDETERMINED)
    return known.withColumn("lang", F.col(lang)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows are numbered first, so that one of several rows with this id stays, and one of
    a group without ids. Texts without words are near-duplicates of each other.
    """
    row = free_name(docs, "row")
    numbered = stage(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash_dedup.near_duplicates(numbered, doc_id=row).withColumnRenamed("doc_id", row)
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", F.col(row).alias("row"))
    first = (
        groups.join(numbered.select(row, "doc_id"), row)
        .groupBy("component_id")
        .agg(F.min(rank).alias("first"))
        .select(F.col("first.row").alias(row))
    )
    return numbered.join(first, row, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Texts without words contain none. Repeated rows are dropped or kept together.
    """
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blot out credentials, and bring the text's length up to date.

    Every document stays. A null text stays null, and so does its length.
    """
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids to train on.

    They come with the other segmentation, scores and a check, in the columns ``ids``,
    ``other_ids``, ``scores`` and ``exact``, which replace any of these names. Null and
    empty texts have no pieces.
    """
    return pieces.encode_texts(docs, pieces.default_model())


STAGES = [
    ("language identification", keep_identified),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), function.__name__)
    return docs

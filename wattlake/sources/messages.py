"""Broker records: declared schemas and batch or streaming readers.

A table of broker records may hold the same record more than once (a sink
replay); ``(topic, partition, offset)`` names a record. ``distinct_records``
keeps one row per record with a partial (map-side) aggregation, so even a
record copied millions of times collapses before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_KEY = ["topic", "partition", "offset"]

# Records of a topic partition that a table's replay gives a stream at a time, and what a
# stream takes in one batch if the caller sets no limit.
REPLAY_OFFSETS = 1_000_000
FILES_PER_BATCH = 200
OFFSETS_PER_BATCH = 50_000_000

# Broker record as it lands in a table: topic, partition, offset, append time,
# record key (the site) and payload.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

POINT_WRITE_SCHEMA = T.StructType(
    [
        T.StructField("write_id", T.LongType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)


def _arrival_as_timestamp(df: DataFrame) -> DataFrame:
    return df.withColumn("timestamp", F.col("timestamp").cast(T.TimestampType()))


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of broker records with the declared schema."""
    return _arrival_as_timestamp(spark.read.schema(MESSAGE_SCHEMA).parquet(path))


def read_point_writes(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(POINT_WRITE_SCHEMA).parquet(path)
    return df.withColumn("written_at", F.col("written_at").cast(T.TimestampType()))


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per broker record, plus ``copies``, the rows it had."""
    # Copies are equal in every column, so grouping on all of them keeps a
    # hash aggregation (no sort) with a map-side partial count.
    return messages.groupBy(*RECORD_KEY, "timestamp", "key", "value").agg(
        F.count(F.lit(1)).alias("copies")
    )


def fits_one_batch(
    spark: SparkSession, table: str, *, offsets: int = REPLAY_OFFSETS, files_per_batch: int = FILES_PER_BATCH
) -> bool:
    """Whether a stream can take a table of broker records as it is, in one batch.

    A batch puts its records in order itself, so only a table that needs several batches must
    be landed in offset order first. The limit is what a batch of landed files may hold when
    each has ``offsets`` records.
    """
    records = spark.read.schema(MESSAGE_SCHEMA).parquet(table)
    return len(records.inputFiles()) <= files_per_batch and records.count() <= offsets * files_per_batch


def land_in_offset_order(
    spark: SparkSession, table: str, folder: str, *, offsets: int = REPLAY_OFFSETS
) -> None:
    """Write a table of broker records to ``folder`` as files that a stream can take in order.

    The files of a table written at once are in no order, and a stream that takes some of
    them would see later records first. Here each topic partition's records are cut into
    steps of about ``offsets`` records. A step lies in one file, and later steps are written
    later. Steps follow the records that there are, so gaps in the offsets cost nothing.
    """
    records = spark.read.schema(MESSAGE_SCHEMA).parquet(table)
    key = ["topic", "partition"]
    blocked = records.withColumn("_block", F.floor(F.col("offset") / offsets))
    earlier = Window.partitionBy(*key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("count").over(earlier), F.lit(0))
    blocks = blocked.groupBy(*key, "_block").count().select(*key, "_block", F.floor(before / offsets).alias("step"))
    base = folder.rstrip("/")
    # Written first, so that Spark knows how small it is when it joins the records with it.
    blocks.write.parquet(f"{base}-blocks")
    blocks = spark.read.parquet(f"{base}-blocks")
    numbers = sorted(row["step"] for row in blocks.select("step").distinct().collect())
    if len(numbers) < 2:
        records.repartition(*key).write.parquet(folder)
        return
    dealt = blocked.join(blocks, [*key, "_block"]).select(*records.columns, "step")
    dealt.write.partitionBy("step").parquet(f"{base}-steps")
    for number in numbers:
        own = spark.read.schema(dealt.schema).parquet(f"{base}-steps").where(F.col("step") == number)
        own.drop("step").repartition(*key).write.mode("append").parquet(folder)


def read_message_stream(
    spark: SparkSession,
    path: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream broker records landed as Parquet files under ``path``, or in that one file.

    Files are taken oldest first, so records of one topic partition arrive in
    offset order when producers land them in order. For a table written at once, see
    ``land_in_offset_order``.
    """
    # Folder names are no columns: records have all of theirs in the files.
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", True)
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Streams take a folder as it is, but a single file only by a pattern.
    path = path.rstrip("/")
    return _arrival_as_timestamp(reader.parquet(f"{path[:-1]}[{path[-1]}]"))


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    *,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int = OFFSETS_PER_BATCH,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to sensor or term topics on a Kafka cluster.

    Needs the ``spark-sql-kafka`` package on the classpath. Returns the same
    columns as ``read_message_stream``; the Kafka offset is the arrival order.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    )
    for name, value in (options or {}).items():
        reader = reader.option(name, value)
    raw = reader.load()
    return raw.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").cast(T.TimestampType()).alias("timestamp"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )

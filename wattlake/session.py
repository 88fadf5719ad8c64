"""Session-level helpers shared by all jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Payload times are zoneless wall-clock times; the jobs read them as UTC.
SESSION_TIME_ZONE = "UTC"


def use_wall_clock_time(spark: SparkSession) -> None:
    """Pin the session zone so that wall-clock times keep their digits."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, taken from ``spark.checkpoint.dir``.

    Jobs keep stream checkpoints and staged intermediate tables there, never
    on a machine-local disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared scratch folder."""
    return f"{shared_dir(spark)}/wattlake/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Cuts the lineage of a long plan, so a lost executor costs a re-read instead
    of a recomputation, and lets several consumers share one computation while
    keeping Parquet column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)

"""The sensor catalogue: one row per sensor kind, driving every daily rule.

A sensor's kind is its name without trailing ASCII digits (``HVAC1042`` is an
``HVAC``), so a new instance of a known kind needs no configuration, and a new
kind is one new catalogue row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("daily_rule", T.StringType()),
        T.StructField("grace_seconds", T.IntegerType()),
        T.StructField("late_after_seconds", T.LongType()),
        T.StructField("balance", T.StringType()),
        T.StructField("sign", T.IntegerType()),
        T.StructField("measurement_prefix", T.StringType()),
        T.StructField("cadence_minutes", T.IntegerType()),
        T.StructField("value_min", T.DoubleType()),
        T.StructField("value_max", T.DoubleType()),
    ]
)

# Daily rules a catalogue row may name.
RULE_SUM = "sum"
RULE_MEAN = "mean"
RULE_MOTION_COUNT = "motion_count"
RULE_METER_DELTA = "meter_delta"


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def sensor_kind(sensor: Column) -> Column:
    """The sensor name without its trailing ASCII digits."""
    return F.rtrim(sensor, F.lit("0123456789"))


def instance_suffix(sensor: Column) -> Column:
    """The trailing ASCII digits of a sensor name, possibly empty."""
    return F.regexp_extract(sensor, r"([0-9]*)$", 1)


def with_kind(df: DataFrame, catalog: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Attach catalogue columns to rows with a ``sensor`` column.

    ``how="inner"`` keeps only sensors of a catalogue kind; ``"left"`` keeps
    all rows with nulls for unknown kinds.
    """
    dim = catalog.select("kind", *columns)
    return df.withColumn("kind", sensor_kind(F.col("sensor"))).join(dim, "kind", how)


def of_kinds(df: DataFrame, catalog: DataFrame, sensor: str = "sensor") -> DataFrame:
    """Only the rows whose sensor, named in column ``sensor``, is of a kind in the catalogue."""
    known = catalog.select(F.col("kind").alias("_kind"))
    return df.join(known, sensor_kind(df[sensor]) == known["_kind"], "left_semi")


def main_meter_per_balance(catalog: DataFrame) -> DataFrame:
    """The main-meter kind (sign +1) of each balance; the first by name if several."""
    first = Window.partitionBy("balance").orderBy("kind")
    return (
        catalog.where(F.col("balance").isNotNull() & (F.col("sign") > 0))
        .withColumn("_rank", F.row_number().over(first))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )

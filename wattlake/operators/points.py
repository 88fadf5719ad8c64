"""Time-series points: what the application publishes and what a store keeps.

A point is (measurement, location, site, time). The store keeps the last
write of each point, so late readings overwrite earlier ones and residuals are
rewritten as terms arrive; these operators reproduce that view with partial
aggregations instead of a database.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake import catalog as cat
from wattlake.functions import lineproto

POINT_KEY = ["measurement", "location", "site", "time_ms"]


def measurement_name(sensor: Column, prefix: Column) -> Column:
    """Catalogue prefix of the kind plus the sensor's instance digits."""
    return F.concat(prefix, cat.instance_suffix(sensor))


def midnight_ms(day: Column) -> Column:
    return F.unix_millis(day.cast("timestamp"))


def raw_points(sequenced: DataFrame) -> DataFrame:
    """Every reading with a value, before lateness and window checks.

    Late readings go to their own ``<measurement>_LATE`` series.
    """
    name = measurement_name(F.col("sensor"), F.col("measurement_prefix"))
    return sequenced.where(F.col("value").isNotNull()).select(
        F.when(F.col("is_late"), F.concat(name, F.lit("_LATE"))).otherwise(name).alias("measurement"),
        F.lit(lineproto.RAW).alias("location"),
        "site",
        F.unix_millis("ts").alias("time_ms"),
        F.col("value").cast("double").alias("value"),
        F.col("offset").alias("seq"),
    )


def daily_points(daily_values: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily values with a value, stamped at midnight of their day."""
    named = cat.with_kind(daily_values.where(F.col("value").isNotNull()), catalog, ["measurement_prefix"])
    return named.select(
        measurement_name(F.col("sensor"), F.col("measurement_prefix")).alias("measurement"),
        F.lit(lineproto.AGGREGATED).alias("location"),
        "site",
        midnight_ms(F.col("day")).alias("time_ms"),
        F.col("value").cast("double").alias("value"),
        F.lit(None).cast("long").alias("seq"),
    )


def residual_measurements(catalog: DataFrame) -> DataFrame:
    """Per balance, the residual series: the main meter's prefix plus ``_REST``."""
    return cat.main_meter_per_balance(catalog).select(
        "balance", F.concat(F.col("measurement_prefix"), F.lit("_REST")).alias("measurement")
    )


def residual_points(residuals: DataFrame, catalog: DataFrame) -> DataFrame:
    names = residual_measurements(catalog)
    return residuals.join(names, "balance").select(
        "measurement",
        F.lit(lineproto.AGGREGATED).alias("location"),
        "site",
        midnight_ms(F.col("day")).alias("time_ms"),
        F.col("residual").cast("double").alias("value"),
        F.lit(None).cast("long").alias("seq"),
    )


def latest_points(points: DataFrame) -> DataFrame:
    """One row per point: the last write's value and the number of writes.

    Raw points take the write with the largest ``seq``; aggregated points have
    a single write.
    """
    return points.groupBy(*POINT_KEY).agg(
        F.coalesce(F.max_by("value", "seq"), F.max("value")).alias("value"),
        F.count(F.lit(1)).alias("writes"),
    )


def lines(points: DataFrame) -> DataFrame:
    return points.select(
        lineproto.point_line(
            F.col("measurement"), F.col("location"), F.col("site"), F.col("value"), F.col("time_ms")
        ).alias("line")
    )


def parse_point_writes(writes: DataFrame) -> DataFrame:
    """Each write's point and value, or the ``reason`` why its line has none."""
    return lineproto.split_lines(writes.select("write_id", "line")).withColumn(
        "reason", F.when(F.col("measurement").isNull(), F.lit("broken"))
    )


def store_latest(parsed: DataFrame) -> DataFrame:
    """The store's view: per point, the value of the write with the largest id."""
    return (
        parsed.where(F.col("reason").isNull())
        .groupBy(*POINT_KEY)
        .agg(
            F.max_by("value", "write_id").alias("value"),
            F.max("write_id").alias("last_write_id"),
            F.count(F.lit(1)).alias("writes"),
        )
    )


def overwritten(parsed: DataFrame) -> DataFrame:
    """Points whose writes carry at least two numerically distinct values."""
    return (
        parsed.where(F.col("reason").isNull())
        .groupBy(*POINT_KEY)
        .agg(
            F.count(F.lit(1)).alias("writes"),
            F.count_distinct("value").alias("distinct_values"),
            F.min_by("value", "write_id").alias("first_value"),
            F.max_by("value", "write_id").alias("last_value"),
        )
        .where(F.col("distinct_values") >= 2)
    )

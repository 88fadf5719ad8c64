"""Batch jobs for those who run the buildings: store audits, restated balances, leaks, hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake import catalog as cat
from wattlake.functions import lineproto
from wattlake.operators import balance, daily, points
from wattlake.plans.sensor_jobs import BALANCED, signed_terms_of, water_balance
from wattlake.plans.tables import SensorInputs, store_writes
from wattlake.session import stage

POINT = ["measurement", "site", "time_ms"]


def stored_readings(inputs: SensorInputs, kinds: str, columns: list[str]) -> DataFrame:
    """One value per site, sensor and time, as a store keeps them: the one that arrived last."""
    catalog = inputs.catalog().where(kinds)
    readings = cat.with_kind(inputs.readings().where("value is not null"), catalog, columns)
    return daily.last_arrival(readings, ["site", "sensor", "ts", *columns], "value")


def store_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Raw points on which the store and the sensors' own readings disagree.

    ``status`` is ``missing`` for a reading that the store lacks, ``unexpected`` for a point
    that no reading explains, and ``different`` for unequal values. Sites that never write
    to this store are left out.
    """
    raw = points.parse_point_writes(store_writes(spark, root)).where(
        F.col("reason").isNull() & (F.col("location") == lineproto.RAW)
    )
    # Written once, so that the lines are parsed once for the points and the list of sites.
    stored = stage(raw.groupBy(*POINT).agg(F.max_by("value", "write_id").alias("stored")), "stored-points")
    inputs = SensorInputs(spark, root, staged=False)
    readings = cat.with_kind(inputs.readings().where("value is not null"), inputs.catalog(), ["measurement_prefix"])
    named = readings.select(
        points.measurement_name(F.col("sensor"), F.col("measurement_prefix")).alias("measurement"),
        "site",
        F.unix_millis("ts").alias("time_ms"),
        "partition",
        "offset",
        F.col("value").cast("double").alias("value"),
    ).join(stored.select("site").distinct(), "site", "left_semi")
    expected = daily.last_arrival(named, POINT, "value", "expected")
    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("expected").isNull(), "unexpected")
        .when(F.col("stored") != F.col("expected"), "different")
    )
    both = expected.join(stored, POINT, "full").withColumn("status", status)
    return both.where("status is not null").select(*POINT, "status", "expected", "stored")


def restated_balances(spark: SparkSession, root: str) -> DataFrame:
    """Daily balances from all readings by their own time, beside the published ones.

    Late readings and those for closed days count here. A main meter's use is the difference
    between its last readings of a day and of the latest earlier day that has any.
    """
    inputs = SensorInputs(spark, root, kinds=BALANCED, quarantine=False)
    readings = stored_readings(inputs, BALANCED, ["balance", "sign"]).withColumn("day", F.to_date("ts"))
    sensor_day = ["site", "balance", "day", "sensor"]
    subs = readings.where("sign < 0").groupBy(*sensor_day).agg((-F.sum("value")).alias("amount"))
    # One row per meter and day, so a meter's window stays small.
    days = Window.partitionBy("site", "sensor").orderBy("day")
    levels = readings.where("sign > 0").groupBy(*sensor_day).agg(F.max_by("value", "ts").alias("level"))
    use = levels.select(*sensor_day, (F.col("level") - F.lag("level").over(days)).alias("amount"))
    restated = balance.balance_residuals(subs.unionByName(use.where("amount is not null")))
    published = balance.balance_residuals(signed_terms_of(inputs))
    return (
        published.select(*balance.BALANCE_KEY, F.col("residual").alias("published"))
        .join(restated.select(*balance.BALANCE_KEY, F.col("residual").alias("restated")), balance.BALANCE_KEY, "full")
        .withColumn("change", (F.col("restated") - F.col("published")).cast("decimal(38,2)"))
    )


def unaccounted_water_episodes(spark: SparkSession, root: str, threshold: float | int = 0) -> DataFrame:
    """Runs of consecutive days on which more than ``threshold`` of a site's water went unaccounted for."""
    lost = water_balance(spark, root).where(F.col("residual") > F.lit(threshold).cast("decimal(38,2)"))
    # In a run, the day and its number among the site's days rise together.
    number = F.row_number().over(Window.partitionBy("site").orderBy("day"))
    return (
        lost.withColumn("run", F.date_sub("day", number))
        .groupBy("site", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).alias("days"),
            F.sum("residual").cast("decimal(38,2)").alias("unaccounted"),
        )
        .drop("run")
    )


def site_hourly_overview(spark: SparkSession, root: str) -> DataFrame:
    """Temperature, energy, water and detected motion of each site and hour, side by side.

    A column is null when no sensor of its kind reported in the hour.
    """
    inputs = SensorInputs(spark, root, staged=False)
    readings = stored_readings(inputs, f"daily_rule != '{cat.RULE_METER_DELTA}'", ["quantity"])

    def of(quantity: str) -> F.Column:
        return F.when(F.col("quantity") == quantity, F.col("value"))

    def total(quantity: str) -> F.Column:
        return F.sum(of(quantity)).cast("decimal(38,2)").alias(quantity)

    hours = readings.groupBy("site", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.sum(of("temperature")).alias("_sum"),
        F.count(of("temperature")).alias("_n"),
        total("energy"),
        total("water"),
        F.sum((of("motion") == 1).cast("long")).alias("detections"),
    )
    mean = F.when(F.col("_n") > 0, F.col("_sum").cast("double") / F.col("_n"))
    return hours.select("site", "hour", mean.alias("temperature"), "energy", "water", "detections")

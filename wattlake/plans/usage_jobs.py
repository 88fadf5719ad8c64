"""Batch jobs on how buildings behave: readings on an even grid, and cooling against temperature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake import catalog as cat
from wattlake.operators import daily
from wattlake.plans.site_jobs import stored_readings
from wattlake.plans.tables import SensorInputs

MINUTES_A_DAY = 24 * 60


def regular_readings(spark: SparkSession, root: str, max_missing: int = 4) -> DataFrame:
    """One value per sensor and slot of its cadence, with short gaps filled on a straight line.

    Only gaps of up to ``max_missing`` slots between two readings are filled. Of several
    readings in a slot, the one that arrived last counts.
    """
    inputs = SensorInputs(spark, root, staged=False)
    catalog = inputs.catalog().where(F.col("daily_rule").isin(cat.RULE_MEAN, cat.RULE_SUM))
    readings = cat.with_kind(inputs.readings().where("value is not null"), catalog, ["cadence_minutes"])
    # Slots are numbered through all days. Each day starts with a new slot.
    a_day = F.ceil(F.lit(MINUTES_A_DAY) / F.col("cadence_minutes"))
    minute = F.hour("ts") * 60 + F.minute("ts")
    number = F.unix_date(F.to_date("ts")) * a_day + F.floor(minute / F.col("cadence_minutes"))

    def seconds(slot: Column) -> Column:
        return F.floor(slot / a_day) * 86_400 + F.pmod(slot, a_day) * F.col("cadence_minutes") * 60

    slots = daily.last_arrival(
        readings.withColumn("number", number), ["site", "sensor", "cadence_minutes", "number"], "value"
    ).withColumn("value", F.col("value").cast("double"))
    # One row per slot, so a sensor's window stays small however often it reports.
    after = Window.partitionBy("site", "sensor").orderBy("number")
    slots = slots.withColumn("next", F.lead("number").over(after)).withColumn("rise", F.lead("value").over(after) - F.col("value"))
    missing = F.col("next") - F.col("number") - 1
    steps = F.sequence(F.lit(0).cast("long"), F.when(missing <= max_missing, missing).otherwise(0))
    start, at = seconds(F.col("number")), seconds(F.col("number") + F.col("step"))
    share = (at - start) / (seconds(F.col("next")) - start)
    return slots.withColumn("step", F.explode(steps)).select(
        "site",
        "sensor",
        F.timestamp_seconds(at).alias("slot"),
        F.when(F.col("step") == 0, F.col("value")).otherwise(F.col("value") + F.col("rise") * share).alias("value"),
        (F.col("step") > 0).alias("filled"),
    )


def cooling_response(spark: SparkSession, root: str, min_hours: int = 24, min_range: float = 1.0) -> DataFrame:
    """How a site's air-conditioning energy follows its temperature, as a straight line over its hours.

    Sites with fewer than ``min_hours`` hours, or whose hourly temperatures span less than
    ``min_range`` degrees, tell nothing and are left out. ``r2`` is null for constant energy.
    """
    inputs = SensorInputs(spark, root, staged=False)
    readings = stored_readings(inputs, "kind IN ('TH', 'HVAC')", ["quantity"])

    def of(quantity: str) -> Column:
        return F.when(F.col("quantity") == quantity, F.col("value"))

    hours = readings.groupBy("site", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.try_divide(F.sum(of("temperature")).cast("double"), F.count(of("temperature"))).alias("degrees"),
        F.sum(of("energy")).cast("double").alias("energy"),
    )
    line = hours.where("degrees is not null and energy is not null").groupBy("site").agg(
        F.count(F.lit(1)).alias("hours"),
        F.regr_slope("energy", "degrees").alias("slope"),
        F.regr_intercept("energy", "degrees").alias("intercept"),
        F.when(F.min("energy") < F.max("energy"), F.least(F.lit(1.0), F.regr_r2("energy", "degrees"))).alias("r2"),
        # Rounded, since means of decimals are a hair off as doubles.
        F.round(F.max("degrees") - F.min("degrees"), 9).alias("range"),
    )
    return line.where((F.col("hours") >= min_hours) & (F.col("range") >= min_range)).drop("range")

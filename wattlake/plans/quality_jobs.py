"""Batch data-quality reports over the sensor topics' records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake import catalog as cat
from wattlake.operators import daily, quality
from wattlake.plans.tables import SensorInputs


def sensor_data_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per site, sensor and arrival day: what arrived and what became of it."""
    inputs = SensorInputs(spark, root)
    return quality.data_quality_daily(inputs.messages(), inputs.verdicts(), inputs.sequenced())


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Payloads a producer delivered more than once under different offsets."""
    return quality.duplicate_deliveries(SensorInputs(spark, root).messages())


def replayed_records(spark: SparkSession, root: str) -> DataFrame:
    """Records that landed in the table more than once."""
    return quality.replayed_records(SensorInputs(spark, root).messages())


def reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Outages: whole cadence slots with no reading."""
    inputs = SensorInputs(spark, root)
    typed = cat.with_kind(inputs.readings(), inputs.catalog(), ["cadence_minutes"])
    return quality.reading_gaps(typed)


def sensor_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far arrival trails reading time, per site and sensor."""
    return quality.arrival_lag(SensorInputs(spark, root).readings())


def sensor_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Sensors per site, their kind and the span of their readings."""
    inputs = SensorInputs(spark, root)
    kinds = inputs.catalog().select(F.col("kind").alias("_catalog_kind"))
    readings = inputs.readings().withColumn("_kind", cat.sensor_kind(F.col("sensor")))
    with_kind = readings.join(kinds, readings["_kind"] == kinds["_catalog_kind"], "left").withColumn(
        "kind", F.col("_catalog_kind")
    )
    return quality.inventory(with_kind).select(
        "site", "sensor", "kind", "readings", "first_ts", "last_ts", "first_arrival", "last_arrival"
    )


def out_of_range_values(spark: SparkSession, root: str) -> DataFrame:
    """Readings, and meters' daily use, outside the catalogue's nominal range."""
    inputs = SensorInputs(spark, root)
    use = daily.daily_meter_use(daily.meter_deltas(inputs.sequenced()))
    return quality.out_of_range(inputs.readings(), use, inputs.catalog())

"""Batch jobs producing, exporting and auditing time-series points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake import catalog as cat
from wattlake.functions import lineproto
from wattlake.operators import balance, daily, points
from wattlake.plans.tables import SensorInputs, point_writes
from wattlake.session import new_scratch_path
from wattlake.sources import sinks


def _all_points(inputs: SensorInputs) -> DataFrame:
    seq = inputs.sequenced()
    catalog = inputs.catalog()
    deltas = daily.meter_deltas(seq)
    daily_values = daily.daily_sensor_values(seq, deltas)
    residuals = balance.balance_residuals(
        balance.signed_terms(daily.daily_sums(seq), daily.daily_meter_use(deltas), catalog)
    )
    return (
        points.raw_points(cat.with_kind(seq, catalog, ["measurement_prefix"]))
        .unionByName(points.daily_points(daily_values, catalog))
        .unionByName(points.residual_points(residuals, catalog))
    )


def all_series_points(spark: SparkSession, root: str) -> DataFrame:
    """Every raw, late, daily and residual point the application publishes."""
    return _all_points(SensorInputs(spark, root))


def write_all_series_points(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the points table and a quarantine of malformed records; returns the points.

    Both tables are overwritten, so a rerun on the same input leaves the same tables.
    """
    inputs = SensorInputs(spark, root)
    base = output or new_scratch_path(spark, "points")
    sinks.write_table(inputs.malformed(), f"{base}/quarantine")
    return sinks.write_table(_all_points(inputs), f"{base}/points")


def latest_exported_points(spark: SparkSession, root: str) -> DataFrame:
    """What a store reader sees after the export: the last write per point."""
    return points.latest_points(_all_points(SensorInputs(spark, root)))


def export_raw_points(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write raw points as line-protocol text; returns the lines written."""
    pts = _all_points(SensorInputs(spark, root)).where(F.col("location") == lineproto.RAW)
    return sinks.write_lines(points.lines(pts), output or new_scratch_path(spark, "raw-points"))


def export_daily_points(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write daily and residual points as line-protocol text; returns the lines."""
    pts = _all_points(SensorInputs(spark, root)).where(F.col("location") == lineproto.AGGREGATED)
    return sinks.write_lines(points.lines(pts), output or new_scratch_path(spark, "daily-points"))


def write_points_to_store(spark: SparkSession, root: str, make_sender) -> None:
    """Deliver every raw and aggregated point to a live store.

    ``make_sender`` returns a batch sender on each executor, for example
    ``lambda: sinks.http_line_sender(url, token)``.
    """
    sinks.deliver_lines(points.lines(_all_points(SensorInputs(spark, root))), make_sender)


def parsed_point_writes(spark: SparkSession, root: str) -> DataFrame:
    """Writes received by the store, split into their parts."""
    return points.parse_point_writes(point_writes(spark, root))


def store_latest_points(spark: SparkSession, root: str) -> DataFrame:
    """The store's view: the last good write of every point."""
    return points.store_latest(points.parse_point_writes(point_writes(spark, root)))


def point_overwrites(spark: SparkSession, root: str) -> DataFrame:
    """Points whose value was overwritten by a different value."""
    return points.overwritten(points.parse_point_writes(point_writes(spark, root)))

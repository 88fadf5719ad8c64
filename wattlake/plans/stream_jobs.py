"""Streaming jobs run over the tables folder as their source.

Each job streams the broker records landed under the folder, runs until the
available input is processed, and returns the table it maintains. Outputs
and checkpoints go to a fresh folder under the shared scratch folder; to run
a job continuously, build ``SensorStream`` or ``TermStream`` on a Kafka
source with fixed output and checkpoint folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake import catalog as cat
from wattlake.operators import balance
from wattlake.plans.sensor_jobs import BALANCED, LATE_CHECKED, of_balance, of_rule
from wattlake.plans.tables import SENSOR_CATALOG, SENSOR_MESSAGES, TERM_MESSAGES, table_path
from wattlake.session import new_scratch_path, use_wall_clock_time
from wattlake.sources import messages
from wattlake.streaming.jobs import SensorStream, TermStream


def _replayed(
    spark: SparkSession, root: str, table: str, base: str, offsets: int, files_per_batch: int
) -> DataFrame:
    """A stream of a table's records, in offset order and in bounded batches."""
    path = table_path(root, table)
    if not messages.fits_one_batch(spark, path, offsets=offsets, files_per_batch=files_per_batch):
        landed = f"{base}/landed"
        messages.land_in_offset_order(spark, path, landed, offsets=offsets)
        path = landed
    return messages.read_message_stream(spark, path, files_per_batch=files_per_batch)


def sensor_stream(
    spark: SparkSession,
    root: str,
    *,
    tables: tuple[str, ...] | None = None,
    base: str | None = None,
    offsets: int = messages.REPLAY_OFFSETS,
    files_per_batch: int = messages.FILES_PER_BATCH,
    **options,
) -> SensorStream:
    """Run the sensor application over the records under ``root``.

    ``base`` is the folder for output tables and checkpoint. A run with the same folder
    takes the files that have landed since the last one. Without it, the whole table is
    replayed: as it is if it fits one batch, or else in files that hold about ``offsets``
    records of each topic partition.
    """
    use_wall_clock_time(spark)
    if base:
        path = table_path(root, SENSOR_MESSAGES)
        source = messages.read_message_stream(spark, path, files_per_batch=files_per_batch)
    else:
        base = new_scratch_path(spark, "sensor-stream")
        source = _replayed(spark, root, SENSOR_MESSAGES, base, offsets, files_per_batch)
    catalog = cat.read_catalog(spark, table_path(root, SENSOR_CATALOG))
    if tables:
        options["tables"] = tables
    stream = SensorStream(source, catalog, f"{base}/tables", f"{base}/checkpoint", **options)
    stream.run()
    return stream


def term_stream(
    spark: SparkSession,
    root: str,
    *,
    offsets: int = messages.REPLAY_OFFSETS,
    files_per_batch: int = messages.FILES_PER_BATCH,
    **options,
) -> TermStream:
    """Run the term application over all term records under ``root``."""
    use_wall_clock_time(spark)
    base = new_scratch_path(spark, "term-stream")
    source = _replayed(spark, root, TERM_MESSAGES, base, offsets, files_per_batch)
    catalog = cat.read_catalog(spark, table_path(root, SENSOR_CATALOG))
    stream = TermStream(source, catalog, f"{base}/tables", f"{base}/checkpoint", **options)
    stream.run()
    return stream


def readings_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Readings table and quarantine kept by a streaming ingest."""
    return sensor_stream(spark, root, tables=("readings", "quarantine")).readings_table()


def stream_late_tagging(spark: SparkSession, root: str) -> DataFrame:
    """Late flags of water readings decided on a stream."""
    return sensor_stream(spark, root, tables=("readings",), kinds=LATE_CHECKED).late_tagged()


def stream_meter_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Meter differences decided on a stream."""
    return sensor_stream(spark, root, tables=("meter_deltas",), kinds=of_rule(cat.RULE_METER_DELTA)).meter_deltas()


def _closed(spark: SparkSession, root: str, with_grace: bool) -> DataFrame:
    kinds = "grace_seconds > 0" if with_grace else "grace_seconds = 0"
    days = sensor_stream(spark, root, tables=("days",), kinds=kinds).closed_days()
    return days.select("site", "sensor", "day", "rule", "value")


def stream_daily_no_grace(spark: SparkSession, root: str) -> DataFrame:
    """Daily values of sensors without grace, each emitted once when closed."""
    return _closed(spark, root, with_grace=False)


def stream_daily_with_grace(spark: SparkSession, root: str) -> DataFrame:
    """Daily values of sensors with grace, each emitted once when closed."""
    return _closed(spark, root, with_grace=True)


def energy_balance_stream(spark: SparkSession, root: str) -> DataFrame:
    """Energy residuals per site and day from closed days, kept by a stream."""
    tables = ("quarantine", "days", "residuals", "published_terms")
    residuals = sensor_stream(spark, root, tables=tables, kinds=of_balance(balance.ENERGY)).residual_table()
    return balance.one_balance(residuals, balance.ENERGY)


def water_balance_stream(spark: SparkSession, root: str) -> DataFrame:
    """Water residuals per site and day from closed days, with late readings kept apart."""
    tables = ("quarantine", "late", "days", "residuals", "published_terms")
    residuals = sensor_stream(spark, root, tables=tables, kinds=of_balance(balance.WATER)).residual_table()
    return balance.one_balance(residuals, balance.WATER)


def publish_terms_stream(spark: SparkSession, root: str) -> DataFrame:
    """Signed terms published to their balance's topic as each sensor's day closes."""
    stream = sensor_stream(spark, root, tables=("quarantine", "published_terms"), kinds=BALANCED)
    return stream.log("published_terms").select("topic", "key", "value", "sensor")


def stream_point_export(spark: SparkSession, root: str) -> DataFrame:
    """Every raw point as it arrives and every daily point as its day closes."""
    return sensor_stream(spark, root, tables=("quarantine", "points")).log("points").drop("batch_id")


def daily_values_incremental_merge(
    spark: SparkSession, root: str, base: str | None = None
) -> DataFrame:
    """The daily table as merged by scheduled incremental runs.

    Runs that share the folder ``base`` each take only the files that are new since the last.
    """
    stream = sensor_stream(spark, root, tables=("quarantine", "days"), base=base)
    return stream.daily_table().select("site", "sensor", "day", "rule", "value")


def all_series_stream(spark: SparkSession, root: str) -> DataFrame:
    """The store's final view of everything the streaming application wrote."""
    stream = sensor_stream(spark, root)
    return stream.store_view().select("measurement", "location", "site", "time_ms", "value")


def residual_upsert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Residual table kept by a stream over the term topics."""
    return term_stream(spark, root).residual_table()


def residual_partial_updates(spark: SparkSession, root: str) -> DataFrame:
    """Every partial residual the term stream emitted: one per term, in arrival order."""
    updates = term_stream(spark, root).partial_updates()
    return updates.select("site", "balance", "day", "partition", "offset", "amount", "residual")

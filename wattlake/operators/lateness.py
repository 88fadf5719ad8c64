"""Arrival-order decisions: late water readings, stream time and closed days.

Per sensor (site and topic), readings are taken in arrival order, ascending
``(partition, offset)``:

* A reading of a kind with ``late_after_seconds`` is *late* when the reading
  received just before it is more than that many seconds newer. The first
  reading is never late, and a late reading still becomes the one "just
  before" the next.
* Readings that are not late are *entries* into daily aggregation. Stream time
  at an entry is the largest entry time so far, itself included. An entry is
  *counted* unless its day (plus the kind's grace) ended at or before stream
  time, i.e. its day's window had already closed when it arrived.

Both come from one blocked scan (see ``wattlake.operators.scans``), so a sensor
with a huge share of the rows is still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake import catalog as cat
from wattlake.session import stage
from wattlake.operators.scans import (
    ARRIVAL_BLOCK_OFFSETS,
    PREVIOUS,
    RUNNING_MAX,
    Scan,
    arrival_block,
    blocked_scan,
)

SENSOR_KEY = ["site", "sensor"]
ARRIVAL_BLOCK = ["partition", "_block"]
ARRIVAL_ORDER = ["offset"]

# Catalogue columns the arrival-order steps need; others are joined later,
# so the rows shuffled by the scans stay narrow.
CATALOG_COLUMNS = ["daily_rule", "grace_seconds", "late_after_seconds"]

SEQUENCE_COLUMNS = ["site", "sensor", "partition", "offset", "_block", "ts", "value", "arrival"]


def day_end_seconds(day: Column) -> Column:
    """Epoch seconds of the midnight that ends ``day``."""
    return F.unix_seconds(F.date_add(day, 1).cast("timestamp"))


def with_catalog(
    readings: DataFrame, catalog: DataFrame, *, block_offsets: int = ARRIVAL_BLOCK_OFFSETS
) -> DataFrame:
    """Readings of catalogue kinds with their catalogue columns and arrival block."""
    blocked = readings.withColumn("_block", arrival_block("offset", block_offsets))
    return cat.with_kind(blocked, catalog, CATALOG_COLUMNS).select(
        *SEQUENCE_COLUMNS, *CATALOG_COLUMNS
    )


def decide_arrivals(typed: DataFrame, *, late_threshold_as_grace: bool = False) -> DataFrame:
    """Add ``is_late``, ``stream_time`` and ``counted`` to readings from ``with_catalog``.

    ``is_late`` is false for kinds without a late threshold. Late readings are not
    entries: their ``stream_time`` and ``counted`` are null. With
    ``late_threshold_as_grace``, kinds that have a late threshold use it as their
    grace, so a reading old enough to be stored but not old enough to be late still
    counts in its day.

    A late reading is older than the one before it, so it never raises the largest time
    so far. Stream time can therefore be taken over all readings, in the same pass.
    """
    scanned = blocked_scan(
        typed,
        SENSOR_KEY,
        ARRIVAL_BLOCK,
        ARRIVAL_ORDER,
        [
            Scan("_prev_ts", PREVIOUS, F.col("ts"), F.col("late_after_seconds").isNotNull()),
            Scan("_newest", RUNNING_MAX, F.col("ts")),
        ],
    )
    behind = F.unix_seconds(F.col("_prev_ts")) - F.unix_seconds(F.col("ts"))
    is_late = F.coalesce(behind > F.col("late_after_seconds"), F.lit(False))
    grace = F.col("grace_seconds").cast("long")
    if late_threshold_as_grace:
        grace = F.coalesce(F.col("late_after_seconds"), grace)
    closed = day_end_seconds(F.to_date("ts")) + grace <= F.unix_seconds(F.col("_newest"))
    entry = ~F.col("is_late")
    return (
        scanned.withColumn("is_late", is_late)
        .withColumn("stream_time", F.when(entry, F.col("_newest")))
        .withColumn("counted", F.when(entry, ~closed))
        .drop("_prev_ts", "_newest")
    )


def sequence_readings(
    readings: DataFrame,
    catalog: DataFrame,
    *,
    block_offsets: int = ARRIVAL_BLOCK_OFFSETS,
    late_threshold_as_grace: bool = False,
    staged: bool = True,
    stage_input: bool = True,
) -> DataFrame:
    """Readings of the catalogue's kinds with their arrival-order decisions and day.

    With ``staged`` (the default for batch jobs) the result is written to the
    shared folder, since it feeds several aggregations; a lost executor then
    costs a re-read rather than a recomputation. The scans read their input
    twice, so with ``stage_input`` the typed readings are staged too; callers
    whose readings already come from a staged table turn that off.
    """
    typed = with_catalog(readings, catalog, block_offsets=block_offsets)
    if staged and stage_input:
        typed = stage(typed, "typed-readings")
    sequenced = decide_arrivals(
        typed, late_threshold_as_grace=late_threshold_as_grace
    ).withColumn("day", F.to_date("ts"))
    if staged:
        sequenced = stage(sequenced, "sequenced-readings")
    return sequenced

"""From broker records to typed readings, with malformed records listed.

Every record gets a verdict in one projection: a reading (possibly with a null
value when its number does not parse), or a reason it cannot be one. Nothing
throws, so one bad payload never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake import catalog as cat
from wattlake.functions import parsing
from wattlake.sources.messages import RECORD_KEY

# Reasons a record is not a proper reading, checked in this order.
MISSING_SITE = "missing_site"
BAD_TIMESTAMP = "bad_timestamp"
MISSING_VALUE = "missing_value"
BAD_VALUE = "bad_value"

READING_COLUMNS = ["site", "sensor", "partition", "offset", "ts", "day", "value"]


def parse_records(records: DataFrame) -> DataFrame:
    """Add ``site``, ``sensor``, ``ts``, ``day``, ``reading`` and ``reason``.

    ``records`` has the broker record columns. ``reason`` is null for a good
    reading; a ``bad_value`` record still has a time and becomes a reading
    with a null value.
    """
    payload = F.col("value")
    # Columns of their own, as each field is checked and parsed: so it is cut out only once.
    fields = records.select(
        "*",
        parsing.first_field(payload).alias("_time"),
        parsing.second_field(payload).alias("_number"),
    )
    parsed = fields.select(
        *records.columns,
        parsing.payload_time(F.col("_time")).alias("ts"),
        parsing.reading_value(F.col("_number")).alias("reading"),
    )
    reason = (
        F.when(~has_site(F.col("key")), F.lit(MISSING_SITE))
        .when(payload.isNull() | F.col("ts").isNull(), F.lit(BAD_TIMESTAMP))
        .when(~parsing.has_pipe(payload), F.lit(MISSING_VALUE))
        .when(F.col("reading").isNull(), F.lit(BAD_VALUE))
    )
    return parsed.select(
        "*",
        F.col("key").alias("site"),
        F.col("topic").alias("sensor"),
        F.to_date("ts").alias("day"),
        reason.alias("reason"),
    )


def has_site(key: Column) -> Column:
    return key.isNotNull() & ~key.rlike(r"^\s*$")


def is_reading() -> Column:
    """A record with a site, a valid time and a value field (parsed or not)."""
    return F.col("reason").isNull() | (F.col("reason") == BAD_VALUE)


def verdicts_of(parsed: DataFrame) -> DataFrame:
    """Parsed records reduced to what readings and quarantine need.

    The payload is kept only for records with a reason, so good records stay
    narrow.
    """
    return parsed.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "key",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "ts",
        "reading",
        "reason",
    )


def distinct_verdicts(records: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """The verdict on each broker record, once however often the record is there.

    With ``catalog``, good records of other kinds than the catalogue's are left out; a
    quarantine needs only the bad ones of those.

    Few records are copies, so they are dealt out before copies are dropped. A hash table
    then holds one shuffle partition; before the shuffle it would hold all that a task reads.
    """
    verdicts = verdicts_of(parse_records(records))
    if catalog is not None:
        known = catalog.select(F.col("kind").alias("_kind"))
        named = verdicts.join(known, cat.sensor_kind(F.col("topic")) == F.col("_kind"), "left")
        verdicts = named.where("_kind is not null or reason is not null").drop("_kind")
    return verdicts.repartition(*RECORD_KEY).distinct()


def readings_of(parsed: DataFrame, *extra: str) -> DataFrame:
    """The readings among parsed records, with ``arrival`` (broker append time)."""
    return parsed.where(is_reading()).select(
        F.col("key").alias("site"),
        F.col("topic").alias("sensor"),
        "partition",
        "offset",
        "ts",
        F.to_date("ts").alias("day"),
        F.col("reading").alias("value"),
        F.col("timestamp").alias("arrival"),
        *extra,
    )


def malformed_of(parsed: DataFrame) -> DataFrame:
    """Records that fail, with the first reason that applies."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "key", "value", "reason"
    )


def coerce_values(readings: DataFrame, default: float | int = 0) -> DataFrame:
    """Count an unparseable number as ``default``, flagging such rows."""
    coerced = F.col("value").isNull()
    fill = F.lit(default).cast(parsing.READING_DECIMAL)
    return readings.select(
        *[c for c in readings.columns if c != "value"],
        F.coalesce(F.col("value"), fill).alias("value"),
        coerced.alias("coerced"),
    ).select(*readings.columns, "coerced")


def shift_event_times(readings: DataFrame, zone: str = "UTC", shift_hours: int = 2) -> DataFrame:
    """Event time as assigned by reading payload time in ``zone`` plus a shift.

    ``to_utc_timestamp`` moves a local time that does not exist forward by the
    gap and takes the earlier instant of a repeated one, as java.time does.
    """
    instant = F.to_utc_timestamp(F.col("ts"), zone)
    event_ms = F.unix_millis(instant) + F.lit(shift_hours * 3_600_000).cast("long")
    return readings.select(
        "site",
        "sensor",
        "partition",
        "offset",
        "ts",
        event_ms.alias("event_ms"),
        F.timestamp_millis(event_ms).alias("event_time"),
    )

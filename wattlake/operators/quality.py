"""Data-quality reports over the broker records and readings.

Replays (the same record landed twice), producer retries (the same payload
under a new offset), rejects, late and dropped readings, outages, arrival lag
and the sensor inventory. Every report is a grouping with a partial phase, and
joins are between already-aggregated tables, so one huge group never lands in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake import catalog as cat
from wattlake.operators.readings import BAD_VALUE
from wattlake.operators.scans import PREVIOUS, Scan, blocked_scan, join_null_safe

QUALITY_KEY = ["site", "sensor", "arrival_day"]

# Characters of a SHA-256 digest in hexadecimal.
DIGEST_LENGTH = 64


def replayed_records(messages: DataFrame) -> DataFrame:
    """Records that occur in more than one row, with their number of rows.

    Rows are counted on the narrow record key first; only replayed records'
    rows are then fetched with their payloads (a semi join, broadcast at run
    time when the replayed set is small).
    """
    key = ["topic", "partition", "offset"]
    replayed = (
        messages.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    )
    rows = messages.join(replayed.select(*key), key, "left_semi")
    return (
        rows.groupBy(*key, "key", "value")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select("topic", "partition", "offset", "key", "value", "copies")
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Payloads sent more than once under different offsets of one partition.

    Groups are found over one row per record, with long payloads as digests. Their text is
    fetched only for the first record of each duplicated group.
    """
    group = ["topic", "partition", "key", "payload"]
    records = messages.select("topic", "partition", "offset", "key", short_payload().alias("payload")).distinct()
    groups = (
        records.groupBy(*group)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .where(F.col("copies") >= 2)
    )
    first = ["topic", "partition", "first_offset"]
    long = messages.where(F.length("value") >= DIGEST_LENGTH)
    texts = long.select("topic", "partition", F.col("offset").alias("first_offset"), "value").dropDuplicates(first)
    return groups.join(texts, first, "left").select(
        "topic",
        "partition",
        "key",
        F.coalesce("value", "payload").alias("value"),
        "copies",
        "first_offset",
        "last_offset",
    )


def short_payload() -> Column:
    """The payload, or its SHA-256 digest if it is at least as long as one.

    Two payloads are equal exactly if these are, and a shuffle never carries payloads that
    are kilobytes long.
    """
    payload = F.col("value")
    return F.when(F.length(payload) < DIGEST_LENGTH, payload).otherwise(F.sha2(payload, 256))


def new_payloads(messages: DataFrame) -> DataFrame:
    """Per site, sensor and arrival day: records whose payload had not been sent before.

    Within a (topic, partition, key, payload) group that is the record with the smallest
    offset; every other one is a retry. Replays have the same offset, so they change nothing.
    """
    arrival_day = F.to_date("timestamp")
    firsts = messages.groupBy("topic", "partition", "key", short_payload().alias("payload")).agg(
        F.min_by(arrival_day, "offset").alias("arrival_day")
    )
    return firsts.groupBy(F.col("key").alias("site"), F.col("topic").alias("sensor"), "arrival_day").agg(
        F.count(F.lit(1)).alias("new_payloads")
    )


def row_counts(messages: DataFrame) -> DataFrame:
    """Table rows per group, replays included."""
    return messages.groupBy(
        F.col("key").alias("site"), F.col("topic").alias("sensor"), F.to_date("timestamp").alias("arrival_day")
    ).agg(F.count(F.lit(1)).alias("rows"))


def verdict_counts(verdicts: DataFrame) -> DataFrame:
    """Records, readings, null values and rejects per group, from one row per record."""
    reading = F.col("reason").isNull() | (F.col("reason") == BAD_VALUE)
    return verdicts.groupBy(
        F.col("key").alias("site"),
        F.col("topic").alias("sensor"),
        F.to_date("timestamp").alias("arrival_day"),
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(reading).alias("readings"),
        F.count_if(reading & F.col("reading").isNull()).alias("null_values"),
        F.count_if(~reading).alias("rejected"),
    )


def reading_outcomes(sequenced: DataFrame) -> DataFrame:
    """Late and dropped readings per group; needs ``arrival`` on the readings."""
    return sequenced.groupBy(
        "site", "sensor", F.to_date("arrival").alias("arrival_day")
    ).agg(
        F.count_if(F.col("is_late")).alias("late"),
        F.count_if(F.col("counted") == F.lit(False)).alias("dropped"),
    )


def data_quality_daily(messages: DataFrame, verdicts: DataFrame, sequenced: DataFrame) -> DataFrame:
    """Per site, sensor and arrival day: records, replays, retries, rejects, late, dropped.

    Four aggregations over narrow inputs, joined only after aggregating.
    """
    joined = join_null_safe(row_counts(messages), verdict_counts(verdicts), QUALITY_KEY, "left")
    joined = join_null_safe(joined, new_payloads(messages), QUALITY_KEY, "left")
    joined = join_null_safe(joined, reading_outcomes(sequenced), QUALITY_KEY, "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        *QUALITY_KEY,
        "records",
        (F.col("rows") - F.col("records")).alias("replays"),
        (F.col("records") - F.coalesce(F.col("new_payloads"), zero)).alias("retries"),
        F.coalesce(F.col("readings").cast("long"), zero).alias("readings"),
        F.coalesce(F.col("null_values").cast("long"), zero).alias("null_values"),
        F.coalesce(F.col("rejected").cast("long"), zero).alias("rejected"),
        F.coalesce(F.col("late").cast("long"), zero).alias("late"),
        F.coalesce(F.col("dropped").cast("long"), zero).alias("dropped"),
    )


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Stretches of at least one whole missing cadence slot per sensor.

    ``readings`` carries ``cadence_minutes``. Distinct times are scanned in
    time order, blocked by day so a long-lived sensor spreads over many tasks.
    """
    times = readings.groupBy("site", "sensor", "ts").agg(F.max("cadence_minutes").alias("cadence"))
    scanned = blocked_scan(
        times.withColumn("_day", F.to_date("ts")),
        ["site", "sensor"],
        ["_day"],
        ["ts"],
        [Scan("gap_after", PREVIOUS, F.col("ts"))],
    )
    minutes = (F.unix_seconds("ts") - F.unix_seconds("gap_after")) / 60
    missing = (F.floor(minutes / F.col("cadence")) - 1).cast("long")
    return (
        scanned.where(F.col("gap_after").isNotNull())
        .select("site", "sensor", "gap_after", F.col("ts").alias("gap_before"), missing.alias("missing_slots"))
        .where(F.col("missing_slots") >= 1)
    )


def arrival_lag(readings: DataFrame) -> DataFrame:
    """How far arrival trails reading time per sensor, in seconds."""
    lag = (F.unix_micros("arrival") - F.unix_micros("ts")) / 1_000_000
    return readings.groupBy("site", "sensor").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(lag).alias("min_lag_s"),
        F.max(lag).alias("max_lag_s"),
        F.count_if(lag > 3600).alias("over_hour"),
    )


def inventory(readings_with_kind: DataFrame) -> DataFrame:
    """Sensors per site with kind, reading count and time spans."""
    # The kind follows from the sensor name, so grouping by it adds no groups.
    return readings_with_kind.groupBy("site", "sensor", "kind").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"),
    )


def out_of_range(readings: DataFrame, meter_use: DataFrame, catalog: DataFrame) -> DataFrame:
    """Values outside their kind's nominal range, a sign of faulty devices.

    Periodic readings are checked one by one; cumulative meters are checked on
    their daily use, since their nominal range is the daily increase. The
    catalogue (size-checked) is broadcast to the readings.
    """
    bounds = ["daily_rule", "value_min", "value_max"]
    outside = (F.col("value") < F.col("value_min")) | (F.col("value") > F.col("value_max"))
    periodic = (
        cat.with_kind(readings.where(F.col("value").isNotNull()), catalog, bounds)
        .where((F.col("daily_rule") != cat.RULE_METER_DELTA) & outside)
        .select(
            "site",
            "sensor",
            "day",
            F.lit("reading").alias("checked"),
            "partition",
            "offset",
            F.col("value").cast("double").alias("value"),
            "value_min",
            "value_max",
        )
    )
    daily_use = (
        cat.with_kind(meter_use, catalog, bounds)
        .where(outside)
        .select(
            "site",
            "sensor",
            "day",
            F.lit("daily_use").alias("checked"),
            F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("long").alias("offset"),
            F.col("value").cast("double").alias("value"),
            "value_min",
            "value_max",
        )
    )
    return periodic.unionByName(daily_use)

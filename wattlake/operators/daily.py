"""One value per site, sensor and day, by the catalogue's daily rule.

All inputs are sequenced readings (see ``wattlake.operators.lateness``); only
counted entries contribute. Every rule is a built-in aggregate with a partial
(map-side) phase, so a busy sensor-day is pre-aggregated in every task before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake import catalog as cat
from wattlake.operators.lateness import ARRIVAL_BLOCK, ARRIVAL_ORDER, SENSOR_KEY, day_end_seconds
from wattlake.operators.scans import PREVIOUS, RUNNING_COUNT, Scan, blocked_scan

DAY_KEY = ["site", "sensor", "day"]


def last_arrival(df: DataFrame, keys: list[str], value: str, alias: str = "value") -> DataFrame:
    """Per group, ``value`` of the row that arrived last (largest partition, offset).

    Two hash aggregations: the last offset within each topic partition, then
    the largest partition, so no ordering struct forces a sort-based aggregate.
    """
    per_partition = df.groupBy(*keys, "partition").agg(F.max_by(value, "offset").alias("_last"))
    return per_partition.groupBy(*keys).agg(F.max_by("_last", "partition").alias(alias))


def counted(sequenced: DataFrame, rule: str) -> DataFrame:
    return sequenced.where(F.col("counted") & (F.col("daily_rule") == rule))


def daily_sums(sequenced: DataFrame) -> DataFrame:
    """Exact daily total; a null value counts as zero, retries count twice."""
    return (
        counted(sequenced, cat.RULE_SUM)
        .groupBy(*DAY_KEY)
        .agg(
            F.sum(F.coalesce(F.col("value"), F.lit(0).cast("decimal(18,2)")))
            .cast("decimal(38,2)")
            .alias("value"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def daily_means(sequenced: DataFrame) -> DataFrame:
    """Mean of the day's non-null values, from an exact sum and a count."""
    return (
        counted(sequenced, cat.RULE_MEAN)
        .groupBy(*DAY_KEY)
        .agg(F.sum("value").alias("_sum"), F.count("value").alias("readings"))
        .select(
            *DAY_KEY,
            (F.col("_sum").cast("double") / F.col("readings")).alias("value"),
            "readings",
        )
    )


def daily_last_values(sequenced: DataFrame) -> DataFrame:
    """Value of the day's last arrival, zero when that value is null."""
    return (
        last_arrival(counted(sequenced, cat.RULE_MEAN), DAY_KEY, "value")
        .select(*DAY_KEY, F.coalesce("value", F.lit(0).cast("decimal(18,2)")).alias("value"))
    )


def daily_motion_counts(sequenced: DataFrame) -> DataFrame:
    """Detections per day; "no motion" arrives as 0 and is not counted."""
    return (
        counted(sequenced, cat.RULE_MOTION_COUNT)
        .groupBy(*DAY_KEY)
        .agg(F.count_if(F.col("value") == 1).cast("long").alias("value"))
    )


def daily_motion_as_coded(sequenced: DataFrame) -> DataFrame:
    """The day's last non-null flag plus one (1 or 2 for 0/1 flags)."""
    return (
        last_arrival(
            counted(sequenced, cat.RULE_MOTION_COUNT).where(F.col("value").isNotNull()),
            DAY_KEY,
            "value",
        ).select(*DAY_KEY, (F.col("value").cast("long") + 1).alias("value"))
    )


def meter_deltas(sequenced: DataFrame, initial: float | int = 0) -> DataFrame:
    """Use since the previous counted meter reading, across days.

    The first reading is compared with ``initial``; a null value gets delta 0
    and is not a previous value; negative deltas (resets) are kept.
    """
    meters = counted(sequenced, cat.RULE_METER_DELTA).select(
        *SENSOR_KEY, "partition", "offset", "_block", "ts", "day", "value"
    )
    scanned = blocked_scan(
        meters,
        SENSOR_KEY,
        ARRIVAL_BLOCK,
        ARRIVAL_ORDER,
        [Scan("_prev_value", PREVIOUS, F.col("value"))],
    )
    start = F.lit(initial).cast("decimal(18,2)")
    delta = F.when(
        F.col("value").isNull(), F.lit(0).cast("decimal(38,2)")
    ).otherwise((F.col("value") - F.coalesce(F.col("_prev_value"), start)).cast("decimal(38,2)"))
    return scanned.select(
        *SENSOR_KEY, "partition", "offset", "ts", "day", "value", delta.alias("delta")
    )


def daily_meter_use(deltas: DataFrame) -> DataFrame:
    """The delta of the day's last arrival (the last difference wins)."""
    return last_arrival(deltas, DAY_KEY, "delta")


def daily_meter_use_summed(deltas: DataFrame) -> DataFrame:
    """The total of the day's deltas."""
    return deltas.groupBy(*DAY_KEY).agg(F.sum("delta").cast("decimal(38,2)").alias("value"))


def daily_sensor_values(sequenced: DataFrame, deltas: DataFrame | None = None) -> DataFrame:
    """Every catalogue sensor's daily value by its rule, as doubles."""
    if deltas is None:
        deltas = meter_deltas(sequenced)

    def ruled(df: DataFrame, rule: str) -> DataFrame:
        return df.select(*DAY_KEY, F.lit(rule).alias("rule"), F.col("value").cast("double"))

    return (
        ruled(daily_sums(sequenced), cat.RULE_SUM)
        .unionByName(ruled(daily_means(sequenced), cat.RULE_MEAN))
        .unionByName(ruled(daily_motion_counts(sequenced), cat.RULE_MOTION_COUNT))
        .unionByName(ruled(daily_meter_use(deltas), cat.RULE_METER_DELTA))
    )


def sensor_clocks(sequenced: DataFrame, *, late_threshold_as_grace: bool = False) -> DataFrame:
    """Per sensor: final stream time (largest entry time) and grace in seconds."""
    grace = F.col("grace_seconds").cast("long")
    if late_threshold_as_grace:
        grace = F.coalesce(F.col("late_after_seconds"), grace)
    return (
        sequenced.where(~F.col("is_late"))
        .groupBy(*SENSOR_KEY)
        .agg(F.max("ts").alias("stream_time"), F.max(grace).alias("grace"))
    )


def closed_days(daily: DataFrame, clocks: DataFrame) -> DataFrame:
    """Keep daily rows whose day (plus grace) ended by the sensor's stream time.

    A stream emits exactly these; the newest day of a sensor stays open.
    """
    closed = day_end_seconds(F.col("day")) + F.col("grace") <= F.unix_seconds(F.col("stream_time"))
    return daily.join(clocks, SENSOR_KEY, "inner").where(closed).select(*daily.columns)


def daily_mean_shared_counter(
    sequenced: DataFrame, first: str = "TH1", second: str = "TH2"
) -> DataFrame:
    """The ``first`` sensor's daily mean as an incremental mean with a shared counter.

    The incremental mean ``m_k = (m_(k-1) * (c_k - 1) + x_k) / c_k`` uses a
    counter ``c`` that restarts at the first reading of each of ``first``'s
    days but also counts every ``second`` reading received meanwhile, so the
    weights depend on how the two sensors' records interleave. Records are
    interleaved by broker arrival time (then sensor name and offset).

    With ``g_k = (c_k - 1) / c_(k-1)`` and ``L_k`` the running sum of
    ``log g``, the recurrence solves to ``m_K = exp(L_K) * sum(x_j * exp(-L_j)) / c_K``,
    so the whole computation is window functions and one aggregation.
    """
    both = sequenced.where(
        F.col("sensor").isin(first, second)
        & F.col("counted")
        & ((F.col("sensor") == second) | F.col("value").isNotNull())
    ).select(
        "site",
        "sensor",
        "partition",
        "offset",
        "day",
        "value",
        "arrival",
        F.floor(F.unix_seconds("arrival") / 60).alias("_arrival_minute"),
    )
    positioned = blocked_scan(
        both,
        ["site"],
        ["_arrival_minute"],
        ["arrival", "sensor", "partition", "offset"],
        [Scan("_pos", RUNNING_COUNT, F.lit(1))],
    )
    window = Window.partitionBy("site", "day").orderBy("_pos")
    firsts = positioned.where(F.col("sensor") == first)
    counter = firsts.withColumn("_c", F.col("_pos") - F.min("_pos").over(window) + 1)
    ratio = F.log(F.col("_c") - 1) - F.log(F.lag("_c").over(window))
    logged = counter.withColumn("_log_g", F.coalesce(ratio, F.lit(0.0))).withColumn(
        "_L", F.sum("_log_g").over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    x = F.col("value").cast("double")
    return (
        logged.groupBy("site", "sensor", "day")
        .agg(
            F.max_by("_L", "_pos").alias("_L_last"),
            F.max("_c").alias("_c_last"),
            F.sum(x * F.exp(-F.col("_L"))).alias("_weighted"),
            F.count(F.lit(1)).alias("readings"),
        )
        .select(
            "site",
            "sensor",
            "day",
            (F.exp("_L_last") * F.col("_weighted") / F.col("_c_last")).alias("value"),
            "readings",
        )
    )

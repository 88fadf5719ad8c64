"""Arrival-order decisions that go on where an earlier batch stopped.

A stream sees a sensor's readings batch by batch, but whether a reading is late, counts, or
how much a meter has moved depends on the readings before it. What matters of those fits in
one row per sensor: the time of the last reading, the newest time so far and the last counted
meter value. Each batch puts these in front of the sensor's new readings, as two rows of
partition -1, and runs the same blocked scans as a batch job. A busy sensor's readings are so
spread over many tasks in a stream too.

The totals of days that are still open are carried in the same way, one row per day.

The result equals a batch job's if each sensor's records share one topic partition, as
producers with keyed records ensure: a batch job takes partitions one after the other, a
stream as they arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake import catalog as cat
from wattlake.operators import daily
from wattlake.operators.lateness import SENSOR_KEY, day_end_seconds, decide_arrivals, with_catalog
from wattlake.operators.scans import ARRIVAL_BLOCK_OFFSETS

FINISHED = "topic string, partition int, last_offset long"
SENSOR_STATE = "site string, sensor string, previous timestamp, newest timestamp, last_value decimal(18,2)"
OPEN_DAYS = (
    "site string, sensor string, day date, daily_rule string, grace_seconds int, "
    "amount decimal(38,2), n long, turn long"
)

CARRIED_PARTITION = -1


def drop_replays(records: DataFrame, finished: DataFrame) -> DataFrame:
    """Records above the highest offset that their topic partition has finished."""
    known = records.join(finished, ["topic", "partition"], "left")
    return known.where("last_offset is null or offset > last_offset").drop("last_offset")


def finished_offsets(records: DataFrame, finished: DataFrame) -> DataFrame:
    """The highest finished offsets after ``records``."""
    seen = records.select("topic", "partition", F.col("offset").alias("last_offset"))
    return seen.unionByName(finished).groupBy("topic", "partition").agg(F.max("last_offset").alias("last_offset"))


def is_new() -> Column:
    """Rows of the batch itself, not those that stand for earlier readings."""
    return F.col("partition") != CARRIED_PARTITION


def sequence_batch(
    readings: DataFrame, state: DataFrame, catalog: DataFrame, block_offsets: int = ARRIVAL_BLOCK_OFFSETS
) -> DataFrame:
    """Readings in arrival order after the rows that stand for all before them."""
    rows = F.array(
        F.struct(F.lit(0).cast("long").alias("offset"), F.col("newest").alias("ts")),
        F.struct(F.lit(1).cast("long").alias("offset"), F.col("previous").alias("ts")),
    )
    carried = state.select(
        *SENSOR_KEY,
        F.lit(CARRIED_PARTITION).alias("partition"),
        F.col("last_value").alias("value"),
        F.lit(None).cast("timestamp").alias("arrival"),
        F.inline(rows),
    )
    columns = carried.columns
    typed = with_catalog(readings.select(*columns).unionByName(carried), catalog, block_offsets=block_offsets)
    decided = decide_arrivals(typed).withColumn("day", F.to_date("ts"))
    # The last of the carried rows is the meter reading that the next one is compared with.
    return decided.withColumn("is_late", is_new() & F.col("is_late")).withColumn(
        "counted", F.when(is_new(), F.col("counted")).otherwise(F.col("offset") == 1)
    )


def sensor_state(sequenced: DataFrame) -> DataFrame:
    """The state after a sequenced batch, also of sensors that sent nothing."""
    last = daily.last_arrival(sequenced, SENSOR_KEY, "ts", "previous")
    values = sequenced.where(F.col("counted") & F.col("value").isNotNull() & (F.col("daily_rule") == cat.RULE_METER_DELTA))
    return (
        last.join(sequenced.groupBy(*SENSOR_KEY).agg(F.max("ts").alias("newest")), SENSOR_KEY)
        .join(daily.last_arrival(values, SENSOR_KEY, "value", "last_value"), SENSOR_KEY, "left")
    )


def day_totals(sequenced: DataFrame, deltas: DataFrame, turn: int) -> DataFrame:
    """What a batch adds to each day: an exact amount and the number of values.

    The amount is a sum, the number of detections, or a meter's last difference.
    """
    detected = F.when(F.col("value") == 1, 1).otherwise(0).cast("decimal(18,2)")
    amount = F.when(F.col("daily_rule") == cat.RULE_MOTION_COUNT, detected).otherwise(F.col("value"))
    rows = sequenced.where(is_new() & F.col("counted") & (F.col("daily_rule") != cat.RULE_METER_DELTA))
    totals = rows.groupBy(*daily.DAY_KEY, "daily_rule").agg(
        F.max("grace_seconds").alias("grace_seconds"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)").alias("amount"),
        F.count("value").alias("n"),
    )
    graces = sequenced.where(F.col("daily_rule") == cat.RULE_METER_DELTA).groupBy(*SENSOR_KEY)
    use = daily.daily_meter_use(deltas).join(graces.agg(F.max("grace_seconds").alias("grace_seconds")), SENSOR_KEY)
    meters = use.select(
        *daily.DAY_KEY,
        F.lit(cat.RULE_METER_DELTA).alias("daily_rule"),
        "grace_seconds",
        F.col("value").alias("amount"),
        F.lit(1).cast("long").alias("n"),
    )
    return totals.unionByName(meters).withColumn("turn", F.lit(turn).cast("long"))


def merge_days(open_days: DataFrame, added: DataFrame, state: DataFrame) -> DataFrame:
    """Open days with a batch's totals, and whether each day has closed by now."""
    amount = F.when(
        F.col("daily_rule") == cat.RULE_METER_DELTA, F.max_by("amount", "turn")
    ).otherwise(F.sum("amount"))
    merged = open_days.unionByName(added).groupBy(*daily.DAY_KEY, "daily_rule").agg(
        F.max("grace_seconds").alias("grace_seconds"),
        amount.cast("decimal(38,2)").alias("amount"),
        F.sum("n").alias("n"),
        F.max("turn").alias("turn"),
    )
    end = day_end_seconds(F.col("day")) + F.col("grace_seconds")
    return merged.join(state.select(*SENSOR_KEY, "newest"), SENSOR_KEY).select(
        *merged.columns, (end <= F.unix_seconds("newest")).alias("closed")
    )


def day_value() -> Column:
    """A day's value by its rule, from its totals."""
    amount = F.col("amount").cast("double")
    mean = F.when(F.col("n") > 0, amount / F.col("n"))
    return F.when(F.col("daily_rule") == cat.RULE_MEAN, mean).otherwise(amount)

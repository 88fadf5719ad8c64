"""Batch jobs over the sensor topics' records.

Each function takes a session and the folder holding the input tables and
returns the job's result as a DataFrame. Jobs that also write tables take an
output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake import catalog as cat
from wattlake.operators import balance, daily, readings
from wattlake.plans.tables import SensorInputs
from wattlake.session import new_scratch_path
from wattlake.sources import sinks

READING_COLUMNS = readings.READING_COLUMNS

# Catalogue kinds that a job needs.
LATE_CHECKED = "late_after_seconds is not null"
BALANCED = "balance is not null"


def of_rule(rule: str) -> str:
    return f"daily_rule = '{rule}'"


def of_balance(name: str) -> str:
    return f"balance = '{name}'"


def _inputs(spark: SparkSession, root: str, kinds: str) -> SensorInputs:
    """Inputs of a job that needs some kinds of sensors and keeps no quarantine."""
    return SensorInputs(spark, root, kinds=kinds, quarantine=False)


def _sequenced(spark: SparkSession, root: str, kinds: str) -> DataFrame:
    return _inputs(spark, root, kinds).sequenced()


def sensor_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings, one per record whose payload has a valid time."""
    return SensorInputs(spark, root, staged=False).readings().select(*READING_COLUMNS)


def malformed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records that cannot become a proper reading, with the first reason."""
    return SensorInputs(spark, root, staged=False).malformed()


def coerced_readings(spark: SparkSession, root: str, default: float = 0) -> DataFrame:
    """Readings with an unparseable number replaced by ``default``."""
    return readings.coerce_values(sensor_readings(spark, root), default)


def shifted_event_times(
    spark: SparkSession, root: str, zone: str = "UTC", shift_hours: int = 2
) -> DataFrame:
    """Event time as payload time read in ``zone`` plus ``shift_hours``."""
    return readings.shift_event_times(SensorInputs(spark, root, staged=False).readings(), zone, shift_hours)


def late_tagged_water(spark: SparkSession, root: str) -> DataFrame:
    """Readings of late-checked kinds with ``is_late``."""
    seq = _sequenced(spark, root, LATE_CHECKED)
    return seq.where(F.col("late_after_seconds").isNotNull()).select(*READING_COLUMNS, "is_late")


def accepted_water_readings(spark: SparkSession, root: str) -> DataFrame:
    """Late-checked readings that go on to export and daily sums."""
    return late_tagged_water(spark, root).where(~F.col("is_late")).drop("is_late")


def late_water_readings(spark: SparkSession, root: str) -> DataFrame:
    """Late readings as their own ``<sensor>_LATE`` series."""
    return (
        late_tagged_water(spark, root)
        .where(F.col("is_late"))
        .select(
            "site",
            F.concat(F.col("sensor"), F.lit("_LATE")).alias("series"),
            "partition",
            "offset",
            "ts",
            "day",
            "value",
        )
    )


def counted_readings(spark: SparkSession, root: str) -> DataFrame:
    """Entries into daily aggregation, with whether their day was still open."""
    seq = SensorInputs(spark, root).sequenced()
    return seq.where(~F.col("is_late")).select(*READING_COLUMNS, "counted")


def meter_deltas(spark: SparkSession, root: str, initial: float = 0) -> DataFrame:
    """Use since each meter's previous counted reading."""
    return daily.meter_deltas(_sequenced(spark, root, of_rule(cat.RULE_METER_DELTA)), initial)


def meter_resets(spark: SparkSession, root: str) -> DataFrame:
    """Meter readings below the previous reading (resets, replacements)."""
    deltas = meter_deltas(spark, root)
    return deltas.where(F.col("delta") < 0).select(
        "site",
        "sensor",
        "partition",
        "offset",
        "ts",
        "value",
        (F.col("value") - F.col("delta")).cast("decimal(38,2)").alias("previous_value"),
        "delta",
    )


def daily_sums(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_sums(_sequenced(spark, root, of_rule(cat.RULE_SUM)))


def daily_means(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_means(_sequenced(spark, root, of_rule(cat.RULE_MEAN)))


def daily_last_values(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_last_values(_sequenced(spark, root, of_rule(cat.RULE_MEAN)))


def daily_motion_counts(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_motion_counts(_sequenced(spark, root, of_rule(cat.RULE_MOTION_COUNT)))


def daily_motion_as_coded(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_motion_as_coded(_sequenced(spark, root, of_rule(cat.RULE_MOTION_COUNT)))


def daily_mean_th1_as_coded(spark: SparkSession, root: str) -> DataFrame:
    """TH1's daily mean as its incremental formula computes it with a shared counter."""
    return daily.daily_mean_shared_counter(_sequenced(spark, root, of_rule(cat.RULE_MEAN)))


def daily_meter_use(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_meter_use(meter_deltas(spark, root))


def daily_meter_use_summed(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_meter_use_summed(meter_deltas(spark, root))


def daily_sensor_values(spark: SparkSession, root: str) -> DataFrame:
    """One value per site, sensor and day for every catalogue sensor."""
    return daily.daily_sensor_values(SensorInputs(spark, root).sequenced())


def closed_daily_values(spark: SparkSession, root: str) -> DataFrame:
    """Daily values of days already closed by their sensor's stream time."""
    seq = SensorInputs(spark, root).sequenced()
    return daily.closed_days(daily.daily_sensor_values(seq), daily.sensor_clocks(seq))


def signed_terms_of(inputs: SensorInputs, *, summed_meters: bool = False, **seq_options) -> DataFrame:
    """Daily balance terms of the inputs' sensors."""
    seq = inputs.sequenced(**seq_options)
    deltas = daily.meter_deltas(seq)
    use = daily.daily_meter_use_summed(deltas) if summed_meters else daily.daily_meter_use(deltas)
    return balance.signed_terms(daily.daily_sums(seq), use, inputs.catalog())


def signed_terms(spark: SparkSession, root: str) -> DataFrame:
    """Daily balance terms, sub-meters negated."""
    return signed_terms_of(_inputs(spark, root, BALANCED))


def site_balances(spark: SparkSession, root: str) -> DataFrame:
    """Unaccounted energy and water per site and day."""
    return balance.balance_residuals(signed_terms_of(_inputs(spark, root, BALANCED)))


def energy_balance(spark: SparkSession, root: str) -> DataFrame:
    """Daily unaccounted energy per site: main meter use minus sub-meters."""
    residuals = balance.balance_residuals(signed_terms_of(_inputs(spark, root, of_balance(balance.ENERGY))))
    return balance.one_balance(residuals, balance.ENERGY)


def water_balance(spark: SparkSession, root: str) -> DataFrame:
    """Daily unaccounted water per site after late readings are set aside."""
    residuals = balance.balance_residuals(signed_terms_of(_inputs(spark, root, of_balance(balance.WATER))))
    return balance.one_balance(residuals, balance.WATER)


def water_balance_three_day_grace(spark: SparkSession, root: str) -> DataFrame:
    """Water balance where water sub-meter days stay open as long as the late threshold."""
    terms = signed_terms_of(_inputs(spark, root, of_balance(balance.WATER)), late_threshold_as_grace=True)
    return balance.one_balance(balance.balance_residuals(terms), balance.WATER)


def energy_balance_summed_meters(spark: SparkSession, root: str) -> DataFrame:
    """Energy balance with the meter's daily use summed over the day's differences."""
    terms = signed_terms_of(_inputs(spark, root, of_balance(balance.ENERGY)), summed_meters=True)
    return balance.one_balance(balance.balance_residuals(terms), balance.ENERGY)


def site_daily_balance_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Main use, sub-meter total, sub-meters reporting and residual per day."""
    inputs = _inputs(spark, root, BALANCED)
    return balance.balance_breakdown(signed_terms_of(inputs), inputs.catalog())


def closed_day_balances(spark: SparkSession, root: str) -> DataFrame:
    """Residuals from closed sensor days only, as a stream finally shows them."""
    inputs = _inputs(spark, root, BALANCED)
    seq = inputs.sequenced()
    clocks = daily.sensor_clocks(seq)
    deltas = daily.meter_deltas(seq)
    sums = daily.closed_days(daily.daily_sums(seq).drop("readings"), clocks)
    use = daily.closed_days(daily.daily_meter_use(deltas), clocks)
    return balance.balance_residuals(balance.signed_terms(sums, use, inputs.catalog()))


def ingest_sensor_readings(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Validate records; write the readings table and a quarantine of malformed records.

    Returns the readings table as written. Both tables are overwritten, so a
    rerun on the same input leaves the same tables.
    """
    inputs = SensorInputs(spark, root)
    base = output or new_scratch_path(spark, "ingest")
    sinks.write_table(inputs.malformed(), f"{base}/quarantine")
    return sinks.write_table(inputs.readings().select(*READING_COLUMNS, "arrival"), f"{base}/readings")


def write_daily_sensor_values(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the daily table (one row per site, sensor and day) and the quarantine."""
    inputs = SensorInputs(spark, root)
    base = output or new_scratch_path(spark, "daily")
    sinks.write_table(inputs.malformed(), f"{base}/quarantine")
    return sinks.write_table(daily.daily_sensor_values(inputs.sequenced()), f"{base}/daily")


def write_energy_balance(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Run the energy balance and write the residual table keyed by site and day."""
    inputs = SensorInputs(spark, root, kinds=of_balance(balance.ENERGY))
    base = output or new_scratch_path(spark, "energy-balance")
    sinks.write_table(inputs.malformed(), f"{base}/quarantine")
    residuals = balance.one_balance(balance.balance_residuals(signed_terms_of(inputs)), balance.ENERGY)
    return sinks.write_table(residuals, f"{base}/residuals")


def write_water_balance(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Run the water balance and write the residual table and the late series."""
    inputs = SensorInputs(spark, root, kinds=of_balance(balance.WATER))
    base = output or new_scratch_path(spark, "water-balance")
    sinks.write_table(inputs.malformed(), f"{base}/quarantine")
    seq = inputs.sequenced()
    sinks.write_table(
        seq.where(F.col("is_late")).select(*READING_COLUMNS), f"{base}/late_readings"
    )
    residuals = balance.one_balance(balance.balance_residuals(signed_terms_of(inputs)), balance.WATER)
    return sinks.write_table(residuals, f"{base}/residuals")


def publish_daily_terms(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write each signed term to its balance's topic, in wire form.

    The value is ``<day> 00:00|<amount>`` with the amount printed as a plain
    decimal with two places. Written partitioned by topic and overwritten, so a
    rerun replaces the output.
    """
    inputs = _inputs(spark, root, BALANCED)
    wire = balance.term_records(signed_terms_of(inputs), inputs.catalog())
    return sinks.write_table(wire, output or new_scratch_path(spark, "terms"), partition_by=["topic"])

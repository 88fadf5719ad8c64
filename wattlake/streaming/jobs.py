"""Structured Streaming jobs over the sensor and term topics.

``SensorStream`` is the whole sensor application as one streaming query. Each micro-batch is
a small batch job: it drops replayed records, decides arrivals with the batch operators from
the state that earlier batches left (see ``wattlake.operators.carried``), and fans out to
several tables:

* ``readings``  every reading with its late flag and counted flag
* ``meter_deltas`` the use since each meter's previous reading
* ``quarantine`` records that cannot become readings
* ``days``      daily values as they change; a day is marked closed once and then final
* ``late``      late readings once more, on their own
* ``residuals`` per site, balance and day, the change that newly closed days bring
* ``published_terms`` the signed term of each sensor day as it closes, as broker
  records that ``TermStream`` can read
* ``points``    every raw reading and, as its day closes, every daily value as a point
* ``residual_points`` the residual of a site and day, written again whenever it changes

Each batch writes its rows under ``<table>/batch_id=<n>`` and overwrites that
folder, so a batch replayed after a failure replaces its own output and the
tables stay exactly-once. Its state goes to folders of the same kind. ``days`` and
``residuals`` change all the time; snapshots keep reading them cheap.

``TermStream`` consumes the term topics into a residual table the same way.

The results equal those of the batch jobs for any split into batches, provided that each
sensor's records, and those of one site's terms, share a topic partition and arrive in
offset order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake import catalog as cat
from wattlake.operators import balance, carried, daily, points
from wattlake.operators import readings as rd
from wattlake.operators import terms as tm
from wattlake.operators.scans import ARRIVAL_BLOCK_OFFSETS, join_null_safe
from wattlake.sources.messages import MESSAGE_SCHEMA, distinct_records
from wattlake.streaming.tables import (
    SNAPSHOT_BATCHES,
    TURN,
    KeyedTable,
    StagedBatch,
    StateTable,
    batch_folder,
    read_log,
    write_batch,
)

READINGS = "readings"
METER_DELTAS = "meter_deltas"
QUARANTINE = "quarantine"
DAYS = "days"
RESIDUALS = "residuals"

LATE = "late"
PUBLISHED_TERMS = "published_terms"
POINTS = "points"
RESIDUAL_POINTS = "residual_points"

SENSOR_TABLES = (
    READINGS, METER_DELTAS, LATE, QUARANTINE, DAYS, RESIDUALS, PUBLISHED_TERMS, POINTS, RESIDUAL_POINTS
)

# Published terms are dealt to this many partitions of their topic, by site.
TERM_PARTITIONS = 64

_LOG_SCHEMAS = {
    READINGS: T.StructType(
        [
            T.StructField("site", T.StringType()),
            T.StructField("sensor", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("day", T.DateType()),
            T.StructField("value", T.DecimalType(18, 2)),
            T.StructField("arrival", T.TimestampType()),
            T.StructField("daily_rule", T.StringType()),
            T.StructField("is_late", T.BooleanType()),
            T.StructField("counted", T.BooleanType()),
        ]
    ),
    METER_DELTAS: T.StructType(
        [
            T.StructField("site", T.StringType()),
            T.StructField("sensor", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("day", T.DateType()),
            T.StructField("value", T.DecimalType(18, 2)),
            T.StructField("delta", T.DecimalType(38, 2)),
        ]
    ),
    PUBLISHED_TERMS: T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("sensor", T.StringType())]),
    POINTS: T.StructType(
        [
            T.StructField("measurement", T.StringType()),
            T.StructField("location", T.StringType()),
            T.StructField("site", T.StringType()),
            T.StructField("time_ms", T.LongType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("seq", T.LongType()),
        ]
    ),
    QUARANTINE: T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("key", T.StringType()),
            T.StructField("value", T.StringType()),
            T.StructField("reason", T.StringType()),
        ]
    ),
    DAYS: T.StructType(
        [
            T.StructField("site", T.StringType()),
            T.StructField("sensor", T.StringType()),
            T.StructField("day", T.DateType()),
            T.StructField("rule", T.StringType()),
            T.StructField("grace_seconds", T.IntegerType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("exact", T.DecimalType(38, 2)),
            T.StructField("closed", T.BooleanType()),
            T.StructField(TURN, T.LongType()),
        ]
    ),
    RESIDUALS: T.StructType(
        [
            T.StructField("site", T.StringType()),
            T.StructField("balance", T.StringType()),
            T.StructField("day", T.DateType()),
            T.StructField("change", T.DecimalType(38, 2)),
            T.StructField("terms", T.LongType()),
        ]
    ),
}
_LOG_SCHEMAS[LATE] = _LOG_SCHEMAS[READINGS]
_LOG_SCHEMAS[RESIDUAL_POINTS] = _LOG_SCHEMAS[POINTS]

BALANCE_DAY = ("day", "site", "balance")


def _latest_days(changes: DataFrame) -> DataFrame:
    """The last change of every day."""
    key = ["site", "sensor", "day"]
    others = [c for c in _LOG_SCHEMAS[DAYS].names if c not in key]
    last = F.max_by(F.struct(*others), TURN).alias("last")
    return changes.groupBy(*key).agg(last).select(*key, "last.*")


def _summed_changes(changes: DataFrame) -> DataFrame:
    """All changes of a residual as one."""
    amount = changes.schema["change"].dataType
    return changes.groupBy("site", "balance", "day").agg(
        F.sum("change").cast(amount).alias("change"), F.sum("terms").alias("terms")
    )


def _between(changes: DataFrame) -> str | None:
    """A condition for the days that ``changes`` touch, which files can be skipped by."""
    first, last = changes.agg(F.min("day"), F.max("day")).first()
    return None if first is None else f"day between date'{first}' and date'{last}'"


def _run(source: DataFrame, checkpoint: str, trigger: dict, fn):
    query = (
        source.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


@dataclass
class SensorStream:
    """The sensor application as one checkpointed streaming query.

    ``source`` is a streaming DataFrame of broker records (file or Kafka
    source), ``catalog`` the static sensor catalogue, ``output`` the folder of
    the output tables and ``checkpoint`` the query's checkpoint folder; both
    belong on shared storage. Restarting with the same folders resumes where
    the last run stopped, with per-sensor state intact. ``kinds`` is an SQL condition on
    the catalogue for streams that need only some kinds of sensors. Such a stream parses only
    their records, or with a quarantine, which lists bad records of all sensors, keeps only
    the bad ones of others.
    """

    source: DataFrame
    catalog: DataFrame
    output: str
    checkpoint: str
    tables: tuple[str, ...] = SENSOR_TABLES
    initial_meter: float = 0
    kinds: str | None = None
    block_offsets: int = ARRIVAL_BLOCK_OFFSETS
    snapshot_batches: int = SNAPSHOT_BATCHES
    _spark: SparkSession = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self._spark = self.source.sparkSession
        self._finished = self._state("finished_offsets", carried.FINISHED)
        self._sensors = self._state("sensors", carried.SENSOR_STATE)
        self._open_days = self._state("open_days", carried.OPEN_DAYS)
        self._days = self._keyed(DAYS, _latest_days, ("day", "site", "sensor"))
        self._residuals = self._keyed(RESIDUALS, _summed_changes, BALANCE_DAY)

    def _state(self, name: str, schema: str) -> StateTable:
        return StateTable(self._spark, f"{self.output}/_state/{name}", T.StructType.fromDDL(schema))

    def _keyed(self, name: str, fold, order: tuple[str, ...]) -> KeyedTable:
        table = f"{self.output}/{name}"
        return KeyedTable(self._spark, table, _LOG_SCHEMAS[name], fold, order, self.snapshot_batches)

    def _write(self, name: str, rows: DataFrame, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
        if name in self.tables:
            write_batch(rows, f"{self.output}/{name}", batch_id, partition_by)

    def _process(self, records: DataFrame, batch_id: int) -> None:
        """One micro-batch: new records to all tables, then the state for the next one."""
        finished = self._finished.before(batch_id)
        new = carried.drop_replays(records, finished)
        catalog = self.catalog if self.kinds is None else self.catalog.where(self.kinds)
        kept = None
        if self.kinds is not None and QUARANTINE not in self.tables:
            new = cat.of_kinds(new, catalog, "topic")
        elif self.kinds is not None and READINGS not in self.tables:
            kept = catalog
        before = self._sensors.before(batch_id)
        staged = StagedBatch(self._spark, f"{self.output}/_staged", batch_id)
        try:
            verdicts = staged.stage(rd.distinct_verdicts(new, kept), "verdicts")
            readings = rd.readings_of(verdicts)
            sequenced = carried.sequence_batch(readings, before, catalog, self.block_offsets)
            sequenced = staged.stage(sequenced, "sequenced")
            deltas = daily.meter_deltas(sequenced, self.initial_meter).where(carried.is_new())
            deltas = staged.stage(deltas, "deltas")
            self._write(QUARANTINE, rd.malformed_of(verdicts), batch_id)
            self._write_readings(readings, sequenced, batch_id)
            self._write(METER_DELTAS, deltas, batch_id)

            state = carried.sensor_state(sequenced)
            self._sensors.write(state, batch_id)
            # Read back, so that closing days and the next batch see one and the same state.
            state = self._sensors.before(batch_id + 1)
            added = carried.day_totals(sequenced, deltas, batch_id)
            days = staged.stage(carried.merge_days(self._open_days.before(batch_id), added, state), "days")
            self._open_days.write(days.where(~F.col("closed")), batch_id)
            self._write_days(days.where(F.col("closed") | (F.col("turn") == batch_id)), batch_id)
            self._finished.write(carried.finished_offsets(verdicts, finished), batch_id)
        finally:
            staged.clear()

    def _write_readings(self, readings: DataFrame, sequenced: DataFrame, batch_id: int) -> None:
        decided = sequenced.where(carried.is_new())
        if READINGS in self.tables:
            kinds = self.catalog if self.kinds is None else self.catalog.where(self.kinds)
            named = readings.withColumn("kind", cat.sensor_kind(F.col("sensor")))
            others = named.join(kinds.select("kind"), "kind", "left_anti").withColumn("is_late", F.lit(False))
            rows = decided.unionByName(others.drop("kind"), allowMissingColumns=True)
            self._write(READINGS, rows.select(*_LOG_SCHEMAS[READINGS].names), batch_id)
        self._write(LATE, decided.where("is_late").select(*_LOG_SCHEMAS[LATE].names), batch_id)
        if POINTS in self.tables:
            raw = points.raw_points(cat.with_kind(decided, self.catalog, ["measurement_prefix"]))
            # Daily points follow in the same folder once their days have closed.
            self._write(POINTS, raw, batch_id)

    def _write_days(self, changed: DataFrame, batch_id: int) -> None:
        """Daily values, and what follows from the days that have closed."""
        exact = F.when(F.col("daily_rule") != cat.RULE_MEAN, F.col("amount"))
        days = changed.select(
            *daily.DAY_KEY,
            F.col("daily_rule").alias("rule"),
            "grace_seconds",
            carried.day_value().alias("value"),
            exact.alias("exact"),
            "closed",
            F.lit(batch_id).cast("long").alias(TURN),
        )
        if DAYS in self.tables:
            self._days.write(days, batch_id)
        closed = days.where("closed")
        terms = self._terms(closed)
        if RESIDUALS in self.tables or RESIDUAL_POINTS in self.tables:
            changes = balance.balance_residuals(terms).withColumnRenamed("residual", "change")
            self._residuals.write(changes, batch_id)
            if RESIDUAL_POINTS in self.tables:
                self._write(RESIDUAL_POINTS, self._residual_points(batch_id), batch_id)
        if PUBLISHED_TERMS in self.tables:
            # A folder for each balance; the files keep the topic for those who stream them.
            records = self._term_records(terms, batch_id).withColumn("output", F.col("topic"))
            self._write(PUBLISHED_TERMS, records, batch_id, ("output",))
        if POINTS in self.tables:
            daily_points = points.daily_points(closed, self.catalog)
            daily_points.write.mode("append").parquet(batch_folder(f"{self.output}/{POINTS}", batch_id))

    def _residual_points(self, batch_id: int) -> DataFrame:
        """The residuals that a batch has changed, as they are now."""
        key = ["site", "balance", "day"]
        changed = self._spark.read.schema(_LOG_SCHEMAS[RESIDUALS]).parquet(
            batch_folder(f"{self.output}/{RESIDUALS}", batch_id)
        )
        now = self._residuals.read(before=batch_id + 1, where=_between(changed))
        residuals = now.join(changed.select(*key), key, "left_semi").withColumnRenamed("change", "residual")
        return points.residual_points(residuals, self.catalog).withColumn("seq", F.lit(batch_id).cast("long"))

    def _terms(self, closed: DataFrame) -> DataFrame:
        """Signed balance terms of days that have closed."""
        exact = closed.select("site", "sensor", "day", "rule", F.col("exact").alias("value"))
        sums = exact.where(F.col("rule") == cat.RULE_SUM)
        meter_use = exact.where(F.col("rule") == cat.RULE_METER_DELTA)
        return balance.signed_terms(sums, meter_use, self.catalog)

    def _term_records(self, terms: DataFrame, batch_id: int) -> DataFrame:
        """Terms as broker records; later batches have larger offsets."""
        order = Window.partitionBy("topic", "partition").orderBy("key", "sensor", "value")
        midnight = F.to_date(F.substring("value", 1, 10)).cast(T.TimestampNTZType())
        return (
            balance.term_records(terms, self.catalog)
            .withColumn("partition", F.pmod(F.hash("key"), F.lit(TERM_PARTITIONS)).cast("int"))
            .withColumn("offset", F.lit(batch_id << 32).cast("long") + F.row_number().over(order))
            .withColumn("timestamp", midnight)
            .select("topic", "partition", "offset", "timestamp", "key", "value", "sensor")
        )

    def run(self, *, trigger: dict | None = None) -> None:
        """Run until the available input is processed (or per ``trigger``)."""
        self.last_query = _run(self.source, self.checkpoint, trigger or {"availableNow": True}, self._process)

    # Table views -----------------------------------------------------------

    def log(self, name: str) -> DataFrame:
        """Everything that the stream has written to a table, with each row's ``batch_id``."""
        return read_log(self._spark, f"{self.output}/{name}", _LOG_SCHEMAS[name])

    def readings_table(self) -> DataFrame:
        return self.log(READINGS).select(*rd.READING_COLUMNS, "arrival")

    def quarantine_table(self) -> DataFrame:
        return self.log(QUARANTINE).drop("batch_id")

    def late_tagged(self) -> DataFrame:
        kinds = self.catalog.where(F.col("late_after_seconds").isNotNull()).select("kind")
        rows = self.log(READINGS).withColumn("kind", cat.sensor_kind(F.col("sensor")))
        return rows.join(kinds, "kind").select(*rd.READING_COLUMNS, "is_late")

    def meter_deltas(self) -> DataFrame:
        return self.log(METER_DELTAS).drop("batch_id")

    def closed_days(self) -> DataFrame:
        """Days that have closed; their values are final."""
        return self._days.read().where("closed").select("site", "sensor", "day", "rule", "value", "grace_seconds")

    def daily_table(self) -> DataFrame:
        """The daily table with every change merged."""
        return self._days.read().select("site", "sensor", "day", "rule", "value")

    def residual_table(self) -> DataFrame:
        """Residual per site, balance and day: the sum of every batch's change."""
        return self._residuals.read().withColumnRenamed("change", "residual")

    def store_view(self) -> DataFrame:
        """What a store shows of all points written so far: the last write of each."""
        written = self.log(POINTS).unionByName(self.log(RESIDUAL_POINTS)).drop("batch_id")
        return points.latest_points(written)


_TERM_SCHEMAS = {
    "terms": T.StructType(
        [
            T.StructField("site", T.StringType()),
            T.StructField("balance", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("day", T.DateType()),
            T.StructField("amount", T.DoubleType()),
            T.StructField("reason", T.StringType()),
        ]
    ),
    "term_residuals": T.StructType(
        [
            T.StructField("site", T.StringType()),
            T.StructField("balance", T.StringType()),
            T.StructField("day", T.DateType()),
            T.StructField("change", T.DoubleType()),
            T.StructField("terms", T.LongType()),
        ]
    ),
    "term_updates": T.StructType(
        [
            T.StructField("site", T.StringType()),
            T.StructField("balance", T.StringType()),
            T.StructField("day", T.DateType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("amount", T.DoubleType()),
            T.StructField("residual", T.DoubleType()),
        ]
    ),
}
_TERM_SCHEMAS["term_quarantine"] = _TERM_SCHEMAS["terms"]


@dataclass
class TermStream:
    """Balance terms consumed into a residual table, exactly once.

    Every batch drops records below the highest finished offset of their topic partition,
    and writes its good terms, a quarantine of malformed ones with their reasons, the
    residual after each term, and its residual changes under its batch id.
    """

    source: DataFrame
    catalog: DataFrame
    output: str
    checkpoint: str
    block_offsets: int = ARRIVAL_BLOCK_OFFSETS
    snapshot_batches: int = SNAPSHOT_BATCHES

    def __post_init__(self) -> None:
        spark = self.source.sparkSession
        state = f"{self.output}/_state/finished_offsets"
        self._finished = StateTable(spark, state, T.StructType.fromDDL(carried.FINISHED))
        self._residuals = KeyedTable(
            spark, f"{self.output}/term_residuals", _TERM_SCHEMAS["term_residuals"], _summed_changes, BALANCE_DAY,
            self.snapshot_batches,
        )

    def _process(self, records: DataFrame, batch_id: int) -> None:
        finished = self._finished.before(batch_id)
        staged = StagedBatch(self.source.sparkSession, f"{self.output}/_staged", batch_id)
        try:
            new = staged.stage(distinct_records(carried.drop_replays(records, finished)), "records")
            parsed = staged.stage(tm.parse_terms(new, self.catalog), "parsed")
            write_batch(tm.good_terms(parsed), f"{self.output}/terms", batch_id)
            write_batch(parsed.where(F.col("reason").isNotNull()), f"{self.output}/term_quarantine", batch_id)
            changes = tm.term_residuals(parsed).withColumnRenamed("residual", "change")
            self._residuals.write(changes, batch_id)
            write_batch(self._updates(parsed, batch_id), f"{self.output}/term_updates", batch_id)
            self._finished.write(carried.finished_offsets(new, finished), batch_id)
        finally:
            staged.clear()

    def _updates(self, parsed: DataFrame, batch_id: int) -> DataFrame:
        """The residual after each term of the batch, in arrival order.

        Starts from the residual left by earlier batches, so the sequence is
        the same however the input is split into batches.
        """
        key = ["site", "balance", "day"]
        running = tm.running_residuals(parsed, block_offsets=self.block_offsets)
        earlier = self._residuals.read(before=batch_id, where=_between(tm.good_terms(parsed)))
        before = earlier.select(*key, F.col("change").alias("_before"))
        return join_null_safe(running, before, key, "left").select(
            *key,
            "partition",
            "offset",
            "amount",
            (F.col("running") + F.coalesce(F.col("_before"), F.lit(0.0))).alias("residual"),
        )

    def run(self, *, trigger: dict | None = None) -> None:
        _run(self.source, self.checkpoint, trigger or {"availableNow": True}, self._process)

    def log(self, name: str) -> DataFrame:
        return read_log(self.source.sparkSession, f"{self.output}/{name}", _TERM_SCHEMAS[name])

    def residual_table(self) -> DataFrame:
        return self._residuals.read().withColumnRenamed("change", "residual")

    def partial_updates(self) -> DataFrame:
        """Every residual update the stream emitted: one per term, in arrival order."""
        return self.log("term_updates")

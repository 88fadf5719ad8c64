"""Loading the input tables and the shared front half of every sensor job."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wattlake import catalog as cat
from wattlake.operators import lateness, readings
from wattlake.operators.scans import ARRIVAL_BLOCK_OFFSETS
from wattlake.session import stage, use_wall_clock_time
from wattlake.sources import messages

SENSOR_MESSAGES = "sensor_messages"
TERM_MESSAGES = "term_messages"
POINT_WRITES = "point_writes"
STORE_WRITES = "store_writes"
SENSOR_CATALOG = "sensor_catalog"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def sensor_catalog(spark: SparkSession, root: str) -> DataFrame:
    return cat.read_catalog(spark, table_path(root, SENSOR_CATALOG))


@dataclass
class SensorInputs:
    """Broker records, parsed once, plus the catalogue, for one folder of tables.

    ``kinds`` is an SQL condition on catalogue rows: only sensors of such kinds are put in
    arrival order. Each decision concerns one sensor, so the others change nothing, and
    ``readings`` may lack theirs. ``malformed`` lists the bad records of all sensors; jobs
    that have no use for it turn ``quarantine`` off, and parse no records of other kinds.
    With ``staged`` off nothing is written, for jobs that read the records only once.
    """

    spark: SparkSession
    root: str
    block_offsets: int = ARRIVAL_BLOCK_OFFSETS
    staged: bool = True
    kinds: str | None = None
    quarantine: bool = True
    _memo: dict = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        use_wall_clock_time(self.spark)

    def messages(self) -> DataFrame:
        return messages.read_messages(self.spark, table_path(self.root, SENSOR_MESSAGES))

    def catalog(self) -> DataFrame:
        return sensor_catalog(self.spark, self.root)

    def _needed_kinds(self) -> DataFrame:
        return self.catalog() if self.kinds is None else self.catalog().where(self.kinds)

    def verdicts(self) -> DataFrame:
        """Every needed record once: typed columns, reason, and the payload of bad ones.

        Parsed before duplicates are dropped, so the shuffle carries narrow
        typed columns and never the payloads of good records. Staged once per
        job, so readings and quarantine share one parse.
        """
        if "verdicts" not in self._memo:
            if self.kinds is None:
                verdicts = readings.distinct_verdicts(self.messages())
            elif self.quarantine:
                verdicts = readings.distinct_verdicts(self.messages(), self._needed_kinds())
            else:
                needed = cat.of_kinds(self.messages(), self._needed_kinds(), "topic")
                verdicts = readings.distinct_verdicts(needed)
            self._memo["verdicts"] = stage(verdicts, "verdicts") if self.staged else verdicts
        return self._memo["verdicts"]

    def readings(self) -> DataFrame:
        """Typed readings, one per record."""
        return readings.readings_of(self.verdicts())

    def malformed(self) -> DataFrame:
        return readings.malformed_of(self.verdicts())

    def sequenced(self, *, late_threshold_as_grace: bool = False) -> DataFrame:
        """Readings in arrival order with lateness, stream time and counting."""
        key = ("sequenced", late_threshold_as_grace)
        if key not in self._memo:
            self._memo[key] = lateness.sequence_readings(
                self.readings(),
                self._needed_kinds(),
                block_offsets=self.block_offsets,
                late_threshold_as_grace=late_threshold_as_grace,
                staged=self.staged,
                stage_input=False,
            )
        return self._memo[key]


def term_messages(spark: SparkSession, root: str) -> DataFrame:
    use_wall_clock_time(spark)
    return messages.read_messages(spark, table_path(root, TERM_MESSAGES))


def point_writes(spark: SparkSession, root: str) -> DataFrame:
    use_wall_clock_time(spark)
    return messages.read_point_writes(spark, table_path(root, POINT_WRITES))


def store_writes(spark: SparkSession, root: str) -> DataFrame:
    use_wall_clock_time(spark)
    return messages.read_point_writes(spark, table_path(root, STORE_WRITES))

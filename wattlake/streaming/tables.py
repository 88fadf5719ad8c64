"""Tables that a stream keeps on shared storage, in one folder per batch.

A batch that runs again after a failure overwrites its own folders and reads only those of
earlier batches, so every table has each batch once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Batches after which a table's changes are folded into a snapshot.
SNAPSHOT_BATCHES = 20

# The batch that wrote a row of a keyed table; later changes have larger numbers.
TURN = "turn"


def _path(spark: SparkSession, name: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that Spark knows to be empty, so that a join with it moves no rows."""
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    return spark.range(0).where(F.lit(False)).select(*columns)


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table}/batch_id={batch_id}"


def batches_of(spark: SparkSession, table: str) -> list[int]:
    """The batches that have written to ``table``, in order."""
    files, path = _path(spark, table)
    if not files.exists(path):
        return []
    names = [status.getPath().getName() for status in files.listStatus(path)]
    return sorted(int(n.partition("=")[2]) for n in names if n.startswith("batch_id="))


def write_batch(
    df: DataFrame, table: str, batch_id: int, partition_by: tuple[str, ...] = ()
) -> None:
    df.write.mode("overwrite").parquet(batch_folder(table, batch_id), partitionBy=list(partition_by) or None)


def read_log(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches, with their ``batch_id``."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(table)


@dataclass
class StagedBatch:
    """Results that several steps of one batch read, as tables for as long as the batch runs.

    Unlike cached rows, they take as few tasks to read as their size needs, and a lost
    executor does not cost their computation.
    """

    spark: SparkSession
    folder: str
    batch_id: int
    _written: list[str] = field(default_factory=list, repr=False)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        table = f"{self.folder}/{name}"
        self._written.append(batch_folder(table, self.batch_id))
        write_batch(df, table, self.batch_id)
        return self.spark.read.schema(df.schema).parquet(self._written[-1])

    def clear(self) -> None:
        """Remove what this batch has staged."""
        while self._written:
            files, path = _path(self.spark, self._written.pop())
            files.delete(path, True)


@dataclass
class StateTable:
    """What a stream must remember between batches, as one small table per batch.

    A batch needs the state that the one before left. Older ones that this run has
    written are removed.
    """

    spark: SparkSession
    table: str
    schema: T.StructType
    _written: list[int] = field(default_factory=list, repr=False)

    def before(self, batch_id: int) -> DataFrame:
        earlier = [b for b in batches_of(self.spark, self.table) if b < batch_id]
        if not earlier:
            return _no_rows(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(batch_folder(self.table, earlier[-1]))

    def write(self, state: DataFrame, batch_id: int) -> None:
        write_batch(state.select(*self.schema.names), self.table, batch_id)
        self._written.append(batch_id)
        for old in [b for b in self._written if b < batch_id - 1]:
            files, path = _path(self.spark, batch_folder(self.table, old))
            files.delete(path, True)
            self._written.remove(old)


@dataclass
class KeyedTable:
    """A table that every batch changes, kept as changes with a snapshot now and then.

    ``fold`` reduces rows to one per key. A read takes the newest snapshot and the changes
    since, however long the stream has been running.
    """

    spark: SparkSession
    table: str
    schema: T.StructType
    fold: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...]
    snapshot_batches: int = SNAPSHOT_BATCHES

    @property
    def snapshots(self) -> str:
        return f"{self.table}_snapshots"

    def write(self, changes: DataFrame, batch_id: int) -> None:
        write_batch(changes.select(*self.schema.names), self.table, batch_id)
        if (batch_id + 1) % self.snapshot_batches == 0:
            # Ordered, so that a read of a few days skips the files of all others.
            rows = self.read(before=batch_id + 1).repartitionByRange(*self.order)
            write_batch(rows, self.snapshots, batch_id)

    def folders(self, before: int | None = None) -> list[str]:
        """The newest snapshot and the changes since."""

        def earlier(table: str) -> list[int]:
            return [b for b in batches_of(self.spark, table) if before is None or b < before]

        taken = earlier(self.snapshots)[-1:]
        since = [b for b in earlier(self.table) if not taken or b > taken[0]]
        return [batch_folder(self.snapshots, b) for b in taken] + [batch_folder(self.table, b) for b in since]

    def read(self, before: int | None = None, where: str | None = None) -> DataFrame:
        """One row per key, by the batches ``before`` a given one or by all."""
        folders = self.folders(before)
        if not folders:
            return _no_rows(self.spark, self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*folders)
        return self.fold(rows if where is None else rows.where(where)).select(*self.schema.names)

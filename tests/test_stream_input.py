"""Streams over tables stored as one file or several, and over a sensor in two partitions."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.compare import assert_same_frames
from wattlake.functions.lineproto import LINE_SHAPE
from wattlake.functions.parsing import jvm_double
from wattlake.operators import carried
from wattlake.plans import sensor_jobs, stream_jobs
from wattlake.sources import messages
from wattlake.streaming.tables import StagedBatch, StateTable, batches_of


def _records(partition: int, first: int) -> pa.Table:
    """Made-up readings of one sensor, an hour apart."""
    start = dt.datetime(2024, 3, 1, first)
    times = [start + dt.timedelta(hours=i) for i in range(3)]
    return pa.table(
        {
            "topic": ["HVAC1"] * 3,
            "partition": pa.array([partition] * 3, pa.int32()),
            "offset": pa.array(range(3), pa.int64()),
            "timestamp": pa.array(times, pa.timestamp("us")),
            "key": ["bld-1"] * 3,
            "value": [f"{t:%Y-%m-%d %H:%M}|{i}.5" for i, t in enumerate(times)],
        }
    )


@pytest.mark.parametrize("files", [1, 2])
def test_any_layout_and_partition_order(spark, sf_small, tmp_path, files):
    shutil.copy(os.path.join(sf_small, "sensor_catalog.parquet"), tmp_path)
    table, parts = tmp_path / "sensor_messages.parquet", [_records(1, 0), _records(0, 12)]
    if files == 1:
        pq.write_table(pa.concat_tables(parts), table)
    else:
        table.mkdir()
        for i, part in enumerate(parts):
            pq.write_table(part, table / f"part-{i}.parquet")
            os.utime(table / f"part-{i}.parquet", (1_700_000_000 + i,) * 2)
    stream = stream_jobs.sensor_stream(spark, str(tmp_path), tables=("readings",))
    assert stream.readings_table().count() == 6
    assert_same_frames(stream.readings_table(), sensor_jobs.ingest_sensor_readings(spark, str(tmp_path)))


def test_large_values_stay_exact(spark, sf_small, tmp_path):
    shutil.copy(os.path.join(sf_small, "sensor_catalog.parquet"), tmp_path)
    values = ["9999999999999999.99", "90071992547409.93", "x"]
    records = _records(0, 0)
    texts = [f"2024-03-01 0{i}:00|{v}" for i, v in enumerate(values)]
    records = records.set_column(records.column_names.index("value"), "value", pa.array(texts))
    pq.write_table(records, tmp_path / "sensor_messages.parquet")
    rows = stream_jobs.readings_stream_ingest(spark, str(tmp_path)).orderBy("offset").collect()
    assert [r["value"] and str(r["value"]) for r in rows] == [*values[:2], None]


def test_scheduled_runs_take_only_new_files(spark, sf_small, tmp_path):
    shutil.copy(os.path.join(sf_small, "sensor_catalog.parquet"), tmp_path)
    table = tmp_path / "sensor_messages.parquet"
    table.mkdir()
    for i, first in enumerate([0, 12]):
        pq.write_table(_records(i, first), table / f"part-{i}.parquet")
        merged = stream_jobs.daily_values_incremental_merge(spark, str(tmp_path), str(tmp_path / "job"))
        assert_same_frames(merged, sensor_jobs.daily_sensor_values(spark, str(tmp_path)))
    assert len(list((tmp_path / "job/tables/days").glob("batch_id=*"))) == 2


def test_gaps_in_the_offsets_make_no_more_files(spark, tmp_path):
    """Four times three made-up records, far apart, are two steps of six."""
    table, names = tmp_path / "sensor_messages.parquet", _records(0, 0).column_names
    parts = [_records(0, 3 * i) for i in range(4)]
    for i, part in enumerate(parts):
        apart = pa.array(range(600 * i, 600 * i + 3), pa.int64())
        parts[i] = part.set_column(names.index("offset"), "offset", apart)
    pq.write_table(pa.concat_tables(reversed(parts)), table)
    messages.land_in_offset_order(spark, str(table), str(tmp_path / "landed"), offsets=6)
    files = sorted((tmp_path / "landed").glob("*.parquet"), key=lambda f: f.stat().st_mtime_ns)
    landed = [sorted(pq.read_table(f)["offset"].to_pylist()) for f in files]
    assert landed == [[0, 1, 2, 600, 601, 602], [1200, 1201, 1202, 1800, 1801, 1802]]


def test_a_table_that_fits_one_batch_is_streamed_as_it_is(spark, sf_small, tmp_path):
    shutil.copy(os.path.join(sf_small, "sensor_catalog.parquet"), tmp_path)
    pq.write_table(pa.concat_tables([_records(1, 0), _records(0, 12)]), tmp_path / "sensor_messages.parquet")
    landed = []
    for limits in ({}, {"offsets": 2, "files_per_batch": 1}):
        stream = stream_jobs.sensor_stream(spark, str(tmp_path), tables=("readings",), **limits)
        assert stream.readings_table().count() == 6
        landed.append(os.path.exists(os.path.join(os.path.dirname(stream.output), "landed")))
    assert landed == [False, True]


def test_a_stream_of_some_kinds_parses_only_their_records(spark, busy_sensors):
    """The sensors are a meter, a water and an energy sensor; only the water sensor can be late."""
    kinds = "late_after_seconds is not null"
    stream = stream_jobs.sensor_stream(spark, busy_sensors, tables=("readings",), kinds=kinds)
    assert {r["sensor"] for r in stream.readings_table().select("sensor").distinct().collect()} == {"W1"}
    assert_same_frames(stream.late_tagged(), sensor_jobs.late_tagged_water(spark, busy_sensors))


def test_a_first_batch_moves_no_records_to_find_replays(spark, tmp_path):
    finished = StateTable(spark, str(tmp_path / "finished"), T.StructType.fromDDL(carried.FINISHED)).before(0)
    records = spark.createDataFrame([("HVAC1", 0, 5)], "topic string, partition int, offset long")
    new = carried.drop_replays(records, finished)
    assert [tuple(r) for r in new.collect()] == [("HVAC1", 0, 5)]
    assert "Exchange" not in new._jdf.queryExecution().executedPlan().toString()


def test_a_batch_reads_staged_rows_in_few_tasks_and_removes_them(spark, tmp_path):
    staged = StagedBatch(spark, str(tmp_path), 3)
    rows = staged.stage(spark.range(100).groupBy("id").count(), "counts")
    assert rows.count() == 100
    assert rows.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    staged.clear()
    assert list((tmp_path / "counts").glob("batch_id=*")) == []


def test_numbers_and_lines_that_are_almost_right(spark):
    rows = spark.createDataFrame([("--5",), ("---5",), ("-5",)], "x string").select(jvm_double(F.col("x")))
    assert [r[0] for r in rows.collect()] == [5.0, None, -5.0]
    line = "W1,location=raw value=1 5"
    lines = spark.createDataFrame([(line,), (line + "\n",)], "x string").select(F.col("x").rlike(LINE_SHAPE))
    assert [r[0] for r in lines.collect()] == [True, False]


@pytest.fixture
def busy_sensors(sf_small, tmp_path):
    """Made-up records of a busy meter, water and energy sensor, in files that are in no order."""
    shutil.copy(os.path.join(sf_small, "sensor_catalog.parquet"), tmp_path)
    start, rows = dt.datetime(2024, 3, 1), []
    for i in range(300):  # The energy sensor lags behind, so a day's terms come in different batches.
        when = start + dt.timedelta(minutes=37 * i)
        old = when - dt.timedelta(days=5 if i % 40 == 7 else 2 if i % 25 == 3 else 0)
        value = "junk" if i % 60 == 11 else f"{i % 90}.25"
        lag = dt.timedelta(minutes=37 * 30)
        for topic, at in (("W1", old), ("Etot", old), ("HVAC1", old - lag)):
            rows.append((topic, 0, i, when, "bld-1", f"{at:%Y-%m-%d %H:%M}|{value}"))
    rows += rows[5:900:70]
    columns = zip(*sorted(rows, key=lambda r: (r[2] * 7919) % 311), strict=True)
    table = pa.table(dict(zip(_records(0, 0).column_names, map(list, columns), strict=True)))
    table = table.cast(_records(0, 0).schema)
    folder = tmp_path / "sensor_messages.parquet"
    folder.mkdir()
    for i in range(5):
        pq.write_table(table.slice(i * 190, 190), folder / f"part-{i}.parquet")
    return str(tmp_path)


def test_a_table_in_no_order_streams_in_bounded_batches(spark, busy_sensors):
    """A sensor's rows of a batch lie in several blocks, and state and snapshots are carried on."""
    limits = {"offsets": 100, "files_per_batch": 1, "block_offsets": 16, "snapshot_batches": 2}
    stream = stream_jobs.sensor_stream(spark, busy_sensors, **limits)
    assert batches_of(spark, f"{stream.output}/days") == [0, 1, 2]
    assert batches_of(spark, f"{stream.output}/_state/sensors") == [1, 2]
    assert_same_frames(stream.readings_table(), sensor_jobs.ingest_sensor_readings(spark, busy_sensors))
    assert_same_frames(stream.late_tagged(), sensor_jobs.late_tagged_water(spark, busy_sensors))
    assert_same_frames(stream.meter_deltas(), sensor_jobs.meter_deltas(spark, busy_sensors))
    closed = stream.closed_days().drop("grace_seconds")
    assert_same_frames(closed, sensor_jobs.closed_daily_values(spark, busy_sensors))
    balances = sensor_jobs.closed_day_balances(spark, busy_sensors)
    assert_same_frames(stream.residual_table(), balances)
    # Residual points are written whenever a residual changes; the last one stands.
    shown = stream.store_view().where("measurement like '%REST'").select("site", "time_ms", "value")
    midnight = F.unix_millis(F.col("day").cast("timestamp")).alias("time_ms")
    assert_same_frames(shown, balances.select("site", midnight, F.col("residual").cast("double").alias("value")))
    assert stream.log("residual_points").count() > shown.count()
    # Two batches are folded into the snapshot, so that a read takes one folder for both.
    assert len(stream._days.folders()) == 2

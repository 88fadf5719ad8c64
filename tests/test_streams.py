"""Streaming jobs give the batch results for any split into micro-batches.

The input is landed as a sequence of files in arrival order; the stream reads
one file per micro-batch and is stopped and restarted from its checkpoint
between runs, which must neither lose nor repeat anything.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_frames
from wattlake import catalog as cat
from wattlake.operators import points
from wattlake.plans import point_jobs, sensor_jobs
from wattlake.plans.tables import SensorInputs
from wattlake.sources import messages
from wattlake.streaming.jobs import SensorStream, TermStream


def land_in_order(root: str, table: str, folder: str, pieces: int) -> list[str]:
    """Write ``table`` as ``pieces`` files in arrival order, oldest first.

    Records of one topic partition keep their offset order; files get
    increasing modification times so a file stream takes them in order.
    """
    frame = pq.read_table(os.path.join(root, f"{table}.parquet")).to_pandas()
    frame = frame.sort_values(["timestamp", "partition", "offset"], kind="stable")
    assert (
        frame.groupby(["topic", "partition"])["offset"].apply(lambda s: s.is_monotonic_increasing).all()
    )
    size = -(-len(frame) // pieces)
    paths = []
    for i in range(pieces):
        part = frame.iloc[i * size : (i + 1) * size]
        path = os.path.join(folder, f"{table}-{i:04d}.parquet")
        part.to_parquet(path, index=False)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def run_sensor_stream(spark, root: str, pieces: int, runs: int) -> SensorStream:
    scratch = tempfile.mkdtemp(prefix="sensor-stream-")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    staged = tempfile.mkdtemp(prefix="pieces-")
    paths = land_in_order(root, "sensor_messages", staged, pieces)
    catalog = cat.read_catalog(spark, os.path.join(root, "sensor_catalog.parquet"))
    per_run = -(-len(paths) // runs)
    stream = None
    for r in range(runs):
        for path in paths[r * per_run : (r + 1) * per_run]:
            target = os.path.join(landing, os.path.basename(path))
            os.link(path, target)
            os.utime(target, (os.stat(path).st_mtime,) * 2)
        source = messages.read_message_stream(spark, landing, files_per_batch=1)
        stream = SensorStream(source, catalog, os.path.join(scratch, "out"), os.path.join(scratch, "cp"))
        stream.run()
    return stream


@pytest.fixture(scope="module", params=[(1, 1), (7, 3)], ids=["one-batch", "many-batches-restarts"])
def streamed(request, spark, sf_small):
    pieces, runs = request.param
    return run_sensor_stream(spark, sf_small, pieces, runs)


@pytest.fixture(scope="module")
def batch(spark, sf_small):
    return SensorInputs(spark, sf_small)


def test_readings_and_quarantine(streamed, batch):
    assert_same_frames(streamed.readings_table(), batch.readings())
    assert_same_frames(streamed.quarantine_table(), batch.malformed())


def test_late_tagging(streamed, spark, sf_small):
    assert_same_frames(streamed.late_tagged(), sensor_jobs.late_tagged_water(spark, sf_small))


def test_meter_deltas(streamed, spark, sf_small):
    assert_same_frames(streamed.meter_deltas(), sensor_jobs.meter_deltas(spark, sf_small))


def test_closed_days(streamed, spark, sf_small):
    closed = streamed.closed_days().select("site", "sensor", "day", "rule", "value")
    assert_same_frames(closed, sensor_jobs.closed_daily_values(spark, sf_small))


def test_daily_table_merges_to_batch(streamed, spark, sf_small):
    merged = streamed.daily_table().select("site", "sensor", "day", "rule", "value")
    assert_same_frames(merged, sensor_jobs.daily_sensor_values(spark, sf_small))


def test_residuals_equal_closed_day_balances(streamed, spark, sf_small):
    assert_same_frames(streamed.residual_table(), sensor_jobs.closed_day_balances(spark, sf_small))


def test_published_terms_feed_the_term_stream(streamed, spark, sf_small):
    closed = sensor_jobs.closed_daily_values(spark, sf_small).select(
        F.col("site").alias("key"), "sensor", F.col("day").cast("string").alias("_day")
    )
    published = streamed.log("published_terms").select("topic", "key", "value", "sensor")
    expected = (
        sensor_jobs.publish_daily_terms(spark, sf_small)
        .withColumn("_day", F.substring("value", 1, 10))
        .join(closed, ["key", "sensor", "_day"], "left_semi")
    )
    assert_same_frames(published, expected.select(*published.columns))
    source = messages.read_message_stream(spark, os.path.join(streamed.output, "published_terms"))
    scratch = tempfile.mkdtemp(prefix="published-")
    terms = TermStream(source, streamed.catalog, os.path.join(scratch, "out"), os.path.join(scratch, "cp"))
    terms.run()
    assert_same_frames(
        terms.residual_table().withColumn("residual", F.round("residual", 2)),
        sensor_jobs.closed_day_balances(spark, sf_small).withColumn("residual", F.col("residual").cast("double")),
        rel=1e-9,
    )


def test_points_are_written_as_they_occur(streamed, spark, sf_small):
    written = streamed.log("points").drop("batch_id")
    raw = point_jobs.all_series_points(spark, sf_small).where("location = 'raw'")
    assert_same_frames(written.where("location = 'raw'"), raw)
    closed = sensor_jobs.closed_daily_values(spark, sf_small)
    daily = points.daily_points(closed, streamed.catalog)
    assert_same_frames(written.where("location = 'aggregated'"), daily)


def test_late_readings_are_kept_apart(streamed):
    late = streamed.log("late")
    assert late.where("is_late").count() == late.count() == streamed.log("readings").where("is_late").count() > 0


def test_closed_days_emitted_once(streamed):
    closed = streamed.log("days").where(F.col("closed"))
    assert closed.groupBy("site", "sensor", "day").count().where("count > 1").count() == 0

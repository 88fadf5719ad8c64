"""Delivering points to a store from the executors, with a stand-in sender.

The sender below is made up for the test: it appends each batch it is given to
a file instead of posting it to a database.
"""

from __future__ import annotations

import glob
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from wattlake.functions import lineproto
from wattlake.operators import points
from wattlake.plans import point_jobs


def test_every_line_is_delivered_once(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="delivered-")

    def make_sender():
        path = os.path.join(folder, f"{uuid.uuid4().hex}.txt")

        def send(batch):
            with open(path, "a", encoding="utf-8") as out:
                out.write("".join(f"{line}\n" for line in batch))

        return send

    point_jobs.write_points_to_store(spark, sf_small, make_sender)
    delivered = []
    for path in glob.glob(os.path.join(folder, "*.txt")):
        with open(path, encoding="utf-8") as f:
            delivered += f.read().splitlines()
    raw = point_jobs.export_raw_points(spark, sf_small).collect()
    daily = point_jobs.export_daily_points(spark, sf_small).collect()
    assert sorted(delivered) == sorted(r.line for r in raw + daily)
    assert len(delivered) == point_jobs.all_series_points(spark, sf_small).where(
        F.col("location").isin(lineproto.RAW, lineproto.AGGREGATED)
    ).count()


def test_lines_are_split_as_a_store_reads_them(spark):
    """Made-up lines; the pattern is matched once, however many columns come from it."""
    good = {
        "W1,location=raw,site=b-1 value=1.5 7": ("W1", "raw", "b-1", 7, 1.5),
        "W1,site=b-1,location=raw value=-2E-1 7": ("W1", "raw", "b-1", 7, -0.2),
        "W1,location=raw value=3 7": ("W1", "raw", None, 7, 3.0),
    }
    broken = [
        "W1,site=b-1 value=1 7",
        "W1,location=raw,location=raw value=1 7",
        "W1,location=raw,site=a,site=b value=1 7",
        "W1,location=raw,room=a value=1 7",
        "W1,location=raw value=1e999 7",
        "W1,location=raw value=1 99999999999999999999",
        "W1,location=raw value=1",
        "W1 value=1 7",
        "",
    ]
    writes = spark.createDataFrame(list(enumerate([*good, *broken])), "write_id long, line string")
    parsed = points.parse_point_writes(writes)
    rows = [tuple(row) for row in parsed.orderBy("write_id").collect()]
    fields = [*good.values(), *[(None,) * 5] * len(broken)]
    reasons = [None] * len(good) + ["broken"] * len(broken)
    order = ["measurement", "location", "site", "time_ms", "value"]
    assert parsed.columns == ["write_id", *order, "reason"]
    assert rows == [(i, *own, reason) for i, (own, reason) in enumerate(zip(fields, reasons, strict=True))]
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") + plan.count("regexp_extract") == 1

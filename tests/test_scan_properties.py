"""Blocked scans against a brute-force walk over random rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake.operators.scans import (
    PREVIOUS,
    RUNNING_COUNT,
    RUNNING_MAX,
    RUNNING_SUM,
    Scan,
    arrival_block,
    blocked_scan,
)

SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("x", T.LongType()),
        T.StructField("flag", T.BooleanType()),
    ]
)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
        st.integers(0, 1),
        st.integers(-50, 50) | st.none(),
        st.booleans(),
    ),
    min_size=1,
    max_size=60,
)


def brute_force(rows):
    """Walk each key's rows in (partition, offset) order."""
    out = {}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        prev, best, total, count = None, None, None, 0
        for _, part, offset, x, flag in mine:
            eligible = x if flag else None
            out[(part, offset)] = (prev, None, None, None)
            if eligible is not None:
                best = eligible if best is None else max(best, eligible)
                total = eligible if total is None else total + eligible
                count += 1
            out[(part, offset)] = (prev, best, total, count)
            if eligible is not None:
                prev = eligible
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, width=st.sampled_from([1, 2, 3, 7, 1000]))
def test_blocked_scan_equals_brute_force(spark, rows, width):
    table = [(k, p, i, x, f) for i, (k, p, x, f) in enumerate(rows)]
    df = spark.createDataFrame(table, SCHEMA).withColumn("_block", arrival_block("offset", width))
    eligible = F.col("flag")
    scanned = blocked_scan(
        df,
        ["key"],
        ["partition", "_block"],
        ["offset"],
        [
            Scan("prev", PREVIOUS, F.col("x"), eligible),
            Scan("best", RUNNING_MAX, F.col("x"), eligible),
            Scan("total", RUNNING_SUM, F.col("x"), eligible),
            Scan("count", RUNNING_COUNT, F.col("x"), eligible),
        ],
        nullable_keys=True,
    )
    got = {(r.partition, r.offset): (r.prev, r.best, r.total, r["count"]) for r in scanned.collect()}
    assert got == brute_force(table)

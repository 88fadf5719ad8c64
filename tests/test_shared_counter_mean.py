"""The shared-counter mean against a record-by-record evaluation of its formula."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from wattlake.operators import daily

SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("value", T.DecimalType(18, 2)),
        T.StructField("arrival", T.TimestampType()),
        T.StructField("counted", T.BooleanType()),
    ]
)


def brute_force(rows, first="TH1", second="TH2"):
    """Walk the records in arrival order, updating the mean as the formula does."""
    order = sorted(rows, key=lambda r: (r[0], r[6], r[1], r[2], r[3]))
    result, counter, means, seen_days = {}, {}, {}, set()
    for site, sensor, _p, _o, day, value, _a, counted in order:
        if not counted or sensor not in (first, second):
            continue
        if sensor == first and value is None:
            continue
        if sensor == first and (site, day) not in seen_days:
            seen_days.add((site, day))
            counter[site] = 0
            means[(site, day)] = 0.0
        counter[site] = counter.get(site, 0) + 1
        if sensor == first:
            c = counter[site]
            means[(site, day)] = (means[(site, day)] * (c - 1) + float(value)) / c
            result[(site, day)] = means[(site, day)]
    return result


def test_matches_record_by_record_formula(spark):
    from decimal import Decimal

    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    t = dt.datetime(2024, 1, 1, 0, 0)
    rows = []
    # Strict alternation 10, 20, 30 gives 16.67 on day 1.
    for i, (sensor, value) in enumerate([("TH1", 10), ("TH2", 99), ("TH1", 20), ("TH2", 98), ("TH1", 30)]):
        rows.append(("a", sensor, 0, i, d1, Decimal(value), t + dt.timedelta(minutes=i), True))
    # Day 2 with a null TH2 value (still counted), an uncounted TH1 row and a null TH1 row.
    extra = [
        ("TH1", 12, True),
        ("TH2", None, True),
        ("TH2", 15, True),
        ("TH1", 18, True),
        ("TH1", 50, False),
        ("TH1", None, True),
        ("TH1", 33, True),
    ]
    for i, (sensor, value, counted) in enumerate(extra, start=10):
        v = None if value is None else Decimal(value)
        rows.append(("a", sensor, 0, i, d2, v, t + dt.timedelta(days=1, minutes=i), counted))
    rows.append(("b", "TH1", 1, 1, d1, Decimal("21.50"), t, True))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.site, r.day): r.value for r in daily.daily_mean_shared_counter(df).collect()}
    want = brute_force(rows)
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert abs(got[key] - value) < 1e-9, (key, got[key], value)
    assert abs(got[("a", d1)] - 50 / 3) < 1e-9


def test_matches_brute_force_on_tables(spark, sf_small):
    from wattlake.plans.tables import SensorInputs

    seq = SensorInputs(spark, sf_small).sequenced()
    rows = [
        (r.site, r.sensor, r.partition, r.offset, r.day, r.value, r.arrival, bool(r.counted))
        for r in seq.where("sensor in ('TH1', 'TH2') and not is_late").collect()
    ]
    want = brute_force(rows)
    got = {(r.site, r.day): r.value for r in daily.daily_mean_shared_counter(seq).collect()}
    assert got.keys() == want.keys() and want
    for key, value in want.items():
        assert abs(got[key] - value) < 1e-6 * max(1.0, abs(value)), (key, got[key], value)

"""Data-quality reports over records whose faults are known.

The records below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tests.tables import records, tables_folder
from wattlake.operators import quality
from wattlake.plans import quality_jobs, sensor_jobs


def jan(day: int, hour: int, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute, second)


ROWS = [
    ("W1", 0, 1, jan(10, 10), "s1", "2024-01-10 10:00|0.5"),
    ("W1", 0, 1, jan(10, 10), "s1", "2024-01-10 10:00|0.5"),  # replayed
    ("W1", 0, 2, jan(10, 10, 15, 30), "s1", "2024-01-10 10:15|0.25"),
    ("W1", 0, 3, jan(11, 0, 30), "s1", "2024-01-10 10:15|0.25"),  # sent again
    ("W1", 0, 4, jan(11, 11), "s1", "2024-01-10 11:00|2"),  # more than a tap can give
    ("W1", 0, 5, jan(11, 11, 0, 1), "s1", "2024-02-30 10:00|1"),  # no such day
    ("W1", 0, 6, jan(11, 11, 0, 2), "s1", "2024-01-10 11:15|abc"),  # no number
    ("W1", 0, 7, jan(11, 11, 0, 3), "s1", "2024-01-05 11:15|0.5"),  # late
    ("W1", 1, 1, jan(10, 12), None, "2024-01-10 12:00|0.5"),  # of no site, so rejected
    ("W1", 1, 2, jan(10, 12, 0, 10), None, "2024-01-10 12:00|0.5"),  # sent again
    ("X1", 0, 1, jan(10, 13), "s1", "2024-01-10 13:00|7"),  # of no known kind
    ("Etot", 0, 1, jan(10, 23, 45), "s1", "2024-01-10 23:45|62000"),
    ("Etot", 0, 2, jan(11, 23, 45), "s1", "2024-01-11 23:45|62100"),  # hardly any use
]


@pytest.fixture(scope="module")
def folder():
    return tables_folder(ROWS)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def expected(*rows):
    return sorted(rows, key=repr)


def test_what_became_of_the_records_of_each_day(spark, folder):
    got = quality_jobs.sensor_data_quality_daily(spark, folder)
    assert got.columns[3:] == ["records", "replays", "retries", "readings", "null_values", "rejected", "late", "dropped"]
    assert rows_of(got) == expected(
        ("s1", "W1", dt.date(2024, 1, 10), 2, 1, 0, 2, 0, 0, 0, 0),
        ("s1", "W1", dt.date(2024, 1, 11), 5, 0, 1, 4, 1, 1, 1, 0),
        (None, "W1", dt.date(2024, 1, 10), 2, 0, 1, 0, 0, 2, 0, 0),
        ("s1", "X1", dt.date(2024, 1, 10), 1, 0, 0, 1, 0, 0, 0, 0),
        ("s1", "Etot", dt.date(2024, 1, 10), 1, 0, 0, 1, 0, 0, 0, 0),
        ("s1", "Etot", dt.date(2024, 1, 11), 1, 0, 0, 1, 0, 0, 0, 0),
    )


def test_payloads_sent_again_and_rows_landed_again(spark, folder):
    assert rows_of(quality_jobs.duplicate_deliveries(spark, folder)) == expected(
        ("W1", 0, "s1", "2024-01-10 10:15|0.25", 2, 2, 3),
        ("W1", 1, None, "2024-01-10 12:00|0.5", 2, 1, 2),
    )
    assert rows_of(quality_jobs.replayed_records(spark, folder)) == [("W1", 0, 1, "s1", "2024-01-10 10:00|0.5", 2)]


def test_payloads_of_any_length_sent_again(spark):
    """Made-up payloads around the length from which only a digest is compared."""
    texts = ["x" * n for n in (0, 63, 64, 65, 5000)] + [None]
    twice = [("W1", 0, i, jan(10, 10), "s1", text) for i, text in enumerate(texts * 2)]
    found = quality_jobs.duplicate_deliveries(spark, tables_folder(twice))
    assert rows_of(found) == expected(*(("W1", 0, "s1", text, 2, i, i + 6) for i, text in enumerate(texts)))
    payloads = spark.createDataFrame([("x" * 63,), ("x" * 5000,)], "value string")
    assert [len(row.p) for row in payloads.select(quality.short_payload().alias("p")).collect()] == [63, 64]


def test_each_payload_is_shuffled_once_for_its_retries(spark, folder):
    report = quality_jobs.sensor_data_quality_daily(spark, folder)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(topic#\d+, partition#\d+, ", plan)) == 1


def test_outages(spark, folder):
    assert rows_of(quality_jobs.reading_gaps(spark, folder)) == expected(
        ("s1", "W1", jan(5, 11, 15), jan(10, 10), 474),
        ("s1", "W1", jan(10, 10, 15), jan(10, 11), 2),
    )


def test_arrival_lag(spark, folder):
    assert rows_of(quality_jobs.sensor_arrival_lag(spark, folder)) == expected(
        ("s1", "W1", 6, 0.0, 517_503.0, 4),
        ("s1", "X1", 1, 0.0, 0.0, 0),
        ("s1", "Etot", 2, 0.0, 0.0, 0),
    )


def test_inventory(spark, folder):
    assert rows_of(quality_jobs.sensor_inventory(spark, folder)) == expected(
        ("s1", "W1", "W", 6, jan(5, 11, 15), jan(10, 11, 15), jan(10, 10), jan(11, 11, 0, 3)),
        ("s1", "X1", None, 1, jan(10, 13), jan(10, 13), jan(10, 13), jan(10, 13)),
        ("s1", "Etot", "Etot", 2, jan(10, 23, 45), jan(11, 23, 45), jan(10, 23, 45), jan(11, 23, 45)),
    )


def test_values_outside_their_range(spark, folder):
    assert rows_of(quality_jobs.out_of_range_values(spark, folder)) == expected(
        ("s1", "W1", dt.date(2024, 1, 10), "reading", 0, 4, 2.0, 0.0, 1.0),
        ("s1", "Etot", dt.date(2024, 1, 11), "daily_use", None, None, 100.0, 61400.0, 63400.0),
    )


def test_all_differences_of_a_meter_count(spark):
    rows = records(
        [
            ("HVAC1", "2024-01-02 10:00|30"), ("HVAC1", "2024-01-02 10:00|30"),
            ("Etot", "2024-01-02 12:00|100"), ("Etot", "2024-01-02 23:45|250"),
        ]
    )
    # The first record landed twice and counts once; the second was sent again and counts too.
    got = sensor_jobs.energy_balance_summed_meters(spark, tables_folder([rows[0], *rows])).collect()
    assert [(r.site, r.day, int(r.residual)) for r in got] == [("s1", dt.date(2024, 1, 2), 190)]

"""Store audit, restated balances, leak episodes and hourly overview.

Payloads and store lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tests.tables import records, tables_folder
from wattlake.plans import sensor_jobs, sensor_sql, site_jobs

CASES = [
    (site_jobs.store_reconciliation, sensor_sql.STORE_RECONCILIATION_SQL),
    (site_jobs.restated_balances, sensor_sql.RESTATED_BALANCES_SQL),
    (site_jobs.unaccounted_water_episodes, sensor_sql.UNACCOUNTED_WATER_EPISODES_SQL),
    (site_jobs.site_hourly_overview, sensor_sql.SITE_HOURLY_OVERVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf_small", "odd_tables"])
def test_job_matches_reference_sql(spark, request, tables, job, sql):
    root = request.getfixturevalue(tables)
    got = job(spark, root)
    assert got.count() > 0
    assert_same_rows(got, duckdb_rows(root, sql))


def at(day: int, hhmm: str, value) -> str:
    return f"2024-01-{day:02d} {hhmm}|{value}"


def ms(day: int, hour: int) -> int:
    return int(dt.datetime(2024, 1, day, hour, tzinfo=dt.UTC).timestamp() * 1000)


def test_points_on_which_store_and_sensors_disagree(spark):
    sent = [("W1", at(9, "10:00", 1)), ("W1", at(9, "11:00", 2)), ("W1", at(9, "12:00", 3)), ("W1", at(9, "12:00", 4))]
    sent += [("W1", at(2, "10:00", 5)), ("Mov2", at(9, "10:00", 1)), ("W1", at(9, "13:00", "junk")), ("X1", at(9, "10:00", 1))]
    elsewhere = records([("W1", at(9, "10:00", 1))], site="s2", start=50)
    lines = [
        f"W1,location=raw,site=s1 value=1.0 {ms(9, 10)}",
        f"W1,site=s1,location=raw value=3 {ms(9, 12)}",
        f"W1,location=raw,site=s1 value=5 {ms(2, 10)}",
        f"W1,location=raw,site=s1 value=7 {ms(9, 13)}",
        f"W1,location=raw value=2 {ms(9, 11)}",
        f"MOV2,location=raw,site=s1 value=0 {ms(9, 10)}",
        f"MOV2,location=raw,site=s1 value=1 {ms(9, 10)}",
        f"W1,location=aggregated,site=s2 value=1 {ms(9, 10)}",
        "W1,location=raw,site=s2 value=1",
    ]
    store = [(i, dt.datetime(2024, 1, 10), line) for i, line in enumerate(lines)]
    got = site_jobs.store_reconciliation(spark, tables_folder(records(sent) + elsewhere, store=store))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [
            ("W1", "s1", ms(9, 11), "missing", 2.0, None),
            ("W1", None, ms(9, 11), "unexpected", None, 2.0),
            ("W1", "s1", ms(9, 12), "different", 4.0, 3.0),
            ("W1", "s1", ms(9, 13), "unexpected", None, 7.0),
        ],
        key=str,
    )


def test_restated_balances_count_late_readings(spark):
    rows = [
        ("Wtot", at(1, "23:45", 100)),
        ("W1", at(4, "10:00", 3)),
        ("Wtot", at(4, "23:45", 130)),
        ("W1", at(9, "10:00", 5)),
        ("W1", at(4, "11:00", 4)),
        ("W1", at(4, "11:00", 6)),
        ("Wtot", at(9, "12:00", 150)),
        ("Wtot", at(9, "23:45", 20)),
    ]
    got = {r.day.day: (r.published, r.restated, r.change) for r in site_jobs.restated_balances(spark, tables_folder(records(rows))).collect()}
    d = Decimal
    # Day 1 has no earlier reading to compare with. On day 4, two readings came too late to be published.
    assert got == {
        1: (d("100.00"), None, None),
        4: (d("27.00"), d("21.00"), d("-6.00")),
        9: (d("-135.00"), d("-115.00"), d("20.00")),
    }


def test_runs_of_days_with_lost_water(spark, sf_small):
    levels = {1: 5, 2: 9, 3: 9, 4: 12, 6: 14, 7: 20}
    rows = [("Wtot", at(day, "23:45", level)) for day, level in levels.items()]
    folder = tables_folder(records(rows))
    got = site_jobs.unaccounted_water_episodes(spark, folder).orderBy("first_day").collect()
    assert [(r.first_day.day, r.last_day.day, r.days, int(r.unaccounted)) for r in got] == [(1, 2, 2, 9), (4, 4, 1, 3), (6, 7, 2, 8)]
    above = site_jobs.unaccounted_water_episodes(spark, folder, threshold=4).collect()
    assert sorted((r.first_day.day, r.days) for r in above) == [(1, 1), (7, 1)]
    total = site_jobs.unaccounted_water_episodes(spark, sf_small).agg({"unaccounted": "sum"}).first()[0]
    positive = sensor_jobs.water_balance(spark, sf_small).where("residual > 0").agg({"residual": "sum"}).first()[0]
    assert total == positive


def test_hours_show_only_what_was_measured(spark):
    rows = [
        ("TH1", at(2, "10:00", 20)), ("TH2", at(2, "10:30", 23)), ("TH1", at(2, "10:00", 22)),
        ("HVAC1", at(2, "10:15", 4)), ("MiAC1", at(2, "10:45", "1.5")), ("Etot", at(2, "10:45", 900)),
        ("Mov1", at(2, "11:00", 0)), ("W1", at(2, "12:59", "0.25")), ("W1", at(2, "13:00", "x")),
        ("Mov1", at(2, "12:00", 1)), ("Mov2", at(2, "12:15", 1)),
    ]
    got = site_jobs.site_hourly_overview(spark, tables_folder(records(rows))).orderBy("hour").collect()
    assert [(r.hour.hour, *r[2:]) for r in got] == [
        (10, 22.5, Decimal("5.50"), None, None),
        (11, None, None, None, 0),
        (12, None, None, Decimal("0.25"), 2),
    ]

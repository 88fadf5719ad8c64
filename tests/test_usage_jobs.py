"""Readings on an even grid, and air-conditioning against temperature.

Payloads below are made up for the tests.
"""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tests.tables import records, tables_folder
from wattlake.plans import sensor_sql, usage_jobs

CASES = [
    (usage_jobs.regular_readings, sensor_sql.REGULAR_READINGS_SQL),
    (usage_jobs.cooling_response, sensor_sql.COOLING_RESPONSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf_mid", "odd_tables"])
def test_job_matches_reference_sql(spark, request, tables, job, sql):
    root = request.getfixturevalue(tables)
    got = job(spark, root)
    assert got.count() > 0
    assert_same_rows(got, duckdb_rows(root, sql), rel=1e-6)


def test_short_gaps_are_filled_across_midnight(spark):
    rows = [
        ("TH1", "2024-01-03 00:15|99"), ("TH1", "2024-01-02 23:30|10"), ("TH1", "2024-01-03 00:20|16"),
        ("TH1", "2024-01-03 01:45|4"), ("TH1", "2024-01-03 02:00|x"), ("Etot", "2024-01-02 23:45|900"),
    ]
    folder = tables_folder(records(rows))
    got = usage_jobs.regular_readings(spark, folder).orderBy("slot").collect()
    assert [(f"{r.slot:%d %H:%M}", r.value, r.filled) for r in got] == [
        ("02 23:30", 10.0, False),
        ("02 23:45", 12.0, True),
        ("03 00:00", 14.0, True),
        ("03 00:15", 16.0, False),
        ("03 01:45", 4.0, False),
    ]
    longer = usage_jobs.regular_readings(spark, folder, max_missing=5).where("filled").orderBy("slot").collect()
    assert [r.value for r in longer] == [12.0, 14.0, 14.0, 12.0, 10.0, 8.0, 6.0]
    assert usage_jobs.regular_readings(spark, folder, max_missing=0).count() == 3


def site(name, start, hours, degrees, energy):
    rows = []
    for h in range(hours):
        rows.append(("TH1", f"2024-01-02 {h:02d}:00|{degrees(h)}"))
        rows.append(("HVAC1", f"2024-01-02 {h:02d}:30|{energy(h)}"))
    return records(rows, site=name, start=start)


def test_energy_as_a_line_over_temperature(spark):
    rows = site("follows", 0, 24, lambda h: 20 + h % 4, lambda h: 45 + 2 * (h % 4))
    rows += site("constant", 100, 24, lambda h: 20 + h % 2, lambda h: 7)
    rows += site("narrow", 200, 24, lambda h: 20 + 0.99 * (h % 2), lambda h: h)
    rows += site("short", 300, 23, lambda h: h, lambda h: h)
    got = {r.site: r for r in usage_jobs.cooling_response(spark, tables_folder(rows)).collect()}
    assert set(got) == {"follows", "constant"}
    assert tuple(got["follows"])[1:] == pytest.approx((24, 2.0, 5.0, 1.0))
    assert tuple(got["constant"])[1:4] == pytest.approx((24, 0.0, 7.0))
    assert got["constant"].r2 is None

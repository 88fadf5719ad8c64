"""Streaming jobs over a tables folder against their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from wattlake.plans import sensor_sql, stream_jobs, term_sql

CASES = [
    (stream_jobs.readings_stream_ingest, sensor_sql.READINGS_WITH_ARRIVAL_SQL),
    (stream_jobs.stream_late_tagging, sensor_sql.LATE_TAGGED_WATER_SQL),
    (stream_jobs.stream_meter_deltas, sensor_sql.METER_DELTAS_SQL),
    (stream_jobs.stream_daily_no_grace, sensor_sql.STREAM_DAILY_NO_GRACE_SQL),
    (stream_jobs.stream_daily_with_grace, sensor_sql.STREAM_DAILY_WITH_GRACE_SQL),
    (stream_jobs.energy_balance_stream, sensor_sql.ENERGY_BALANCE_STREAM_SQL),
    (stream_jobs.water_balance_stream, sensor_sql.WATER_BALANCE_STREAM_SQL),
    (stream_jobs.daily_values_incremental_merge, sensor_sql.DAILY_SENSOR_VALUES_SQL),
    (stream_jobs.all_series_stream, sensor_sql.ALL_SERIES_STREAM_SQL),
    (stream_jobs.residual_upsert_stream, term_sql.TERM_RESIDUALS_SQL),
    (stream_jobs.residual_partial_updates, term_sql.RESIDUAL_PARTIAL_UPDATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_job_matches_reference_sql(spark, odd_tables, job, sql):
    assert_same_rows(job(spark, odd_tables), duckdb_rows(odd_tables, sql))


def test_partial_updates_are_running_residuals(spark, odd_tables):
    updates = stream_jobs.residual_partial_updates(spark, odd_tables).withColumnRenamed(
        "residual", "running"
    )
    assert_same_rows(updates, duckdb_rows(odd_tables, term_sql.RUNNING_RESIDUALS_SQL))

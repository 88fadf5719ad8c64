"""Shape of the physical plans: JVM-only, partitioned, hash-aggregated."""

from __future__ import annotations

import contextlib
import io

import pytest

from wattlake.operators import readings
from wattlake.plans import  sensor_jobs
from wattlake.sources import messages


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    text = plan_text(sensor_jobs.energy_balance(spark, sf_small))
    assert "PushedFilters: [IsNotNull(counted), IsNotNull(daily_rule), EqualTo(counted,true)" in text
    assert "ReadSchema: struct<site:string,sensor:string,value:decimal(18,2),daily_rule:string" in text


def test_records_are_dealt_out_before_copies_are_dropped(spark, sf_small):
    """No task keeps all records that it reads in a hash table."""
    records = messages.read_messages(spark, f"{sf_small}/sensor_messages.parquet")
    plan = readings.distinct_verdicts(records)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan
    assert plan.rindex("HashAggregate") < plan.index("Exchange")


def test_payload_fields_are_cut_out_once(spark, sf_small):
    records = messages.read_messages(spark, f"{sf_small}/sensor_messages.parquet")
    plan = readings.parse_records(records)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("trim(") == 2

"""Jobs for some kinds of sensors do not carry the good records of all others."""

from __future__ import annotations

import pytest

from tests.tables import records, tables_folder
from wattlake.plans import sensor_jobs, stream_jobs
from wattlake.plans.tables import SensorInputs
from wattlake.streaming import jobs


@pytest.fixture(scope="module")
def root() -> str:
    # The broken payloads are made up for the test.
    rows = [
        ("W1", "2024-01-01 10:00|1"),
        ("TH1", "2024-01-01 10:00|20"),
        ("TH1", "broken"),
        ("W1", "broken"),
        ("HVAC1", "2024-01-01 10:00|x"),
        ("Other1", "2024-01-01 10:00|3"),
    ]
    once = records(rows)
    return tables_folder([*once, *once])


def _offsets(df) -> list[int]:
    return sorted(row["offset"] for row in df.select("offset").collect())


def test_batch_inputs_keep_needed_kinds_and_all_bad_records(spark, root):
    water = sensor_jobs.of_balance("water")
    inputs = SensorInputs(spark, root, kinds=water, staged=False)
    assert _offsets(inputs.verdicts()) == [1, 3, 4, 5]
    assert _offsets(inputs.malformed()) == [3, 4, 5]
    assert _offsets(inputs.sequenced()) == [1]
    assert _offsets(SensorInputs(spark, root, kinds=water, staged=False, quarantine=False).verdicts()) == [1, 4]
    assert _offsets(SensorInputs(spark, root, staged=False).verdicts()) == [1, 2, 3, 4, 5, 6]


def test_streams_stage_needed_kinds_and_quarantine_all_bad_records(spark, root, monkeypatch):
    staged = {}
    stage = jobs.StagedBatch.stage

    def noted(self, df, name):
        table = stage(self, df, name)
        staged[name] = _offsets(table) if "offset" in table.columns else None
        return table

    monkeypatch.setattr(jobs.StagedBatch, "stage", noted)
    water = sensor_jobs.of_balance("water")
    stream = stream_jobs.sensor_stream(spark, root, tables=("quarantine", "days"), kinds=water)
    assert staged["verdicts"] == [1, 3, 4, 5]
    assert _offsets(stream.quarantine_table()) == [3, 4, 5]
    stream_jobs.stream_daily_no_grace(spark, root)
    assert staged["verdicts"] == [2, 3]
    stream_jobs.stream_daily_with_grace(spark, root)
    assert staged["verdicts"] == [1, 4, 5]

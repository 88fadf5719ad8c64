"""Ordered scans give the same answer whatever the block size.

Tiny blocks force almost every row to take its carry from earlier blocks.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows
from wattlake.operators import daily
from wattlake.operators.readings import READING_COLUMNS
from wattlake.plans import sensor_sql
from wattlake.plans.tables import SensorInputs
from wattlake.sources import messages


@pytest.mark.parametrize("block_offsets", [1, 7, 1000])
def test_sequencing_with_small_blocks(spark, odd_tables, block_offsets):
    seq = SensorInputs(spark, odd_tables, block_offsets=block_offsets, staged=False).sequenced()
    late = seq.where(F.col("late_after_seconds").isNotNull()).select(*READING_COLUMNS, "is_late")
    assert_same_rows(late, duckdb_rows(odd_tables, sensor_sql.LATE_TAGGED_WATER_SQL))
    counted = seq.where(~F.col("is_late")).select(*READING_COLUMNS, "counted")
    assert_same_rows(counted, duckdb_rows(odd_tables, sensor_sql.COUNTED_READINGS_SQL))
    assert_same_rows(daily.meter_deltas(seq), duckdb_rows(odd_tables, sensor_sql.METER_DELTAS_SQL))

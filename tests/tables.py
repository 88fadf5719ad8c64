"""Small input tables built by tests, written as a tables folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

# The sensor catalogue: kind, quantity, daily rule, grace seconds, late
# threshold seconds, balance, sign, measurement prefix, cadence minutes,
# nominal minimum and maximum.
CATALOG_ROWS = [
    ("TH", "temperature", "mean", 0, None, None, None, "TH", 15, 12.0, 35.0),
    ("HVAC", "energy", "sum", 10, None, "energy", -1, "HVAC", 15, 0.0, 200.0),
    ("MiAC", "energy", "sum", 10, None, "energy", -1, "MiAC", 15, 0.0, 200.0),
    ("W", "water", "sum", 10, 259200, "water", -1, "W", 15, 0.0, 1.0),
    ("Mov", "motion", "motion_count", 0, None, None, None, "MOV", 15, 0.0, 1.0),
    ("Etot", "energy", "meter_delta", 0, None, "energy", 1, "ETOT", 1440, 61400.0, 63400.0),
    ("Wtot", "water", "meter_delta", 0, None, "water", 1, "WTOT", 1440, 100.0, 120.0),
]

CATALOG_SCHEMA = pa.schema(
    [
        ("kind", pa.string()),
        ("quantity", pa.string()),
        ("daily_rule", pa.string()),
        ("grace_seconds", pa.int32()),
        ("late_after_seconds", pa.int64()),
        ("balance", pa.string()),
        ("sign", pa.int32()),
        ("measurement_prefix", pa.string()),
        ("cadence_minutes", pa.int32()),
        ("value_min", pa.float64()),
        ("value_max", pa.float64()),
    ]
)

MESSAGE_SCHEMA = pa.schema(
    [
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us")),
        ("key", pa.string()),
        ("value", pa.string()),
    ]
)


def records(rows, site: str = "s1", partition: int = 0, start: int = 1):
    """Broker records from (topic, payload) pairs, in arrival order."""
    base = dt.datetime(2024, 1, 1)
    out = []
    for i, (topic, payload) in enumerate(rows):
        out.append((topic, partition, start + i, base + dt.timedelta(seconds=i), site, payload))
    return out


def tables_folder(messages, terms=(), writes=(), store=()) -> str:
    folder = tempfile.mkdtemp(prefix="tables-")
    columns = list(zip(*messages)) if messages else [[]] * 6
    pq.write_table(
        pa.table({f.name: list(c) for f, c in zip(MESSAGE_SCHEMA, columns)}, schema=MESSAGE_SCHEMA),
        os.path.join(folder, "sensor_messages.parquet"),
    )
    term_columns = list(zip(*terms)) if terms else [[]] * 6
    pq.write_table(
        pa.table({f.name: list(c) for f, c in zip(MESSAGE_SCHEMA, term_columns)}, schema=MESSAGE_SCHEMA),
        os.path.join(folder, "term_messages.parquet"),
    )
    write_schema = pa.schema([("write_id", pa.int64()), ("written_at", pa.timestamp("us")), ("line", pa.string())])
    for name, rows in (("point_writes", writes), ("store_writes", store)):
        write_columns = list(zip(*rows)) if rows else [[]] * 3
        pq.write_table(
            pa.table({f.name: list(c) for f, c in zip(write_schema, write_columns)}, schema=write_schema),
            os.path.join(folder, f"{name}.parquet"),
        )
    catalog_columns = list(zip(*CATALOG_ROWS))
    pq.write_table(
        pa.table({f.name: list(c) for f, c in zip(CATALOG_SCHEMA, catalog_columns)}, schema=CATALOG_SCHEMA),
        os.path.join(folder, "sensor_catalog.parquet"),
    )
    return folder

"""Comparing a Spark result with the same query in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pandas as pd

TABLES = ["sensor_messages", "term_messages", "point_writes", "store_writes", "sensor_catalog"]


def duckdb_rows(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(records, columns) -> list[tuple]:
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return out


def _is_date(v) -> bool:
    return isinstance(v, dt.date) and not isinstance(v, dt.datetime)


def _key(row):
    def part(v):
        if v is None:
            return (0, 0, "")
        if isinstance(v, (int, float)):
            return (1, round(float(v), 6), "")
        if _is_date(v):
            return (2, 0, v.isoformat())
        if isinstance(v, dt.datetime):
            return (2, 0, v.date().isoformat() if v.time() == dt.time(0) else v.isoformat())
        return (3, 0, str(v))

    return tuple(part(v) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, *, rel: float = 1e-9) -> None:
    columns = list(spark_df.columns)
    assert [c for c in expected.columns] == columns, (list(expected.columns), columns)
    got = sorted(_rows([r.asDict() for r in spark_df.collect()], columns), key=_key)
    want = sorted(
        _rows(expected.astype(object).where(expected.notna(), None).to_dict("records"), columns),
        key=_key,
    )
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (c, g, w)
                assert abs(float(a) - float(b)) <= rel * max(1.0, abs(float(b))), (c, g, w)
            elif _is_date(a) and isinstance(b, dt.datetime):
                assert a == b.date() and b.time() == dt.time(0), (c, g, w)
            elif isinstance(a, dt.datetime) and _is_date(b):
                assert a.date() == b and a.time() == dt.time(0), (c, g, w)
            else:
                assert a == b, (c, g, w)


def assert_same_frames(got, want, *, rel: float = 1e-9) -> None:
    """Compare two Spark DataFrames as multisets of rows."""
    import pandas as pd

    expected = pd.DataFrame([r.asDict() for r in want.collect()], columns=want.columns)
    assert_same_rows(got.select(*want.columns), expected, rel=rel)

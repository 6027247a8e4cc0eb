"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a DuckDB statement over a folder's tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, Decimal):
        return value
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_datetime64()
    if hasattr(value, "isoformat") and hasattr(value, "tzinfo"):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_datetime64()
    if isinstance(value, (int, str, bool)):
        return value
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of(rows: list[tuple]) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in rows]


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(row[c]) for c in columns) for row in df.select(*columns).collect()]


def assert_same(df, folder: str, sql: str, sort: bool = True) -> int:
    """Assert that a Spark DataFrame and a DuckDB statement give the same rows."""
    columns = df.columns
    want_columns, want_rows = duck(folder, sql)
    assert want_columns == columns, (want_columns, columns)
    got = spark_rows(df, columns)
    want = rows_of(want_rows)
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    if sort:
        got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)


def same_rows(left, right) -> int:
    """Assert that two Spark DataFrames have the same columns and rows; return how many."""
    cols = left.columns
    assert cols == right.columns, (cols, right.columns)
    got = sorted(spark_rows(left, cols), key=str)
    want = sorted(spark_rows(right, cols), key=str)
    assert got == want
    return len(got)

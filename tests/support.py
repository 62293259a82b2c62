"""Comparison helpers shared by the tests: DuckDB views over the test tables and
row-by-row equality with a tolerance for doubles."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

from marketlens.sources.tables import SCHEMAS


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each marketplace table as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        path = os.path.join(sf_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None) if value.utcoffset() is None else \
            (value - value.utcoffset()).replace(tzinfo=None)
    return value


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same_rows(spark_df, sql: str, sf_dir: str, ordered: bool = False):
    """The Spark result equals the DuckDB result, column by column and row by row."""
    con = duck(sf_dir)
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    want = [tuple(_norm(v) for v in row) for row in rel.fetchall()]
    assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    got = rows_of(spark_df)
    if not ordered:
        key = lambda r: tuple((v is None, str(v)) for v in r)  # sort with nulls handled
        got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)

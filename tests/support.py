"""Helpers for comparing Spark results with oracle SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "funds", "investors", "commitments", "cashflows", "investor_cashflows", "nav", "assets", "asset_snapshots",
    "fx_rates", "date_dim",
)


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v else None
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    """Rows in order of their exact values, then of their doubles, so that rounding does not change the order."""
    return tuple((x is None, str(x)) for x in row if not isinstance(x, float)), tuple(x for x in row if isinstance(x, float))


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)


def _agree(a: tuple, b: tuple) -> bool:
    """Equal values; doubles may differ in their tenth digit, since sums depend on the order of their terms."""
    return all(
        x == y or isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
        for x, y in zip(a, b)
    )


def assert_same(df, con, sql: str) -> None:
    """Same column names, and the same rows as a multiset, after value normalisation."""
    cols, expected = rows_of_sql(con, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    actual = rows_of_spark(df)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not all(map(_agree, actual, expected)):
        missing = [r for r in expected if r not in set(actual)][:3]
        extra = [r for r in actual if r not in set(expected)][:3]
        raise AssertionError(f"rows differ; expected not found: {missing}; unexpected: {extra}")


def scalar(con, sql: str):
    return con.sql(sql).fetchall()[0][0]

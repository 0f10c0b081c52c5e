"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = ["readings", "notifications", "aggregate_batches", "series_listing", "series_details",
               "series_values", "api_results", "probes"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _key(row):
    """Order rows by their exact columns first, then by coarsely rounded floats."""
    def part(v):
        return (v is None, "" if v is None else str(v))
    exact = tuple(part(v) for v in row if not isinstance(v, float))
    rough = tuple(part(f"{v:.4g}") for v in row if isinstance(v, float))
    return exact + rough


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> int:
    """Spark rows equal DuckDB rows as multisets, floats compared closely."""
    cols, expected = duckdb_rows(tables_dir, sql)
    actual_rows = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    actual = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=_key)
    wanted = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(actual) == len(wanted), (len(actual), len(wanted))
    for a, w in zip(actual, wanted):
        assert all(_close(x, y) for x, y in zip(a, w)), (a, w)
    return len(actual)

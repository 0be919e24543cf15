"""Helpers shared by the tests: a DuckDB view of the tables and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "staging_sales",
    "dim_customers",
    "dim_products",
    "fact_sales",
    "etl_jobs",
    "sale_feed",
    "store_kpis",
    "kpi_csv",
)


def data_dir(scale: str) -> str:
    """Folder of one scale of the shared test tables (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.12g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    return value


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def spark_rows(df, columns=None):
    """Normalised, sorted rows of a Spark DataFrame."""
    if columns:
        df = df.select(*columns)
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)


def duck_rows(con, sql, columns=None):
    """Normalised, sorted rows of a DuckDB query."""
    rel = con.sql(sql)
    if columns:
        rel = rel.select(*[f'"{c}"' for c in columns])
    return sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_sort_key)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(left, right):
    """Equal multisets of rows, floats compared with a relative tolerance."""
    assert len(left) == len(right), f"{len(left)} rows != {len(right)} rows"
    for a, b in zip(left, right):
        assert _close(a, b), f"{a} != {b}"

"""Helpers that run a DuckDB query over the same Parquet tables and
compare its rows with a Spark result, ignoring row order."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("chart_rows", "psv_lines", "file_manifest", "measure_catalog", "events", "customer")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if hasattr(v, "tolist") and not isinstance(v, pd.Timestamp):
        return _norm(v.tolist(), digits)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _missing(v):
    if v is None or hasattr(v, "__len__") and not isinstance(v, str):
        return v
    return None if pd.isna(v) else v


def rows_of(df: pd.DataFrame, columns, digits: int) -> list:
    """Rows with values normalised to full precision, sorted by a coarser
    rounding so that values within the tolerance sort alike."""
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(_missing(v), 15) for v in rec))
    coarse = max(digits - 3, 0)
    return sorted(out, key=lambda r: tuple((x is None, str(_norm(x, coarse))) for x in r))


def _close(a, b, digits: int) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=10.0**-digits, abs_tol=10.0**-digits)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, digits: int = 6, columns=None):
    got = spark_df.toPandas()
    columns = list(columns or expected.columns)
    assert list(got.columns)[: len(columns)] == columns or set(columns) <= set(got.columns), (
        list(got.columns), columns)
    g = rows_of(got, columns, digits)
    e = rows_of(expected, columns, digits)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} duckdb {len(e)}"
    for a, b in zip(g, e):
        assert _close(a, b, digits), f"first difference:\n spark     {a}\n duckdb    {b}"

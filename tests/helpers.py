"""Shared test helpers: load tables into DuckDB and compare result frames."""

from __future__ import annotations

import contextlib
import io
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("pitches", "batters", "games", "teams", "forecast_targets", "rosters")


def data_dir(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duck(tables_dir)
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.ndarray):
        v = v.tolist()
        if not isinstance(v, list):
            return _norm(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None,
                     rel: float = 1e-9, abs_tol: float = 1e-12) -> None:
    """Same columns (by name, in order) and the same multiset of rows, floats within tolerance."""
    if columns is None:
        assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    else:
        actual, expected = actual[columns], expected[columns]
    a = sorted(rows(actual), key=_sort_key)
    e = sorted(rows(expected), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert all(_close(x, y, rel, abs_tol) for x, y in zip(ra, re_)), f"row differs:\n{ra}\n{re_}"


def spark_rows(df) -> pd.DataFrame:
    """Collect a Spark DataFrame to pandas with Python objects (no NaN for nulls)."""
    data = [tuple(r) for r in df.collect()]
    return pd.DataFrame(data, columns=df.columns, dtype=object)


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan exactly as ``df.explain(mode)`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()

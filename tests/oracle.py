"""Comparison of a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["meter_readings", "meter_readings_2021", "weather_hourly"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _close(a, b, rel, abs_tol) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _norm(v):
    import datetime as _dt

    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        v = _dt.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def assert_matches(result, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9,
                   abs_tol: float = 1e-9, ordered: bool = False) -> None:
    """Same columns, same row count, and equal values per key (floats within tolerance)."""
    got = result.toPandas() if hasattr(result, "toPandas") else result
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        sort_keys = keys or list(got.columns)
        got = got.sort_values(sort_keys, kind="stable").reset_index(drop=True)
        expected = expected.sort_values(sort_keys, kind="stable").reset_index(drop=True)
    bad = []
    for col in got.columns:
        for i, (a, b) in enumerate(zip(got[col].tolist(), expected[col].tolist())):
            if not _close(_norm(a), _norm(b), rel, abs_tol):
                bad.append((col, i, a, b))
                if len(bad) > 10:
                    break
    assert not bad, bad[:10]

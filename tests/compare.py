"""Comparison of a Spark result with a DuckDB result, order-insensitive."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "messages", "signals", "annotations", "records", "archive_files", "window_log", "alert_log", "summary_log",
    "archive_mirror",
]
# Columns rounded to two decimals; the two engines round halfway doubles differently.
ROUNDED_2 = {"rr_std_ms", "rr_variability_ms"}


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _is_date(v) -> bool:
    return isinstance(v, dt.date) and not isinstance(v, dt.datetime)


def _norm_frame(df: pd.DataFrame, date_cols: set[str]) -> pd.DataFrame:
    """Plain Python values: timestamps as epoch microseconds, dates as ISO text,
    NaN and null both as None (pandas cannot tell them apart in float columns)."""
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if c in date_cols:
            out[c] = [None if x is None or (not isinstance(x, str) and pd.isna(x)) else str(x)[:10] for x in s]
        elif pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s, utc=True)
            out[c] = [None if pd.isna(x) else int(x.value // 1000) for x in s]
        elif pd.api.types.is_float_dtype(s):
            out[c] = [None if pd.isna(x) else float(x) for x in s]
        elif pd.api.types.is_integer_dtype(s) or pd.api.types.is_bool_dtype(s):
            out[c] = [None if pd.isna(x) else (bool(x) if isinstance(x, (bool, np.bool_)) else int(x)) for x in s]
        else:
            out[c] = [None if (x is None or (isinstance(x, float) and math.isnan(x))) else _norm_value(x) for x in s]
    return out


def _sort_key(row, float_cols):
    key = []
    for c, v in row.items():
        if c in float_cols:
            continue
        key.append((v is None, str(v)))
    for c in float_cols:
        v = row[c]
        key.append((v is None, 0.0 if v is None or (isinstance(v, float) and math.isnan(v)) else round(v, 3)))
    return key


def assert_same(spark_df: pd.DataFrame, duck_df: pd.DataFrame, float_tol: float = 1e-9) -> None:
    assert list(spark_df.columns) == list(duck_df.columns), (list(spark_df.columns), list(duck_df.columns))
    assert len(spark_df) == len(duck_df), (len(spark_df), len(duck_df))
    date_cols = {c for c in spark_df.columns if any(_is_date(v) for v in spark_df[c])}
    a = _norm_frame(spark_df, date_cols)
    b = _norm_frame(duck_df, date_cols)
    float_cols = [c for c in spark_df.columns if pd.api.types.is_float_dtype(spark_df[c])]
    ra = sorted((r for _, r in a.iterrows()), key=lambda r: _sort_key(r, float_cols))
    rb = sorted((r for _, r in b.iterrows()), key=lambda r: _sort_key(r, float_cols))
    for i, (x, y) in enumerate(zip(ra, rb)):
        for c in spark_df.columns:
            u, v = x[c], y[c]
            if c in float_cols:
                u = None if u is None or math.isnan(u) else u
                v = None if v is None or math.isnan(v) else v
                if u is None or v is None:
                    assert u is None and v is None, (i, c, u, v, dict(x), dict(y))
                    continue
                tol = 0.0100001 if c in ROUNDED_2 else float_tol * max(1.0, abs(u))
                assert abs(u - v) <= tol, (i, c, u, v, dict(x), dict(y))
            else:
                assert u == v, (i, c, u, v, dict(x), dict(y))

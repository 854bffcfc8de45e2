"""Comparison helpers: Spark results against DuckDB or pandas results."""

from __future__ import annotations

import datetime as _dt
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("status_counts", "score_requests", "checkout_events", "checkouts", "detector_features", "detector_models")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    """Runs ``sql`` in DuckDB with the input tables registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and isinstance(s.dropna().iloc[0], (pd.Timestamp, _dt.date)):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def assert_same_rows(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same columns and the same multiset of rows, doubles within tolerance."""
    a = _normalise(spark_df)
    b = _normalise(duck_df)
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    assert len(a) == len(b), (len(a), len(b))
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c])]
    keys = [c for c in a.columns if c not in floats]
    a = a.sort_values(keys, kind="mergesort", na_position="first").reset_index(drop=True)
    b = b.sort_values(keys, kind="mergesort", na_position="first").reset_index(drop=True)
    for c in keys:
        left = a[c].astype(object).where(a[c].notna(), None).tolist()
        right = b[c].astype(object).where(b[c].notna(), None).tolist()
        assert left == right, f"column {c} differs"
    for c in floats:
        x = a[c].astype(float).to_numpy()
        y = b[c].astype(float).to_numpy()
        assert np.array_equal(np.isnan(x), np.isnan(y)), f"nulls differ in {c}"
        m = ~np.isnan(x)
        np.testing.assert_allclose(x[m], y[m], rtol=rtol, atol=atol, err_msg=c)

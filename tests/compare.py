"""Comparing Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import glob
import json
import os

import duckdb
import numpy as np
import pandas as pd

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "fleetlake", "plans")


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


def run_duckdb(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            micros = s.astype("datetime64[us]").astype("int64")
            out[c] = pd.Series([None if pd.isna(t) else int(m) for t, m in zip(s, micros)], dtype=object)
        elif pd.api.types.is_float_dtype(s):
            present = s.dropna()
            if len(present) and (present == present.round()).all() and present.abs().max() < 2**53:
                # Nullable integers arrive as floats; compare them as integers.
                out[c] = pd.Series([None if pd.isna(x) else int(x) for x in s], dtype=object)
            else:
                out[c] = pd.Series([None if pd.isna(x) else float(x) for x in s], dtype=object)
        elif pd.api.types.is_integer_dtype(s) or pd.api.types.is_bool_dtype(s):
            out[c] = pd.Series([None if pd.isna(x) else x.item() if hasattr(x, "item") else x for x in s], dtype=object)
        else:
            out[c] = s.map(_plain).astype("object")
    return out


def _plain(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp,)):
        return int(v.tz_convert("UTC").value // 1000) if v.tzinfo else int(v.value // 1000)
    if isinstance(v, (list, tuple, np.ndarray, dict)) or hasattr(v, "asDict"):
        return json.dumps(_nested(v), sort_keys=True)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    return v


def _nested(v):
    """Nested rows, dicts and lists as plain JSON-ready values (floats rounded to 9 places)."""
    if v is None or v is pd.NA:
        return None
    if hasattr(v, "asDict"):
        return {k: _nested(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _nested(x) for k, x in v.items()}
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_nested(x) for x in v]
    if isinstance(v, (float, np.floating)):
        return None if np.isnan(v) else round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _sort_key(row: tuple, decimals: int) -> tuple:
    key = []
    for x in row:
        if isinstance(x, float):
            x = round(x, decimals)
        key.append((x is None, type(x).__name__ if not isinstance(x, (int, float)) else "num", x if x is not None else 0))
    return tuple(key)


def _same(x, y) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        return bool(np.isclose(float(x), float(y), rtol=1e-9, atol=1e-6))
    return x == y


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, decimals: int = 4) -> None:
    """Multiset equality: floats within 1e-6, timestamps as UTC micros, nulls equal."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted(_normalise(actual).itertuples(index=False, name=None), key=lambda r: _sort_key(r, decimals))
    e = sorted(_normalise(expected).itertuples(index=False, name=None), key=lambda r: _sort_key(r, decimals))
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    diffs = [(x, y) for x, y in zip(a, e) if not all(_same(p, q) for p, q in zip(x, y))]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"

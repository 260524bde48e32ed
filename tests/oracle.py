"""Compare a Spark result with the same answer written as DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if not isinstance(v, (np.ndarray, list, tuple, dict, str, bytes)) and pd.isna(v):
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (np.floating,)):
        return None if math.isnan(float(v)) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def assert_same(spark_df, sql: str, folder: str, key: list[str], rel: float = 1e-6,
                abs_tol: float = 1e-6) -> int:
    """Assert the Spark DataFrame and the SQL give the same rows (matched by ``key``)."""
    got = spark_df.toPandas()
    want = duck_over(folder).execute(sql).fetchdf()
    columns = list(got.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    g = {tuple(r[i] for i in range(len(key))): r for r in rows_of(got, key + [c for c in columns if c not in key])}
    w = {tuple(r[i] for i in range(len(key))): r for r in rows_of(want, key + [c for c in columns if c not in key])}
    assert len(g) == len(got), "key not unique in result"
    assert len(w) == len(want), "key not unique in oracle"
    missing = set(w) - set(g)
    extra = set(g) - set(w)
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
    names = key + [c for c in columns if c not in key]
    for k in w:
        for name, a, b in zip(names, g[k], w[k]):
            assert _close(a, b, rel, abs_tol), f"{k} column {name}: spark={a!r} oracle={b!r}"
    return len(got)

"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd


def tables_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR (no default on purpose)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value):
    """A hashable, type-independent form of one value (doubles to 10 significant digits)."""
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, np.float32):
        return float(f"{float(value):.7g}")
    if isinstance(value, (np.floating, float)):
        return float(f"{float(value):.10g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.15g}")
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day).isoformat()
    if isinstance(value, np.datetime64):
        return canon(pd.Timestamp(value))
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value)
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(canon(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(canon(v) for v in r) for r in rows]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(canon(v) for v in r) for r in cur.fetchall()]


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if ordered:
        assert s_rows == d_rows, _diff(s_rows, d_rows)
    else:
        assert Counter(s_rows) == Counter(d_rows), _diff(s_rows, d_rows)


def _diff(a, b) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).items())[:5]
    only_b = list((cb - ca).items())[:5]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only oracle: {only_b}"

"""Compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("behavior_log", "access_log", "login_log", "ad_log", "goods", "category", "ip_ranges", "user_cdc",
          "order_events", "order_details", "pay_receipts", "category_clicks", "documents")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        files = glob.glob(f"{folder}/{t}.parquet") + sorted(glob.glob(f"{folder}/{t}-*.parquet"))
        if files:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet({files})")
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (decimal.Decimal, float, np.floating)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def rows(df: pd.DataFrame) -> list[tuple]:
    data = [tuple(_norm(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None)]
    return sorted(data, key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows(got), rows(expected)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(g, e)):
        assert all(_close(a, b) for a, b in zip(x, y)), f"row {i}: {x} != {y}"

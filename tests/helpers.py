"""Comparison helpers: DataFrames to canonical multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["raw_quakes", "quake_snapshots", "feed_pages", "sites"]


def canon_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float, decimal.Decimal)):
        f = float(v)
        return 0.0 if f == 0 else float(f"{f:.9g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon_value(x)) for k, x in v.items()))
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    pdf = pdf[columns]
    out = Counter()
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(canon_value(x) for x in rec)] += 1
    return out


def spark_rows(df, columns: list[str] | None = None) -> Counter:
    cols = columns or df.columns
    return rows_of(pd.DataFrame(df.select(*cols).collect(), columns=cols), cols)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{tables_dir}/{t}.parquet')")
    return con


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    pdf = pd.DataFrame(res.fetchall(), columns=names)
    return rows_of(pdf, columns)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in spark ({sum((a - b).values())}): {only_a}\nonly in sql ({sum((b - a).values())}): {only_b}"

"""Order-insensitive comparison of a Spark result with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from tidewater.sources.tables import TABLES, table_path


def duck(dataset: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = table_path(dataset, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (bytes, bytearray)):
        return ("bin", bytes(v))
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(dataset: str, sql: str):
    con = duck(dataset)
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, dataset: str, sql: str, ordered: bool = False):
    got = rows_of_spark(df)
    want = rows_of_sql(dataset, sql)
    if ordered:
        assert got == want, f"first difference: {_first_diff(got, want)}"
    else:
        cg, cw = Counter(got), Counter(want)
        missing, extra = cw - cg, cg - cw
        assert not missing and not extra, (
            f"{len(got)} rows vs {len(want)}; missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")


def _first_diff(a, b):
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return i, x, y
    return len(a), len(b)

"""Row-set comparison of a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from tickwise.schemas import TABLES


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(root: str, sql: str) -> list[tuple]:
    con = duck_views(root)
    rows = con.execute(sql).fetchall()
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, root: str, sql: str):
    got = Counter(spark_rows(df))
    want = Counter(sql_rows(root, sql))
    missing = list((want - got).elements())
    extra = list((got - want).elements())
    assert not missing and not extra, (
        f"{sum(got.values())} vs {sum(want.values())} rows; missing {missing[:3]}; extra {extra[:3]}")

"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from innkeep.schema import ALL_TABLES


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows, limit: int = 5):
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a != b:
        only_spark = list((a - b).elements())[:limit]
        only_duck = list((b - a).elements())[:limit]
        raise AssertionError(
            f"{sum(a.values())} vs {sum(b.values())} rows; only in Spark: {only_spark}; only in DuckDB: {only_duck}"
        )

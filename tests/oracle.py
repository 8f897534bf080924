"""Run DuckDB reference SQL over a folder of tables and compare with Spark."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["txn_history", "txn_events", "gold_fact", "gold_customer", "gold_merchant",
          "gold_calendar"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_rows: list[tuple], duck_rows: list[tuple], ordered: bool = False):
    if ordered:
        assert spark_rows == duck_rows
        return
    a, b = Counter(spark_rows), Counter(duck_rows)
    missing = list((b - a).elements())[:5]
    extra = list((a - b).elements())[:5]
    assert a == b, f"missing from spark: {missing}; extra in spark: {extra}"

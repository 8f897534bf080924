"""Batch path: bronze, silver, dimensions, fact and the full refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from txnlake.operators.clean import (
    ColumnNameClash,
    bronze_from_export,
    sanitize_column_names,
    silver_from_bronze,
)
from txnlake.schemas import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA


def _rows(spark, rows):
    """Made-up transactions: dicts with the fields they need, others NULL."""
    full = [tuple(r.get(c) for c in TRANSACTION_COLUMNS) for r in rows]
    return spark.createDataFrame(full, TRANSACTION_SCHEMA)


def test_sanitize_names_and_clash(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ["Unnamed: 0", "_c0", "a b", "x(y)=z"])
    assert bronze_from_export(df).columns == ["a_b", "x_y__z"]
    clash = spark.createDataFrame([(1, 2)], ["a b", "a,b"])
    with pytest.raises(ColumnNameClash, match="a_b"):
        sanitize_column_names(clash)


def test_silver_edge_rules(spark):
    rows = [
        # One id: a negative first copy, a valid copy a minute later.
        dict(trans_num="n1", trans_date_trans_time="2024-01-15 10:00:00", amt=-1.0),
        dict(trans_num="n1", trans_date_trans_time="2024-01-15 10:01:00", amt=5.0),
        dict(trans_num="z", trans_date_trans_time="2024-01-15 10:00:00", amt=0.0),
        dict(trans_num="nul", trans_date_trans_time="2024-01-15 10:00:00", amt=None),
        dict(trans_num="nan", trans_date_trans_time="2024-01-15 10:00:00", amt=float("nan")),
        dict(trans_num="ok", trans_date_trans_time="2024-01-15 10:00:00", amt=0.01,
             dob="1990-01-15", first=None, last="B"),
        dict(trans_num="fut", trans_date_trans_time="2024-01-15 23:59:59", amt=3.0,
             dob="2024-06-01"),
        dict(trans_num="junk", trans_date_trans_time="2023-02-30 10:15:00", amt=3.0,
             dob="junk"),
    ]
    silver = {r.trans_num: r for r in silver_from_bronze(_rows(spark, rows)).collect()}
    assert set(silver) >= {"nan", "ok", "fut", "junk"}
    assert not {"z", "nul"} & set(silver)
    assert silver["ok"].customer_age == 33 and silver["ok"].full_name == "B"
    assert silver["fut"].customer_age == -1 and silver["fut"].trans_hour == 23
    assert silver["junk"].trans_ts is None and silver["junk"].dob is None
    assert silver["junk"].customer_age is None and silver["junk"].full_name == ""


def test_dedupe_precedes_amount_filter(spark):
    # Whichever copy survives decides; an id whose survivor is negative vanishes.
    rows = [dict(trans_num="n1", amt=-1.0), dict(trans_num="n1", amt=-2.0),
            dict(trans_num="n1", amt=-3.0)]
    assert silver_from_bronze(_rows(spark, rows)).count() == 0

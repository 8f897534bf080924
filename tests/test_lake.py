"""The lasting lake: CSV loads, refreshes, resumed streams and scheduled merges."""

from __future__ import annotations

import csv
import math

import pytest
from txnlake.plans import lake as L
from txnlake.plans.layout import LakePaths, open_lake
from txnlake.schemas import TRANSACTION_COLUMNS, TRANSACTION_FIELDS
from txnlake.sources.exports import ExportError, read_export
from txnlake.sources.tables import read_table

# Made-up field values that CSV readers tend to change.
TEXTS = ['a,b', '"', 'say "no"', '""', '\\', '\\"', 'end\\', 'tab\there', 'two\nlines', 'three\r\n\r\nlines\n', ' outer ', 'naïve 𝄞', 'NaN',
         'null', "'", '{"a": 1}', '#', 'line\n"quoted"\nagain', '﻿mark', '-', 'x' * 5000]


def _export(folder, rows, columns=None, files=3, end="\r\n"):
    """Rows as CSV files, with an index column first and the columns in another order."""
    import os

    os.makedirs(folder)
    columns = columns or [*reversed(TRANSACTION_COLUMNS)]
    for part in range(files):
        with open(f"{folder}/part-{part}.csv", "w", newline="", encoding="utf-8") as file:
            out = csv.writer(file, lineterminator=end)
            out.writerow(["Unnamed: 0", *columns])
            out.writerows([i, *("" if row.get(c) is None else row[c] for c in columns)] for i, row in enumerate(rows) if i % files == part)
    return folder


def _rows(n=200):
    kinds = {"bigint": 4123456789012345678, "int": -7, "double": 0.1 + 0.2}
    rows = []
    for i in range(n):
        row = {name: kinds.get(kind.simpleString(), TEXTS[(i + j) % len(TEXTS)]) for j, (name, kind) in enumerate(TRANSACTION_FIELDS)}
        rows.append(row | {"amt": math.nan if i % 5 == 0 else 1e-7 * i, "trans_num": f"id-{i}", "zip": None if i % 3 else i,
                           "city": None if i % 4 else TEXTS[i % len(TEXTS)]})
    return rows + rows[:3]


@pytest.mark.parametrize("block", [1000, 1 << 27])
def test_csv_fields_come_back_exactly(spark, scratch_dir, block):
    rows = _rows()
    path = _export(f"{scratch_dir}/export", rows, end="\n" if block == 1000 else "\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)  # small blocks end inside quoted fields
    try:
        got = read_export(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    plain = lambda values: tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in values)
    assert all(row.faults == [] for row in got)
    assert sorted((plain(row[:-1]) for row in got), key=str) == sorted((plain(row[c] for c in TRANSACTION_COLUMNS) for row in rows), key=str)


def test_unfit_exports_change_nothing(spark, scratch_dir, sf0001):
    lake = LakePaths(f"{scratch_dir}/lake")
    rows = _rows(40)
    lake = L.load_csv_export(spark, _export(f"{scratch_dir}/good", rows), lake)
    assert read_table(spark, lake.bronze).count() == 43
    missing = _export(f"{scratch_dir}/missing", rows, [c for c in TRANSACTION_COLUMNS if c != "job"])
    with pytest.raises(ExportError, match="job"):
        L.load_csv_export(spark, missing, lake)
    with pytest.raises(ExportError, match="'cc_num': 1"):
        L.load_csv_export(spark, _export(f"{scratch_dir}/text", [*rows, rows[0] | {"cc_num": "card"}]), lake)
    assert open_lake(spark, lake.root) == lake
    again = L.load_csv_export(spark, f"{scratch_dir}/good", lake)
    assert open_lake(spark, lake.root) == again != lake
    assert read_table(spark, again.bronze).count() == 43
    assert read_table(spark, again.silver).count() == sum(1 for row in rows[:40] if not row["amt"] <= 0)


def test_unclosed_quote_is_an_error(spark, scratch_dir):
    path = _export(f"{scratch_dir}/export", _rows(5), files=1)
    with open(f"{path}/part-0.csv", "a") as file:
        file.write('6,"open\n')
    with pytest.raises(ExportError, match="quoted"):
        read_export(spark, path)

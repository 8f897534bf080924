"""CSV exports, schema reports, catalog views and rerunnable merges."""

from __future__ import annotations
from txnlake.schemas import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from txnlake.sources.tables import csv_scan, describe_schema


def test_large_csv_file_is_shared_between_tasks(spark, scratch_dir):
    rows = spark.range(20_000).selectExpr("id", "concat('a, \"b\" ', id) AS job").coalesce(1)
    rows.write.option("header", True).option("escape", '"').csv(f"{scratch_dir}/one-file")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        read = csv_scan(spark, f"{scratch_dir}/one-file", rows.schema)
        assert read.rdd.getNumPartitions() > 1
        assert read.exceptAll(rows).isEmpty() and read.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_fields_with_line_breaks(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "two\nlines"), (2, "one")], "id long, job string")
    rows.write.option("header", True).option("escape", '"').csv(f"{scratch_dir}/breaks")
    read = csv_scan(spark, f"{scratch_dir}/breaks", rows.schema, multi_line=True)
    assert sorted(map(tuple, read.collect())) == [(1, "two\nlines"), (2, "one")]


def test_describe_schema(spark):
    df = spark.createDataFrame([], TRANSACTION_SCHEMA)
    rows = describe_schema(df).orderBy("position").collect()
    assert [r.column_name for r in rows] == TRANSACTION_COLUMNS
    assert rows[1].data_type == "bigint"

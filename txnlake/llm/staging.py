"""Intermediate results written to the shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnlake.session import new_run_dir


def staged(table: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """``table`` written once under ``spark.checkpoint.dir`` and read from there."""
    spark = table.sparkSession
    path = new_run_dir(spark, name)
    table.write.option("compression", codec).parquet(path)
    return spark.read.schema(table.schema).parquet(path)

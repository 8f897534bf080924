"""CSV exports whose quoted fields may hold anything, line breaks included."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.schemas import TRANSACTION_FIELDS


class ExportError(ValueError):
    """An export that cannot be loaded as it is."""


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The export's records as text, one per row, header lines included.

    Many tasks share a large file: it is read line by line, and only lines whose quotes stay open are
    joined again. Whether a line starts inside quotes follows from the number of lines before it that
    open or close them, counted per block of the file first.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("line"),
                     ((F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2).alias("turns")))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("turns").alias("in_block"))
    unclosed = blocks.groupBy("file").agg(F.sum("in_block").alias("n")).where("n % 2 = 1").first()
    if unclosed:
        raise ExportError(f"{unclosed.file} ends inside a quoted field")
    blocks = blocks.select("file", "block", F.coalesce(F.sum("in_block").over(earlier), F.lit(0)).alias("before"))
    in_block = Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    placed = (lines.join(blocks, ["file", "block"])
              .withColumn("before", F.col("before") + F.coalesce(F.sum("turns").over(in_block), F.lit(0))))
    whole = (F.col("turns") == 0) & (F.col("before") % 2 == 0)
    parts = F.sort_array(F.collect_list(F.struct("block", "line", "value")))
    joined = (placed.where(~whole).groupBy("file", F.floor(F.col("before") / 2).alias("broken"))
              .agg(F.array_join(F.transform(parts, lambda part: part.value), "\n").alias("value")))
    records = placed.where(whole).select("value").union(joined.select("value"))
    return records.select(F.regexp_replace("value", r"\r\z", "").alias("record")).where("record <> ''")


def _header(spark: SparkSession, path: str) -> str:
    first = spark.read.option("lineSep", "\n").text(path).first()
    if first is None:
        raise ExportError(f"{path} has no header line")
    return first.value.removesuffix("\r")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The transaction fields of a CSV export with a header, and ``faults``.

    An empty field is NULL, NaN stays NaN, and all other text comes back as it is. ``faults`` names the
    fields of a row that hold what their type cannot (they are NULL then), or ``record`` where the number of
    fields differs from the header's. The order of lines, of columns and of files does not matter;
    other columns are left out. A missing or repeated column is an error before any row is read.
    """
    header = _header(spark, path)
    names = next(csv.reader([header.removeprefix("﻿")]))
    wrong = [name for name, _ in TRANSACTION_FIELDS if names.count(name) != 1]
    if wrong:
        raise ExportError(f"columns missing or repeated in {path}: {', '.join(wrong)}")
    place = {name: f"c{i}" for i, name in enumerate(names)}
    schema = ", ".join(f"c{i} string" for i in range(len(names))) + ", unread string"
    options = {"escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "unread",
               "maxCharsPerColumn": "-1", "maxColumns": str(max(20480, len(names)))}
    rows = (csv_records(spark, path).where(F.col("record") != F.lit(header))
            .select(F.from_csv("record", schema, options).alias("row")))
    text = {name: F.nullif(F.col(f"row.{place[name]}"), F.lit("")) for name, _ in TRANSACTION_FIELDS}
    typed = {name: text[name].try_cast(kind) for name, kind in TRANSACTION_FIELDS}
    faults = [F.when(text[name].isNotNull() & typed[name].isNull(), F.lit(name)) for name, _ in TRANSACTION_FIELDS]
    faults.append(F.when(F.col("row.unread").isNotNull(), F.lit("record")))
    return rows.select(*(column.alias(name) for name, column in typed.items()), F.array_compact(F.array(*faults)).alias("faults"))

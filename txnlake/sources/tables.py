"""Table reads and writes.

A table is a folder of Parquet files addressed by path. Writes either replace
a table (reruns never accumulate rows) or append to it. The format is a
parameter so a deployment with a transactional format can pass its name.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEFAULT_FORMAT = "parquet"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT,
               schema: T.StructType | None = None) -> DataFrame:
    """A table's current contents, including rows a stream appended."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the named input tables of a folder."""
    return spark.read.parquet(table_path(folder, name))


def read_if_present(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame | None:
    """The table at ``path``, or None when no such folder exists. Any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def overwrite_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT,
                    partition_by: list[str] | None = None) -> None:
    """Replace a table's contents with ``df``."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Add ``df``'s rows to a table, creating it when absent."""
    df.write.format(fmt).mode("append").save(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multi_line: bool = False) -> DataFrame:
    """Read a header CSV export.

    Without a schema the types are inferred, which costs an extra pass over the
    files; pass the schema for large exports. Quoted fields may hold commas; if
    they may also hold line breaks, set ``multi_line``: one task then reads each
    file whole, while otherwise many tasks share a large file.
    """
    reader = (spark.read.option("header", True).option("multiLine", multi_line)
              .option("escape", '"'))
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def describe_schema(df: DataFrame) -> DataFrame:
    """Column names and types of ``df``, one row per column in order."""
    spark = df.sparkSession
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string")


def stream_path(path: str) -> str:
    """A path a file stream source can list.

    File streams read folders or globs. A single local file is turned into a
    glob that matches only itself.
    """
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local) and not local.endswith("]"):
        return f"{path[:-1]}[{path[-1]}]"
    return path

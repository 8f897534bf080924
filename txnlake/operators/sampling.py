"""Reproducible audit sampling."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.operators.common import is_fraud

_UNIT = float(1 << 53)


def uniform_from(seed: int, *cols: Column) -> Column:
    """A value in [0, 1) determined by ``seed`` and ``cols``: the top 53 bits of
    a 64-bit hash, so distinct inputs draw practically independent values."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_UNIT)


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` (a row's file and its index in the file) to a
    DataFrame read straight from Parquet files."""
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))


def fraud_audit_sample(fact: DataFrame, seed: int, rate: float = 0.01) -> DataFrame:
    """Every fraud row, plus each other row (NULL label included) with
    probability ``rate``, independently.

    When ``fact`` comes straight from Parquet files, each row's draw is a hash
    of the seed and the row's position in its file, so the same seed over the
    same files draws the same rows whatever the split size, cluster size or
    task retries. Otherwise ``rand(seed)`` is used, which is reproducible for
    the same input splits.
    """
    try:
        placed = with_file_position(fact)
        draw = uniform_from(seed, F.col("_file"), F.col("_row"))
    except AnalysisException:  # not a direct file scan: no per-file row positions
        placed, draw = fact, F.rand(seed)
    keep = F.coalesce(is_fraud(), F.lit(False)) | (draw < F.lit(rate))
    return placed.where(keep).select(*fact.columns)

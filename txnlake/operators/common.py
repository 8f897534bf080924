"""Small relational helpers shared by the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_fraud() -> Column:
    return F.col("is_fraud") == F.lit(1)


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true, as a bigint (0 when none)."""
    return F.count(F.when(cond, F.lit(1)))


def valid_amount() -> Column:
    """Non-NULL and not NaN."""
    return F.col("amt").isNotNull() & ~F.isnan("amt")


def one_row(*parts: DataFrame) -> DataFrame:
    """Merge several one-row aggregates with disjoint columns into one row.

    Each part is widened with NULLs for the other parts' columns, unioned and
    collapsed with ``max``; no join is needed.
    """
    fields = [f for p in parts for f in p.schema.fields]
    widened = []
    for p in parts:
        own = set(p.columns)
        widened.append(p.select(*[F.col(f.name) if f.name in own
                                  else F.lit(None).cast(f.dataType).alias(f.name)
                                  for f in fields]))
    unioned = reduce(DataFrame.unionByName, widened)
    return unioned.agg(*[F.max(f.name).alias(f.name) for f in fields])


# Number of shuffle buckets that rows with a NULL join key are spread over.
NULL_KEY_SPREAD = 64


def _varying(df: DataFrame) -> list[str]:
    """Narrow columns that differ between rows; hashing all columns would keep each of them alive."""
    return [c for c in ("trans_num", "trans_ts") if c in df.columns] or df.columns


def left_lookup(df: DataFrame, dim: DataFrame, key: str, attributes: list[str],
                unique: bool = False) -> DataFrame:
    """Left join ``dim``'s ``attributes`` onto ``df`` by ``key``, in one pass.

    A NULL key never matches, but in a shuffled join all NULL-key rows would
    hash to one partition. The join key is therefore the pair (key, salt): the
    salt is 0 on both sides for non-NULL keys and, for NULL keys, a
    deterministic hash of the row spread over ``NULL_KEY_SPREAD`` values, so
    those rows scatter across partitions, still match nothing, and the
    dimension needs no copies. The pair is one struct column, which keeps the
    optimizer from folding the dimension's constant salt out of the shuffle
    keys. Hot non-NULL keys are left to adaptive execution's skew-join
    splitting. ``dim`` is reduced to one row per key first, unless ``unique``
    says its keys already are.
    """
    lookup = dim.where(F.col(key).isNotNull()).select(key, *attributes)
    if not unique:
        lookup = lookup.dropDuplicates([key])
    lookup = lookup.select(F.struct(F.col(key).alias("k"), F.lit(0).alias("s")).alias("_jk"),
                           *attributes)
    salt = F.when(F.col(key).isNull(),
                  F.lit(1) + F.pmod(F.xxhash64(*_varying(df)),
                                    F.lit(NULL_KEY_SPREAD)).cast("int")).otherwise(F.lit(0))
    keyed = df.withColumn("_jk", F.struct(F.col(key).alias("k"), salt.alias("s")))
    joined = keyed.join(lookup, on="_jk", how="left")
    out_cols = df.columns + [a for a in attributes if a not in df.columns]
    return joined.select(*out_cols)

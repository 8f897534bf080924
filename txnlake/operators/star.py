"""The star schema: card, merchant and date dimensions around one fact.

Dimensions are built from silver with a map-side-combined ``dropDuplicates``
on the natural key, so a hot card or merchant (a third of all rows) costs one
row per map task in the shuffle, not one per transaction.

Surrogate keys are ``monotonically_increasing_id``: unique 64-bit ids that
need no extra pass and no single-partition numbering. They depend on
partitioning, so the fact is always keyed from the dimensions *as written*,
never from a recomputed plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions import calendar_parts, date_key, weekday_name
from txnlake.operators.common import left_lookup
from txnlake.schemas import CUSTOMER_ATTRIBUTES, FACT_COLUMNS


def distinct_members(df: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row per value of ``key`` (NULLs form one member) with attributes
    taken together from one of its rows."""
    return df.select(key, *attributes).dropDuplicates([key])


def with_surrogate_key(df: DataFrame, name: str, offset=None) -> DataFrame:
    """Add a unique non-NULL 64-bit id column ``name``.

    With ``offset`` (a column or number) every id is ``offset + 1 + id``, which
    keeps new members above an existing maximum key.
    """
    sid = F.monotonically_increasing_id()
    if offset is not None:
        base = offset if not isinstance(offset, (int, float)) else F.lit(int(offset))
        sid = base + F.lit(1) + sid
    return df.withColumn(name, sid.cast("bigint"))


def dim_customer_rows(silver: DataFrame) -> DataFrame:
    """Card dimension: one row per ``cc_num`` with holder attributes and ``customer_key``."""
    return with_surrogate_key(distinct_members(silver, "cc_num", CUSTOMER_ATTRIBUTES),
                              "customer_key")


def dim_merchant_rows(silver: DataFrame) -> DataFrame:
    """Merchant dimension: one row per exact merchant text with one category."""
    return with_surrogate_key(distinct_members(silver, "merchant", ["category"]),
                              "merchant_key")


def calendar_rows(dates: DataFrame, column: str = "trans_date") -> DataFrame:
    """Key and calendar parts for each distinct date (NULL stays one NULL row)."""
    d = F.col(column)
    return (dates.select(column).distinct()
                 .select(d.alias("trans_date"), date_key(d).alias("date_key"),
                         *[c.alias(n) for n, c in calendar_parts(d).items()],
                         weekday_name(d).alias("day_of_week")))


def dim_date_rows(silver: DataFrame) -> DataFrame:
    """Date dimension over the observed transaction dates; gaps stay gaps."""
    return calendar_rows(silver)


def project_fact(df: DataFrame) -> DataFrame:
    """The 12 fact columns in order."""
    return df.select(*FACT_COLUMNS)


def key_lookup(dim: DataFrame, natural: str, surrogate: str, unique: bool = False) -> DataFrame:
    """(natural, surrogate) pairs with at most one row per non-NULL natural key.

    NULL natural keys never match, so they are dropped before the join. Dimensions that
    the lake wrote are ``unique`` already; leaving out the de-duplication between shuffle
    and join lets adaptive execution split a hot key.
    """
    pairs = dim.where(F.col(natural).isNotNull()).select(natural, surrogate)
    return pairs if unique else pairs.dropDuplicates([natural])


def _lookup(df: DataFrame, dim: DataFrame, natural: str, surrogate: str, how: str,
            unique: bool = False) -> DataFrame:
    if how == "left":
        return left_lookup(df, dim, natural, [surrogate])
    return df.join(key_lookup(dim, natural, surrogate, unique), on=natural, how=how)


def fact_rows_resolved(silver: DataFrame, dim_customer: DataFrame,
                       dim_merchant: DataFrame, unique: bool = False) -> DataFrame:
    """Batch fact: rows whose card and merchant both resolve (inner lookups).

    NULL natural keys equal nothing, so those rows drop out. ``unique`` says that each
    dimension holds a natural key once.
    """
    keyed = _lookup(_lookup(silver, dim_customer, "cc_num", "customer_key", "inner", unique),
                    dim_merchant, "merchant", "merchant_key", "inner", unique)
    return project_fact(keyed.withColumn("date_key", date_key("trans_date")))


def fact_rows_lookup(silver: DataFrame, dim_customer: DataFrame,
                     dim_merchant: DataFrame) -> DataFrame:
    """Streamed fact rows: unknown cards and merchants keep the row with NULL keys.

    ``date_key`` is computed from ``trans_date``, never looked up, so a date
    with no calendar row still gets its key.
    """
    keyed = _lookup(_lookup(silver, dim_customer, "cc_num", "customer_key", "left"),
                    dim_merchant, "merchant", "merchant_key", "left")
    return project_fact(keyed.withColumn("date_key", date_key("trans_date")))

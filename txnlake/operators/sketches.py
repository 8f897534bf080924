"""Mergeable sketches for distinct counts and quantiles, and heavy hitters.

Each sketch is built per map task and merged in the shuffle, so the data moved
is one small sketch per group per task, not the rows or the distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.operators.common import valid_amount

# log2 of the HLL register count. 12 gives about 1.6% relative standard
# error, 14 about 0.8%. Small sets are held as exact coupon lists, so counts
# below a few hundred come out exact.
HLL_LG_K_DEFAULT = 12
HLL_LG_K_FINE = 14


def approx_distinct(col: str, lg_k: int = HLL_LG_K_DEFAULT) -> Column:
    """HyperLogLog estimate of the distinct non-NULL values of ``col``.

    Values are hashed first, because the sketch skips empty strings.
    """
    value = F.when(F.col(col).isNotNull(), F.xxhash64(col))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k))


def approx_distinct_cards_per_merchant(fact: DataFrame) -> DataFrame:
    keyed = fact.where(F.col("merchant_key").isNotNull() & F.col("customer_key").isNotNull())
    return keyed.groupBy("merchant_key").agg(approx_distinct("customer_key").alias("cards"))


def approx_daily_active_cards(fact: DataFrame) -> DataFrame:
    keyed = fact.where(F.col("date_key").isNotNull() & F.col("customer_key").isNotNull())
    return keyed.groupBy("date_key").agg(approx_distinct("customer_key").alias("active_cards"))


# Rank error bound of the quantile sketch: 1/accuracy of the group's size.
QUANTILE_ACCURACY = 10000


def approx_amount_quantiles(fact: DataFrame, dim_merchant: DataFrame,
                            quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of valid amounts per merchant-dimension category.

    The Greenwald-Khanna summary behind ``percentile_approx`` bounds the rank
    error by n / QUANTILE_ACCURACY and is built map-side per task. The merchant
    dimension is joined to the fact rows (a small, fixed-size table that the
    planner broadcasts) so no fact row is shuffled before its sketch.
    """
    cats = dim_merchant.where(F.col("merchant_key").isNotNull()).select("merchant_key", "category")
    rows = fact.where(F.col("merchant_key").isNotNull() & valid_amount()).join(cats, "merchant_key")
    q = F.percentile_approx("amt", list(quantiles), QUANTILE_ACCURACY)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    out = rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("category", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, total: int, share: float = 0.01,
                  name: str = "count") -> DataFrame:
    """Values of ``col`` taking at least ``share`` of ``total`` rows, with counts.

    Counting is a map-side-combined aggregation whose output is one row per
    distinct value; only values over the threshold leave it.
    """
    threshold = share * total
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
    return counts.where(F.col(name) >= F.lit(threshold))

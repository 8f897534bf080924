"""One key for all spellings of a merchant's name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.operators.star import with_surrogate_key


def merchant_identity(name: str = "merchant") -> Column:
    """What all spellings of a merchant share: lower case, with single spaces between words. NULL if there is no name."""
    plain = F.trim(F.regexp_replace(F.lower(name), r"[ \t\r\n]+", " "))
    return F.when(plain != "", plain)


def count_spellings(rows: DataFrame) -> DataFrame:
    """``identity``, ``spelling``, ``category`` and the number of ``rows`` with them; a busy merchant is combined before the shuffle."""
    return (rows.groupBy(F.col("merchant").alias("spelling"), "category").agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("identity", merchant_identity("spelling")).where("identity IS NOT NULL"))


def unified_merchants(spellings: DataFrame, dim_merchant: DataFrame) -> DataFrame:
    """A merchant dimension with one row per merchant: ``identity``, ``merchant_key``, ``merchant`` and ``category``.

    A merchant is named by its most frequent spelling and category, the first by code point if several tie. It keeps the
    smallest key that ``dim_merchant`` has for any of its spellings, or gets a new one above all others. Merchants of
    ``dim_merchant`` that no row names stay, under the name and category they have there.
    """
    def most_frequent(column: str) -> DataFrame:
        counted = spellings.where(F.col(column).isNotNull()).groupBy("identity", column).agg(F.sum("rows").alias("n"))
        top = F.min(F.struct((-F.col("n")).alias("n"), column))
        return counted.groupBy("identity").agg(top[column].alias(column))

    known = (dim_merchant.withColumn("identity", merchant_identity()).where("identity IS NOT NULL AND merchant_key IS NOT NULL")
                         .groupBy("identity").agg(F.min(F.struct("merchant_key", "merchant", "category")).alias("known")))
    named = (most_frequent("spelling").join(most_frequent("category"), "identity", "left").join(known, "identity", "full")
             .select("identity", F.col("known.merchant_key").alias("merchant_key"), F.coalesce("spelling", "known.merchant").alias("merchant"),
                     F.coalesce("category", "known.category").alias("category")))
    highest = max(dim_merchant.agg(F.max("merchant_key")).first()[0] or 0, 0)
    return (with_surrogate_key(named, "new_key", highest)
            .select("identity", F.coalesce("merchant_key", "new_key").alias("merchant_key"), "merchant", "category"))


def keyed_spellings(spellings: DataFrame, merchants: DataFrame) -> DataFrame:
    """Each spelling with the name and key of its merchant."""
    counted = spellings.groupBy("identity", "spelling").agg(F.sum("rows").alias("rows"))
    return counted.join(merchants, "identity").select("spelling", "merchant", "merchant_key", "rows")

"""How often, where and for how much a card was used shortly before each transaction.

A window that slides over a card's rows would put a busy card into one task and read its last day
again for every row. Here each row instead adds its share to the card's totals when it happens and takes
it back a day later. What holds at any moment is then a running sum of such changes, taken within each
hour of a card and added up over its hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.operators.common import count_if

_SECOND = 1_000_000
_HOUR, _DAY = 3600 * _SECOND, 24 * 3600 * _SECOND
_SUMS = ["txns", "amount", "nans", "highs", "lows", "merchants"]


def _neighbours(times: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct moments ``at`` of each key with the moments just before and after, ``earlier`` and ``later``."""
    times = times.distinct().withColumn("hour", F.floor(F.col("at") / _HOUR))
    over_hours, in_hour = Window.partitionBy(*keys).orderBy("hour"), Window.partitionBy(*keys, "hour").orderBy("at")
    hours = (times.groupBy(*keys, "hour").agg(F.min("at").alias("first"), F.max("at").alias("last"))
             .select(*keys, "hour", F.lag("last").over(over_hours).alias("before"), F.lead("first").over(over_hours).alias("after")))
    return times.join(hours, [*keys, "hour"]).select(
        *keys, "at", F.coalesce(F.lag("at").over(in_hour), "before").alias("earlier"),
        F.coalesce(F.lead("at").over(in_hour), "after").alias("later"))


def _totals_before(changes: DataFrame) -> DataFrame:
    """For each card and moment, the sum of all changes before it and the latest transaction before it."""
    changes = (changes.groupBy("customer_key", "at").agg(*(F.sum(name).alias(name) for name in _SUMS), F.max("used").alias("used"))
               .withColumn("hour", F.floor(F.col("at") / _HOUR)))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    over_hours = earlier(Window.partitionBy("customer_key").orderBy("hour"))
    in_hour = earlier(Window.partitionBy("customer_key", "hour").orderBy("at"))
    hours = (changes.groupBy("customer_key", "hour").agg(*(F.sum(name).alias(name) for name in _SUMS), F.max("used").alias("used"))
             .select("customer_key", "hour", *(F.sum(name).over(over_hours).alias(f"{name}_before") for name in _SUMS),
                     F.max("used").over(over_hours).alias("used_before")))
    none = F.lit(0)
    return (changes.join(hours, ["customer_key", "hour"])
            .select("customer_key", "at", "used", F.greatest(F.max("used").over(in_hour), "used_before").alias("last_used"),
                    *((F.coalesce(F.sum(name).over(in_hour), none) + F.coalesce(f"{name}_before", none)).alias(name) for name in _SUMS))
            .where("used IS NOT NULL").drop("used"))


def card_velocity(fact: DataFrame) -> DataFrame:
    """Each dated fact row of a known card with the card's use in the 24 hours before it.

    Counted are rows of the same card that are earlier, by at most 24 hours; repeated rows count each time and
    rows of the same moment do not. Amounts are added exactly to nine decimals; NULL amounts are left
    out, and NaN or infinite ones show in the sum only while they are in the window.
    """
    rows = (fact.where("customer_key IS NOT NULL AND trans_ts IS NOT NULL")
            .select("trans_num", "customer_key", "merchant_key", "trans_ts", "amt", "is_fraud", F.unix_micros("trans_ts").alias("at")))
    infinity = float("inf")
    amount = F.when(F.abs("amt") < infinity, F.col("amt").cast("decimal(38,9)"))
    used = rows.groupBy("customer_key", "at").agg(
        F.count("*").alias("txns"), F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,9)").alias("amount"),
        count_if(F.isnan("amt")).alias("nans"), count_if(F.col("amt") == infinity).alias("highs"),
        count_if(F.col("amt") == -infinity).alias("lows"))
    own = _SUMS[:-1]
    comes = F.struct("at", F.col("at").alias("used"), *own)
    goes = F.struct((F.col("at") + _DAY).alias("at"), F.lit(None).cast("long").alias("used"),
                    *((-F.col(name)).cast(used.schema[name].dataType).alias(name) for name in own))
    changes = used.select("customer_key", F.inline(F.array(comes, goes)))
    # A merchant counts from a visit on until a day after the last of visits that are at most a day apart.
    visits = _neighbours(rows.where("merchant_key IS NOT NULL").select("customer_key", "merchant_key", "at"), ["customer_key", "merchant_key"])
    apart = lambda gap: F.coalesce(gap > _DAY, F.lit(True)).cast("long")
    merchants = visits.select("customer_key", F.inline(F.array(
        F.struct("at", apart(F.col("at") - F.col("earlier")).alias("merchants")),
        F.struct((F.col("at") + _DAY).alias("at"), (-apart(F.col("later") - F.col("at"))).alias("merchants"))))).where("merchants <> 0")
    before = _totals_before(changes.unionByName(merchants, allowMissingColumns=True))
    total = (F.when((F.col("nans") > 0) | (F.col("highs") > 0) & (F.col("lows") > 0), F.lit(float("nan")))
              .when(F.col("highs") > 0, F.lit(infinity)).when(F.col("lows") > 0, F.lit(-infinity))
              .otherwise(F.col("amount").cast("double")))
    return rows.select("trans_num", "customer_key", "trans_ts", "is_fraud", "at").join(before, ["customer_key", "at"]).select(
        "trans_num", "customer_key", "trans_ts", "is_fraud", F.col("txns").cast("long").alias("txns_24h"), total.alias("amount_24h"),
        F.col("merchants").cast("long").alias("merchants_24h"),
        F.floor((F.col("at") - F.col("last_used")) / _SECOND).cast("long").alias("seconds_since_last"))

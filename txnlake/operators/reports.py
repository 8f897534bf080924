"""Fraud and activity reports over the gold star schema.

Reports that group by a dimension attribute first aggregate the fact by the
dimension key (a map-side-combined aggregation, so a hot merchant or card
costs one row per task), then join that small result to the dimension and
aggregate again. The fact itself is never shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions import haversine_km, parse_utc_time
from txnlake.operators.common import count_if, is_fraud, left_lookup, valid_amount


def _dim_attr(dim: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """``attrs`` per non-NULL surrogate ``key``.

    A gold dimension holds no repeated row and rows sharing a surrogate key
    are copies, so the key is unique and needs no de-duplication (or shuffle).
    """
    return dim.where(F.col(key).isNotNull()).select(key, *attrs)


def _rate(df: DataFrame) -> DataFrame:
    return df.withColumn("fraud_rate", F.col("fraud_txns") / F.col("txn_count"))


def fraud_summary(fact: DataFrame) -> DataFrame:
    """Per ``is_fraud`` (NULL a group): rows, average and total non-NULL amount."""
    return (fact.groupBy("is_fraud")
                .agg(F.count(F.lit(1)).alias("txn_count"),
                     F.avg("amt").alias("avg_amount"),
                     F.sum("amt").alias("total_amount")))


def fraud_by_category(fact: DataFrame, dim_merchant: DataFrame) -> DataFrame:
    """Fraud rows per merchant-dimension category, most fraud first."""
    per_key = (fact.where(is_fraud()).where(F.col("merchant_key").isNotNull())
                   .groupBy("merchant_key").agg(F.count(F.lit(1)).alias("n")))
    joined = per_key.join(_dim_attr(dim_merchant, "merchant_key", ["category"]), "merchant_key")
    return (joined.groupBy("category").agg(F.sum("n").cast("bigint").alias("fraud_txns"))
                  .orderBy(F.desc("fraud_txns"), F.asc_nulls_last("category")))


def fraud_rate_by_category(fact: DataFrame, dim_merchant: DataFrame) -> DataFrame:
    per_key = (fact.where(F.col("merchant_key").isNotNull()).groupBy("merchant_key")
                   .agg(F.count(F.lit(1)).alias("n"), count_if(is_fraud()).alias("f")))
    joined = per_key.join(_dim_attr(dim_merchant, "merchant_key", ["category"]), "merchant_key")
    return _rate(joined.groupBy("category").agg(F.sum("n").cast("bigint").alias("txn_count"),
                                                F.sum("f").cast("bigint").alias("fraud_txns")))


def _volume_and_fraud(fact: DataFrame, key: str) -> DataFrame:
    return (fact.groupBy(key)
                .agg(F.count(F.lit(1)).alias("txn_count"),
                     count_if(is_fraud()).alias("fraud_txns"),
                     F.sum("amt").alias("total_amount"),
                     F.sum(F.when(is_fraud(), F.col("amt"))).alias("fraud_amount")))


def fraud_by_hour(fact: DataFrame) -> DataFrame:
    return _volume_and_fraud(fact, "trans_hour")


def daily_fraud_trend(fact: DataFrame) -> DataFrame:
    return _volume_and_fraud(fact, "date_key")


def fraud_by_weekday(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    per_key = (fact.where(F.col("date_key").isNotNull()).groupBy("date_key")
                   .agg(F.count(F.lit(1)).alias("n"), count_if(is_fraud()).alias("f")))
    joined = per_key.join(_dim_attr(calendar, "date_key", ["day_of_week"]), "date_key")
    return joined.groupBy("day_of_week").agg(F.sum("n").cast("bigint").alias("txn_count"),
                                             F.sum("f").cast("bigint").alias("fraud_txns"))


def category_daily_fraud(fact: DataFrame, dim_merchant: DataFrame) -> DataFrame:
    per_key = (fact.where(F.col("merchant_key").isNotNull()).groupBy("merchant_key", "date_key")
                   .agg(F.count(F.lit(1)).alias("n"), count_if(is_fraud()).alias("f")))
    joined = per_key.join(_dim_attr(dim_merchant, "merchant_key", ["category"]), "merchant_key")
    return joined.groupBy("category", "date_key").agg(
        F.sum("n").cast("bigint").alias("txn_count"), F.sum("f").cast("bigint").alias("fraud_txns"))


def _by_card_attribute(fact: DataFrame, dim_customer: DataFrame, column: str, group,
                       name: str) -> DataFrame:
    """Volume, fraud and fraud rate per ``group`` (an expression over the card
    dimension's ``column``) of fact rows whose card is in the dimension."""
    per_key = (fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key")
                   .agg(F.count(F.lit(1)).alias("n"), count_if(is_fraud()).alias("f")))
    joined = per_key.join(_dim_attr(dim_customer, "customer_key", [column]), "customer_key")
    return _rate(joined.groupBy(group.alias(name))
                       .agg(F.sum("n").cast("bigint").alias("txn_count"),
                            F.sum("f").cast("bigint").alias("fraud_txns")))


def fraud_by_state(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    return _by_card_attribute(fact, dim_customer, "state", F.col("state"), "state")


def fraud_by_age_band(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Ten-year bands of the dimension's stored age: floor(age / 10) * 10."""
    band = (F.floor(F.col("customer_age") / F.lit(10)) * F.lit(10)).cast("bigint")
    return _by_card_attribute(fact, dim_customer, "customer_age", band, "age_band")


def top_merchants_by_fraud(fact: DataFrame, dim_merchant: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` merchants with most fraud rows (ties by merchant_key), ranked 1..k.

    The top-k is a per-partition top-k merged on the driver side of Spark's
    ``TakeOrderedAndProject``; the ranking window then runs over k rows only.
    """
    per_key = (fact.where(is_fraud()).where(F.col("merchant_key").isNotNull())
                   .groupBy("merchant_key")
                   .agg(F.count(F.lit(1)).alias("fraud_txns"), F.sum("amt").alias("fraud_amount")))
    joined = per_key.join(_dim_attr(dim_merchant, "merchant_key", ["merchant", "category"]),
                          "merchant_key")
    order = [F.desc("fraud_txns"), F.asc("merchant_key")]
    top = joined.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "merchant_key", "merchant", "category", "fraud_txns",
                         "fraud_amount")


def top_cards_by_spend(fact: DataFrame, dim_customer: DataFrame, k: int = 100) -> DataFrame:
    per_key = (fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key")
                   .agg(F.coalesce(F.sum(F.when(valid_amount(), F.col("amt"))),
                                   F.lit(0.0)).alias("total_amount"),
                        F.count(F.lit(1)).alias("txn_count")))
    order = [F.desc("total_amount"), F.asc("customer_key")]
    top = per_key.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    with_card = ranked.join(_dim_attr(dim_customer, "customer_key", ["cc_num"]),
                            "customer_key", "left")
    return with_card.select("rank", "customer_key", "cc_num", "total_amount", "txn_count")


def card_spend_summary(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("customer_key")
                .agg(F.count(F.lit(1)).alias("txn_count"),
                     F.sum("amt").alias("total_amount"),
                     F.avg("amt").alias("avg_amount"),
                     F.min("trans_ts").alias("first_ts"),
                     F.max("trans_ts").alias("last_ts"),
                     count_if(is_fraud()).alias("fraud_txns")))


def merchant_monthly_revenue(fact: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date("trans_ts"), "month")
    return (fact.groupBy("merchant_key", month.alias("month"))
                .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amt").alias("amount")))


def distance_band(width_km: float = 25.0):
    coords = ["lat", "long", "merch_lat", "merch_long"]
    ok = None
    for c in coords:
        cond = F.col(c).isNotNull() & ~F.isnan(c)
        ok = cond if ok is None else ok & cond
    dist = haversine_km(*coords)
    return F.when(ok, (F.floor(dist / F.lit(width_km)) * F.lit(int(width_km))).cast("bigint"))


def distance_fraud_bands(fact: DataFrame, width_km: float = 25.0) -> DataFrame:
    return _rate(fact.groupBy(distance_band(width_km).alias("band_km"))
                     .agg(F.count(F.lit(1)).alias("txn_count"),
                          count_if(is_fraud()).alias("fraud_txns")))


def card_fraud_exposure(fact: DataFrame) -> DataFrame:
    """Per card with a dated fraud row: first fraud time, fraud rows and amount,
    and rows of any label after the first fraud.

    Rows are first combined per card and moment, so that a busy card neither
    meets in one task nor is joined row by row.
    """
    moments = (fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key", "trans_ts")
                   .agg(F.count(F.lit(1)).alias("n"), count_if(is_fraud()).alias("frauds"),
                        F.sum(F.when(is_fraud(), F.col("amt"))).alias("amount")))
    first = (moments.where((F.col("frauds") > 0) & F.col("trans_ts").isNotNull())
                    .groupBy("customer_key").agg(F.min("trans_ts").alias("first_fraud_ts")))
    after = F.when(F.col("trans_ts") > F.col("first_fraud_ts"), F.col("n")).otherwise(0)
    return (moments.join(first, "customer_key").groupBy("customer_key", "first_fraud_ts")
                   .agg(F.sum("frauds").alias("fraud_txns"), F.sum("amount").alias("fraud_amount"),
                        F.sum(after).alias("txns_after")))


def common_purchase_points(fact: DataFrame, dim_merchant: DataFrame) -> DataFrame:
    """Merchants that cards used before their first fraud, and how many other cards used them.

    Only a card's first visit to each merchant matters, so rows are combined per card and merchant
    before cards are compared, and repeated rows change nothing.
    """
    dated = fact.where(F.col("customer_key").isNotNull() & F.col("trans_ts").isNotNull())
    visits = (dated.where(F.col("merchant_key").isNotNull()).groupBy("customer_key", "merchant_key")
                   .agg(F.min("trans_ts").alias("first_visit")))
    frauds = dated.where(is_fraud()).groupBy("customer_key").agg(F.min("trans_ts").alias("first_fraud"))
    points = (visits.join(frauds, "customer_key", "left").groupBy("merchant_key")
                    .agg(count_if(F.col("first_visit") < F.col("first_fraud")).alias("compromised_cards"),
                         count_if(F.col("first_fraud").isNull()).alias("clean_cards"))
                    .where("compromised_cards > 0"))
    share = F.col("compromised_cards") / (F.col("compromised_cards") + F.col("clean_cards"))
    return left_lookup(points, dim_merchant, "merchant_key", ["merchant"]).select(
        "merchant_key", "merchant", "compromised_cards", "clean_cards", share.alias("compromised_share"))


FRAUD_RULES = ["high_amount", "night", "high_amount_night"]


def fraud_rules_backtest(history: DataFrame) -> DataFrame:
    """Precision and recall of fixed rules: an amount over 200, a time from 22:00 to 03:59, and both at once.

    A transaction is an id with a fraud label in any of its rows. It is a fraud, and a rule flags it, if any of its
    rows says so; repeated rows change nothing.
    """
    high = valid_amount() & (F.col("amt") > 200)
    night = F.coalesce(F.hour(parse_utc_time("trans_date_trans_time")).isin(22, 23, 0, 1, 2, 3), F.lit(False))
    ids = (history.where(F.col("trans_num").isNotNull()).groupBy("trans_num")
                  .agg(F.max("is_fraud").alias("label"), F.max(F.coalesce(is_fraud(), F.lit(False))).alias("fraud"),
                       *(F.max(rule).alias(name) for name, rule in zip(FRAUD_RULES, [high, night, high & night])))
                  .where("label IS NOT NULL"))
    counts = ids.agg(count_if(F.col("fraud")).alias("frauds"),
                     *(count_if(F.col(rule)).alias(rule) for rule in FRAUD_RULES),
                     *(count_if(F.col(rule) & F.col("fraud")).alias(f"{rule}_frauds") for rule in FRAUD_RULES))
    rules = F.array(*(F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("flagged"), F.col(f"{rule}_frauds").alias("frauds_flagged"))
                      for rule in FRAUD_RULES))
    share = lambda whole: F.try_divide(F.col("frauds_flagged").cast("double"), F.col(whole))
    return counts.select("frauds", F.inline(rules)).select(
        "rule", "flagged", "frauds_flagged", share("flagged").alias("precision"), share("frauds").alias("recall"))


def star_report(fact: DataFrame, dim_customer: DataFrame, dim_merchant: DataFrame,
                calendar: DataFrame) -> DataFrame:
    """Every fact row with merchant, card-holder and calendar attributes.

    Unknown or NULL keys keep the row with NULL attributes.
    """
    out = left_lookup(fact, dim_merchant, "merchant_key", ["merchant", "category"], unique=True)
    out = left_lookup(out, dim_customer, "customer_key",
                      ["full_name", "gender", "city", "state", "customer_age"], unique=True)
    out = left_lookup(out, calendar, "date_key", ["year", "month", "day", "day_of_week"],
                      unique=True)
    return out


def amounts_by_category(fact: DataFrame, dim_merchant: DataFrame) -> DataFrame:
    """(category, amt, n): valid amounts of resolvable fact rows, counted per value."""
    per_key = (fact.where(F.col("merchant_key").isNotNull() & valid_amount())
                   .groupBy("merchant_key", "amt").agg(F.count(F.lit(1)).alias("n")))
    joined = per_key.join(_dim_attr(dim_merchant, "merchant_key", ["category"]), "merchant_key")
    return joined.groupBy("category", "amt").agg(F.sum("n").cast("bigint").alias("n"))


def category_amount_percentiles(fact: DataFrame, dim_merchant: DataFrame,
                                percents: tuple[int, ...] = (50, 95)) -> DataFrame:
    """Exact nearest-rank percentiles: the smallest amount ``a`` with at least
    ``q * n`` amounts <= ``a``.

    Amounts are first counted per distinct value, so the sort each category
    needs is over its distinct amounts, not its rows; the comparison is done
    in integers (``100 * cum >= p * n``) to stay exact.
    """
    counted = amounts_by_category(fact, dim_merchant)
    w = Window.partitionBy("category").orderBy("amt").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = (counted.withColumn("cum", F.sum("n").over(w))
                  .withColumn("total", F.sum("n").over(Window.partitionBy("category"))))
    aggs = [F.min(F.when(F.col("cum") * 100 >= F.col("total") * p, F.col("amt"))).alias(f"p{p}")
            for p in percents]
    return cum.groupBy("category").agg(F.max("total").alias("n"), *aggs)

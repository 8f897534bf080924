"""Report jobs over a folder holding the four gold tables.

Each job has DuckDB reference SQL beside it, over views named like the input
tables; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from txnlake.operators import reports as R
from txnlake.operators.sampling import fraud_audit_sample as sample
from txnlake.operators.velocity import card_velocity
from txnlake.session import prepare_session
from txnlake.sources.tables import read_source


def _gold(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    prepare_session(spark)
    return [read_source(spark, source_dir, n) for n in names]


FRAUD_SUMMARY_SQL = """
SELECT is_fraud, count(*) AS txn_count, avg(amt) AS avg_amount, sum(amt) AS total_amount
FROM gold_fact GROUP BY is_fraud
"""


def fraud_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, average and total amount per fraud label over the fact."""
    (fact,) = _gold(spark, source_dir, "gold_fact")
    return R.fraud_summary(fact)


def fraud_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud rows per merchant-dimension category, most fraud first."""
    fact, merchant = _gold(spark, source_dir, "gold_fact", "gold_merchant")
    return R.fraud_by_category(fact, merchant)


FRAUD_RATE_BY_CATEGORY_SQL = """
SELECT m.category, count(*) AS txn_count,
       count(*) FILTER (WHERE f.is_fraud = 1) AS fraud_txns,
       count(*) FILTER (WHERE f.is_fraud = 1) / count(*) AS fraud_rate
FROM gold_fact f JOIN gold_merchant m ON f.merchant_key = m.merchant_key
GROUP BY m.category
"""


def fraud_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions, fraud transactions and fraud share per merchant category."""
    fact, merchant = _gold(spark, source_dir, "gold_fact", "gold_merchant")
    return R.fraud_rate_by_category(fact, merchant)


FRAUD_BY_HOUR_SQL = """
SELECT trans_hour, count(*) AS txn_count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_txns,
       sum(amt) AS total_amount, sum(amt) FILTER (WHERE is_fraud = 1) AS fraud_amount
FROM gold_fact GROUP BY trans_hour
"""


def fraud_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, fraud and amounts per hour of day."""
    (fact,) = _gold(spark, source_dir, "gold_fact")
    return R.fraud_by_hour(fact)


DAILY_FRAUD_TREND_SQL = """
SELECT date_key, count(*) AS txn_count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_txns,
       sum(amt) AS total_amount, sum(amt) FILTER (WHERE is_fraud = 1) AS fraud_amount
FROM gold_fact GROUP BY date_key
"""


def daily_fraud_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, fraud and amounts per date key, calendar row or not."""
    (fact,) = _gold(spark, source_dir, "gold_fact")
    return R.daily_fraud_trend(fact)


FRAUD_BY_WEEKDAY_SQL = """
SELECT c.day_of_week, count(*) AS txn_count, count(*) FILTER (WHERE f.is_fraud = 1) AS fraud_txns
FROM gold_fact f JOIN (SELECT DISTINCT date_key, day_of_week FROM gold_calendar) c
  ON f.date_key = c.date_key
GROUP BY c.day_of_week
"""


def fraud_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume and fraud per weekday name through the date dimension."""
    fact, cal = _gold(spark, source_dir, "gold_fact", "gold_calendar")
    return R.fraud_by_weekday(fact, cal)


CATEGORY_DAILY_FRAUD_SQL = """
SELECT m.category, f.date_key, count(*) AS txn_count,
       count(*) FILTER (WHERE f.is_fraud = 1) AS fraud_txns
FROM gold_fact f JOIN gold_merchant m ON f.merchant_key = m.merchant_key
GROUP BY m.category, f.date_key
"""


def category_daily_fraud(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume and fraud per merchant category and date key (a heat map)."""
    fact, merchant = _gold(spark, source_dir, "gold_fact", "gold_merchant")
    return R.category_daily_fraud(fact, merchant)


FRAUD_BY_STATE_SQL = """
SELECT c.state, count(*) AS txn_count, count(*) FILTER (WHERE f.is_fraud = 1) AS fraud_txns,
       count(*) FILTER (WHERE f.is_fraud = 1) / count(*) AS fraud_rate
FROM gold_fact f JOIN gold_customer c ON f.customer_key = c.customer_key
GROUP BY c.state
"""


def fraud_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud rate per card-holder state."""
    fact, cust = _gold(spark, source_dir, "gold_fact", "gold_customer")
    return R.fraud_by_state(fact, cust)


FRAUD_BY_AGE_BAND_SQL = """
SELECT CAST(floor(c.customer_age / 10) * 10 AS BIGINT) AS age_band, count(*) AS txn_count,
       count(*) FILTER (WHERE f.is_fraud = 1) AS fraud_txns,
       count(*) FILTER (WHERE f.is_fraud = 1) / count(*) AS fraud_rate
FROM gold_fact f JOIN gold_customer c ON f.customer_key = c.customer_key
GROUP BY 1
"""


def fraud_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud rate per ten-year band of the card dimension's stored age."""
    fact, cust = _gold(spark, source_dir, "gold_fact", "gold_customer")
    return R.fraud_by_age_band(fact, cust)


TOP_MERCHANTS_BY_FRAUD_SQL = """
WITH per AS (
  SELECT f.merchant_key, any_value(m.merchant) AS merchant, any_value(m.category) AS category,
         count(*) AS fraud_txns, sum(f.amt) AS fraud_amount
  FROM gold_fact f JOIN gold_merchant m ON f.merchant_key = m.merchant_key
  WHERE f.is_fraud = 1 GROUP BY f.merchant_key)
SELECT CAST(row_number() OVER (ORDER BY fraud_txns DESC, merchant_key) AS INTEGER) AS rank,
       merchant_key, merchant, category, fraud_txns, fraud_amount
FROM per ORDER BY rank LIMIT 10
"""


def top_merchants_by_fraud(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten merchants with most fraud transactions."""
    fact, merchant = _gold(spark, source_dir, "gold_fact", "gold_merchant")
    return R.top_merchants_by_fraud(fact, merchant)


TOP_CARDS_BY_SPEND_SQL = """
WITH per AS (
  SELECT customer_key, coalesce(sum(amt) FILTER (WHERE NOT isnan(amt)), 0.0) AS total_amount,
         count(*) AS txn_count
  FROM gold_fact WHERE customer_key IS NOT NULL GROUP BY customer_key),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, customer_key) AS INTEGER) AS rank, *
  FROM per)
SELECT r.rank, r.customer_key, c.cc_num, r.total_amount, r.txn_count
FROM ranked r LEFT JOIN gold_customer c ON r.customer_key = c.customer_key
WHERE r.rank <= 100 ORDER BY r.rank
"""


def top_cards_by_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred cards with the largest total spend."""
    fact, cust = _gold(spark, source_dir, "gold_fact", "gold_customer")
    return R.top_cards_by_spend(fact, cust)


CARD_SPEND_SUMMARY_SQL = """
SELECT customer_key, count(*) AS txn_count, sum(amt) AS total_amount, avg(amt) AS avg_amount,
       min(trans_ts) AS first_ts, max(trans_ts) AS last_ts,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_txns
FROM gold_fact GROUP BY customer_key
"""


def card_spend_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-card counts, spend, first and last transaction and fraud rows."""
    (fact,) = _gold(spark, source_dir, "gold_fact")
    return R.card_spend_summary(fact)


MERCHANT_MONTHLY_REVENUE_SQL = """
SELECT merchant_key, CAST(date_trunc('month', trans_ts AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS txn_count, sum(amt) AS amount
FROM gold_fact GROUP BY 1, 2
"""


def merchant_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions and amount per merchant key and UTC calendar month."""
    (fact,) = _gold(spark, source_dir, "gold_fact")
    return R.merchant_monthly_revenue(fact)


DISTANCE_FRAUD_BANDS_SQL = """
WITH d AS (
  SELECT is_fraud,
         CASE WHEN lat IS NULL OR long IS NULL OR merch_lat IS NULL OR merch_long IS NULL
                OR isnan(lat) OR isnan(long) OR isnan(merch_lat) OR isnan(merch_long) THEN NULL
              ELSE CAST(floor(2 * 6371.0 * asin(least(1.0, sqrt(
                     pow(sin(radians(merch_lat - lat) / 2), 2)
                     + cos(radians(lat)) * cos(radians(merch_lat))
                       * pow(sin(radians(merch_long - long) / 2), 2)))) / 25) * 25 AS BIGINT)
         END AS band_km
  FROM gold_fact)
SELECT band_km, count(*) AS txn_count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_txns,
       count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate
FROM d GROUP BY band_km
"""


def distance_fraud_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud rate per 25 km band of card-holder-to-merchant distance."""
    (fact,) = _gold(spark, source_dir, "gold_fact")
    return R.distance_fraud_bands(fact)


CARD_FRAUD_EXPOSURE_SQL = """
WITH first AS (
  SELECT customer_key, min(trans_ts) AS first_fraud_ts FROM gold_fact
  WHERE customer_key IS NOT NULL AND is_fraud = 1 AND trans_ts IS NOT NULL
  GROUP BY customer_key)
SELECT f.customer_key, first.first_fraud_ts,
       count(*) FILTER (WHERE f.is_fraud = 1) AS fraud_txns,
       sum(f.amt) FILTER (WHERE f.is_fraud = 1) AS fraud_amount,
       count(*) FILTER (WHERE f.trans_ts > first.first_fraud_ts) AS txns_after
FROM gold_fact f JOIN first ON f.customer_key = first.customer_key
GROUP BY f.customer_key, first.first_fraud_ts
"""


def card_fraud_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each card with fraud: first fraud time, fraud rows and amount, rows after."""
    (fact,) = _gold(spark, source_dir, "gold_fact")
    return R.card_fraud_exposure(fact)


STAR_REPORT_SQL = """
SELECT f.*, m.merchant, m.category, c.full_name, c.gender, c.city, c.state, c.customer_age,
       d.year, d.month, d.day, d.day_of_week
FROM gold_fact f
LEFT JOIN gold_merchant m ON f.merchant_key = m.merchant_key
LEFT JOIN gold_customer c ON f.customer_key = c.customer_key
LEFT JOIN (SELECT DISTINCT date_key, year, month, day, day_of_week FROM gold_calendar
           WHERE date_key IS NOT NULL) d ON f.date_key = d.date_key
"""


def star_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row with its merchant, card-holder and calendar attributes."""
    fact, cust, merchant, cal = _gold(spark, source_dir, "gold_fact", "gold_customer",
                                      "gold_merchant", "gold_calendar")
    return R.star_report(fact, cust, merchant, cal)


CATEGORY_AMOUNT_PERCENTILES_SQL = """
WITH a AS (
  SELECT m.category, f.amt FROM gold_fact f JOIN gold_merchant m
    ON f.merchant_key = m.merchant_key
  WHERE f.amt IS NOT NULL AND NOT isnan(f.amt)),
r AS (
  SELECT category, amt, count(*) OVER (PARTITION BY category) AS n,
         count(*) OVER (PARTITION BY category ORDER BY amt
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le
  FROM a)
SELECT category, max(n) AS n,
       min(amt) FILTER (WHERE le * 100 >= n * 50) AS p50,
       min(amt) FILTER (WHERE le * 100 >= n * 95) AS p95
FROM r GROUP BY category
"""


def category_amount_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact nearest-rank median and 95th percentile of amount per category."""
    fact, merchant = _gold(spark, source_dir, "gold_fact", "gold_merchant")
    return R.category_amount_percentiles(fact, merchant)


COMMON_PURCHASE_POINTS_SQL = """
WITH dated AS (SELECT * FROM gold_fact WHERE customer_key IS NOT NULL AND trans_ts IS NOT NULL),
first AS (SELECT customer_key, min(trans_ts) AS ts FROM dated WHERE is_fraud = 1 GROUP BY 1),
points AS (
  SELECT d.merchant_key, count(DISTINCT d.customer_key) FILTER (WHERE d.trans_ts < first.ts) AS compromised,
         count(DISTINCT d.customer_key) FILTER (WHERE first.ts IS NULL) AS clean
  FROM dated d LEFT JOIN first USING (customer_key) WHERE d.merchant_key IS NOT NULL GROUP BY 1)
SELECT merchant_key, (SELECT any_value(merchant) FROM gold_merchant m WHERE m.merchant_key = p.merchant_key) AS merchant,
       compromised AS compromised_cards, clean AS clean_cards, compromised / (compromised + clean) AS compromised_share
FROM points p WHERE compromised > 0
"""


def common_purchase_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchants where cards may have been stolen, because many of them were used there before their first fraud."""
    fact, merchant = _gold(spark, source_dir, "gold_fact", "gold_merchant")
    return R.common_purchase_points(fact, merchant)


FRAUD_RULES_BACKTEST_SQL = """
WITH lines AS (
  SELECT trans_num, is_fraud, amt > 200 AND NOT isnan(amt) AS high,
         CASE WHEN regexp_full_match(trans_date_trans_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN hour(try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S')) IN (22, 23, 0, 1, 2, 3) END AS night
  FROM txn_history WHERE trans_num IS NOT NULL),
ids AS (
  SELECT trans_num, bool_or(coalesce(is_fraud = 1, false)) AS fraud, bool_or(coalesce(high, false)) AS high_amount,
         bool_or(coalesce(night, false)) AS night, bool_or(coalesce(high AND night, false)) AS high_amount_night
  FROM lines GROUP BY trans_num HAVING count(is_fraud) > 0),
flags AS (UNPIVOT ids ON high_amount, night, high_amount_night INTO NAME rule VALUE flag),
counts AS (SELECT rule, count(*) FILTER (WHERE flag) AS flagged, count(*) FILTER (WHERE flag AND fraud) AS frauds_flagged,
                  count(*) FILTER (WHERE fraud) AS frauds FROM flags GROUP BY rule)
SELECT rule, flagged, frauds_flagged, frauds_flagged / nullif(flagged, 0) AS precision,
       frauds_flagged / nullif(frauds, 0) AS recall FROM counts
"""


def fraud_rules_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """What simple amount and night-hour rules would have caught: the baseline a classifier must beat."""
    (history,) = _gold(spark, source_dir, "txn_history")
    return R.fraud_rules_backtest(history)


CARD_VELOCITY_FEATURES_SQL = """
WITH f AS (SELECT row_number() OVER () AS row, * FROM gold_fact WHERE customer_key IS NOT NULL AND trans_ts IS NOT NULL)
SELECT any_value(f.trans_num) AS trans_num, any_value(f.customer_key) AS customer_key, any_value(f.trans_ts) AS trans_ts,
       any_value(f.is_fraud) AS is_fraud, count(w.row) AS txns_24h, coalesce(sum(w.amt), 0) AS amount_24h,
       count(DISTINCT w.merchant_key) AS merchants_24h,
       any_value((SELECT floor((epoch_us(f.trans_ts) - epoch_us(max(e.trans_ts))) / 1000000)::BIGINT FROM f e
                  WHERE e.customer_key = f.customer_key AND e.trans_ts < f.trans_ts)) AS seconds_since_last
FROM f LEFT JOIN f w ON w.customer_key = f.customer_key AND w.trans_ts < f.trans_ts
     AND w.trans_ts >= f.trans_ts - INTERVAL 24 HOUR
GROUP BY f.row
"""


def card_velocity_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each transaction's card was used in the 24 hours before: inputs for fraud models."""
    (fact,) = _gold(spark, source_dir, "gold_fact")
    return card_velocity(fact)


FRAUD_AUDIT_SAMPLE_SEED = 20240101


def fraud_audit_sample(spark: SparkSession, source_dir: str,
                       seed: int = FRAUD_AUDIT_SAMPLE_SEED, rate: float = 0.01) -> DataFrame:
    """Every fraud row plus each other row with probability ``rate``, reproducibly."""
    (fact,) = _gold(spark, source_dir, "gold_fact")
    return sample(fact, seed=seed, rate=rate)



"""Quality and profiling jobs over the history export, the event feed and the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators import event_reports as E
from txnlake.operators import quality as Q
from txnlake.operators.clean import drop_index_columns, enrich_batch, silver_from_bronze, stream_silver_rows
from txnlake.operators.drift import feature_counts, feature_drift
from txnlake.operators.merchants import count_spellings, keyed_spellings, unified_merchants
from txnlake.plans.layout import new_lake
from txnlake.session import prepare_session
from txnlake.sources.events import parse_envelopes
from txnlake.sources.tables import overwrite_table, read_source, read_table


def _read(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    prepare_session(spark)
    return [read_source(spark, source_dir, n) for n in names]


def event_silver(envelopes: DataFrame) -> DataFrame:
    """Streaming silver computed as one batch over an envelope archive."""
    return stream_silver_rows(parse_envelopes(envelopes))


_BAD_TIME = ("(trans_date_trans_time IS NULL OR NOT regexp_matches(trans_date_trans_time, "
             "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') "
             "OR try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') IS NULL)")
_BAD_DOB = ("(dob IS NULL OR NOT regexp_matches(dob, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
            "OR try_strptime(dob, '%Y-%m-%d') IS NULL)")
_LINE_COLUMNS = ("trans_date_trans_time, cc_num, merchant, category, amt, first, last, gender, "
                 "street, city, state, zip, lat, long, city_pop, job, dob, trans_num, unix_time, "
                 "merch_lat, merch_long, is_fraud")

HISTORY_QUALITY_REPORT_SQL = f"""
SELECT count(*) AS rows, count(DISTINCT trans_num) AS distinct_ids,
       count(*) FILTER (WHERE trans_num IS NULL) AS null_ids,
       count(*) FILTER (WHERE cc_num IS NULL) AS null_cards,
       count(*) FILTER (WHERE merchant IS NULL) AS null_merchants,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_LINE_COLUMNS} FROM txn_history))
         AS repeated_lines,
       count(*) FILTER (WHERE {_BAD_TIME}) AS bad_times,
       count(*) FILTER (WHERE {_BAD_DOB}) AS bad_dobs,
       count(*) FILTER (WHERE amt IS NULL OR isnan(amt) OR amt <= 0) AS bad_amounts,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows
FROM txn_history
"""


def history_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row quality profile of the history export."""
    (history,) = _read(spark, source_dir, "txn_history")
    return Q.history_quality(history)


DUPLICATE_ID_REPORT_SQL = f"""
WITH lines AS (
  SELECT {_LINE_COLUMNS}, count(*) AS copies FROM txn_history
  WHERE trans_num IS NOT NULL GROUP BY ALL)
SELECT trans_num, CAST(sum(copies) AS BIGINT) AS copies, count(*) AS versions,
       min(amt) FILTER (WHERE NOT isnan(amt)) AS min_amt,
       max(amt) FILTER (WHERE NOT isnan(amt)) AS max_amt,
       count(*) > 1 AS conflicting
FROM lines GROUP BY trans_num HAVING sum(copies) >= 2
"""


def duplicate_id_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids in two or more export lines, with copies, versions and amount range."""
    (history,) = _read(spark, source_dir, "txn_history")
    return Q.duplicate_ids(history)


MERCHANT_CATEGORY_CONFLICTS_SQL = """
SELECT merchant, list_sort(list(DISTINCT category)) AS categories, count(*) AS rows
FROM txn_history WHERE merchant IS NOT NULL AND category IS NOT NULL
GROUP BY merchant HAVING count(DISTINCT category) >= 2
"""


def merchant_category_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchants recorded under more than one category."""
    (history,) = _read(spark, source_dir, "txn_history")
    return Q.merchant_category_conflicts(history)


CARD_ATTRIBUTE_DRIFT_SQL = """
WITH v AS (
  SELECT cc_num, first, last, gender, street, city, state, zip, job, dob, count(*) AS n
  FROM txn_history WHERE cc_num IS NOT NULL GROUP BY ALL)
SELECT cc_num, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows
FROM v GROUP BY cc_num HAVING count(*) >= 2
"""


def card_attribute_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards whose holder attributes differ between export lines."""
    (history,) = _read(spark, source_dir, "txn_history")
    return Q.card_attribute_drift(history)


def history_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each column of the export against the expected transaction schema."""
    (history,) = _read(spark, source_dir, "txn_history")
    return spark.createDataFrame(
        Q.schema_report(history.schema),
        "column_name string, actual_type string, expected_type string, status string")


def silver_drop_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows lost from bronze to silver: duplicates removed and amounts filtered."""
    (history,) = _read(spark, source_dir, "txn_history")
    return Q.silver_drop_counts(history, silver_from_bronze(history))


FACT_KEY_INTEGRITY_SQL = """
SELECT * FROM (VALUES
 ('null_customer_key', (SELECT count(*) FROM gold_fact WHERE customer_key IS NULL)),
 ('unknown_customer_key', (SELECT count(*) FROM gold_fact WHERE customer_key IS NOT NULL
    AND customer_key NOT IN (SELECT customer_key FROM gold_customer
                             WHERE customer_key IS NOT NULL))),
 ('null_merchant_key', (SELECT count(*) FROM gold_fact WHERE merchant_key IS NULL)),
 ('unknown_merchant_key', (SELECT count(*) FROM gold_fact WHERE merchant_key IS NOT NULL
    AND merchant_key NOT IN (SELECT merchant_key FROM gold_merchant
                             WHERE merchant_key IS NOT NULL))),
 ('null_date_key', (SELECT count(*) FROM gold_fact WHERE date_key IS NULL)),
 ('date_key_without_calendar', (SELECT count(*) FROM gold_fact WHERE date_key IS NOT NULL
    AND date_key NOT IN (SELECT date_key FROM gold_calendar WHERE date_key IS NOT NULL))),
 ('null_trans_num', (SELECT count(*) FROM gold_fact WHERE trans_num IS NULL)),
 ('repeated_trans_num', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM gold_fact
    WHERE trans_num IS NOT NULL GROUP BY trans_num HAVING count(*) > 1)))
) AS t(check_name, failing_rows)
"""


def fact_key_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the fact failing each of eight key checks."""
    fact, cust, merch, cal = _read(spark, source_dir, "gold_fact", "gold_customer",
                                   "gold_merchant", "gold_calendar")
    return Q.fact_key_integrity(fact, cust, merch, cal)


def event_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row profile of the event envelopes."""
    (env,) = _read(spark, source_dir, "txn_events")
    return E.event_quality(env)


def event_arrival_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per arrival day: events, events over an hour late and the largest delay."""
    (env,) = _read(spark, source_dir, "txn_events")
    return E.arrival_lag(env)


def replayed_id_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event ids classified by presence in the history export and the fact."""
    env, history, fact = _read(spark, source_dir, "txn_events", "txn_history", "gold_fact")
    return E.replayed_ids(env, history, fact)


def new_cards_in_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed cards missing from the card dimension."""
    env, cust = _read(spark, source_dir, "txn_events", "gold_customer")
    return E.new_cards(event_silver(env), cust)


MERCHANT_KEY_DRIFT_SQL = """
WITH rows AS (SELECT merchant, category, count(*) AS n FROM txn_history
              WHERE merchant IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, sum(n) OVER (PARTITION BY merchant) AS total,
                  row_number() OVER (PARTITION BY merchant ORDER BY n DESC, category) AS place FROM rows)
SELECT m.merchant_key, m.merchant, m.category AS gold_category, r.category AS history_category,
       r.total::BIGINT AS history_rows, r.n AS history_category_rows, coalesce(o.n, 0) AS gold_category_rows
FROM gold_merchant m JOIN ranked r ON m.merchant = r.merchant AND r.place = 1
LEFT JOIN rows o ON m.merchant = o.merchant AND m.category = o.category
WHERE m.category IS NULL OR coalesce(o.n, 0) < r.n
"""


def merchant_key_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchants whose dimension category is not the one that most of their history rows carry."""
    merchants, history = _read(spark, source_dir, "gold_merchant", "txn_history")
    return Q.merchant_key_drift(merchants, history)


def late_event_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids per arrival day that a refresh of already loaded dates would have to pick up."""
    env, calendar = _read(spark, source_dir, "txn_events", "gold_calendar_live")
    return E.late_backlog(env, calendar)


def stream_feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far streamed transactions have moved from the history that the fraud classifier learned from."""
    history, env = _read(spark, source_dir, "txn_history", "txn_events")
    counts = new_lake(spark, "stream_feature_drift").output("feature_counts")
    overwrite_table(feature_counts(enrich_batch(drop_index_columns(history)), enrich_batch(parse_envelopes(env))), counts)
    return feature_drift(read_table(spark, counts))


def merchant_name_unification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every spelling of a merchant's name in history and events with the one key that all of them share.

    Writes a merchant dimension with one row per merchant, and the spellings as a table in which merges look keys up.
    """
    history, env, merchants = _read(spark, source_dir, "txn_history", "txn_events", "gold_merchant")
    lake = new_lake(spark, "merchant_name_unification")
    names = history.select("merchant", "category").union(parse_envelopes(env).select("merchant", "category"))
    overwrite_table(count_spellings(names), lake.output("merchant_spelling_counts"))
    spellings = read_table(spark, lake.output("merchant_spelling_counts"))
    overwrite_table(unified_merchants(spellings, merchants), lake.dim_merchant)
    overwrite_table(keyed_spellings(spellings, read_table(spark, lake.dim_merchant)), lake.gold("merchant_spellings"))
    return read_table(spark, lake.gold("merchant_spellings"))

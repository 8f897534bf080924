"""Approximate reports: distinct counts, quantiles and heavy hitters.

Exact distinct counts and quantiles need every distinct value (or every row)
of a group in one place; the HyperLogLog and quantile sketches used here are
built per task and merged, so the shuffle carries small summaries and the error
is bounded. Heavy hitters need no sketch: a map-side-combined count leaves one
row per distinct merchant, and exact counts are within any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators import event_reports as E
from txnlake.operators import sketches as S
from txnlake.session import prepare_session
from txnlake.sources.events import parsed_with_envelope
from txnlake.sources.tables import read_source


def _read(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    prepare_session(spark)
    return [read_source(spark, source_dir, n) for n in names]


APPROX_DISTINCT_CARDS_PER_MERCHANT_SQL = """
SELECT merchant_key, count(DISTINCT customer_key) AS cards FROM gold_fact
WHERE merchant_key IS NOT NULL AND customer_key IS NOT NULL GROUP BY merchant_key
"""


def approx_distinct_cards_per_merchant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct cards per merchant key (HyperLogLog)."""
    (fact,) = _read(spark, source_dir, "gold_fact")
    return S.approx_distinct_cards_per_merchant(fact)


APPROX_DAILY_ACTIVE_CARDS_SQL = """
SELECT date_key, count(DISTINCT customer_key) AS active_cards FROM gold_fact
WHERE date_key IS NOT NULL AND customer_key IS NOT NULL GROUP BY date_key
"""


def approx_daily_active_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct active cards per date key (HyperLogLog)."""
    (fact,) = _read(spark, source_dir, "gold_fact")
    return S.approx_daily_active_cards(fact)


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per category."""
    fact, merch = _read(spark, source_dir, "gold_fact", "gold_merchant")
    return S.approx_amount_quantiles(fact, merch)


def approx_event_distinct_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Envelopes and approximate distinct ids per arrival day."""
    (env,) = _read(spark, source_dir, "txn_events")
    return E.approx_distinct_ids_per_day(env)


def frequent_event_merchants(spark: SparkSession, source_dir: str,
                             share: float = 0.01) -> DataFrame:
    """Merchants taking at least ``share`` of all envelopes, with their counts."""
    (env,) = _read(spark, source_dir, "txn_events")
    total = env.count()
    parsed = parsed_with_envelope(env, keep=[])
    return S.heavy_hitters(parsed, "merchant", total, share, name="envelopes")

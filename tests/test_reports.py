"""Gold-table reports against DuckDB reference SQL, on the clean and the odd tables."""

from __future__ import annotations

import collections
import math
import random

import pytest

from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark
from txnlake.operators import reports as R
from txnlake.operators.velocity import card_velocity
from txnlake.plans import reports as P

CASES = [
    ("fraud_summary", P.fraud_summary, P.FRAUD_SUMMARY_SQL),
    ("fraud_rate_by_category", P.fraud_rate_by_category, P.FRAUD_RATE_BY_CATEGORY_SQL),
    ("fraud_by_hour", P.fraud_by_hour, P.FRAUD_BY_HOUR_SQL),
    ("daily_fraud_trend", P.daily_fraud_trend, P.DAILY_FRAUD_TREND_SQL),
    ("fraud_by_weekday", P.fraud_by_weekday, P.FRAUD_BY_WEEKDAY_SQL),
    ("category_daily_fraud", P.category_daily_fraud, P.CATEGORY_DAILY_FRAUD_SQL),
    ("fraud_by_state", P.fraud_by_state, P.FRAUD_BY_STATE_SQL),
    ("fraud_by_age_band", P.fraud_by_age_band, P.FRAUD_BY_AGE_BAND_SQL),
    ("top_merchants_by_fraud", P.top_merchants_by_fraud, P.TOP_MERCHANTS_BY_FRAUD_SQL),
    ("top_cards_by_spend", P.top_cards_by_spend, P.TOP_CARDS_BY_SPEND_SQL),
    ("card_spend_summary", P.card_spend_summary, P.CARD_SPEND_SUMMARY_SQL),
    ("merchant_monthly_revenue", P.merchant_monthly_revenue, P.MERCHANT_MONTHLY_REVENUE_SQL),
    ("distance_fraud_bands", P.distance_fraud_bands, P.DISTANCE_FRAUD_BANDS_SQL),
    ("card_fraud_exposure", P.card_fraud_exposure, P.CARD_FRAUD_EXPOSURE_SQL),
    ("star_report", P.star_report, P.STAR_REPORT_SQL),
    ("category_amount_percentiles", P.category_amount_percentiles,
     P.CATEGORY_AMOUNT_PERCENTILES_SQL),
    ("common_purchase_points", P.common_purchase_points, P.COMMON_PURCHASE_POINTS_SQL),
    ("fraud_rules_backtest", P.fraud_rules_backtest, P.FRAUD_RULES_BACKTEST_SQL),
    ("card_velocity_features", P.card_velocity_features, P.CARD_VELOCITY_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, data_root, folder, name, job, sql):
    path = f"{data_root}/{folder}"
    got = rows_of_spark(job(spark, path))
    want = rows_of_duck(duck(path), sql)
    assert_same(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fraud_by_category(spark, data_root, folder):
    fact, merchants = (spark.read.parquet(f"{data_root}/{folder}/{name}.parquet").collect() for name in ("gold_fact", "gold_merchant"))
    category = {m.merchant_key: m.category for m in merchants}
    want = collections.Counter(category[f.merchant_key] for f in fact if f.is_fraud == 1 and f.merchant_key in category)
    rows = P.fraud_by_category(spark, f"{data_root}/{folder}").collect()
    assert {r[0]: r[1] for r in rows} == want and len(rows) == len(want)
    assert [r[1] for r in rows] == sorted(want.values(), reverse=True)


def test_velocity_of_ties_edges_and_odd_amounts(spark):
    """Made-up use of one card: exact ends of the window, equal moments, repeats and amounts that are no numbers."""
    draw, day = random.Random(4), 86_400_000_000
    moments = [0, 0, 1, day, day, day + 1, 2 * day, 5 * day] + [draw.randrange(0, 6 * day, 3_600_000_000 // 2) for _ in range(150)]
    amounts = [0.1, 12.34, None, math.nan, math.inf, -math.inf, -5.0, 1e9]
    rows = [(f"t{i}", i % 2, draw.choice([1, 2, 3, None]), at, draw.choice(amounts[:3] if at > 3 * day else amounts)) for i, at in enumerate(moments)]
    rows += rows[:5]
    fact = (spark.createDataFrame(rows + [("x", None, 1, 0, 1.0), ("y", 1, 1, None, 1.0)],
                                  "trans_num string, customer_key long, merchant_key long, at long, amt double")
            .selectExpr("trans_num", "customer_key", "merchant_key", "timestamp_micros(at) AS trans_ts", "amt", "0 AS is_fraud", "at"))
    want = []
    for name, card, _, at, _ in rows:
        own = [r for r in rows if r[1] == card and r[3] < at]
        used = [r for r in own if r[3] >= at - day]
        want.append((name, len(used), sum(r[4] for r in used if r[4] is not None), len({r[2] for r in used} - {None}),
                     (at - max(r[3] for r in own)) // 1_000_000 if own else None))
    got = [(r.trans_num, r.txns_24h, r.amount_24h, r.merchants_24h, r.seconds_since_last) for r in card_velocity(fact).collect()]
    plain = lambda found: sorted((a, b, str(round(c, 5) + 0.0), d, e) for a, b, c, d, e in found)
    assert plain(got) == plain(want)


def test_rules_of_an_empty_history(spark, sf0001):
    got = R.fraud_rules_backtest(spark.read.parquet(f"{sf0001}/txn_history.parquet").limit(0)).collect()
    assert sorted(map(tuple, got)) == [(rule, 0, 0, None, None) for rule in ("high_amount", "high_amount_night", "night")]

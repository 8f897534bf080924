"""History and fact quality jobs against reference SQL or brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark
from txnlake.plans import quality as P
from txnlake.plans import sketches as SK

SQL_CASES = [
    ("history_quality_report", P.history_quality_report, P.HISTORY_QUALITY_REPORT_SQL),
    ("duplicate_id_report", P.duplicate_id_report, P.DUPLICATE_ID_REPORT_SQL),
    ("merchant_category_conflicts", P.merchant_category_conflicts,
     P.MERCHANT_CATEGORY_CONFLICTS_SQL),
    ("card_attribute_drift", P.card_attribute_drift, P.CARD_ATTRIBUTE_DRIFT_SQL),
    ("fact_key_integrity", P.fact_key_integrity, P.FACT_KEY_INTEGRITY_SQL),
    ("merchant_key_drift", P.merchant_key_drift, P.MERCHANT_KEY_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_quality_matches_reference_sql(spark, data_root, folder, name, job, sql):
    path = f"{data_root}/{folder}"
    assert_same(rows_of_spark(job(spark, path)), rows_of_duck(duck(path), sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,col", [
    (SK.approx_distinct_cards_per_merchant, SK.APPROX_DISTINCT_CARDS_PER_MERCHANT_SQL, "cards"),
    (SK.approx_daily_active_cards, SK.APPROX_DAILY_ACTIVE_CARDS_SQL, "active_cards"),
])
def test_approx_distinct_within_ten_percent(spark, data_root, folder, job, sql, col):
    path = f"{data_root}/{folder}"
    got = {r[0]: r[1] for r in job(spark, path).collect()}
    want = dict(duck(path).execute(sql).fetchall())
    assert set(got) == set(want)
    for k, exact in want.items():
        if exact < 10:
            assert got[k] == exact
        else:
            assert abs(got[k] - exact) <= 0.1 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, data_root, folder):
    import math

    path = f"{data_root}/{folder}"
    con = duck(path)
    amounts = {}
    for cat, amt in con.execute(
            "SELECT m.category, f.amt FROM gold_fact f JOIN gold_merchant m "
            "ON f.merchant_key = m.merchant_key WHERE f.amt IS NOT NULL AND NOT isnan(f.amt)"
    ).fetchall():
        amounts.setdefault(cat, []).append(amt)
    got = {r.category: r for r in SK.approx_amount_quantiles(spark, path).collect()}
    assert set(got) == set(amounts)
    for cat, vals in amounts.items():
        vals.sort()
        n = len(vals)
        assert got[cat].n == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            v = getattr(got[cat], name)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (cat, name, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (cat, name, v, target, n)


def test_history_schema_check_reports_index_and_ok(spark, sf001):
    rows = {r.column_name: r for r in P.history_schema_check(spark, sf001).collect()}
    assert rows["_c0"].status == "index"
    assert sum(r.status == "ok" for r in rows.values()) == 22


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_silver_drop_report_bounds(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    r = P.silver_drop_report(spark, path).collect()[0]
    con = duck(path)
    bronze, ids = con.execute(
        "SELECT count(*), count(DISTINCT coalesce(trans_num, chr(0))) FROM txn_history"
    ).fetchone()
    all_ok, any_ok = con.execute(
        "SELECT count(*) FILTER (WHERE a), count(*) FILTER (WHERE b) FROM ("
        " SELECT bool_and(coalesce(amt > 0 OR isnan(amt), false)) AS a,"
            " bool_or(coalesce(amt > 0 OR isnan(amt), false)) AS b"
        " FROM txn_history GROUP BY trans_num)").fetchone()
    assert (r.bronze_rows, r.ids, r.duplicate_rows) == (bronze, ids, bronze - ids)
    assert all_ok <= r.silver_rows <= any_ok
    assert r.amount_drops == ids - r.silver_rows


def test_fraud_audit_sample_keeps_fraud_and_is_reproducible(spark, sf001):
    from txnlake.plans.reports import fraud_audit_sample

    a = fraud_audit_sample(spark, sf001, seed=7)
    b = fraud_audit_sample(spark, sf001, seed=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    fact = spark.read.parquet(f"{sf001}/gold_fact.parquet")
    fraud = fact.where(F.col("is_fraud") == 1).count()
    others = fact.count() - fraud
    drawn = a.where(~F.coalesce(F.col("is_fraud") == 1, F.lit(False))).count()
    assert a.where(F.col("is_fraud") == 1).count() == fraud
    sd = (others * 0.01 * 0.99) ** 0.5
    assert abs(drawn - others * 0.01) <= 4 * sd


def test_audit_sample_ignores_split_size(spark, sf001):
    from txnlake.plans.reports import fraud_audit_sample

    a = sorted(map(str, fraud_audit_sample(spark, sf001, seed=11).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        b = sorted(map(str, fraud_audit_sample(spark, sf001, seed=11).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert a == b
    c = sorted(map(str, fraud_audit_sample(spark, sf001, seed=12).collect()))
    assert c != a


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_event_backlog(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    loaded = {r.trans_date: r.loaded_at for r in spark.read.parquet(f"{path}/gold_calendar_live.parquet").collect()}
    dated = {}
    for e in spark.read.parquet(f"{path}/txn_events.parquet").collect():
        fields = brute.parse_fields(bytes(e.body))
        time = brute.parse_time(fields["trans_date_trans_time"])
        if fields["trans_num"] is not None and time and time.date() in loaded:
            dated.setdefault(fields["trans_num"], []).append((e.enqueuedTime, time.date()))
    want = {}
    for found in dated.values():
        if all(arrived > loaded[day] for arrived, day in found):
            ids, dates = want.setdefault(min(found)[0].date(), [[], set()])
            ids.append(1)
            dates.update(day for _, day in found)
    got = {r.arrival_date: (r.ids, r.dates) for r in P.late_event_backlog(spark, path).collect()}
    assert got == {day: (len(ids), len(dates)) for day, (ids, dates) in want.items()}


def test_approximate_ids_count_the_empty_one(spark):
    from txnlake.operators.sketches import approx_distinct

    ids = spark.createDataFrame([("",), ("a",), ("b",), (None,), ("",)], "id string")
    assert ids.agg(approx_distinct("id")).first()[0] == 3

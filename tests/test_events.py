"""Event parsing and event-feed reports against plain-Python brute force."""

from __future__ import annotations

import decimal
import json
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from txnlake.plans import events as EV
from txnlake.plans import quality as Q
from txnlake.plans import sketches as SK
from txnlake.schemas import TRANSACTION_COLUMNS, TRANSACTION_FIELDS
from txnlake.sources.events import parse_envelopes


def _envelopes(folder):
    return pq.read_table(f"{folder}/txn_events.parquet").to_pylist()


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_envelopes_matches_json_rules(spark, data_root, folder):
    from txnlake.sources.events import parsed_with_envelope

    env = spark.read.parquet(f"{data_root}/{folder}/txn_events.parquet")
    rows = parsed_with_envelope(env, keep=["body"]).collect()
    assert len(rows) == env.count()
    mismatches = []
    for r in rows:
        want = brute.parse_fields(bytes(r.body))
        for c in TRANSACTION_COLUMNS:
            if want[c] != "skip" and not _same(getattr(r, c), want[c]):
                mismatches.append((c, getattr(r, c), want[c]))
    assert mismatches == []


def test_parse_edge_bodies(spark):
    # Made-up bodies covering each permissive-parse rule.
    bodies = ['oops', '', '{}', '{"trans_num": "b", "zip": 12.0, "extra": 9}',
              '{"trans_num": "c", "amt": NaN, "first": NaN, "cc_num": "7"}']
    env = spark.createDataFrame([(b.encode(),) for b in bodies], "body binary").withColumn(
        "enqueuedTime", F.current_timestamp())
    rows = parse_envelopes(env).collect()
    for r in rows[:3]:
        assert all(getattr(r, c) is None for c in TRANSACTION_COLUMNS)
    assert rows[3].trans_num == "b" and rows[3].zip is None
    assert math.isnan(rows[4].amt) and rows[4].first is None and rows[4].cc_num is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_quality_report(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    env = _envelopes(path)
    ids = Counter()
    null_ids = 0
    for e in env:
        tn = brute.parse_fields(e["body"])["trans_num"]
        if tn is None:
            null_ids += 1
        else:
            ids[tn] += 1
    r = Q.event_quality_report(spark, path).collect()[0]
    distinct_bodies = len({e["body"] for e in env})
    assert r.envelopes == len(env)
    assert r.distinct_bodies == distinct_bodies
    assert r.redelivered == len(env) - distinct_bodies
    assert r.null_id_rows == null_ids
    assert r.distinct_ids == len(ids)
    assert r.repeated_ids == sum(1 for v in ids.values() if v >= 2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_arrival_lag(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    want = {}
    for e in _envelopes(path):
        t = brute.parse_time(brute.parse_fields(e["body"])["trans_date_trans_time"])
        if t is None:
            continue
        enq = e["enqueuedTime"]
        lag = math.floor((enq - t).total_seconds())
        d = enq.date()
        ev, late, mx = want.get(d, (0, 0, None))
        want[d] = (ev + 1, late + (lag > 3600), lag if mx is None else max(mx, lag))
    got = {r.arrival_date: (r.events, r.late_events, r.max_lag)
           for r in Q.event_arrival_lag(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_reasons(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    want = {}
    for e in _envelopes(path):
        reason = brute.quarantine_reason(e["body"])
        if reason:
            want[(e["partition"], e["sequenceNumber"])] = reason
    got_df = EV.malformed_event_quarantine(spark, path)
    got = {(r.partition, r.sequenceNumber): r.reason for r in got_df.collect()}
    assert got == want
    assert set(got.values()) <= {"not_json", "no_id", "bad_type"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replayed_ids(spark, data_root, folder):
    import duckdb

    path = f"{data_root}/{folder}"
    ev = {brute.parse_fields(e["body"])["trans_num"] for e in _envelopes(path)} - {None}
    con = duckdb.connect()
    hist = {r[0] for r in con.execute(
        f"SELECT DISTINCT trans_num FROM '{path}/txn_history.parquet'").fetchall()}
    fact = {r[0] for r in con.execute(
        f"SELECT DISTINCT trans_num FROM '{path}/gold_fact.parquet'").fetchall()}
    want = Counter("both" if i in hist and i in fact else "history_only" if i in hist
                   else "fact_only" if i in fact else "new" for i in ev)
    got = {r.seen_in: r.ids for r in Q.replayed_id_report(spark, path).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_event_distinct_ids(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    per_day, ids = Counter(), {}
    for e in _envelopes(path):
        d = e["enqueuedTime"].date()
        per_day[d] += 1
        tn = brute.parse_fields(e["body"])["trans_num"]
        ids.setdefault(d, set())
        if tn is not None:
            ids[d].add(tn)
    got = {r.arrival_date: r for r in SK.approx_event_distinct_ids(spark, path).collect()}
    assert set(got) == set(per_day)
    for d, r in got.items():
        exact = len(ids[d])
        assert r.envelopes == per_day[d]
        assert r.distinct_ids == exact if exact < 10 else abs(r.distinct_ids - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_event_merchants(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    env = _envelopes(path)
    counts = Counter(brute.parse_fields(e["body"])["merchant"] for e in env)
    counts.pop(None, None)
    n = len(env)
    got = {r.merchant: r.envelopes for r in SK.frequent_event_merchants(spark, path).collect()}
    for m, c in counts.items():
        if c >= 0.011 * n:
            assert m in got
        if c < 0.009 * n:
            assert m not in got
    for m, est in got.items():
        assert abs(est - counts[m]) <= 0.001 * n


def test_new_cards_in_stream(spark, sf001):
    import duckdb

    silver = Q.event_silver(spark.read.parquet(f"{sf001}/txn_events.parquet"))
    known = {r[0] for r in duckdb.connect().execute(
        f"SELECT cc_num FROM '{sf001}/gold_customer.parquet' WHERE cc_num IS NOT NULL").fetchall()}
    want = {}
    for r in silver.collect():
        if r.cc_num is None or r.cc_num in known:
            continue
        first, n, f, ms = want.get(r.cc_num, (None, 0, 0, set()))
        if r.trans_ts is not None:
            first = r.trans_ts if first is None else min(first, r.trans_ts)
        if r.merchant is not None:
            ms = ms | {r.merchant}
        want[r.cc_num] = (first, n + 1, f + (r.is_fraud == 1), ms)
    got = {r.cc_num: (r.first_seen, r.txn_count, r.fraud_txns, r.merchants)
           for r in Q.new_cards_in_stream(spark, sf001).collect()}
    assert got == {k: (a, b, c, len(d)) for k, (a, b, c, d) in want.items()}


def test_only_one_object_is_a_body(spark):
    """Bodies made up for the test: text or objects after the first make a body unusable."""
    from txnlake.sources.events import parse_event_json, quarantine_reason

    bodies = {'{"trans_num":"a","amt":NaN,"zip":true}': ("a", None),
              '{"trans_num":"a","unix_time":123456789012345678901234}': ("a", None),
              '{"trans_num":"a","zip":1.5}': ("a", "bad_type"), '{"trans_num":"a","amt":"x"}': ("a", "bad_type"),
              '{"trans_num":"a"} trailing': (None, "not_json"), '{"trans_num":"a"}{"trans_num":"b"}': (None, "not_json"),
              '{"trans_num":"a"},{"trans_num":"b"}': (None, "not_json"), "": (None, "not_json"), "{}": (None, "no_id")}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = rows.select("body", parse_event_json("body").trans_num, quarantine_reason("body")).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == bodies


def test_published_body_holds_every_field(spark):
    from txnlake.sources.events import encode_event_json

    rows = spark.createDataFrame([("a", float("nan"), None)], "trans_num string, amt double, zip int")
    assert rows.select(encode_event_json()).first()[0] == '{"trans_num":"a","amt":NaN,"zip":null}'


def _repaired(raw: bytes) -> dict | None:
    """The fields of a body whose decimals that are whole numbers were written as integers, if it has any."""
    obj, found = brute.load_body(raw), False
    if obj is None:
        return None
    exact = json.loads(raw.decode(), parse_float=decimal.Decimal)
    for name in brute.INTEGER_FIELDS:
        value, limit = exact.get(name), brute._LIMITS[dict(TRANSACTION_FIELDS)[name].simpleString()]
        if isinstance(value, decimal.Decimal) and value == value.to_integral_value() and -limit <= value < limit:
            obj[name], found = int(value), True
    return brute.parse_fields(json.dumps(obj).encode()) if found else None


def _check_repairs(rows, bodies):
    want = {key: fields for key, raw in bodies.items() if (fields := _repaired(raw))}
    assert {(r.partition, r.sequenceNumber) for r in rows} == set(want) and len(rows) == len(want)
    for r in rows:
        for name, value in want[r.partition, r.sequenceNumber].items():
            assert value == "skip" or r[name] == value or value != value and r[name] != r[name], (name, r[name], value)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_mistyped_numbers_are_repaired(spark, data_root, data):
    from txnlake.plans.events import mistyped_event_repair

    events = spark.read.parquet(f"{data_root}/{data}/txn_events.parquet").dropDuplicates(["partition", "sequenceNumber"]).collect()
    rows = mistyped_event_repair(spark, f"{data_root}/{data}").dropDuplicates(["partition", "sequenceNumber"]).collect()
    assert rows
    _check_repairs(rows, {(e.partition, e.sequenceNumber): bytes(e.body) for e in events})


def test_repairs_keep_every_digit(spark):
    from txnlake.sources.events import repaired_events

    numbers = ["4123456789012345679.0", "4.123456789012345679e18", "9223372036854775807.00", "9223372036854775808.0", "1e400", "-0.0", "1.5",
               "12345.00000000000000000001", "5E2", '"7.0"', "NaN", "true", "null", "[1.0]", "7", "-9223372036854775808.0"]
    # Made-up bodies with odd numbers in integer fields.
    bodies = [f'{{"cc_num": {n}, "zip": {z}, "merchant": "m", "more": {{"a": 1, "a": 2}}}}' for n in numbers for z in ("1", "33.0", "2147483648.0")]
    bodies += ['{"zip": 3.0', '{"zip": 3.0} {}', "", '{"is_fraud": 1.0, "amt": NaN, "job": NaN}']
    table = spark.createDataFrame([("0", i, b.encode()) for i, b in enumerate(bodies)], "partition string, sequenceNumber long, body binary")
    _check_repairs(repaired_events(table, ["partition", "sequenceNumber"]).collect(), {("0", i): b.encode() for i, b in enumerate(bodies)})


def test_bodies_are_parsed_once(spark, sf0001):
    from txnlake.plans.events import classify_envelopes
    from txnlake.sources.events import parse_envelopes

    events = spark.read.parquet(f"{sf0001}/txn_events.parquet")
    for rows in (classify_envelopes(events), parse_envelopes(events)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1

"""Rescued fields, card alerts, feature drift and merchant spellings against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests import brute
from txnlake.operators.drift import NUMBER_FEATURES, TEXT_FEATURES
from txnlake.operators.merchants import count_spellings, keyed_spellings, unified_merchants
from txnlake.plans import quality as P
from txnlake.sources.new_fields import unknown_fields

FOLDERS = ["sf0.01", "odd"]


def test_unknown_fields_keep_their_text(spark):
    # Bodies made up for the test.
    bodies = [r'{"trans_num":"a","AMT":1.50,"note":"say \"hi\"\n","_c0":3,"gone":null,"odd":NaN,"big":12345678901234567890123}',
              '{"amt":1, "list":[1.0, {"x" : NaN}], "twice":1, "twice":2, "":true}', "[1]", "no json", "{}", '{"x":1} {"x":2}', None]
    rows = [(i, b.encode() if b is not None else None) for i, b in enumerate(bodies)]
    got = unknown_fields(spark.createDataFrame(rows, "id int, body binary"), ["id"]).collect()
    found = {(r.id, r.field): r.value for r in got}
    assert len(found) == len(got)
    assert found.pop((1, "twice")) in ("1", "2")
    assert found == {(0, "AMT"): "1.50", (0, "note"): 'say "hi"\n', (0, "gone"): None, (0, "odd"): None,
                     (0, "big"): "12345678901234567890123", (1, "list"): '[1.0, {"x" : NaN}]', (1, ""): "true"}


def expected_alerts(uses):
    cards = {}
    for name, card, at in uses:
        if None not in (name, card, at):
            cards.setdefault(card, []).append((at, name))
    return {name for card in cards.values() for at, name in card
            if sum(at - timedelta(hours=1) <= other <= at for other, _ in card) >= 3}


@pytest.mark.parametrize("folder", FOLDERS)
def test_feature_drift_equals_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    history = P.enrich_batch(spark.read.parquet(f"{path}/txn_history.parquet"))
    stream = P.enrich_batch(P.parse_envelopes(spark.read.parquet(f"{path}/txn_events.parquet")))
    got = {r.feature: r for r in P.stream_feature_drift(spark, path).collect()}
    assert set(got) == {*NUMBER_FEATURES, *TEXT_FEATURES}
    for feature, row in got.items():
        shares = []
        for source in (history, stream):
            pairs = {(r[0], r[1]) for r in source.select("trans_num", feature).collect() if None not in tuple(r) and r[1] == r[1]}
            shares.append((len(pairs), Counter(value for _, value in pairs)))
        (n, old), (m, new) = shares
        assert (row.history_n, row.stream_n) == (n, m)
        gaps, run = [old[v] / n - new[v] / m for v in sorted({*old, *new})], [0.0]
        for gap in gaps:
            run.append(run[-1] + gap)
        want = max(map(abs, run)) if feature in NUMBER_FEATURES else sum(map(abs, gaps)) / 2
        assert row.drift == pytest.approx(want, abs=1e-9)


def test_feature_drift_without_a_source(spark):
    rows = [("a", 1.0, 3, 40, "food", "F", "NY")]
    columns = "trans_num string, amt double, trans_hour int, customer_age int, category string, gender string, state string"
    one, none = spark.createDataFrame(rows, columns), spark.createDataFrame([], columns)
    assert {(r.history_n, r.stream_n, r.drift) for r in P.feature_drift(P.feature_counts(one, none)).collect()} == {(1, 0, None)}
    assert {(r.history_n, r.stream_n, r.drift) for r in P.feature_drift(P.feature_counts(none, none)).collect()} == {(0, 0, None)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_merchant_spellings_equal_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    names = Counter(r.merchant for r in spark.read.parquet(f"{path}/txn_history.parquet").select("merchant").collect())
    names += Counter(brute.parse_fields(bytes(e.body))["merchant"] for e in spark.read.parquet(f"{path}/txn_events.parquet").collect() if e.body is not None)
    check_spellings(names, spark.read.parquet(f"{path}/gold_merchant.parquet").collect(), P.merchant_name_unification(spark, path).collect())


def check_spellings(names, dimension, got):
    identity = lambda name: re.sub(r"[ \t\r\n]+", " ", name.lower()).strip(" ")
    names = {n: c for n, c in names.items() if n is not None and identity(n)}
    keys = {}
    for row in dimension:
        if row.merchant is not None and identity(row.merchant) and row.merchant_key is not None:
            keys[identity(row.merchant)] = min(row.merchant_key, keys.get(identity(row.merchant), row.merchant_key))
    assert {r.spelling: r.rows for r in got} == names and len(got) == len(names)
    groups = {}
    for row in got:
        groups.setdefault(identity(row.spelling), []).append(row)
    for name, rows in groups.items():
        assert {r.merchant for r in rows} == {min(rows, key=lambda r: (-r.rows, r.spelling.encode())).spelling}
        assert len({r.merchant_key for r in rows}) == 1
        if name in keys:
            assert rows[0].merchant_key == keys[name]
    new = [rows[0].merchant_key for name, rows in groups.items() if name not in keys]
    assert len(new) == len(set(new)) and not set(new) & {r.merchant_key for r in dimension}


def test_merchant_spellings_of_made_up_names(spark):
    texts = ["Kirlin  and Sons", "kirlin and sons", "kirlin and sons ", "KIRLIN\tAND\nSONS", " ", "", None, "Café", "Cafe", "New", "new", "new"]
    dimension = spark.createDataFrame([(5, "KIRLIN AND SONS", "home"), (3, "Kirlin and sons", "food"), (9, "Unseen", "misc"), (11, None, None)],
                                      "merchant_key bigint, merchant string, category string")
    spellings = count_spellings(spark.createDataFrame([(t, "home") for t in texts], "merchant string, category string"))
    merchants = unified_merchants(spellings, dimension).cache()
    check_spellings(Counter(texts), dimension.collect(), keyed_spellings(spellings, merchants).collect())
    assert {(r.merchant, r.merchant_key) for r in merchants.collect()} >= {("Unseen", 9), ("KIRLIN\tAND\nSONS", 3)}
    assert merchants.count() == 5

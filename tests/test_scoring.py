"""Fraud classifier quality and scoring laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from txnlake.plans import scoring as S


def test_classifier_quality_and_scores(spark, sf001):
    report = S.fraud_classifier_train(spark, sf001).collect()[0]
    assert report.n_train > 0 and report.n_test > 0
    assert report.auc >= 0.85
    scores = S.fraud_scoring_batch(spark, sf001)
    assert scores.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
    assert scores.where(F.col("trans_num").isNull()).count() == 1
    again = S.fraud_scoring_batch(spark, sf001)
    a = {r.trans_num: r.fraud_score for r in scores.collect()}
    b = {r.trans_num: r.fraud_score for r in again.collect()}
    assert a == b
    assert S.area_under_roc(scores.where(F.col("trans_num").isNotNull())) >= 0.85


def test_live_scores_equal_batch_scores(spark, sf001):
    live = S.live_fraud_scoring(spark, sf001)
    batch = {r.trans_num: r.fraud_score for r in S.fraud_scoring_batch(spark, sf001).collect()}
    got = live.collect()
    assert len(got) == len(batch)
    assert all(abs(r.fraud_score - batch[r.trans_num]) < 1e-12 for r in got)
    assert all(r.scored_at is not None for r in got)

"""Hot and NULL keys: results stay exact and no partition takes the hot group."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.oracle import assert_same, rows_of_spark
from txnlake.operators.common import left_lookup
from txnlake.operators.reports import fraud_rate_by_category


def _skewed_fact(spark, n=30000):
    # Made-up fact rows: a third with NULL merchant keys, a third on one hot key.
    return spark.range(n).select(
        F.concat(F.lit("t"), F.col("id").cast("string")).alias("trans_num"),
        F.when(F.col("id") % 3 == 0, F.lit(None).cast("bigint"))
         .when(F.col("id") % 3 == 1, F.lit(7).cast("bigint"))
         .otherwise(F.col("id") % 50).alias("merchant_key"),
        (F.col("id") % 97 == 0).cast("int").alias("is_fraud"))


def _dim(spark):
    return spark.range(50).select(F.col("id").alias("merchant_key"),
                                  F.concat(F.lit("cat_"), (F.col("id") % 5).cast("string"))
                                  .alias("category"))


def test_null_keys_spread_in_a_shuffled_lookup(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        fact, dim = _skewed_fact(spark), _dim(spark)
        got = left_lookup(fact, dim, "merchant_key", ["category"], unique=True)
        want = fact.join(dim, "merchant_key", "left").select(*got.columns)
        assert_same(rows_of_spark(got), rows_of_spark(want))
        nulls = (got.where(F.col("merchant_key").isNull())
                    .groupBy(F.spark_partition_id().alias("p")).count().collect())
        total = sum(r["count"] for r in nulls)
        assert total == 10000
        assert max(r["count"] for r in nulls) < total / 4
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_hot_key_report_is_exact(spark):
    fact, dim = _skewed_fact(spark), _dim(spark)
    got = fraud_rate_by_category(fact, dim)
    want = (fact.join(dim, "merchant_key").groupBy("category")
                .agg(F.count(F.lit(1)).alias("txn_count"),
                     F.count(F.when(F.col("is_fraud") == 1, 1)).alias("fraud_txns"))
                .withColumn("fraud_rate", F.col("fraud_txns") / F.col("txn_count")))
    assert_same(rows_of_spark(got), rows_of_spark(want))

"""Fraud classifier: training on batch silver, batch and streaming scoring.

The model is a Spark ML pipeline (category index, feature vector, a random
forest), trained and applied on the executors; scoring a stream uses
the same fitted pipeline on each micro-batch.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.operators.clean import silver_from_bronze
from txnlake.operators.features import CATEGORY_COLUMN, NUMERIC_FEATURES, transaction_features
from txnlake.plans.layout import log, new_lake
from txnlake.plans.quality import event_silver
from txnlake.schemas import stream_silver_schema
from txnlake.session import prepare_session, stable_dir
from txnlake.sources.tables import read_source, read_table, table_path
from txnlake.streaming.consumer import Trigger, append_stream, consume_available, drain, table_stream

SEED = 42
# Part of the saved model's folder name; change it with the pipeline so scoring
# jobs never load a model built by another design.
MODEL_VERSION = "forest-100x5-v1"


def build_pipeline() -> Pipeline:
    indexer = StringIndexer(inputCol=CATEGORY_COLUMN, outputCol="f_category_idx",
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + ["f_category_idx"],
                                outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=100,
                                    maxDepth=5, minInstancesPerNode=5, maxBins=64, seed=SEED)
    return Pipeline(stages=[indexer, assembler, forest])


def training_rows(batch_silver: DataFrame) -> DataFrame:
    return (transaction_features(batch_silver.where(F.col("is_fraud").isNotNull()))
            .withColumn("label", F.col("is_fraud").cast("double")))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``fraud_score`` in [0, 1] (the model's fraud probability)."""
    scored = model.transform(transaction_features(rows))
    return scored.withColumn("fraud_score", vector_to_array("probability")[1])


def area_under_roc(scored: DataFrame) -> float:
    labelled = scored.where(F.col("is_fraud").isNotNull()).withColumn(
        "label", F.col("is_fraud").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label",
                                         metricName="areaUnderROC").evaluate(labelled)


def model_path(spark: SparkSession, source_dir: str) -> str:
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return stable_dir(spark, "models", f"fraud-{MODEL_VERSION}-{digest}")


def train_and_save(spark: SparkSession, source_dir: str) -> tuple[PipelineModel, int, str]:
    prepare_session(spark)
    history = read_source(spark, source_dir, "txn_history")
    train = training_rows(silver_from_bronze(history)).cache()
    n_train = train.count()
    model = build_pipeline().fit(train)
    train.unpersist()
    path = model_path(spark, source_dir)
    model.write().overwrite().save(path)
    log.info("fraud model trained on %d rows, saved to %s", n_train, path)
    return model, n_train, path


def load_or_train(spark: SparkSession, source_dir: str) -> PipelineModel:
    try:
        return PipelineModel.load(model_path(spark, source_dir))
    except Exception:  # no saved model yet for this source
        return train_and_save(spark, source_dir)[0]


def fraud_classifier_train(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on batch silver, save the model, report AUC on streamed silver."""
    model, n_train, _ = train_and_save(spark, source_dir)
    test = event_silver(read_source(spark, source_dir, "txn_events")).where(
        F.col("is_fraud").isNotNull() & F.col("trans_num").isNotNull())
    scored = score(model, test).cache()
    n_test = scored.count()
    auc = area_under_roc(scored)
    scored.unpersist()
    return spark.createDataFrame([(n_train, n_test, float(auc))],
                                 "n_train bigint, n_test bigint, auc double")


def fraud_scoring_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every streamed silver row with the saved fraud model."""
    prepare_session(spark)
    model = load_or_train(spark, source_dir)
    silver = event_silver(read_source(spark, source_dir, "txn_events"))
    return score(model, silver).select("trans_num", "is_fraud", "fraud_score")


def live_fraud_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score streaming silver as it arrives, appending each id's score once."""
    model = load_or_train(spark, source_dir)
    lake = new_lake(spark, "live_fraud_scoring")
    consume_available(spark, table_path(source_dir, "txn_events"), lake)
    silver = table_stream(spark, lake.stream_silver, stream_silver_schema())
    scored = score(model, silver).select("trans_num", "is_fraud", "fraud_score",
                                         F.current_timestamp().alias("scored_at"))
    out = lake.output("fraud_scores")
    drain(append_stream(scored, out, lake.checkpoint("fraud_scores"), "fraud_scores",
                        Trigger()))
    return read_table(spark, out)

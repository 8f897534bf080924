"""Batch jobs over the event-envelope archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.operators.clean import stream_silver_rows
from txnlake.plans.layout import LakePaths, log, new_lake
from txnlake.schemas import STREAM_BRONZE_COLUMNS
from txnlake.sources.events import body_text, parse_envelopes, quarantine_reason, repaired_events
from txnlake.sources.tables import overwrite_table, read_source, read_table


def backfill_streaming_tables(spark: SparkSession, envelopes: DataFrame,
                              lake: LakePaths) -> DataFrame:
    """Rebuild streaming bronze and silver from an envelope archive as one batch.

    Bronze keeps one row per envelope; silver is read back from bronze and
    keeps one row per ``trans_num``, as the streams would. Streaming
    checkpoints are not touched.
    """
    overwrite_table(parse_envelopes(envelopes), lake.stream_bronze)
    bronze = read_table(spark, lake.stream_bronze)
    overwrite_table(stream_silver_rows(bronze), lake.stream_silver)
    silver = read_table(spark, lake.stream_silver)
    log.info("streaming bronze rows: %d, silver rows: %d", bronze.count(), silver.count())
    return silver


def event_batch_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reprocess the whole envelope archive into streaming bronze and silver."""
    lake = new_lake(spark, "event_batch_backfill")
    return backfill_streaming_tables(spark, read_source(spark, source_dir, "txn_events"), lake)


def classify_envelopes(envelopes: DataFrame) -> DataFrame:
    """Envelopes with their quarantine ``reason`` (NULL when clean)."""
    return envelopes.withColumn("reason", quarantine_reason("body"))


def split_quarantine(spark: SparkSession, envelopes: DataFrame, lake: LakePaths) -> DataFrame:
    """Write unusable envelopes to the quarantine table and clean ones to bronze.

    Returns the quarantine table as written.
    """
    overwrite_table(classify_envelopes(envelopes), lake.classified)
    classified = read_table(spark, lake.classified)
    bad = classified.where(F.col("reason").isNotNull()).select(
        "partition", "sequenceNumber", "enqueuedTime", "reason", body_text("body").alias("body"))
    overwrite_table(bad, lake.quarantine)
    clean = classified.where(F.col("reason").isNull()).drop("reason")
    overwrite_table(parse_envelopes(clean), lake.stream_bronze)
    return read_table(spark, lake.quarantine)


def malformed_event_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set aside envelopes whose body is unusable or mistyped, with a reason."""
    lake = new_lake(spark, "malformed_event_quarantine")
    return split_quarantine(spark, read_source(spark, source_dir, "txn_events"), lake)


def mistyped_event_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recover transactions whose whole numbers were written as decimals, in a table beside streaming bronze."""
    lake = new_lake(spark, "mistyped_event_repair")
    envelopes = read_source(spark, source_dir, "txn_events").withColumnRenamed("enqueuedTime", "event_enqueued_ts")
    repaired = repaired_events(envelopes, ["partition", "sequenceNumber", "event_enqueued_ts"])
    overwrite_table(repaired.select("partition", "sequenceNumber", *STREAM_BRONZE_COLUMNS), lake.repaired)
    return read_table(spark, lake.repaired)

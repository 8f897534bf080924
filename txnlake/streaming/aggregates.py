"""Live aggregates over streaming silver.

Without a watermark a streaming aggregate keeps every group and never drops
a late row; its result is small (one row per category or per hour), so each
trigger overwrites a result table with the complete result. With a watermark,
windows are finalised after the lateness allowance, emitted once (append) and
their state is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlake.operators.common import count_if, is_fraud
from txnlake.streaming.consumer import Trigger


def fraud_totals_by_category(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("category")
                  .agg(F.count(F.lit(1)).alias("txn_count"),
                       count_if(is_fraud()).alias("fraud_txns"),
                       F.sum("amt").alias("total_amount")))


def hourly_windows(silver: DataFrame) -> DataFrame:
    """Counts per one-hour tumbling window of transaction time (UTC hours)."""
    timed = silver.where(F.col("trans_ts").isNotNull())
    return (timed.groupBy(F.window("trans_ts", "1 hour").alias("w"))
                 .agg(F.count(F.lit(1)).alias("txn_count"),
                      count_if(is_fraud()).alias("fraud_txns"))
                 .select(F.col("w.start").alias("window_start"), "txn_count", "fraud_txns"))


def watermarked_hourly_windows(silver: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly counts finalised once the watermark passes the window's end."""
    timed = silver.where(F.col("trans_ts").isNotNull()).withWatermark("trans_ts", lateness)
    return (timed.groupBy(F.window("trans_ts", "1 hour").alias("w"))
                 .agg(F.count(F.lit(1)).alias("txn_count"),
                      count_if(is_fraud()).alias("fraud_txns"))
                 .select(F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "txn_count", "fraud_txns"))


def overwrite_each_trigger(result: DataFrame, path: str, checkpoint: str, name: str,
                           trigger: Trigger) -> StreamingQuery:
    """Keep a result table equal to a streaming aggregate's complete result."""
    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = (result.writeStream.outputMode("complete").foreachBatch(publish)
                    .option("checkpointLocation", checkpoint).queryName(name))
    return trigger.apply(writer).start()

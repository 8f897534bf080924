"""How far the features of streamed transactions have moved from those of the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.operators.common import count_if

NUMBER_FEATURES = ["amt", "trans_hour", "customer_age"]
TEXT_FEATURES = ["category", "gender", "state"]


def feature_counts(history: DataFrame, stream: DataFrame) -> DataFrame:
    """Distinct transactions per feature and value in each source.

    Takes enriched rows. Repeats count once, rows without an id or value do not count. Columns: ``feature``,
    ``number`` or ``text`` (the value), ``history`` and ``stream``.
    """
    number, text = F.lit(None).cast("double"), F.lit(None).cast("string")
    values = ([F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("number"), text.alias("text")) for n in NUMBER_FEATURES]
              + [F.struct(F.lit(n).alias("feature"), number.alias("number"), F.col(n).alias("text")) for n in TEXT_FEATURES])

    def pairs(rows: DataFrame, streamed: bool) -> DataFrame:
        return (rows.where("trans_num IS NOT NULL")
                    .select(F.lit(streamed).alias("streamed"), "trans_num", F.inline(F.array(*values)))
                    .where("text IS NOT NULL OR NOT isnan(number) AND number IS NOT NULL"))

    return (pairs(history, False).union(pairs(stream, True)).distinct()
            .groupBy("feature", "number", "text")
            .agg(count_if(~F.col("streamed")).alias("history"), count_if(F.col("streamed")).alias("stream")))


def feature_drift(counts: DataFrame) -> DataFrame:
    """One row per feature with the distance between the two sources' distributions (0 equal, 1 disjoint).

    Numbers: the largest difference between the shares of values up to any value. Text: half the summed differences
    between the shares of each value. NULL if a source has no values. Running sums over numbers are formed within
    ranges of values and then over the ranges, so no task sorts all values of a feature.
    """
    totals = counts.groupBy("feature").agg(F.sum("history").alias("history_n"), F.sum("stream").alias("stream_n"))
    gaps = counts.join(F.broadcast(totals), "feature").select(  # one row per feature
        "feature", "number", "text", (F.try_divide("history", "history_n") - F.try_divide("stream", "stream_n")).alias("gap"))

    texts = gaps.where("text IS NOT NULL").groupBy("feature").agg((F.sum(F.abs("gap")) / 2).alias("drift"))

    ranges = gaps.where("number IS NOT NULL").repartitionByRange("feature", "number").withColumn("part", F.spark_partition_id())
    within = Window.partitionBy("feature", "part").orderBy("number")
    parts = (ranges.withColumn("run", F.sum("gap").over(within)).groupBy("feature", "part")
                   .agg(F.sum("gap").alias("gap"), F.min("run").alias("low"), F.max("run").alias("high")))
    earlier = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("gap").over(earlier), F.lit(0.0))
    numbers = (parts.select("feature", F.greatest(F.abs(before + F.col("low")), F.abs(before + F.col("high"))).alias("drift"))
                    .groupBy("feature").agg(F.max("drift").alias("drift")))

    names = counts.sparkSession.createDataFrame([(n,) for n in NUMBER_FEATURES + TEXT_FEATURES], "feature string")
    return (names.join(totals, "feature", "left").join(numbers.union(texts), "feature", "left")
                 .select("feature", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("history_n", "stream_n")], "drift"))

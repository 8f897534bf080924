"""Alerts on cards that are used often within a short time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.sources.tables import overwrite_table, read_if_present

_HOUR = 3_600_000_000  # microseconds
_USE = "trans_num string, cc_num bigint, trans_ts timestamp"
_KEPT = f"{_USE}, run string, day date"


def frequent_uses(card_uses: DataFrame, times: int = 3) -> DataFrame:
    """The uses by which a card reaches ``times`` uses within an hour, the whole hour included.

    Uses are compared per card and clock hour, so that a busy card is spread over tasks. Each is
    placed in its own hour, which judges it, and in the next one, where it only counts.
    """
    at = F.unix_micros("trans_ts")
    hour = at - F.pmod(at, F.lit(_HOUR))
    placed = card_uses.select("*", at.alias("_at"), F.explode(F.array(hour, hour + _HOUR)).alias("_hour"))
    recent = Window.partitionBy("cc_num", "_hour").orderBy("_at").rangeBetween(-_HOUR, 0)
    return placed.withColumn("_uses", F.count(F.lit(1)).over(recent)).where(f"_uses >= {times} AND _at >= _hour").select(*card_uses.columns)


def alert_batch(batch: DataFrame, batch_id: int, uses_path: str, alerts_path: str) -> None:
    """Take the silver rows of one micro-batch into account and write the alerts that they give rise to.

    Rows without id, card or time are no uses. A use that comes late counts as if it had come in time, so it can also turn
    uses that arrived earlier into alerts. Uses are kept by day, and a batch reads only its own days and those beside
    them. Both tables get one folder per batch, which a retry replaces, so no alert is lost or repeated.
    """
    spark, run = batch.sparkSession, f"batch-{batch_id:09d}"
    uses = (batch.where("trans_num IS NOT NULL AND cc_num IS NOT NULL AND trans_ts IS NOT NULL")
                 .select("trans_num", "cc_num", "trans_ts", F.to_date("trans_ts").alias("day")))
    overwrite_table(uses.repartitionByRange("day", "trans_ts"), f"{uses_path}/run={run}", partition_by=["day"])

    kept = spark.read.schema(_KEPT).parquet(uses_path)
    days = {row.day + timedelta(days=n) for row in kept.where(F.col("run") == run).select("day").distinct().collect() for n in (-1, 0, 1)}
    near = F.col("day").isin(list(days))
    found = frequent_uses(kept.where(near).drop("run"))
    reported = read_if_present(spark, alerts_path, _KEPT)
    if reported is not None:
        found = found.join(reported.where(near & (F.col("run") != run)).select("trans_num"), "trans_num", "left_anti")
    overwrite_table(found.repartitionByRange("day", "trans_ts"), f"{alerts_path}/run={run}", partition_by=["day"])


def read_alerts(spark, alerts_path: str) -> DataFrame:
    alerts = read_if_present(spark, alerts_path, _KEPT)
    return spark.createDataFrame([], _USE) if alerts is None else alerts.drop("run", "day")

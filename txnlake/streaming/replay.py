"""Replaying an envelope archive into a landing folder in arrival order.

Used to backfill a stream from an archive in bounded runs, and to drill a
stop-and-restart: each portion covers a range of ``enqueuedTime`` and lands
as its own files once the previous portion has been consumed.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def portion_bounds(envelopes: DataFrame, portions: int) -> list:
    """``portions - 1`` arrival-time cut points at even quantiles (a distributed
    approximate-quantile aggregation; only the cut points reach the driver)."""
    if portions < 2:
        return []
    qs = [i / portions for i in range(1, portions)]
    row = envelopes.agg(F.percentile_approx("enqueuedTime", qs, 10000).alias("q")).first()
    cuts = sorted(set(row.q or []))
    return cuts


def land_in_portions(envelopes: DataFrame, landing: str, portions: int = 3) -> Iterator[int]:
    """Write the archive to ``landing`` portion by portion, oldest first.

    Yields the portion number after each portion is written, so the caller can
    run (or restart) its consumers before the next one lands.
    """
    cuts = portion_bounds(envelopes, portions)
    edges = [None, *cuts, None]
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("enqueuedTime") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("enqueuedTime") < F.lit(hi))
        envelopes.where(cond).write.mode("append").parquet(landing)
        yield i

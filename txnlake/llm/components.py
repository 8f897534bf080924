"""Connected components of a link table that grows with the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.staging import staged


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").distinct()


def _to_smallest(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges (a, b) and each a's smallest ``b`` or itself, as a table so that hot vertices can be split."""
    smallest = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return edges, staged(smallest, "component-minima", "snappy")


def connected_components(links: DataFrame) -> DataFrame:
    """``vertex`` and ``component`` (the smallest vertex it is connected to) of links (a, b).

    Vertices are integers; only vertices with a link are returned. Large-star and small-star
    steps alternate until the links form stars, a number of steps that grows with the
    logarithm of the component size.
    """
    edges = staged(_distinct(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))),
                   "component-links", "snappy")
    state = None
    while True:
        both, smallest = _to_smallest(edges.union(edges.select("b", "a")))
        edges = staged(_distinct(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))),
                       "component-links", "snappy")
        below, smallest = _to_smallest(edges)
        edges = staged(_distinct(below.join(smallest, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
                                 .union(smallest.select("a", "m"))), "component-links", "snappy")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())

"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def written(rows: DataFrame, path: str) -> DataFrame:
    """The rows, written to a shared folder and read from there; ends their lineage."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected_components(edges: DataFrame, path: str) -> DataFrame:
    """(node, component) for each node of the edges (a, b); a component is its lowest node.

    Every round links all neighbours of a node to the lowest of them, first the higher ones
    and then the lower ones, until each node is linked to its component only.  Minima are
    taken before the shuffle and joined back, so a node with very many links is no problem.
    Each round is written below ``path``.
    """
    stars = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), f"{path}/0")
    before, done = None, 0
    while before != (state := tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())):
        before, done = state, done + 1
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        higher = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = higher.groupBy("a").agg(F.min("b").alias("low"))
        lower = higher.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = written(lower.union(lowest).distinct(), f"{path}/{done}")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())

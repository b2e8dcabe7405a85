"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node that can be reached, for all linked nodes.

    ``links`` has the integer columns ``a`` and ``b``. Every round ties a node's larger neighbours to the
    smallest node near it, then its smaller ones, so long chains shrink to stars in a logarithmic number of
    rounds, and no node's neighbours are ever gathered in one place. Each round is written to the
    checkpoint folder.
    """
    down = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while not _are_stars(down):
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        down = (larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
                .union(smallest.select("a", F.col("least").alias("b"))).distinct().checkpoint())
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _are_stars(down: DataFrame) -> bool:
    """Whether every node either has one smaller neighbour or only larger ones."""
    ends = down.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("low")).union(
        down.select(F.col("b"), F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("low").alias("low")).where("up > 1 OR up = 1 AND low = 1").isEmpty()

"""Ranking within groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def rank_within(df: DataFrame, partition: list[str], order: list[Column], name: str) -> DataFrame:
    """Add ``name``: rank within ``partition`` by ``order`` (ties share a rank and leave gaps).

    Run it on aggregated rows: the window sorts each partition in one task.
    """
    return df.withColumn(name, F.rank().over(Window.partitionBy(*partition).orderBy(*order)))


def min_magnitude(df: DataFrame, threshold: float = 1.0, column: str = "mag") -> DataFrame:
    """Rows whose magnitude is at least ``threshold`` (NULL magnitudes excluded)."""
    return df.where(F.col(column) >= F.lit(threshold))

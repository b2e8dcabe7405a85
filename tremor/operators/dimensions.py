"""Dimension tables: distinct natural keys with a deterministic surrogate key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tremor.functions.keys import surrogate_key


def build_dimension(df: DataFrame, columns: list[str], key_name: str) -> DataFrame:
    """Distinct combinations of ``columns`` (NULL is a value) with ``key_name`` = surrogate key.

    Distinct runs as a partial aggregation before the shuffle, so repeated
    combinations are reduced where they are read.
    """
    return df.select(*columns).distinct().select(surrogate_key(*columns).alias(key_name), *columns)

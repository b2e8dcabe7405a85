"""Data-quality rules. Each returns the violating rows; an empty result passes.

NULL passes every rule except :func:`not_null`. Rules never change or remove
the rows they check.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F


def not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, with their counts (partial counts before the shuffle)."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).count()
            .where(F.col("count") > 1).withColumnRenamed("count", "occurrences"))


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def in_range(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows outside the inclusive range ``[low, high]``."""
    return df.where(out_of_range(F.col(column), low, high))


def out_of_range(c: Column, low, high) -> Column:
    return (c < F.lit(low)) | (c > F.lit(high))


def accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def invalid_coordinates(c_lat: Column, c_lon: Column, c_depth: Column) -> Column:
    return ((c_lat < -90) | (c_lat > 90) | (c_lon < -180) | (c_lon > 180) | (c_depth < 0))


def null_columns(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per row and column whose value is NULL: ``(key, column_name)``, in one scan."""
    tags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (df.select(key, F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("column_name")))


def count_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Violations per row rule in one aggregation: rows ``(check_name, failures)``."""
    agg = df.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint")
                                           .alias("failures")) for n in rules]))
    return agg.select(stacked.alias("r")).select("r.*")

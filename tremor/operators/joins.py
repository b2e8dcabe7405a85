"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def join_null_safe(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where NULL matches NULL (NULL is a group value).

    Returns the left columns followed by the right's non-key columns. Spark
    plans ``<=>`` keys as a regular hash or sort-merge equi-join.
    """
    l, r = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in on]
    joined = l.join(r, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi", "leftanti", "leftsemi"):
        return joined
    extra = [c for c in right.columns if c not in on]
    return joined.select(*[F.col(f"_l.{c}") for c in left.columns], *[F.col(f"_r.{c}") for c in extra])

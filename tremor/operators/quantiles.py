"""Exact discrete quantiles per group without holding a group in memory.

The q-quantile of n values is the value at rank ceil(q * n) in ascending
order. A first pass counts values per coarse bucket and finds the bucket
holding that rank; a second pass counts distinct values only inside the
chosen bucket. Windows run over bucket counts and over one bucket's distinct
values, never over a whole group's rows, so a group holding a large share of
the data is still handled by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tremor.operators.joins import join_null_safe


def discrete_quantile(df: DataFrame, groups: list[str], value: str, q: float,
                      bucket_width: float, name: str = "quantile") -> DataFrame:
    """``groups + [name]``: the value at rank ceil(q * n) of each group (non-NULL values only)."""
    vals = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).alias("_v")) \
        .withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width)))
    buckets = vals.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*groups).orderBy("_b")
    whole = Window.partitionBy(*groups)
    ranked = (buckets
              .withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_n", F.sum("_c").over(whole))
              .withColumn("_k", F.ceil(F.col("_n") * F.lit(q)).cast("bigint"))
              .where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
              .select(*groups, "_b", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_r")))
    inside = join_null_safe(vals, ranked, [*groups, "_b"]) \
        .groupBy(*groups, "_v", "_r").agg(F.count(F.lit(1)).alias("_c"))
    w2 = Window.partitionBy(*groups).orderBy("_v")
    return (inside.withColumn("_cum", F.sum("_c").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
            .where((F.col("_cum") >= F.col("_r")) & (F.col("_cum") - F.col("_c") < F.col("_r")))
            .select(*groups, F.col("_v").alias(name)))

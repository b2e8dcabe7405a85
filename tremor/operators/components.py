"""Groups of things linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tremor.session import shared_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``group``, the smallest node reachable, for every node with a link.

    ``links`` has the columns ``a`` and ``b`` of one orderable type. In every round a node takes the
    smallest group among its neighbours and then that group's own group, so the distance covered doubles
    and long chains need few rounds. Each round is checkpointed.
    """
    shared_dir(links.sparkSession)
    one_way = links.where("a <> b").select("a", "b")
    pairs = one_way.union(one_way.select("b", "a")).distinct().checkpoint()
    groups = pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")) \
        .select("node", F.least("node", "near").alias("group"))
    while True:
        near = pairs.join(groups.withColumnRenamed("node", "b"), "b") \
            .groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near"))
        closer = groups.join(near, "node") \
            .select("node", F.col("group").alias("before"), F.least("group", "near").alias("group")).checkpoint()
        onward = closer.select(F.col("node").alias("group"), F.col("group").alias("onward"))
        moved = closer.join(onward, "group").select("node", "before", F.least("group", "onward").alias("group")).checkpoint()
        groups = moved.select("node", "group")
        if moved.where(F.col("group") < F.col("before")).isEmpty():
            return groups

"""Tables updated partition by partition through a manifest.

Layout under ``location``::

    data/batch=00000001/<layout>=<value>/part-*.parquet
    data/batch=00000002/...
    manifest/v00000001 ...      (versioned table: partition value -> batch)

A write puts the complete new rows of the touched partitions into a new
batch folder, then publishes a new manifest version that points those
partitions at the batch. Readers keep, for every partition, the rows of the
batch the newest manifest names, so they see the table before or after a
write, never a mix; untouched partitions are never rewritten, a partition
left without rows simply points at a batch holding none, and nothing is
deleted. The columns are kept beside them, in ``schema``, so a table without
rows can be read too. The manifest has one row per partition value, so its size is
bounded by the partitioning (days, months), not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tremor.sources import versioned


def _manifest(location: str) -> str:
    return f"{location.rstrip('/')}/manifest"


def _data(location: str) -> str:
    return f"{location.rstrip('/')}/data"


def _columns(location: str) -> str:
    return f"{location.rstrip('/')}/schema"


def exists(spark: SparkSession, location: str) -> bool:
    return versioned.exists(spark, _manifest(location))


def write(rows: DataFrame, touched: DataFrame, location: str, key: str, layout: str | None = None) -> int:
    """Replace the partitions listed in ``touched`` (one column ``key``) by ``rows``.

    ``rows`` holds every row of those partitions after the change and has the
    column ``key`` (never NULL). ``layout`` is the column the batch folder is
    partitioned by on disk (``key`` itself by default, or a coarser one).
    """
    spark = rows.sparkSession
    # A write that stopped before its manifest left a batch folder behind; take a number above it.
    batch = max(versioned.begin(spark, _manifest(location)), versioned.next_folder(spark, _data(location), "batch="))
    folder = layout or key
    versioned.create_if_absent(spark, _columns(location), rows.schema)
    # Rebalance lets adaptive execution split a heavy partition and merge
    # small ones, so each folder gets few, evenly sized files.
    (rows.hint("rebalance", folder).sortWithinPartitions(folder, key)
     .write.mode("errorifexists").partitionBy(folder)
     .parquet(f"{_data(location)}/batch={batch:08d}"))
    entries = touched.select(key).distinct().withColumn("batch", F.lit(batch))
    if exists(spark, location):
        kept = versioned.read(spark, _manifest(location)).join(touched.select(key), key, "left_anti")
        entries = kept.unionByName(entries)
    versioned.write(entries.coalesce(1), _manifest(location))
    return batch


def read(spark: SparkSession, location: str, key: str, layout: str | None = None,
         only: DataFrame | None = None) -> DataFrame:
    """Current rows: for every partition, the rows of the batch the manifest names.

    Only the folders of batches that still hold current partitions are opened. With ``only`` (one
    column ``key``) the result, and the scan, are limited to those partitions.
    """
    manifest = versioned.read(spark, _manifest(location))
    # One manifest row per partition value: bounded by the partitioning.
    live = manifest.collect()
    chosen = live
    if only is not None:
        wanted = {row[key] for row in manifest.join(only, key, "left_semi").collect()}
        chosen = [row for row in live if row[key] in wanted]
    folders = sorted({row["batch"] for row in chosen})
    columns = versioned.read(spark, _columns(location)).schema
    if not folders:
        empty = spark.createDataFrame([], columns)
        return empty.drop(layout) if layout and layout != key else empty
    # A batch that left its partitions without rows has no files to take the columns from.
    data = spark.read.schema(T.StructType([*columns, T.StructField("batch", T.IntegerType())])).option("basePath", _data(location)) \
        .parquet(*[f"{_data(location)}/batch={batch:08d}" for batch in folders])
    if only is not None:
        data = data.where(F.col(key).isin([row[key] for row in chosen]))
    current = data.join(F.broadcast(manifest), [key, "batch"], "left_semi").drop("batch")
    if layout and layout != key:
        current = current.drop(layout)
    return current

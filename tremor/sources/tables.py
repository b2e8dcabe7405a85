"""Access to the input tables of a run.

A run reads its tables from one folder holding ``<name>.parquet`` (a file or
a folder of part files). Reads never infer: each table has a declared schema
where the library depends on column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremor.schemas import FEED_PAGE_SCHEMA, RAW_SCHEMA, SITE_SCHEMA, SNAPSHOT_SCHEMA

DECLARED = {
    "quake_snapshots": SNAPSHOT_SCHEMA,
    "raw_quakes": RAW_SCHEMA,
    "feed_pages": FEED_PAGE_SCHEMA,
    "sites": SITE_SCHEMA,
}


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Scan one input table; column pruning and filters reach the Parquet reader."""
    schema = DECLARED.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables, name))


def raw_quakes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "raw_quakes")


def quake_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "quake_snapshots")


def feed_pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "feed_pages")


def sites(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "sites")


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy row work at least one partition per core.

    A scan already split into many partitions is returned unchanged; a scan
    of few large files is redistributed round-robin before the work.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)

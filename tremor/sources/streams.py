"""Streaming sources over table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremor.schemas import SNAPSHOT_SCHEMA
from tremor.sources.tables import table_path


def _stream_path(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # A file source needs a folder or a glob; a single-file table is read by glob.
    return path if fs.exists(p) and fs.getFileStatus(p).isDirectory() else path + "*"


def snapshot_stream(spark: SparkSession, tables_dir: str | None = None, path: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The fetched snapshots as a stream, read with the declared schema."""
    source = path or table_path(tables_dir, "quake_snapshots")
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, source))

"""Tables replaced atomically by writing numbered versions.

Parquet has no transactions and a table cannot be overwritten while a job
reads it. A versioned table therefore lives in a folder of numbered versions
``v00000001, v00000002, ...``; each version is written completely by Spark's
committer, which marks it with ``_SUCCESS``. Readers take the highest version
that has the marker, so they see the old table or the new one, never a mix,
and a failed write leaves the previous version readable. One writer per table
is assumed, as with the daily batch and the single streaming query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PREFIX = "v"


def _fs(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def _versions(spark: SparkSession, location: str) -> list[tuple[int, bool]]:
    fs, path, jvm = _fs(spark, location)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[1:].isdigit():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(name[1:]), done))
    return sorted(found)


def version_path(location: str, version: int) -> str:
    return f"{location.rstrip('/')}/{_PREFIX}{version:08d}"


def current_version(spark: SparkSession, location: str) -> int | None:
    """Number of the newest complete version, or None when the table has none."""
    complete = [v for v, done in _versions(spark, location) if done]
    return complete[-1] if complete else None


def exists(spark: SparkSession, location: str) -> bool:
    return current_version(spark, location) is not None


def read(spark: SparkSession, location: str, schema: StructType | None = None) -> DataFrame:
    """The newest complete version; an empty table of ``schema`` when there is none."""
    version = current_version(spark, location)
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"no complete version under {location}")
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version_path(location, version))


def write(df: DataFrame, location: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as the next version and return its number."""
    spark = df.sparkSession
    existing = _versions(spark, location)
    version = (existing[-1][0] + 1) if existing else 1
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(location, version))
    return version


def create_if_absent(spark: SparkSession, location: str, schema: StructType) -> None:
    """Create an empty first version with ``schema`` when the table has none."""
    if not exists(spark, location):
        write(spark.createDataFrame([], schema).coalesce(1), location)


def next_folder(spark: SparkSession, location: str, prefix: str) -> int:
    """One more than the highest number among the folders ``<prefix><number>``, finished or not."""
    fs, path, _ = _fs(spark, location)
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return max([int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)], default=0) + 1


def begin(spark: SparkSession, location: str) -> int:
    """Number of the next version, for a build that writes several tables into it."""
    existing = _versions(spark, location)
    return (existing[-1][0] + 1) if existing else 1


def commit(spark: SparkSession, location: str, version: int) -> None:
    """Mark a multi-table version complete; readers see it from now on."""
    fs, _, jvm = _fs(spark, location)
    marker = jvm.org.apache.hadoop.fs.Path(version_path(location, version), "_SUCCESS")
    fs.create(marker, False).close()


def write_part(df: DataFrame, location: str, part: int) -> None:
    """Write one numbered part (e.g. a micro-batch) as its own versioned table.

    A replayed part writes a new version of the same part, so readers see it
    once; nothing is deleted.
    """
    write(df, f"{location.rstrip('/')}/part={part:08d}")


def read_parts(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Union of the current version of every part under ``location``."""
    fs, path, _ = _fs(spark, location)
    paths = []
    if fs.exists(path):
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("part="):
                version = current_version(spark, status.getPath().toString())
                if version is not None:
                    paths.append(version_path(status.getPath().toString(), version))
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def materialize(df: DataFrame, warehouse: str, layer: str, name: str) -> DataFrame:
    """Replace table ``name`` of ``layer`` (raw, staging, marts) under ``warehouse``; returns it read back."""
    location = f"{warehouse.rstrip('/')}/{layer}/{name}"
    write(df, location)
    return read(df.sparkSession, location)

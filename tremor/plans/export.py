"""Copies and exports of the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tremor.plans import incremental
from tremor.plans.snapshots import last_fetched, same_value, snapshot_batch
from tremor.schemas import RAW_COLUMNS, RAW_SCHEMA
from tremor.session import run_dir
from tremor.sources import geojson, partitioned, tables, versioned


def replicate(raw: DataFrame, location: str) -> DataFrame:
    """Full-refresh copy of ``raw`` as a new version at ``location``; returns the replica.

    Readers of the replica see the previous or the new copy, never a mix.
    """
    versioned.write(raw.select(*RAW_SCHEMA.names), location)
    return versioned.read(raw.sparkSession, location, RAW_SCHEMA)


def replicate_raw(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Copy the raw table to the warehouse location as a full refresh."""
    return replicate(tables.raw_quakes(spark, tables_dir), location or run_dir(spark, "replica"))


def sync_changes(batch: DataFrame, location: str) -> DataFrame:
    """Bring the warehouse copy at ``location`` up to date with a batch of raw rows, one per id.

    Only rows that are new or differ are moved. Returns one row per such id: ``change`` (inserted or
    updated), the columns that differ and those among them that lost their value, in alphabetical order.
    Syncing the same batch again moves nothing.
    """
    spark = batch.sparkSession
    stored = incremental.read_state(spark, location).select("id", F.struct(*RAW_COLUMNS).alias("old")) \
        .join(batch.select("id"), "id", "left_semi")
    paired = batch.select("id", F.struct(*RAW_COLUMNS).alias("new")).join(stored, "id", "left")
    old, new, known = F.col("old"), F.col("new"), F.col("old").isNotNull()
    names = sorted(RAW_COLUMNS[1:])
    differing = F.array_compact(F.array(*[F.when(known & ~same_value(old, new, n), n) for n in names]))
    cleared = F.array_compact(F.array(*[F.when(old[n].isNotNull() & new[n].isNull(), n) for n in names]))
    changes = paired.select("id", F.when(known, "updated").otherwise("inserted").alias("change"),
                            differing.alias("changed_columns"), cleared.alias("cleared_columns"), "new") \
        .where("change = 'inserted' OR size(changed_columns) > 0")
    versioned.write(changes, f"{location}/changes")
    changes = versioned.read(spark, f"{location}/changes")
    incremental.upsert_state(location, changes.select("new.*"))
    return changes.drop("new")


def sync_warehouse_changes(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Copy the raw table to the warehouse if it is not there, then move only what the snapshots change."""
    copy = location or run_dir(spark, "warehouse")
    if not partitioned.exists(spark, copy):
        incremental.create_state(tables.raw_quakes(spark, tables_dir), copy)
    return sync_changes(snapshot_batch(tables.quake_snapshots(spark, tables_dir), last_fetched()), copy)


def export_geojson(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the raw table as GeoJSON features per UTC day and read the export back, flattened."""
    target = path or run_dir(spark, "geojson")
    geojson.write_features(tables.raw_quakes(spark, tables_dir), target)
    back = geojson.read_features(spark, target)
    return back.select("id", F.col("properties.mag").alias("mag"), F.col("properties.time").alias("time"),
                       F.col("properties.updated").alias("updated"), F.col("properties.net").alias("net"),
                       F.col("properties.code").alias("code"), F.col("properties.magType").alias("magtype"),
                       F.col("geometry.coordinates").alias("coordinates"))

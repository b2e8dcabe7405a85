"""An analysis catalogue with one row per seismic event.

Several networks report the same event under their own ids and list each other's ids. Reports that share
an id, directly or through further reports, are one event. Withdrawn reports still link others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tremor.functions.coordinates import DEPTH, LATITUDE, LONGITUDE, coordinate, parse_coordinates
from tremor.functions.time import epoch_millis_to_ntz
from tremor.operators.components import linked_groups
from tremor.plans.analytics import trimmed_lower
from tremor.sources import tables

EVENT_COLUMNS = ["id", "mag", "status", "event_time", "latitude", "longitude", "depth"]


def unify_reports(raw: DataFrame) -> DataFrame:
    """One row per event that has a report not withdrawn, taken from its newest such report.

    ``aliases`` holds all other ids of the event, ``reports`` and ``withdrawn`` count its rows. A null
    ``updated`` is older than any other; ties go to the smallest id.
    """
    listed = F.transform(F.split(F.coalesce("ids", F.lit("")), ","), lambda name: F.trim(name))
    names = F.array_distinct(F.concat(F.array("id"), F.filter(listed, lambda name: name != "")))
    groups = linked_groups(raw.select(F.col("id").alias("a"), F.explode(names).alias("b")))
    place = parse_coordinates("coordinates")
    rows = raw.select(
        "id", "mag", "status", "updated", epoch_millis_to_ntz("time").alias("event_time"),
        coordinate(place, LATITUDE).alias("latitude"), coordinate(place, LONGITUDE).alias("longitude"),
        coordinate(place, DEPTH).alias("depth"), names.alias("names"),
        F.coalesce(trimmed_lower("status") == "deleted", F.lit(False)).alias("gone")) \
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
    newest_first = F.struct(F.col("updated").isNull().alias("undated"), (-F.col("updated")).alias("age"), *EVENT_COLUMNS)
    events = rows.groupBy(F.coalesce("group", "id").alias("event")).agg(
        F.min(F.when(~F.col("gone"), newest_first)).alias("best"),
        F.count_if(~F.col("gone")).alias("reports"), F.count_if("gone").alias("withdrawn"),
        F.flatten(F.collect_set("names")).alias("names"))
    aliases = F.array_sort(F.array_except("names", F.array("best.id")))
    return events.where("reports > 0").select(
        "best.id", aliases.alias("aliases"), "reports", "withdrawn", *[f"best.{c}" for c in EVENT_COLUMNS[1:]])


def unified_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table as one row per event, without withdrawn reports."""
    return unify_reports(tables.raw_quakes(spark, tables_dir))

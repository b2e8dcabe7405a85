"""How published monthly figures change while reports keep coming in.

The figures of an event month are published at the start of each of the following months, from what the
feed had delivered by then. Comparing the publications shows how far a first figure can be trusted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tremor.functions.time import epoch_millis_to_ntz, month_start, utc_date_of_instant
from tremor.plans.snapshots import with_properties
from tremor.sources import tables

PUBLICATIONS = 6


def figures_by_publication(snap: DataFrame, year: int = 2024) -> DataFrame:
    """One row per month of ``year`` and publication, with the figures as known then and what changed since the last.

    Per event and publication only the row fetched last before it counts. An event with many rows is first
    reduced to one row for each month of fetching, so the windows see few rows of each event.
    """
    first, last = dt.date(year, 2, 1), dt.date(year + 1, PUBLICATIONS, 1)
    props, step = F.col("properties"), F.expr("interval 1 month")
    known = (with_properties(snap)
             .select("id", F.greatest(F.add_months(month_start(utc_date_of_instant("fetched_at")), 1), F.lit(first)).alias("known_from"),
                     F.struct("fetched_at", "fetch_id", props["time"].alias("time"), props["mag"].alias("mag"),
                              F.lower(F.trim(props["status"])).alias("status")).alias("row"))
             .where(F.col("known_from") <= F.lit(last))
             .groupBy("id", "known_from").agg(F.max("row").alias("row"))
             .withColumn("replaced", F.lead("known_from").over(Window.partitionBy("id").orderBy("known_from"))))
    counted = (known.where(F.col("row.mag").between(-2, 10) & ~F.col("row.status").eqNullSafe("deleted"))
               .select("id", "known_from", "replaced", "row.mag", "row.status",
                       month_start(epoch_millis_to_ntz("row.time")).alias("event_month"))
               .where(F.year("event_month") == year)
               .withColumn("start", F.greatest("known_from", F.add_months("event_month", 1)))
               .withColumn("end", F.least(F.add_months("replaced", -1), F.add_months("event_month", PUBLICATIONS)))
               .where("start <= end")
               .select("id", "event_month", "mag", "status", F.explode(F.sequence("start", "end", step)).alias("published")))
    same_event = Window.partitionBy("id", "event_month").orderBy("published")
    stayed = F.lag("published").over(same_event).eqNullSafe(F.add_months("published", -1))
    stays = F.lead("published").over(same_event).eqNullSafe(F.add_months("published", 1))
    figures = (counted.withColumns({"stayed": stayed, "stays": stays}).groupBy("event_month", "published").agg(
        F.count("*").alias("events"), F.count_if(F.col("status") == "reviewed").alias("reviewed"), F.avg("mag").alias("mean_magnitude"),
        F.max("mag").alias("max_magnitude"), F.count_if(~F.col("stayed")).alias("added"), F.count_if(~F.col("stays")).alias("leaving")))
    months = (snap.sparkSession.range(1)
              .select(F.explode(F.sequence(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 1)), step)).alias("event_month"))
              .select("event_month", F.explode(F.sequence(
                  F.add_months("event_month", 1), F.add_months("event_month", PUBLICATIONS), step)).alias("published")))
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    left = F.lag("leaving").over(Window.partitionBy("event_month").orderBy("published"))
    return (months.join(figures, ["event_month", "published"], "left").withColumn("removed", left)
            .select("event_month", "published", count("events"), count("reviewed"), "mean_magnitude", "max_magnitude",
                    count("added"), count("removed")))


def published_figures_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The figures of every month of 2024 as known at the start of each of the six months after it."""
    return figures_by_publication(tables.quake_snapshots(spark, tables_dir))

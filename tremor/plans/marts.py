"""The warehouse models: staging, dimensions, event fact and daily statistics.

Dependency order::

    raw_quakes -> stg_quakes -> dim_location, dim_source
    stg_quakes -> fact_quakes -> daily_location_stats -> most_active_locations
    run date   -> dim_date

Foreign keys of the fact are computed with the same key function as the
dimensions instead of joining them: the dimensions are built from the same
staging rows and grow with the data (a source is one event), so two
shuffle joins of fact-sized tables are replaced by one projection. The join
form, :func:`fact_by_lookup`, is kept as the definition and tested against.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tremor.functions.calendar import calendar_attributes, date_spine
from tremor.functions.coordinates import (
    DEPTH, LATITUDE, LONGITUDE, coordinate, normalize_zero, parse_coordinates,
)
from tremor.functions.keys import surrogate_key
from tremor.functions.numeric import exact_decimal, risk_index, round_half_up, rounded_average
from tremor.functions.time import epoch_millis_to_ntz
from tremor.operators.dimensions import build_dimension
from tremor.sources import tables, versioned
from tremor.session import run_dir

STG_COLUMNS = [
    "id", "title", "mag", "place", "event_time", "updated_time", "tsunami", "sig", "net", "code",
    "magtype", "type", "status", "longitude", "latitude", "depth", "inserted_at",
]
FACT_COLUMNS = [
    "id", "title", "magnitude", "significance", "tsunami_caused", "risk_index", "location_id",
    "source_id", "event_time",
]
DAILY_COLUMNS = [
    "event_date", "latitude", "longitude", "depth", "event_count", "avg_magnitude", "max_magnitude",
    "min_magnitude", "total_significance", "tsunami_events", "daily_location_rank", "activity_score",
]
LOCATION_KEY = ["latitude", "longitude", "depth"]
SOURCE_KEY = ["net", "code"]

CALENDAR_START = dt.date(2000, 1, 1)


# ---------------------------------------------------------------- staging

def stg_quakes_from(raw: DataFrame) -> DataFrame:
    """Type times and split coordinates; no filter, no deduplication."""
    parsed = raw.withColumn("_xyz", parse_coordinates("coordinates"))
    return parsed.select(
        "id", "title", "mag", "place",
        epoch_millis_to_ntz("time").alias("event_time"),
        epoch_millis_to_ntz("updated").alias("updated_time"),
        "tsunami", "sig", "net", "code", "magtype", "type", "status",
        coordinate("_xyz", LONGITUDE).alias("longitude"),
        coordinate("_xyz", LATITUDE).alias("latitude"),
        coordinate("_xyz", DEPTH).alias("depth"),
        "inserted_at",
    )


def _normalized_location(df: DataFrame) -> DataFrame:
    return df.withColumns({c: normalize_zero(c) for c in LOCATION_KEY})


def location_key() -> F.Column:
    return surrogate_key(*LOCATION_KEY)


def source_key() -> F.Column:
    return surrogate_key(*SOURCE_KEY)


# ---------------------------------------------------------------- dimensions

def dim_location_from(stg: DataFrame) -> DataFrame:
    """Every distinct (latitude, longitude, depth), the all-NULL triple included; -0.0 is 0.0."""
    return build_dimension(_normalized_location(stg.select(*LOCATION_KEY)), LOCATION_KEY, "location_id")


def dim_source_from(stg: DataFrame) -> DataFrame:
    """Every distinct (net, code); text compared exactly."""
    return build_dimension(stg, SOURCE_KEY, "source_id")


# ---------------------------------------------------------------- fact

def fact_with_location(stg: DataFrame) -> DataFrame:
    """Fact rows plus their (normalised) coordinates, which the daily statistics group by."""
    f = _normalized_location(stg.where(F.col("mag").isNotNull() & F.col("id").isNotNull()))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("depth").isNotNull()
    sourced = F.col("net").isNotNull() & F.col("code").isNotNull()
    return f.select(
        "id", "title",
        F.col("mag").alias("magnitude"),
        F.col("sig").alias("significance"),
        F.col("tsunami").alias("tsunami_caused"),
        risk_index("mag", "sig").alias("risk_index"),
        F.when(located, location_key()).alias("location_id"),
        F.when(sourced, source_key()).alias("source_id"),
        "event_time",
        "net",
        *[F.when(located, F.col(c)).alias(c) for c in LOCATION_KEY],
    )


def fact_quakes_from(stg: DataFrame) -> DataFrame:
    """One row per staged event with a magnitude, with risk index and dimension keys."""
    return fact_with_location(stg).select(*FACT_COLUMNS)


def fact_by_lookup(stg: DataFrame, dim_location: DataFrame, dim_source: DataFrame) -> DataFrame:
    """The fact by left joins on the dimensions' natural keys (NULL never matches)."""
    f = _normalized_location(stg.where(F.col("mag").isNotNull() & F.col("id").isNotNull())).alias("e")
    loc = dim_location.alias("l")
    src = dim_source.alias("s")
    joined = (f.join(loc, [F.col(f"e.{c}") == F.col(f"l.{c}") for c in LOCATION_KEY], "left")
               .join(src, [F.col(f"e.{c}") == F.col(f"s.{c}") for c in SOURCE_KEY], "left"))
    return joined.select(
        F.col("e.id").alias("id"), F.col("e.title").alias("title"),
        F.col("e.mag").alias("magnitude"), F.col("e.sig").alias("significance"),
        F.col("e.tsunami").alias("tsunami_caused"),
        risk_index(F.col("e.mag"), F.col("e.sig")).alias("risk_index"),
        F.col("l.location_id").alias("location_id"), F.col("s.source_id").alias("source_id"),
        F.col("e.event_time").alias("event_time"),
    )


# ---------------------------------------------------------------- daily statistics

def daily_stats_unordered(located_fact: DataFrame) -> DataFrame:
    """Daily statistics per (UTC day, location) without the final sort.

    ``located_fact`` has id, magnitude, significance, tsunami_caused,
    event_time and the location triple (all NULL when the event has no
    location). Partial aggregation happens before the shuffle, so a location
    holding a large share of the events does not concentrate raw rows in one
    task; the rank window then shuffles only the aggregated rows by day.
    """
    f = located_fact.where(F.col("magnitude").isNotNull() & F.col("event_time").isNotNull())
    agg = (f.groupBy(F.col("event_time").cast("date").alias("event_date"), *LOCATION_KEY)
            .agg(F.count("id").alias("event_count"),
                 F.sum(exact_decimal("magnitude")).alias("_mag_sum"),
                 F.max("magnitude").alias("max_magnitude"),
                 F.min("magnitude").alias("min_magnitude"),
                 F.sum("significance").alias("total_significance"),
                 F.sum("tsunami_caused").alias("tsunami_events")))
    by_day = Window.partitionBy("event_date").orderBy(F.desc("event_count"))
    return agg.select(
        "event_date", *LOCATION_KEY, "event_count",
        rounded_average(F.col("_mag_sum"), F.col("event_count"), 3).alias("avg_magnitude"),
        "max_magnitude", "min_magnitude",
        F.col("total_significance").cast("bigint").alias("total_significance"),
        F.col("tsunami_events").cast("bigint").alias("tsunami_events"),
        F.rank().over(by_day).alias("daily_location_rank"),
        round_half_up(F.col("_mag_sum"), 2).alias("activity_score"),
    )


def order_daily(stats: DataFrame) -> DataFrame:
    return stats.orderBy(F.desc("event_date"), F.desc("activity_score"))


def daily_location_stats_from(stg: DataFrame) -> DataFrame:
    return order_daily(daily_stats_unordered(fact_with_location(stg)))


def most_active_from(daily: DataFrame, top: int = 3) -> DataFrame:
    """Locations ranked at most ``top`` each day, with their share of the day's events."""
    day = Window.partitionBy("event_date")
    return (daily.withColumn("_day_total", F.sum("event_count").over(day))
            .where(F.col("daily_location_rank") <= top)
            .select("event_date", *LOCATION_KEY, "event_count", "daily_location_rank",
                    (F.col("event_count") / F.col("_day_total")).alias("day_share")))


# ---------------------------------------------------------------- calendar

def dim_date_from(spark: SparkSession, as_of: dt.date, start: dt.date = CALENDAR_START) -> DataFrame:
    """One row per day in ``[start, as_of)`` with calendar attributes."""
    return calendar_attributes(date_spine(spark, start, as_of))


# ---------------------------------------------------------------- build

MODEL_NAMES = ["stg_quakes", "dim_date", "dim_location", "dim_source", "fact_quakes",
               "daily_location_stats"]


def build_marts(raw: DataFrame, as_of: dt.date, location: str) -> dict[str, DataFrame]:
    """Rebuild all six models as one new version under ``location``.

    Staging is written first and read back, so every mart scans the staged
    Parquet once instead of re-parsing the raw table. Models that do not
    depend on each other are written by concurrent Spark jobs. The build
    becomes visible only when the version's completion marker is written; a
    failed build leaves the previous version as the current one.
    """
    spark = raw.sparkSession
    version = versioned.begin(spark, location)
    base = versioned.version_path(location, version)

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    def write_all(jobs: dict[str, DataFrame]) -> dict[str, DataFrame]:
        with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
            futures = {name: pool.submit(write, name, df) for name, df in jobs.items()}
            return {name: f.result() for name, f in futures.items()}

    stg = write("stg_quakes", stg_quakes_from(raw))
    out = {"stg_quakes": stg}
    out.update(write_all({"dim_date": dim_date_from(spark, as_of), "dim_location": dim_location_from(stg),
                          "dim_source": dim_source_from(stg), "_fact_located": fact_with_location(stg)}))
    located = out.pop("_fact_located")
    out.update(write_all({"fact_quakes": located.select(*FACT_COLUMNS),
                          "daily_location_stats": order_daily(daily_stats_unordered(located))}))
    versioned.commit(spark, location, version)
    return out


def read_marts(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The models of the newest complete build under ``location``."""
    version = versioned.current_version(spark, location)
    if version is None:
        raise FileNotFoundError(f"no complete build under {location}")
    base = versioned.version_path(location, version)
    return {name: spark.read.parquet(f"{base}/{name}") for name in MODEL_NAMES}


def model_row_counts(spark: SparkSession, models: dict[str, DataFrame]) -> DataFrame:
    rows = [(name, int(models[name].count())) for name in MODEL_NAMES]
    return spark.createDataFrame(rows, "model string, row_count bigint")


# ---------------------------------------------------------------- jobs

def stg_quakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging model of the raw table."""
    return stg_quakes_from(tables.raw_quakes(spark, tables_dir))


def dim_location(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Location dimension, written as a table and read back."""
    df = dim_location_from(stg_quakes(spark, tables_dir))
    return _write_and_read(spark, df, location or run_dir(spark, "dim_location"))


def dim_source(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Source dimension, written as a table and read back."""
    df = dim_source_from(stg_quakes(spark, tables_dir))
    return _write_and_read(spark, df, location or run_dir(spark, "dim_source"))


def fact_quakes(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Event fact, written as a table and read back."""
    df = fact_quakes_from(stg_quakes(spark, tables_dir))
    return _write_and_read(spark, df, location or run_dir(spark, "fact_quakes"))


def daily_location_stats(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Ranked daily location statistics, written in report order and read back."""
    df = daily_location_stats_from(stg_quakes(spark, tables_dir))
    return _write_and_read(spark, df, location or run_dir(spark, "daily_location_stats"))


def dim_date(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, location: str | None = None) -> DataFrame:
    """Calendar dimension up to ``as_of`` (by default the day of the newest event version), written and read back."""
    if as_of is None:
        newest = tables.raw_quakes(spark, tables_dir).agg(F.max("updated").alias("millis"))
        as_of = newest.select(epoch_millis_to_ntz("millis").cast("date")).first()[0] or CALENDAR_START
    return _write_and_read(spark, dim_date_from(spark, as_of), location or run_dir(spark, "dim_date"))


def most_active_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three locations of each day by event count, ties included."""
    stats = daily_stats_unordered(fact_with_location(stg_quakes(spark, tables_dir)))
    return most_active_from(stats)


def build_marts_job(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 6, 1),
                    location: str | None = None) -> DataFrame:
    """Rebuild the six models from the raw table and report rows written per model."""
    target = location or run_dir(spark, "marts")
    models = build_marts(tables.raw_quakes(spark, tables_dir), as_of, target)
    return model_row_counts(spark, models)


def _write_and_read(spark: SparkSession, df: DataFrame, location: str) -> DataFrame:
    """Replace the table at ``location`` by a new version."""
    versioned.write(df, location)
    return versioned.read(spark, location)

"""Data-quality checks on the raw table and the warehouse models.

Each ``check_*`` job returns the violating rows of one rule. The quality
report runs all 29 rules over a fresh build of the models and returns one row
per rule with its failure count; it never raises, the caller decides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tremor.functions.time import instant_to_utc_ntz
from tremor.operators import quality as Q
from tremor.plans import marts as M
from tremor.session import run_dir
from tremor.sources import tables

FACT_NOT_NULL = ["id", "magnitude", "significance", "risk_index", "location_id", "source_id",
                 "event_time"]
DAILY_NOT_NULL = ["event_date", "latitude", "longitude", "event_count", "avg_magnitude",
                  "activity_score"]

MAGNITUDE_RANGE = (-2, 10)
SIGNIFICANCE_RANGE = (0, 1000)
TSUNAMI_FLAGS = (0, 1)


def _wall_clock(ts: dt.datetime):
    """A UTC wall-clock time as ``timestamp_ntz``, independent of session and process time zones."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.fact_quakes_from(M.stg_quakes(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per fact row and not-null column that is NULL: (id, column_name)."""
    return Q.null_columns(_fact(spark, tables_dir), "id", FACT_NOT_NULL)


def check_unique_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids seen more than once when the snapshot ids are appended to the raw table."""
    raw_ids = tables.raw_quakes(spark, tables_dir).select("id")
    snap_ids = tables.quake_snapshots(spark, tables_dir).select("id")
    return Q.unique(raw_ids.unionByName(snap_ids), "id")


def check_orphan_keys(spark: SparkSession, tables_dir: str, dropped_net: str = "kb") -> DataFrame:
    """Fact keys missing from their dimension after one network's sources are removed."""
    stg = M.stg_quakes(spark, tables_dir)
    fact = M.fact_quakes_from(stg)
    dim_location = M.dim_location_from(stg)
    dim_source = M.dim_source_from(stg).where(~F.col("net").eqNullSafe(F.lit(dropped_net)))
    loc = Q.relationships(fact, "location_id", dim_location, "location_id") \
        .select("id", F.lit("location_id").alias("key_name"))
    src = Q.relationships(fact, "source_id", dim_source, "source_id") \
        .select("id", F.lit("source_id").alias("key_name"))
    return loc.unionByName(src)


def check_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations outside latitude [-90, 90], longitude [-180, 180] or below the surface."""
    dim = M.dim_location_from(M.stg_quakes(spark, tables_dir))
    return dim.where(Q.invalid_coordinates(F.col("latitude"), F.col("longitude"), F.col("depth")))


def check_magnitude_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.in_range(_fact(spark, tables_dir), "magnitude", *MAGNITUDE_RANGE).select("id", "magnitude")


def check_significance_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.in_range(_fact(spark, tables_dir), "significance", *SIGNIFICANCE_RANGE) \
        .select("id", "significance")


def check_future_events(spark: SparkSession, tables_dir: str,
                        as_of: dt.datetime | None = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Fact events later than ``as_of`` (UTC wall-clock); the current time when None."""
    limit = _wall_clock(as_of) if as_of else instant_to_utc_ntz(F.current_timestamp())
    return _fact(spark, tables_dir).where(F.col("event_time") > limit).select("id", "event_time")


def check_tsunami_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.accepted_values(_fact(spark, tables_dir), "tsunami_caused", TSUNAMI_FLAGS) \
        .select("id", "tsunami_caused")


def quality_report_from(raw: DataFrame, models: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """All 29 rules as ``(table_name, check_name, failures, passed)``.

    Row rules of one table share one aggregation; uniqueness is a partial
    count per value; relationships are anti-joins against the dimensions.
    """
    fact = models["fact_quakes"]
    loc, src = models["dim_location"], models["dim_source"]
    parts: list[DataFrame] = []

    def rows(table: str, df: DataFrame, rules: dict) -> None:
        parts.append(Q.count_rules(df, rules).select(F.lit(table).alias("table_name"), "*"))

    def scalar(table: str, check: str, violating: DataFrame) -> None:
        parts.append(violating.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                     .select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                             "failures"))

    rows("raw_quakes", raw, {"not_null_id": F.col("id").isNull()})
    scalar("raw_quakes", "unique_id", Q.unique(raw, "id"))
    rows("dim_date", models["dim_date"], {"not_null_date_day": F.col("date_day").isNull()})
    scalar("dim_date", "unique_date_day", Q.unique(models["dim_date"], "date_day"))
    rows("dim_location", loc, {
        "not_null_location_id": F.col("location_id").isNull(),
        "valid_coordinates": F.coalesce(Q.invalid_coordinates(
            F.col("latitude"), F.col("longitude"), F.col("depth")), F.lit(False)),
    })
    scalar("dim_location", "unique_location_id", Q.unique(loc, "location_id"))
    rows("dim_source", src, {"not_null_source_id": F.col("source_id").isNull()})
    scalar("dim_source", "unique_source_id", Q.unique(src, "source_id"))
    limit = _wall_clock(as_of)
    fact_rules = {f"not_null_{c}": F.col(c).isNull() for c in FACT_NOT_NULL}
    fact_rules.update({
        "magnitude_in_range": F.coalesce(Q.out_of_range(F.col("magnitude"), *MAGNITUDE_RANGE), F.lit(False)),
        "significance_in_range": F.coalesce(Q.out_of_range(F.col("significance"), *SIGNIFICANCE_RANGE),
                                            F.lit(False)),
        "no_future_events": F.coalesce(F.col("event_time") > limit, F.lit(False)),
        "tsunami_flag_binary": F.col("tsunami_caused").isNotNull()
        & ~F.col("tsunami_caused").isin(list(TSUNAMI_FLAGS)),
    })
    rows("fact_quakes", fact, fact_rules)
    scalar("fact_quakes", "unique_id", Q.unique(fact, "id"))
    scalar("fact_quakes", "relationships_location_id",
           Q.relationships(fact, "location_id", loc, "location_id"))
    scalar("fact_quakes", "relationships_source_id", Q.relationships(fact, "source_id", src, "source_id"))
    rows("daily_location_stats", models["daily_location_stats"],
         {f"not_null_{c}": F.col(c).isNull() for c in DAILY_NOT_NULL})
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)


def quality_report(spark: SparkSession, tables_dir: str,
                   as_of: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Build the models (as of ``as_of``) and run all 29 checks on them."""
    raw = tables.raw_quakes(spark, tables_dir)
    models = M.build_marts(raw, as_of.date(), run_dir(spark, "quality-marts"))
    return quality_report_from(raw, models, as_of)

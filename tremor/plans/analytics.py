"""Seismological and operational reports over the raw table.

Every report is a scan of the raw table (or its staging) with pushed-down
filters, a partial aggregation before the shuffle, and at most a window over
already-aggregated rows. Grid cells are whole degrees: ``floor`` of the
coordinate, or of the coordinate divided by the cell size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tremor.functions.coordinates import DEPTH, coordinate, normalize_zero, parse_coordinates
from tremor.functions.numeric import decimal_floor_step
from tremor.functions.text import normalize_label, split_list
from tremor.functions.time import epoch_millis_to_ntz, month_start
from tremor.operators.joins import join_null_safe
from tremor.operators.sequences import gap_sequences
from tremor.plans import marts as M
from tremor.sources import tables

LOG10_E = 0.4342944819032518


def _stg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.stg_quakes(spark, tables_dir)


def valid_position() -> Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    return lat.between(-90, 90) & lon.between(-180, 180)


def valid_magnitude() -> Column:
    return F.col("mag").between(-2, 10)


def trimmed_lower(c: str) -> Column:
    """Trim white space at both ends and lower-case, keeping inner spacing."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def cell(c: str, size: int) -> Column:
    return (F.floor(F.col(c) / F.lit(size)) * F.lit(size)).cast("int")


def utc_date_of_millis(c: str) -> Column:
    return epoch_millis_to_ntz(c).cast("date")


# ---------------------------------------------------------------- grid reports

def region_hit_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per one-degree cell, ranked by count over all cells."""
    ev = _stg(spark, tables_dir).where(F.col("mag").isNotNull() & valid_position())
    cells = ev.groupBy(cell("latitude", 1).alias("cell_lat"), cell("longitude", 1).alias("cell_lon")) \
        .agg(F.count(F.lit(1)).alias("events"), F.max("mag").alias("max_magnitude"),
             F.avg("mag").alias("mean_magnitude"))
    # At most 181 x 361 cells exist, so ranking them in one window is bounded.
    return cells.withColumn("hit_rank", F.rank().over(Window.orderBy(F.desc("events"))))


def gutenberg_richter_b_value(spark: SparkSession, tables_dir: str, mc: float = 1.5,
                              bin_width: float = 0.1, min_events: int = 50) -> DataFrame:
    """Aki-Utsu maximum-likelihood b-value per five-degree cell above completeness ``mc``."""
    ev = _earthquakes(spark, tables_dir).where(F.col("mag") >= F.lit(mc))
    agg = ev.groupBy(cell("latitude", 5).alias("cell_lat"), cell("longitude", 5).alias("cell_lon")) \
        .agg(F.count(F.lit(1)).alias("n_events"), F.avg("mag").alias("mean_magnitude"))
    denom = F.col("mean_magnitude") - F.lit(mc - bin_width / 2)
    return agg.where(F.col("n_events") >= min_events).withColumn(
        "b_value", F.when(denom > 0, F.lit(LOG10_E) / denom))


def _earthquakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stg(spark, tables_dir).where(
        (trimmed_lower("type") == "earthquake") & valid_magnitude() & valid_position())


def magnitude_of_completeness(spark: SparkSession, tables_dir: str, min_events: int = 50) -> DataFrame:
    """Magnitude of completeness per five-degree cell: the most populated 0.1 bin."""
    ev = _earthquakes(spark, tables_dir)
    bins = ev.groupBy(cell("latitude", 5).alias("cell_lat"), cell("longitude", 5).alias("cell_lon"),
                      decimal_floor_step("mag", 10).alias("bin")).agg(F.count(F.lit(1)).alias("c"))
    per_cell = Window.partitionBy("cell_lat", "cell_lon")
    best = F.max(F.struct(F.col("c"), (-F.col("bin")).alias("nb"))).over(per_cell)
    ranked = bins.withColumn("n_events", F.sum("c").over(per_cell)).withColumn("_best", best)
    mc_bin = -F.col("_best.nb")
    return (ranked.where(F.col("n_events") >= min_events)
            .groupBy("cell_lat", "cell_lon", "n_events", mc_bin.alias("_mc_bin"), F.col("_best.c").alias("mc_events"))
            .agg(F.sum(F.when(F.col("bin") >= mc_bin, F.col("c")).otherwise(0)).alias("above_mc"))
            .select("cell_lat", "cell_lon", "n_events", (F.col("_mc_bin") / F.lit(10.0)).alias("mc"),
                    "mc_events", F.col("above_mc").cast("bigint")))


def energy_release_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy released per five-degree cell and UTC month, and its equivalent single magnitude."""
    ev = _stg(spark, tables_dir).where(F.col("event_time").isNotNull() & valid_magnitude() & valid_position())
    agg = ev.groupBy(cell("latitude", 5).alias("cell_lat"), cell("longitude", 5).alias("cell_lon"),
                     month_start("event_time").alias("month")) \
        .agg(F.count(F.lit(1)).alias("events"),
             F.sum(F.pow(F.lit(10.0), F.lit(1.5) * F.col("mag") + F.lit(4.8))).alias("energy_joules"),
             F.max("mag").alias("max_magnitude"))
    return agg.select("cell_lat", "cell_lon", "month", "events", "energy_joules",
                      ((F.log10("energy_joules") - F.lit(4.8)) / F.lit(1.5)).alias("equivalent_magnitude"),
                      "max_magnitude")


def cell_activity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly events per five-degree cell with the change from the previous month (gaps filled with 0)."""
    ev = _stg(spark, tables_dir).where(
        F.col("mag").isNotNull() & F.col("event_time").isNotNull() & valid_position())
    counts = ev.groupBy(cell("latitude", 5).alias("cell_lat"), cell("longitude", 5).alias("cell_lon"),
                        month_start("event_time").alias("month")).agg(F.count(F.lit(1)).alias("events"))
    span = counts.groupBy("cell_lat", "cell_lon").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select("cell_lat", "cell_lon",
                         F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = months.join(counts, ["cell_lat", "cell_lon", "month"], "left") \
        .withColumn("events", F.coalesce(F.col("events"), F.lit(0)).cast("bigint"))
    w = Window.partitionBy("cell_lat", "cell_lon").orderBy("month")
    return filled.withColumn("prior_events", F.lag("events").over(w)) \
        .withColumn("change", F.col("events") - F.col("prior_events"))


def swarm_point_activity(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Daily activity at exact epicentres holding at least ``min_share`` of all located events."""
    ev = M._normalized_location(_stg(spark, tables_dir).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("depth").isNotNull()
        & F.col("event_time").isNotNull()))
    total = ev.count()
    points = ev.groupBy(*M.LOCATION_KEY).agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") >= F.lit(min_share * total)).drop("_n")
    # At most 1 / min_share points qualify, so the broadcast side is bounded.
    hot = ev.join(F.broadcast(points), M.LOCATION_KEY, "left_semi")
    return hot.groupBy(*M.LOCATION_KEY, F.col("event_time").cast("date").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), F.max("mag").alias("max_magnitude"),
        F.count_distinct("net").alias("net_count"))


def seismic_sequences(spark: SparkSession, tables_dir: str, max_gap_hours: float = 6.0,
                      min_events: int = 5) -> DataFrame:
    """Bursts of events in 0.1-degree cells separated by quiet gaps longer than ``max_gap_hours``."""
    ev = _stg(spark, tables_dir).where(
        F.col("mag").isNotNull() & F.col("event_time").isNotNull() & valid_position()) \
        .select(decimal_floor_step("latitude", 10).cast("int").alias("cell_lat10"),
                decimal_floor_step("longitude", 10).cast("int").alias("cell_lon10"),
                "event_time", "mag")
    seqs = gap_sequences(ev, ["cell_lat10", "cell_lon10"], "event_time",
                         dt.timedelta(hours=max_gap_hours), {"max_magnitude": F.max("mag")})
    return seqs.where(F.col("events") >= min_events)


# ---------------------------------------------------------------- catalogue reports

def place_region_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per region named after the last comma of the place text, case and spacing ignored."""
    raw = tables.raw_quakes(spark, tables_dir).where(F.col("place").isNotNull())
    region = normalize_label(F.substring_index(F.col("place"), ",", -1))
    return raw.select(region.alias("region"), "mag", "net").where(F.col("region") != "") \
        .groupBy("region").agg(F.count(F.lit(1)).alias("events"), F.count("mag").alias("with_magnitude"),
                               F.max("mag").alias("max_magnitude"), F.count_distinct("net").alias("networks"))


def magnitude_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per 0.1 magnitude bin and event type, with the count at or above each bin."""
    raw = tables.raw_quakes(spark, tables_dir).where(valid_magnitude())
    bins = raw.groupBy(trimmed_lower("type").alias("event_type"),
                       decimal_floor_step("mag", 10).alias("_bin")) \
        .agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("event_type").orderBy(F.desc("_bin")) \
        .rowsBetween(Window.unboundedPreceding, 0)
    return bins.select("event_type", (F.col("_bin") / F.lit(10.0)).alias("bin_start"), "events",
                       F.sum("events").over(w).alias("cumulative_events"))


def depth_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shallow, intermediate and deep events per network, with mean magnitude."""
    raw = tables.raw_quakes(spark, tables_dir)
    depth = normalize_zero(coordinate(parse_coordinates("coordinates"), DEPTH))
    d = F.col("depth")
    klass = (F.when(d.isNull(), "unknown").when(d < 0, "above_surface").when(d < 70, "shallow")
             .when(d < 300, "intermediate").otherwise("deep"))
    return raw.select("net", "mag", depth.alias("depth")).groupBy("net", klass.alias("depth_class")) \
        .agg(F.count(F.lit(1)).alias("events"), F.avg("mag").alias("mean_magnitude"),
             F.max("depth").alias("max_depth"))


def network_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, magnitudes and review share per network and UTC day."""
    raw = tables.raw_quakes(spark, tables_dir).where(F.col("time").isNotNull())
    return raw.groupBy("net", utc_date_of_millis("time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), F.count("mag").alias("with_magnitude"),
        F.avg("mag").alias("mean_magnitude"),
        (F.count_if(F.col("status") == "reviewed") / F.count(F.lit(1))).alias("reviewed_share"),
        F.count_if(F.col("status") == "deleted").alias("deleted"))


def largest_event_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strongest event of each UTC day (ties: earlier, then smaller id) and the day's event count."""
    ev = _stg(spark, tables_dir).where(F.col("mag").isNotNull() & F.col("event_time").isNotNull())
    pick = F.min(F.struct((-F.col("mag")).alias("nm"), "event_time", "id", "mag", "place",
                          "latitude", "longitude"))
    return ev.groupBy(F.col("event_time").cast("date").alias("event_date")) \
        .agg(pick.alias("_w"), F.count(F.lit(1)).alias("events_that_day")) \
        .select("event_date", "_w.id", F.col("_w.mag").alias("magnitude"), "_w.place",
                "_w.latitude", "_w.longitude", "events_that_day")


def significant_events_top(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` most significant events of each UTC month."""
    raw = tables.raw_quakes(spark, tables_dir).where(F.col("sig").isNotNull() & F.col("time").isNotNull())
    month = month_start(epoch_millis_to_ntz("time"))
    w = Window.partitionBy("month").orderBy(F.desc("sig"), F.desc_nulls_last("mag"), F.asc("id"))
    # The filter on row_number lets Spark keep only the top rows per month
    # before the shuffle (window group limit).
    return raw.select(month.alias("month"), "id", "sig", "mag", "place", "status") \
        .withColumn("position", F.row_number().over(w)).where(F.col("position") <= top) \
        .select("month", "position", "id", "sig", "mag", "place", "status")


def alert_level_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly events per alert level with felt reports and shaking intensities."""
    raw = tables.raw_quakes(spark, tables_dir).where(F.col("time").isNotNull())
    level = trimmed_lower("alert")
    level = F.when(F.col("alert").isNull() | (level == ""), F.lit("none")).otherwise(level)
    return raw.groupBy(month_start(epoch_millis_to_ntz("time")).alias("month"), level.alias("alert_level")) \
        .agg(F.count(F.lit(1)).alias("events"),
             F.coalesce(F.sum("felt"), F.lit(0.0)).alias("felt_reports"),
             F.max("cdi").alias("max_cdi"), F.max("mmi").alias("max_mmi"),
             F.count_if(F.col("tsunami") == 1).alias("tsunami_flagged"))


def event_type_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each event type per UTC month, case variants merged."""
    raw = tables.raw_quakes(spark, tables_dir).where(F.col("time").isNotNull())
    kind = F.coalesce(trimmed_lower("type"), F.lit("unknown"))
    agg = raw.groupBy(month_start(epoch_millis_to_ntz("time")).alias("month"), kind.alias("event_type")) \
        .agg(F.count(F.lit(1)).alias("events"), F.avg("mag").alias("mean_magnitude"))
    month = Window.partitionBy("month")
    return agg.select("month", "event_type", "events",
                      (F.col("events") / F.sum("events").over(month)).alias("share"), "mean_magnitude")


def contributing_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events each network contributed to (source lists) or authored (net)."""
    raw = tables.raw_quakes(spark, tables_dir)
    listed = raw.select(split_list("sources", lower=True).alias("items")).where(F.col("items").isNotNull())
    contributed = listed.select(F.explode("items").alias("network"),
                                F.lit(1).alias("contributed"), F.lit(0).alias("authored"),
                                (F.size("items") > 1).cast("int").alias("shared"))
    authored = raw.where(F.col("net").isNotNull()).select(
        F.lower(F.regexp_replace("net", r"(?U)^\s+|\s+$", "")).alias("network"),
        F.lit(0).alias("contributed"), F.lit(1).alias("authored"), F.lit(0).alias("shared"))
    return contributed.unionByName(authored).groupBy("network").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["contributed", "authored", "shared"]])


def product_type_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of events listing each data product, per integer magnitude band."""
    raw = tables.raw_quakes(spark, tables_dir).where(F.col("types").isNotNull())
    band = F.when(valid_magnitude(), F.floor("mag").cast("int"))
    rows = raw.select(band.alias("band"), split_list("types").alias("items"))
    totals = rows.groupBy("band").agg(F.count(F.lit(1)).alias("_rows"))
    per_product = rows.select("band", F.explode("items").alias("product_type")) \
        .groupBy("band", "product_type").agg(F.count(F.lit(1)).alias("events"))
    return join_null_safe(per_product, totals, ["band"]).select(
        "band", "product_type", "events", (F.col("events") / F.col("_rows")).alias("share"))


def station_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station counts, azimuthal gaps, residuals and nearest-station distances per network."""
    raw = tables.raw_quakes(spark, tables_dir)
    return raw.groupBy("net").agg(
        F.count(F.lit(1)).alias("events"), F.avg("nst").alias("mean_nst"), F.avg("gap").alias("mean_gap"),
        F.avg("rms").alias("mean_rms"), F.avg("dmin").alias("mean_dmin"),
        F.count_if(F.col("gap") > 180).alias("wide_gap"), F.count_if(F.col("nst") < 4).alias("few_stations"),
        F.count_if(F.col("gap").isNull()).alias("missing_gap"))


def activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event totals by network within month, by month, by year and overall, in one rollup."""
    fact = M.fact_with_location(_stg(spark, tables_dir)).where(F.col("event_time").isNotNull())
    y, m = F.year("event_time").alias("year"), F.month("event_time").alias("month")
    agg = fact.select(y, m, "net", "magnitude", "significance").rollup("year", "month", "net").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("events"),
        F.max("magnitude").alias("max_magnitude"),
        F.sum("significance").cast("bigint").alias("total_significance"))
    level = (F.when(F.col("_g") == 0, "month_net").when(F.col("_g") == 1, "month")
             .when(F.col("_g") == 3, "year").otherwise("all"))
    return agg.select(level.alias("level"), "year", "month", "net", "events", "max_magnitude",
                      "total_significance")


def latest_events(spark: SparkSession, tables_dir: str, limit: int = 1000,
                  min_magnitude: float = 1.0) -> DataFrame:
    """The ``limit`` most recent events of magnitude ``min_magnitude`` or more (ties by id)."""
    raw = tables.raw_quakes(spark, tables_dir).where(
        (F.col("mag") >= F.lit(min_magnitude)) & F.col("time").isNotNull())
    top = raw.select("id", "time", "mag", "place", "net", "code") \
        .orderBy(F.desc("time"), F.asc("id")).limit(limit)
    # The window runs over at most ``limit`` rows.
    w = Window.orderBy(F.desc("time"), F.asc("id"))
    return top.select(F.row_number().over(w).alias("position"), "id", "time", "mag", "place", "net", "code")


def calendar_activity(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 1, 1),
                      start: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Weekly (ISO, Monday-based) events over ``[start, as_of)``, weeks without events included."""
    first_monday = start - dt.timedelta(days=start.weekday())
    last_day = as_of - dt.timedelta(days=1)
    weeks_n = max(((last_day - first_monday).days // 7) + 1, 0) if as_of > start else 0
    weeks = spark.range(weeks_n).select(F.date_add(F.lit(first_monday), (F.col("id") * 7).cast("int"))
                                        .alias("week_start"))
    ev = _stg(spark, tables_dir).where(F.col("mag").isNotNull() & F.col("event_time").isNotNull()) \
        .withColumn("_d", F.col("event_time").cast("date")) \
        .where((F.col("_d") >= F.lit(start)) & (F.col("_d") < F.lit(as_of)))
    agg = ev.groupBy(F.trunc("_d", "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(trimmed_lower("type") == "quarry blast").alias("quarry_blasts"),
        F.max("mag").alias("max_magnitude"), F.count_distinct("_d").cast("int").alias("active_days"))
    return weeks.join(agg, "week_start", "left").select(
        "week_start", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("quarry_blasts", F.lit(0)).cast("bigint").alias("quarry_blasts"), "max_magnitude",
        F.coalesce("active_days", F.lit(0)).cast("int").alias("active_days"))


def approx_magnitude_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 magnitude per network (mergeable quantile sketch)."""
    raw = tables.raw_quakes(spark, tables_dir).where(F.col("mag").isNotNull())
    q = F.percentile_approx("mag", [0.5, 0.9, 0.99], accuracy)
    return raw.groupBy("net").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")) \
        .select("net", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))

"""Jobs over the stream of fetched feature snapshots.

The feed returns the same event many times: as new versions (later
``updated``), as the same version again, whole repeats, and stale copies
fetched after a newer version. These jobs flatten snapshots into raw rows,
merge them into the raw table, and measure versions, repeats and latency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tremor.functions.coordinates import coordinate, coordinates_json, parse_coordinates
from tremor.functions.time import month_start, epoch_millis_to_ntz, utc_date_of_instant
from tremor.operators.joins import join_null_safe
from tremor.operators.latest import latest_by_key
from tremor.operators.quantiles import discrete_quantile
from tremor.operators.upsert import merge_flags, upsert
from tremor.schemas import PROPERTY_NAMES, RAW_COLUMNS, RAW_FIELDS, RAW_SCHEMA, raw_column_name
from tremor.session import run_dir
from tremor.sources import tables, versioned

# Order that picks the newest version of an event: version time, then the
# later fetch. NULL updated loses.
def newest_version() -> list[Column]:
    return [F.col("properties.updated"), F.col("fetched_at"), F.col("fetch_id")]


# Order that picks the row fetched last, whatever its version.
def last_fetched() -> list[Column]:
    return [F.col("fetched_at"), F.col("fetch_id")]


def with_properties(snap: DataFrame) -> DataFrame:
    return snap.where(F.col("properties").isNotNull())


def flat_columns() -> list[Column]:
    """Raw record columns of a snapshot row: id, the 26 properties, coordinates text."""
    return ([F.col("id")]
            + [F.col(f"properties.{p}").alias(raw_column_name(p)) for p in PROPERTY_NAMES]
            + [coordinates_json(F.col("geometry.coordinates")).alias("coordinates")])


def flatten_snapshots(snap: DataFrame) -> DataFrame:
    """One row per snapshot with properties: fetch columns plus the 28 flat columns."""
    return with_properties(snap).select("fetch_id", "fetched_at", *flat_columns())


def conform(flat: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bind flat rows to the 29-column raw schema, with exactly its types (plus ``keep`` columns)."""
    cols = []
    for name, dtype in RAW_FIELDS:
        if name == "inserted_at" and name not in flat.columns:
            cols.append(F.lit(None).cast(dtype).alias(name))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    return flat.select(*cols, *keep)


def raw_rows(snap: DataFrame) -> DataFrame:
    """Snapshots with properties as raw-table rows (29 columns)."""
    return conform(with_properties(snap).select(*flat_columns()))


def snapshot_batch(snap: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """One raw row per id from the snapshots, chosen by ``order`` (newest version by default)."""
    order = order or newest_version()
    packed = with_properties(snap).select("id", *[o.alias(f"_o{i}") for i, o in enumerate(order)],
                                          *[c for c in flat_columns()[1:]])
    latest = latest_by_key(packed, ["id"], [f"_o{i}" for i in range(len(order))],
                           payload=RAW_COLUMNS[1:-1])
    return conform(latest)


def same_value(t: Column, b: Column, name: str) -> Column:
    """One column equal in a stored and a batch row (NULL equals NULL, coordinates parsed)."""
    if name == "coordinates":
        return parse_coordinates(t.getField(name)).eqNullSafe(parse_coordinates(b.getField(name)))
    return t.getField(name).eqNullSafe(b.getField(name))


def same_raw_row(t: Column, b: Column) -> Column:
    """Stored and batch rows equal in all 28 non-key columns."""
    cond = F.lit(True)
    for name in RAW_COLUMNS[1:]:
        cond = cond & same_value(t, b, name)
    return cond


# ---------------------------------------------------------------- jobs

def flatten_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots flattened to the 28 flat columns, repeats kept."""
    return flatten_snapshots(tables.quake_snapshots(spark, tables_dir))


def conform_raw(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Snapshots bound to the raw schema; rows without properties go to a quarantine table."""
    snap = tables.quake_snapshots(spark, tables_dir)
    base = target or run_dir(spark, "conform")
    quarantine = snap.where(F.col("properties").isNull()) \
        .select("fetch_id", "fetched_at", "id", F.lit("missing_properties").alias("reason"))
    versioned.write(quarantine, f"{base}/quarantine")
    versioned.create_if_absent(spark, f"{base}/raw_quakes", RAW_SCHEMA)
    return raw_rows(snap)


def upsert_raw(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the newest version of each snapshot id into the raw table, as a new version."""
    snap = tables.quake_snapshots(spark, tables_dir)
    raw = tables.raw_quakes(spark, tables_dir)
    location = target or run_dir(spark, "raw_quakes")
    versioned.write(upsert(raw, snapshot_batch(snap), ["id"]), location)
    return versioned.read(spark, location)


def load_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What one ingest of the snapshots does to the raw table, as one row of counts."""
    snap = tables.quake_snapshots(spark, tables_dir)
    raw = tables.raw_quakes(spark, tables_dir)
    cols = ["rows_read", "rows_rejected", "distinct_ids", "inserted", "updated", "unchanged"]
    read = snap.select(F.lit(1).alias("rows_read"), F.col("properties").isNull().cast("int").alias("rows_rejected"),
                       *[F.lit(0).alias(c) for c in cols[2:]])
    flags = merge_flags(raw, snapshot_batch(snap, last_fetched()), ["id"], same_raw_row) \
        .select(F.lit(0).alias("rows_read"), F.lit(0).alias("rows_rejected"), F.lit(1).alias("distinct_ids"),
                "inserted", "updated", "unchanged")
    # One aggregation over both inputs: every count is a sum of 0/1 flags.
    return read.unionByName(flags).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest known version of each event, with fetch span and version count."""
    snap = with_properties(tables.quake_snapshots(spark, tables_dir))
    xyz = F.col("geometry.coordinates")
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(newest_version())],
                      F.col("properties.updated").alias("updated"),
                      F.col("properties.mag").alias("mag"), F.col("properties.status").alias("status"),
                      F.col("properties.time").alias("time"), F.col("properties.net").alias("net"),
                      F.col("properties.code").alias("code"),
                      coordinate(xyz, 1).alias("latitude"), coordinate(xyz, 0).alias("longitude"),
                      coordinate(xyz, 2).alias("depth"))
    agg = snap.groupBy("id").agg(
        F.max(packed).alias("_w"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_distinct(F.col("properties.updated")).alias("versions"),
    )
    return agg.select("id", "_w.updated", "first_fetched_at", "last_fetched_at", "versions",
                      "_w.mag", "_w.status", "_w.time", "_w.net", "_w.code",
                      "_w.latitude", "_w.longitude", "_w.depth")


def duplicate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with whole-row repeats or stale copies fetched after a newer version."""
    snap = tables.quake_snapshots(spark, tables_dir)
    per_id = snap.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    whole = snap.groupBy(*snap.columns).agg(F.count(F.lit(1)).alias("_c")) \
        .groupBy("id").agg(F.sum(F.col("_c") - 1).alias("exact_repeats"))
    # Newest version fetched strictly earlier, per id and fetch time: a
    # window over distinct (fetch time, version) pairs, not over raw rows.
    versions = with_properties(snap).groupBy("id", "fetched_at", F.col("properties.updated").alias("u")) \
        .agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy("id").orderBy(F.unix_micros("fetched_at")) \
        .rangeBetween(Window.unboundedPreceding, -1)
    stale = versions.withColumn("_prev", F.max("u").over(earlier)) \
        .groupBy("id").agg(F.sum(F.when(F.col("u") < F.col("_prev"), F.col("_c")).otherwise(0))
                           .alias("stale_fetches"))
    out = per_id.join(whole, "id").join(stale, "id", "left") \
        .select("id", "rows", F.col("exact_repeats").cast("bigint").alias("exact_repeats"),
                F.coalesce(F.col("stale_fetches"), F.lit(0)).cast("bigint").alias("stale_fetches"))
    return out.where((F.col("exact_repeats") > 0) | (F.col("stale_fetches") > 0))


def _versions(snap: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """One row per (id, updated): content of the version's earliest-fetched row, and first_seen."""
    rows = with_properties(snap).where(F.col("properties.updated").isNotNull())
    packed = F.struct(F.col("fetched_at").alias("_f"), F.col("fetch_id").alias("_i"),
                      *[c.alias(n) for n, c in fields.items()])
    return rows.groupBy("id", F.col("properties.updated").alias("updated")) \
        .agg(F.min(packed).alias("_v")) \
        .select("id", "updated", F.col("_v._f").alias("first_seen"),
                *[F.col(f"_v.{n}").alias(n) for n in fields])


def version_content(snap: DataFrame) -> DataFrame:
    xyz = F.col("geometry.coordinates")
    return _versions(snap, {
        "mag": F.col("properties.mag"), "status": F.col("properties.status"),
        "latitude": coordinate(xyz, 1), "longitude": coordinate(xyz, 0), "depth": coordinate(xyz, 2),
    })


def history_intervals(history: DataFrame) -> DataFrame:
    """Validity intervals from stored versions (window over one event's versions)."""
    w = Window.partitionBy("id").orderBy("updated")
    valid_from = F.timestamp_millis(F.col("updated"))
    return (history.withColumn("valid_from", valid_from)
            .withColumn("valid_to", F.lead("valid_from").over(w))
            .withColumn("version_number", F.row_number().over(w))
            .select("id", "updated", "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), "version_number",
                    "mag", "status", "latitude", "longitude", "depth", "first_seen"))


def append_versions(history_location: str, snap: DataFrame) -> DataFrame:
    """Append versions not yet stored, as a part of their own that readers see whole or not at all; returns the history."""
    spark = snap.sparkSession
    new = version_content(snap)
    stored = versioned.read_parts(spark, history_location, new.schema).select("id", "updated")
    versioned.write_part(new.join(stored, ["id", "updated"], "left_anti"), history_location,
                         versioned.next_folder(spark, history_location, "part="))
    return versioned.read_parts(spark, history_location, new.schema)


def event_version_history(spark: SparkSession, tables_dir: str, history: str | None = None) -> DataFrame:
    """Full revision history of each event as validity intervals."""
    location = history or run_dir(spark, "event_history")
    return history_intervals(append_versions(location, tables.quake_snapshots(spark, tables_dir)))


def magnitude_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of magnitude between first and newest version, per network and magnitude type."""
    v = _versions(tables.quake_snapshots(spark, tables_dir), {
        "mag": F.col("properties.mag"), "net": F.col("properties.net"),
        "magtype": F.col("properties.magType")})
    per_id = v.groupBy("id").agg(
        F.min(F.struct("updated", "mag")).alias("first"),
        F.max(F.struct("updated", "mag", "net", "magtype")).alias("newest"),
        F.count(F.lit(1)).alias("_n"))
    d = F.col("newest.mag") - F.col("first.mag")
    return (per_id.where((F.col("_n") >= 2) & F.col("first.mag").isNotNull() & F.col("newest.mag").isNotNull())
            .groupBy(F.col("newest.net").alias("net"), F.col("newest.magtype").alias("magtype"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("newest.mag") != F.col("first.mag")).alias("changed"),
                 F.avg(d).alias("mean_change"),
                 F.avg(F.abs(d)).alias("mean_abs_change"),
                 F.max(F.abs(d)).alias("max_abs_change")))


def stale_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows older than the newest version the feed has delivered."""
    snap = with_properties(tables.quake_snapshots(spark, tables_dir))
    versions = snap.where(F.col("properties.updated").isNotNull()) \
        .select("id", F.col("properties.updated").alias("u")).distinct()
    raw = tables.raw_quakes(spark, tables_dir).select("id", F.col("updated").alias("raw_updated"))
    joined = raw.join(versions, "id")
    behind = F.col("raw_updated").isNull() | (F.col("u") > F.col("raw_updated"))
    agg = joined.groupBy("id", "raw_updated").agg(
        F.max("u").alias("newest_updated"), F.count_if(behind).alias("versions_behind"))
    return agg.where(F.col("raw_updated").isNull() | (F.col("raw_updated") < F.col("newest_updated")))


def arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag between origin time and first fetch, per UTC day of first fetch."""
    snap = with_properties(tables.quake_snapshots(spark, tables_dir))
    first = snap.groupBy("id").agg(
        F.min(F.struct("fetched_at", "fetch_id", F.col("properties.time").alias("origin"))).alias("_f"))
    lag = first.where(F.col("_f.origin").isNotNull()).select(
        utc_date_of_instant(F.col("_f.fetched_at")).alias("fetch_day"),
        ((F.unix_micros(F.col("_f.fetched_at")) - F.col("_f.origin") * 1000) / F.lit(3.6e9)).alias("lag_hours"))
    stats = lag.groupBy("fetch_day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag_hours") > 168).alias("late_events"),
        F.max("lag_hours").alias("max_lag_hours"))
    median = discrete_quantile(lag, ["fetch_day"], "lag_hours", 0.5, 24.0, "median_lag_hours")
    return stats.join(median, "fetch_day", "left").select(
        "fetch_day", "events", "late_events", "median_lag_hours", "max_lag_hours")


def review_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from origin to the first reviewed version, per network and month of origin."""
    snap = with_properties(tables.quake_snapshots(spark, tables_dir))
    per_id = snap.groupBy("id").agg(
        F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(newest_version())],
                       F.col("properties.time").alias("origin"),
                       F.col("properties.net").alias("net"))).alias("_n"),
        F.min(F.when(F.col("properties.status") == "reviewed", F.col("properties.updated")))
        .alias("first_review"))
    origin = F.col("_n.origin")
    reviewed = F.col("first_review").isNotNull() & (F.col("first_review") >= origin)
    events = per_id.where(origin.isNotNull()).select(
        F.col("_n.net").alias("net"),
        month_start(epoch_millis_to_ntz(origin)).alias("month"),
        F.when(reviewed, (F.col("first_review") - origin) / F.lit(3.6e6)).alias("hours"))
    stats = events.groupBy("net", "month").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("hours").alias("reviewed"),
        F.max("hours").alias("max_hours"))
    median = discrete_quantile(events, ["net", "month"], "hours", 0.5, 24.0, "median_hours")
    return join_null_safe(stats, median, ["net", "month"], "left").select(
        "net", "month", "events", "reviewed", "median_hours", "max_hours")


def approx_distinct_events_daily(spark: SparkSession, tables_dir: str, precision: int = 16) -> DataFrame:
    """Estimated distinct events per UTC fetch day, from one mergeable sketch per day.

    A sketch of 2**16 registers has a relative error of about 0.4%, and small days come out nearly exact.
    """
    snap = tables.quake_snapshots(spark, tables_dir).select(
        utc_date_of_instant("fetched_at").alias("fetch_day"), "id")
    return snap.groupBy("fetch_day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", precision)).alias("distinct_events"))


def approx_top_cells(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """One-degree cells of the snapshot stream holding more than ``min_share`` of located rows.

    The grid has at most 181 x 361 cells, so per-cell counts are exact at the
    cost of a tiny shuffle after map-side partial counting; the estimate is
    therefore the exact count.
    """
    snap = tables.quake_snapshots(spark, tables_dir)
    xyz = F.col("geometry.coordinates")
    lat, lon = coordinate(xyz, 1), coordinate(xyz, 0)
    located = snap.where((F.size(xyz) >= 2) & lat.between(-90, 90) & lon.between(-180, 180)) \
        .select(F.floor(lat).cast("int").alias("cell_lat"), F.floor(lon).cast("int").alias("cell_lon"))
    counts = located.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("rows_estimate"))
    # The total comes from the per-cell counts (at most 181 x 361 rows), so the
    # snapshots are scanned once.
    with_total = counts.withColumn("_n", F.sum("rows_estimate").over(Window.partitionBy()))
    return with_total.where(F.col("rows_estimate") > F.lit(min_share) * F.col("_n")) \
        .select("cell_lat", "cell_lon", "rows_estimate", (F.col("rows_estimate") / F.col("_n")).alias("share"))

"""Streaming jobs over the fetched snapshots.

Each job reads the snapshot table as a file stream with the declared schema
and handles every micro-batch in ``foreachBatch``. State lives in versioned
tables under the job's location and the stream's progress in its checkpoint,
so a stopped job resumes where it left off. Every micro-batch handler is
idempotent: a batch replayed after a failure writes the same result again
as a new version, never a double effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tremor.functions.time import utc_hour_start
from tremor.operators.latest import latest_by_key
from tremor.plans import incremental as I
from tremor.schemas import RAW_COLUMNS
from tremor.session import run_dir
from tremor.sources import partitioned, tables, versioned
from tremor.sources.streams import snapshot_stream

ALERT_THRESHOLD = 4.5

_QUARANTINE = T.StructType([T.StructField("fetch_id", T.LongType()),
                            T.StructField("fetched_at", T.TimestampType()),
                            T.StructField("id", T.StringType())])


def run_stream(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


class RawFolder:
    """Micro-batch handler: apply last-fetched snapshot rows to the raw state.

    With ``stats`` it also recomputes the daily statistics of the days the
    batch touched (old and new versions of every replaced event). Those days
    are stored before the state changes: a batch replayed after a stop finds
    nothing newer than the state, but still knows which days to recompute.
    """

    def __init__(self, location: str, stats: bool = False):
        self.location = location
        self.stats = stats

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        loc = self.location
        versioned.write_part(batch.where(F.col("properties").isNull()).select("fetch_id", "fetched_at", "id"),
                             f"{loc}/quarantine", epoch_id)
        applied = I.choose_applied(f"{loc}/state", I.last_fetched_rows(batch), f"{loc}/applied/part={epoch_id:08d}")
        days_at = f"{loc}/days/part={epoch_id:08d}"
        if self.stats:
            days = I.affected_days(applied)
            if versioned.exists(spark, days_at):
                days = days.unionByName(versioned.read(spark, days_at)).distinct()
            versioned.write(days, days_at)
        I.replace_rows(f"{loc}/state", applied)
        if self.stats:
            I.refresh_days(f"{loc}/state", versioned.read(spark, days_at), f"{loc}/stats")


def _prepare_raw_state(spark: SparkSession, tables_dir: str, loc: str, stats: bool) -> None:
    if not partitioned.exists(spark, f"{loc}/state"):
        I.create_state(tables.raw_quakes(spark, tables_dir), f"{loc}/state")
    if stats and not partitioned.exists(spark, f"{loc}/stats"):
        state = I.read_state(spark, f"{loc}/state")
        I.write_days(I.stats_for_days(state, None), I.full_days(state), f"{loc}/stats")


def ingest_snapshot_stream(spark: SparkSession, tables_dir: str, location: str | None = None,
                           checkpoint: str | None = None, source: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Fold the snapshot stream into the raw table; returns the raw table after the stream."""
    loc = location or run_dir(spark, "snapshot_ingest")
    _prepare_raw_state(spark, tables_dir, loc, stats=False)
    run_stream(snapshot_stream(spark, tables_dir, source, max_files_per_trigger), RawFolder(loc),
               checkpoint or f"{loc}/_checkpoint")
    return I.read_state(spark, f"{loc}/state").select(*RAW_COLUMNS)


def stream_daily_stats(spark: SparkSession, tables_dir: str, location: str | None = None,
                       checkpoint: str | None = None, source: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep daily location statistics current while snapshots stream in."""
    loc = location or run_dir(spark, "stream_daily_stats")
    _prepare_raw_state(spark, tables_dir, loc, stats=True)
    run_stream(snapshot_stream(spark, tables_dir, source, max_files_per_trigger),
               RawFolder(loc, stats=True), checkpoint or f"{loc}/_checkpoint")
    return I.read_days(spark, f"{loc}/stats")


_ALERT = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("alert_fetched_at", T.TimestampType()),
    T.StructField("fetch_id", T.LongType()), T.StructField("mag", T.DoubleType()),
    T.StructField("place", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("sig", T.IntegerType()), T.StructField("epoch", T.LongType()),
])


class AlertRaiser:
    """Micro-batch handler: first report of each event at or above the threshold."""

    def __init__(self, location: str, threshold: float):
        self.location = location
        self.threshold = threshold

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        hits = batch.where(F.col("properties").isNotNull() & (F.col("properties.mag") >= self.threshold)) \
            .select("id", F.col("fetched_at").alias("alert_fetched_at"), "fetch_id",
                    F.col("properties.mag").alias("mag"), F.col("properties.place").alias("place"),
                    F.col("properties.status").alias("status"), F.col("properties.sig").alias("sig"))
        first = latest_by_key(hits, ["id"], ["alert_fetched_at", "fetch_id"],
                              ["alert_fetched_at", "fetch_id", "mag", "place", "status", "sig"],
                              earliest=True).withColumn("epoch", F.lit(epoch_id).cast("bigint"))
        versioned.write_part(first, f"{self.location}/candidates", epoch_id)
        earlier = versioned.read_parts(spark, f"{self.location}/candidates", _ALERT) \
            .where(F.col("epoch") < epoch_id).select("id")
        new = versioned.read_parts(spark, f"{self.location}/candidates", _ALERT) \
            .where(F.col("epoch") == epoch_id).join(earlier, "id", "left_anti")
        versioned.write_part(new, f"{self.location}/emitted", epoch_id)


def stream_significant_alerts(spark: SparkSession, tables_dir: str, location: str | None = None,
                              checkpoint: str | None = None, source: str | None = None,
                              max_files_per_trigger: int | None = None,
                              threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """One alert per event, from the first snapshot reporting it at ``threshold`` or more."""
    loc = location or run_dir(spark, "alerts")
    run_stream(snapshot_stream(spark, tables_dir, source, max_files_per_trigger),
               AlertRaiser(loc, threshold), checkpoint or f"{loc}/_checkpoint")
    candidates = versioned.read_parts(spark, f"{loc}/candidates", _ALERT)
    return latest_by_key(candidates, ["id"], ["alert_fetched_at", "fetch_id"],
                         ["alert_fetched_at", "mag", "place", "status", "sig"], earliest=True)


_HOURS = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("rows", T.LongType()),
                       T.StructField("broken", T.LongType())])
_PAIRS = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("id", T.StringType())])
_FIRST = T.StructType([T.StructField("id", T.StringType()), T.StructField("first_at", T.TimestampType())])


class FetchMonitor:
    """Micro-batch handler: partial per-hour counts, (hour, id) pairs and first sightings."""

    def __init__(self, location: str):
        self.location = location

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        b = batch.withColumn("window_start", utc_hour_start("fetched_at"))
        versioned.write_part(b.groupBy("window_start").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("properties").isNull()).alias("broken")),
            f"{self.location}/hours", epoch_id)
        versioned.write_part(b.select("window_start", "id").distinct(), f"{self.location}/pairs", epoch_id)
        versioned.write_part(b.groupBy("id").agg(F.min("fetched_at").alias("first_at")),
                             f"{self.location}/first", epoch_id)


def stream_fetch_monitor(spark: SparkSession, tables_dir: str, location: str | None = None,
                         checkpoint: str | None = None, source: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per UTC hour of fetching: rows, broken rows, distinct events and first-seen events."""
    loc = location or run_dir(spark, "fetch_monitor")
    run_stream(snapshot_stream(spark, tables_dir, source, max_files_per_trigger),
               FetchMonitor(loc), checkpoint or f"{loc}/_checkpoint")
    hours = versioned.read_parts(spark, f"{loc}/hours", _HOURS).groupBy("window_start") \
        .agg(F.sum("rows").alias("rows"), F.sum("broken").alias("broken"))
    distinct = versioned.read_parts(spark, f"{loc}/pairs", _PAIRS).distinct().groupBy("window_start") \
        .agg(F.count(F.lit(1)).alias("distinct_ids"))
    first = versioned.read_parts(spark, f"{loc}/first", _FIRST).groupBy("id").agg(F.min("first_at").alias("f")) \
        .groupBy(utc_hour_start("f").alias("window_start")).agg(F.count(F.lit(1)).alias("new_ids"))
    return hours.join(distinct, "window_start").join(first, "window_start", "left").select(
        "window_start", F.col("rows").cast("bigint"), F.col("broken").cast("bigint"),
        F.col("distinct_ids").cast("bigint"), F.coalesce("new_ids", F.lit(0)).cast("bigint").alias("new_ids"))

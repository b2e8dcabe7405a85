"""Incremental maintenance of the raw table and the daily statistics.

The raw state carries, next to the 29 raw columns, the fetch time and fetch
id of the snapshot row that was applied, so that a row fetched later always
wins however the snapshots are split into batches, and an earlier-fetched
row arriving late changes nothing. The state is stored by month of origin
(``sources.partitioned``): a batch rewrites only the months holding the old
or the new version of an event it changes, which for a feed are mostly the
recent months, instead of the whole table.

Daily statistics are stored the same way, keyed by day and laid out in year
folders: a refresh writes only the days whose events changed, days left
without events are emptied through the manifest, and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tremor.functions.time import epoch_millis_to_ntz
from tremor.operators.latest import latest_by_key
from tremor.plans import marts as M
from tremor.plans.snapshots import conform, flat_columns, last_fetched, with_properties
from tremor.schemas import RAW_COLUMNS
from tremor.session import run_dir
from tremor.sources import partitioned, tables, versioned

ORDER = ["_fetched_at", "_fetch_id"]

STATE_EXTRA = T.StructType([T.StructField("_fetched_at", T.TimestampType()),
                            T.StructField("_fetch_id", T.LongType())])


PART = "_part"
LAYOUT = "_year"


def state_part(time_col: str = "time") -> F.Column:
    """Storage partition of a raw row: month of origin as yyyy-MM, or none without a time."""
    return F.coalesce(F.date_format(epoch_millis_to_ntz(time_col), "yyyy-MM"), F.lit("none"))


def initial_state(raw: DataFrame) -> DataFrame:
    return raw.select(*RAW_COLUMNS, F.lit(None).cast("timestamp").alias("_fetched_at"),
                      F.lit(None).cast("bigint").alias("_fetch_id"))


def _with_layout(state: DataFrame) -> DataFrame:
    # Month partitions are the unit of rewrite; folders on disk hold a year.
    return state.withColumn(PART, state_part()).withColumn(LAYOUT, F.substring(PART, 1, 4))


def write_state(state: DataFrame, touched: DataFrame, location: str) -> None:
    """Replace the touched month partitions of the stored state by ``state`` rows."""
    partitioned.write(_with_layout(state), touched, location, PART, layout=LAYOUT)


def read_state(spark: SparkSession, location: str, months: DataFrame | None = None) -> DataFrame:
    """The stored state, or only the month partitions listed in ``months``."""
    return partitioned.read(spark, location, PART, layout=LAYOUT, only=months).select(*RAW_COLUMNS, *ORDER)


def create_state(raw: DataFrame, location: str) -> None:
    rows = _with_layout(initial_state(raw))
    partitioned.write(rows, rows.select(PART), location, PART, layout=LAYOUT)


def choose_applied(location: str, rows: DataFrame, applied_location: str, newer_only: bool = True) -> DataFrame:
    """The ``rows`` (raw columns plus fetch order) that change the stored state, written and read back.

    With ``newer_only`` a row applies only when fetched later than the stored one; otherwise every row
    applies (a batch upsert). Each row carries the origin time and month of the version it replaces.
    """
    spark = rows.sparkSession
    # The semi-join keeps the stored side small before it meets the batch, whichever side is larger.
    stored = read_state(spark, location).select(
        "id", F.struct(*ORDER).alias("_stored"), F.col("time").alias("_old_time"), state_part().alias("_old_part")) \
        .join(rows.select("id"), "id", "left_semi")
    applied = rows.join(stored, "id", "left")
    if newer_only:
        applied = applied.where(F.col("_stored").isNull() | (F.struct(*ORDER) > F.col("_stored")))
    versioned.write(applied.drop("_stored"), applied_location)
    return versioned.read(spark, applied_location)


def changed_months(location: str, applied: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Months that the rows of ``choose_applied`` touch, and all rows of those months once they are applied."""
    touched = applied.select(state_part().alias(PART)) \
        .unionByName(applied.where(F.col("_old_part").isNotNull()).select(F.col("_old_part").alias(PART))) \
        .distinct()
    kept = read_state(applied.sparkSession, location, touched).join(applied.select("id"), "id", "left_anti")
    return touched, kept.unionByName(applied.select(*RAW_COLUMNS, *ORDER))


def replace_rows(location: str, applied: DataFrame) -> None:
    """Put the rows of ``choose_applied`` into the stored state, rewriting only the months they touch."""
    touched, rows = changed_months(location, applied)
    write_state(rows, touched, location)


def last_fetched_rows(snap: DataFrame) -> DataFrame:
    """Per id the snapshot row fetched last, as a raw row plus its fetch order."""
    order = last_fetched()
    packed = with_properties(snap).select(
        "id", order[0].alias("_fetched_at"), order[1].alias("_fetch_id"), *flat_columns()[1:])
    return conform(latest_by_key(packed, ["id"], ORDER, payload=ORDER + RAW_COLUMNS[1:-1]), keep=tuple(ORDER))


def event_days(rows: DataFrame, time_col: str = "time") -> DataFrame:
    return rows.where(F.col(time_col).isNotNull()) \
        .select(epoch_millis_to_ntz(time_col).cast("date").alias("event_date"))


def affected_days(applied: DataFrame) -> DataFrame:
    """UTC days of the applied rows and of the versions they replace."""
    return event_days(applied, "_old_time").unionByName(event_days(applied)).distinct()


def refresh_days(state_location: str, days: DataFrame, stats_location: str) -> None:
    """Recompute the statistics of ``days`` from the months of the stored state that hold them."""
    months = days.select(F.date_format("event_date", "yyyy-MM").alias(PART)).distinct()
    state = read_state(days.sparkSession, state_location, months)
    write_days(stats_for_days(state, days), days, stats_location)


def stats_for_days(raw: DataFrame, days: DataFrame | None) -> DataFrame:
    """Daily statistics of ``raw`` for the given days (all days when None)."""
    located = M.fact_with_location(M.stg_quakes_from(raw.select(*RAW_COLUMNS)))
    if days is None:
        return M.daily_stats_unordered(located)
    # The day list is bounded by the calendar (one row per day), so it is
    # broadcast to filter the fact without shuffling it.
    located = located.join(F.broadcast(days), located["event_time"].cast("date") == days["event_date"],
                           "left_semi")
    return M.daily_stats_unordered(located)


def upsert_state(location: str, batch: DataFrame) -> DataFrame:
    """Merge raw rows into the month-partitioned raw table at ``location``; the batch row always wins.

    The table is created from the batch when absent. Only the months holding
    an old or a new version of a batch id are rewritten. Returns the table.
    """
    spark = batch.sparkSession
    rows = batch.select(*RAW_COLUMNS, F.lit(None).cast("timestamp").alias("_fetched_at"),
                        F.lit(None).cast("bigint").alias("_fetch_id"))
    if not partitioned.exists(spark, location):
        create_state(rows.select(*RAW_COLUMNS), location)
    else:
        applied = f"{location.rstrip('/')}/applied/v{versioned.begin(spark, location + '/applied'):08d}"
        replace_rows(location, choose_applied(location, rows, applied, newer_only=False))
    return read_state(spark, location).select(*RAW_COLUMNS)


def write_days(stats: DataFrame, days: DataFrame, location: str) -> None:
    """Write the recomputed days (stats rows of exactly those days) into the day-keyed table."""
    partitioned.write(stats.withColumn("event_year", F.year("event_date")), days, location, "event_date",
                      layout="event_year")


def read_days(spark: SparkSession, location: str) -> DataFrame:
    """Current daily statistics."""
    return partitioned.read(spark, location, "event_date", layout="event_year").select(*M.DAILY_COLUMNS)


def full_days(raw: DataFrame) -> DataFrame:
    return event_days(raw).distinct()


def refresh_daily_stats_incremental(spark: SparkSession, tables_dir: str,
                                    location: str | None = None) -> DataFrame:
    """Build daily statistics, fold in the snapshots, and recompute only the affected days."""
    base = location or run_dir(spark, "daily_incremental")
    create_state(tables.raw_quakes(spark, tables_dir), f"{base}/state")
    state = read_state(spark, f"{base}/state")
    write_days(stats_for_days(state, None), full_days(state), f"{base}/stats")
    rows = last_fetched_rows(tables.quake_snapshots(spark, tables_dir))
    applied = choose_applied(f"{base}/state", rows, f"{base}/applied")
    replace_rows(f"{base}/state", applied)
    refresh_days(f"{base}/state", affected_days(applied), f"{base}/stats")
    return read_days(spark, f"{base}/stats")

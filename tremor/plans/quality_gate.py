"""Judging a batch before it goes live: which data-quality failures it would add to or mend in the raw table.

The raw table is stored by event month, and so are the ids that fail each check. A batch is judged without changing
either: only the months that hold an old or a new version of one of its events are checked again, and the stored
results of all other months stand. Accepting the batch puts its rows and the new results into both tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tremor.operators import quality as Q
from tremor.plans import checks as C, incremental as I, marts as M
from tremor.session import run_dir
from tremor.sources import partitioned, tables, versioned

AS_OF = dt.datetime(2025, 1, 1)


def _rules(as_of: dt.datetime) -> dict[str, Column]:
    """What fails each check; a null passes all but the first two."""
    return {
        "not_null_significance": F.col("sig").isNull(),
        "not_null_event_time": F.col("event_time").isNull(),
        "magnitude_in_range": Q.out_of_range(F.col("mag"), *C.MAGNITUDE_RANGE),
        "significance_in_range": Q.out_of_range(F.col("sig"), *C.SIGNIFICANCE_RANGE),
        "tsunami_flag_binary": ~F.col("tsunami").isin(list(C.TSUNAMI_FLAGS)),
        "no_future_events": F.col("event_time") > F.lit(as_of.isoformat(" ")).cast("timestamp_ntz"),
        "valid_coordinates": Q.invalid_coordinates(F.col("latitude"), F.col("longitude"), F.col("depth")),
    }


def failing_ids(raw: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One row per check, event month and id that fails it there, over raw rows with a magnitude."""
    month = F.coalesce(F.date_format("event_time", "yyyy-MM"), F.lit("none"))
    failed = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in _rules(as_of).items()]))
    return M.stg_quakes_from(raw.where("mag IS NOT NULL")).select(month.alias(I.PART), F.explode(failed).alias("check_name"), "id").distinct()


def _store(failures: DataFrame, months: DataFrame, location: str) -> None:
    partitioned.write(failures.withColumn(I.LAYOUT, F.substring(I.PART, 1, 4)), months, f"{location}/failures", I.PART, layout=I.LAYOUT)


def open_gate(raw: DataFrame, location: str, as_of: dt.datetime = AS_OF) -> None:
    """Store the raw table at ``location``, with the results of checking all of it."""
    I.create_state(raw, f"{location}/state")
    state = I.read_state(raw.sparkSession, f"{location}/state")
    _store(failing_ids(state, as_of), state.select(I.state_part().alias(I.PART)), location)


def judge_batch(rows: DataFrame, location: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Failures before and after a batch, one row per check and event month with any.

    ``rows`` are the batch's newest row per id, as from ``last_fetched_rows``. ``added`` counts ids that fail the
    check in that month only with the batch, ``mended`` those that fail it only without. The stored tables stay as
    they are until ``accept_batch``; judging another batch first drops this one.
    """
    spark = rows.sparkSession
    applied = I.choose_applied(f"{location}/state", rows, f"{location}/batch")
    months, after = I.changed_months(f"{location}/state", applied)
    stored = partitioned.read(spark, f"{location}/failures", I.PART, layout=I.LAYOUT)
    touched = F.broadcast(months.withColumn("_touched", F.lit(True)))  # one row per month of the calendar
    sides = stored.join(touched, I.PART, "left").select(I.PART, "check_name", "id", F.lit(True).alias("before"), F.col("_touched").isNull().alias("after")) \
        .unionByName(failing_ids(after, as_of).select("*", F.lit(False).alias("before"), F.lit(True).alias("after")))
    ids = sides.groupBy("check_name", I.PART, "id").agg(F.bool_or("before").alias("before"), F.bool_or("after").alias("after"))
    return ids.groupBy("check_name", I.PART).agg(
        F.count_if("before").alias("failures_before"), F.count_if("after").alias("failures_after"),
        F.count_if(F.expr("after AND NOT before")).alias("added"), F.count_if(F.expr("before AND NOT after")).alias("mended")) \
        .select("check_name", F.when(F.col(I.PART) != "none", F.concat(I.PART, F.lit("-01"))).cast("date").alias("event_month"),
                "failures_before", "failures_after", "added", "mended")


def accept_batch(spark: SparkSession, location: str, as_of: dt.datetime = AS_OF) -> None:
    """Let the batch judged last go live. After a stop in between, a second call finishes the work."""
    applied = versioned.read(spark, f"{location}/batch")
    months, _ = I.changed_months(f"{location}/state", applied)
    I.replace_rows(f"{location}/state", applied)
    _store(failing_ids(I.read_state(spark, f"{location}/state", months), as_of), months, location)


def batch_quality_gate(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """What the fetched snapshots would do to the raw table's data quality, before they go live."""
    base = location or run_dir(spark, "quality_gate")
    open_gate(tables.raw_quakes(spark, tables_dir), base)
    return judge_batch(I.last_fetched_rows(tables.quake_snapshots(spark, tables_dir)), base)

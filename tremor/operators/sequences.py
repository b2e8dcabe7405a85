"""Gap-based sequences (sessions) of events per key, computed in parallel.

Events of one key form a sequence while each gap to the previous event is at
most ``max_gap``. A plain lag window over a key would sort all of that key's
events in one task, and one cell can hold a large share of all events. Here
time is cut into buckets of width ``max_gap``: the previous event of an event
is either earlier in its own bucket or the last event of the bucket before,
so the lag window runs per (key, bucket). Sequence numbers are then assigned
by a running count over per-bucket segments, which are bounded by the time
span, not by the number of events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from tremor.functions.time import epoch_ntz


def gap_sequences(events: DataFrame, keys: list[str], time_col: str, max_gap: dt.timedelta,
                  measures: dict[str, Column] | None = None) -> DataFrame:
    """One row per sequence: keys, start_time, end_time, events and the ``measures``.

    ``time_col`` is a ``timestamp_ntz``; key columns must not be NULL.
    ``measures`` are aggregate expressions evaluated over each sequence's events,
    written against the input columns (e.g. ``F.max("mag")``); they must be
    re-aggregatable with max/min/sum as named by their key prefix
    (``max_``, ``min_``, ``sum_``).
    """
    gap = int(max_gap.total_seconds() * 1_000_000)
    measures = measures or {}
    t = F.timestamp_diff("MICROSECOND", epoch_ntz(), F.col(time_col))
    ev = events.select(*keys, t.alias("_t"), *[F.col(c) for c in _measure_inputs(events, keys, time_col)]) \
        .withColumn("_b", F.floor(F.col("_t") / F.lit(gap)))
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_t")
    last_of_bucket = ev.groupBy(*keys, "_b").agg(F.max("_t").alias("_prev_last")) \
        .withColumn("_b", F.col("_b") + 1)
    ev = ev.withColumn("_prev", F.lag("_t").over(in_bucket)).join(last_of_bucket, [*keys, "_b"], "left")
    starts = F.when(F.col("_prev").isNull(),
                    F.col("_prev_last").isNull() | (F.col("_t") - F.col("_prev_last") > gap)) \
        .otherwise(F.col("_t") - F.col("_prev") > gap)
    ev = ev.withColumn("_start", starts.cast("int")) \
        .withColumn("_seg", F.sum("_start").over(in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    segs = ev.groupBy(*keys, "_b", "_seg").agg(
        F.min("_t").alias("_lo"), F.max("_t").alias("_hi"), F.count(F.lit(1)).alias("_n"),
        F.max("_start").alias("_has_start"), *[e.alias(n) for n, e in measures.items()])
    order = Window.partitionBy(*keys).orderBy("_b", "_seg").rowsBetween(Window.unboundedPreceding, 0)
    segs = segs.withColumn("_seq", F.sum("_has_start").over(order))
    regroup = {"max": F.max, "min": F.min, "sum": F.sum}
    out = segs.groupBy(*keys, "_seq").agg(
        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"), F.sum("_n").alias("events"),
        *[regroup[n.split("_", 1)[0]](n).alias(n) for n in measures])
    return out.select(*keys, _to_ts("_lo").alias("start_time"), _to_ts("_hi").alias("end_time"),
                      F.col("events").cast("bigint").alias("events"), *measures)


def _measure_inputs(events: DataFrame, keys: list[str], time_col: str) -> list[str]:
    return [c for c in events.columns if c not in keys and c != time_col]


def _to_ts(c: str) -> Column:
    return F.timestamp_add("MICROSECOND", F.col(c), epoch_ntz())

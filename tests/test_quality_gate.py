"""Batches judged one after the other give the results of checking the whole table each time."""

from pyspark.sql import functions as F

from tests.helpers import spark_rows
from tremor.plans import incremental, quality_gate
from tremor.sources import partitioned, tables


def test_stored_results_follow_accepted_batches(spark, sf0001, scratch_dir):
    raw, snapshots = tables.raw_quakes(spark, sf0001), tables.quake_snapshots(spark, sf0001)
    quality_gate.open_gate(raw, scratch_dir)
    live = lambda: incremental.read_state(spark, f"{scratch_dir}/state")
    stored = lambda: partitioned.read(spark, f"{scratch_dir}/failures", incremental.PART, layout=incremental.LAYOUT) \
        .select(incremental.PART, "check_name", "id")
    for part in range(2):
        before = spark_rows(live())
        failed = quality_gate.failing_ids(live()).count()
        report = quality_gate.judge_batch(incremental.last_fetched_rows(snapshots.where(F.col("fetch_id") % 2 == part)), scratch_dir).collect()
        assert spark_rows(live()) == before and stored().count() == failed
        assert all(row.failures_after == row.failures_before + row.added - row.mended for row in report)
        assert sum(row.failures_before for row in report) == failed
        quality_gate.accept_batch(spark, scratch_dir)
        assert spark_rows(stored()) == spark_rows(quality_gate.failing_ids(live()))
        assert sum(row.failures_after for row in report) == stored().count()
    quality_gate.accept_batch(spark, scratch_dir)  # as after a stop before the end
    assert spark_rows(stored()) == spark_rows(quality_gate.failing_ids(live()))
    applied_at_once = quality_gate.batch_quality_gate(spark, sf0001)
    assert applied_at_once.agg(F.sum("failures_after")).first()[0] == stored().count()

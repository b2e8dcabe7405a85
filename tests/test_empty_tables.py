"""Loading into a raw table that has no rows yet."""

import pytest

from tests.helpers import spark_rows
from tremor.plans import export, incremental, snapshots
from tremor.schemas import RAW_SCHEMA, SNAPSHOT_SCHEMA
from tremor.streaming import snapshot_jobs


@pytest.fixture()
def empty_raw(spark, sf0001, scratch_dir) -> str:
    spark.createDataFrame([], RAW_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/raw_quakes.parquet")
    spark.read.parquet(f"{sf0001}/quake_snapshots.parquet").limit(300).write.parquet(f"{scratch_dir}/quake_snapshots.parquet")
    return scratch_dir


def test_stream_and_refresh_start_from_nothing(spark, empty_raw):
    raw = snapshot_jobs.ingest_snapshot_stream(spark, empty_raw)
    assert raw.count() == snapshots.with_properties(spark.read.parquet(f"{empty_raw}/quake_snapshots.parquet")).select("id").distinct().count()
    rebuilt = spark_rows(incremental.stats_for_days(raw, None))
    assert spark_rows(incremental.refresh_daily_stats_incremental(spark, empty_raw)) == rebuilt
    assert spark_rows(snapshot_jobs.stream_daily_stats(spark, empty_raw)) == rebuilt
    export.sync_warehouse_changes(spark, empty_raw).collect()


def test_metrics_of_empty_tables_are_zero(spark, scratch_dir):
    for name, schema in (("raw_quakes", RAW_SCHEMA), ("quake_snapshots", SNAPSHOT_SCHEMA)):
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert set(snapshots.load_metrics(spark, scratch_dir).first()) == {0}

"""A drifted copy becomes equal to the raw table again, and the report names what was wrong."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import spark_rows
from tremor.plans import reconcile
from tremor.sources import tables, versioned


def test_only_drifted_months_are_copied_again(spark, sf0001, scratch_dir):
    raw = tables.raw_quakes(spark, sf0001)
    month = F.date_format(F.timestamp_millis("time"), "yyyy-MM")
    lost, moved = month == "2024-03", month == "2024-05"
    copy = raw.where(~lost | F.col("time").isNull()) \
        .withColumn("alert", F.when(moved, F.col("magtype")).otherwise(F.col("alert"))).withColumn("magtype", F.when(~moved, F.col("magtype")))
    copy = copy.unionByName(raw.where(month == "2024-07").withColumn("id", F.concat(F.lit("new"), "id")))
    reconcile.write_copy(copy, scratch_dir)
    report = {row.event_month: row for row in reconcile.reconcile_copy(raw, scratch_dir).collect()}
    of = {row[0]: row[1] for row in raw.groupBy(month).count().collect()}
    assert len(report) == len(of)
    for name, rows in of.items():
        row = report[name and dt.date.fromisoformat(f"{name}-01")]
        missing, extra = rows * (name == "2024-03"), rows * (name == "2024-07")
        assert (row.source_rows, row.copy_rows, row.missing, row.extra) == (rows, rows - missing + extra, missing, extra)
        assert row.recopied == (name in ("2024-03", "2024-05", "2024-07")) and (row.changed > 0) == (name == "2024-05")
    assert spark_rows(reconcile.read_copy(spark, scratch_dir)) == spark_rows(raw)
    manifest = versioned.current_version(spark, f"{scratch_dir}/manifest")
    assert not reconcile.reconcile_copy(raw, scratch_dir).where("recopied").count()
    assert versioned.current_version(spark, f"{scratch_dir}/manifest") == manifest
    reconcile.reconcile_copy(raw.limit(0), scratch_dir)
    assert reconcile.read_copy(spark, scratch_dir).count() == 0

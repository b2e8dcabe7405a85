"""Unified catalogue, schema drift and warehouse changes on rows made up for these tests."""

import datetime as dt

from tremor.plans import export
from tremor.plans.catalogue import unify_reports
from tremor.plans.incremental import create_state, read_state
from tremor.schemas import RAW_COLUMNS, RAW_SCHEMA


def raw_table(spark, rows):
    return spark.createDataFrame([tuple(row.get(c) for c in RAW_COLUMNS) for row in rows], RAW_SCHEMA)


def test_reports_that_share_ids_are_one_event(spark):
    rows = [dict(id="a", ids=",a,b,", updated=5, mag=1.0), dict(id="b", ids=None, updated=None), dict(id="c", ids=", x ,b,", updated=9, status=" Deleted "),
            dict(id="d", ids=",x,", updated=5), dict(id="e", ids=",,", status="deleted"), dict(id="f", coordinates="[1, 2, 3]")]
    found = {r.id: (r.aliases, r.reports, r.withdrawn, r.latitude) for r in unify_reports(raw_table(spark, rows)).collect()}
    assert found == {"a": (["b", "c", "d", "x"], 3, 1, None), "f": ([], 1, 0, 2.0)}


def test_only_changed_rows_reach_the_warehouse_copy(spark, scratch_dir):
    old = [dict(id="a", mag=1.0, place="x", coordinates="[1, 2]"), dict(id="b", mag=2.0, coordinates="[]"), dict(id="c")]
    new = [dict(id="a", mag=1.0, coordinates="[1.0,2.0]"), dict(id="b", mag=2.0, coordinates="[]"), dict(id="d", mag=4.0)]
    create_state(raw_table(spark, old), scratch_dir)
    found = sorted(map(tuple, export.sync_changes(raw_table(spark, new), scratch_dir).collect()))
    assert found == [("a", "updated", ["place"], ["place"]), ("d", "inserted", [], [])]
    assert {(r.id, r.mag, r.place) for r in read_state(spark, scratch_dir).collect()} == {("a", 1.0, None), ("b", 2.0, None), ("c", None, None), ("d", 4.0, None)}
    assert export.sync_changes(raw_table(spark, new), scratch_dir).count() == 0

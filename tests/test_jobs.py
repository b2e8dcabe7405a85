"""Jobs compared with plain-Python versions over the odd table copy (nulls, repeats, dirty pages)."""

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tremor.plans import export, incremental, snapshots
from tremor.schemas import PROPERTY_NAMES, RAW_COLUMNS, raw_column_name
from tremor.streaming import snapshot_jobs


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table copy")
    return path


def load(path, name):
    return pq.read_table(f"{path}/{name}.parquet").to_pylist()


def utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def parse_page(page):
    """Python reading of one page: (status, [(position, feature-or-None)])."""
    if page["http_status"] != 200:
        return "http_error", []
    try:
        body = json.loads(page["body"])
    except ValueError:
        return "malformed_json", []
    if not isinstance(body, dict) or not isinstance(body.get("features"), list):
        return "missing_features", []
    return "ok", list(enumerate(body["features"]))


def number(v):
    if v is None:
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def integer(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    try:
        return int(str(v))
    except ValueError:
        return None


def coords_of(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    return [None if x is None else float(x) for x in v] if isinstance(v, list) else None


def raw_key(row):
    out = []
    for c in RAW_COLUMNS:
        v = row[c]
        if c == "coordinates":
            v = tuple(coords_of(v) or []) if v is not None else None
        out.append(v)
    return tuple(out)


def valid_features(pages):
    for p in pages:
        status, feats = parse_page(p)
        for pos, f in feats:
            if isinstance(f, dict) and isinstance(f.get("id"), str) and isinstance(f.get("properties"), dict):
                yield p, pos, f


def python_raw_from_feature(fid, pr, geom):
    row = {"id": fid, "inserted_at": None}
    for name in PROPERTY_NAMES:
        v = pr.get(name)
        if name in ("mag", "tz", "felt", "cdi", "mmi", "nst", "dmin", "rms", "gap"):
            v = number(v)
        elif name in ("time", "updated", "tsunami", "sig"):
            v = integer(v)
        row[raw_column_name(name)] = v
    xyz = geom.get("coordinates") if isinstance(geom, dict) else None
    row["coordinates"] = json.dumps(xyz) if xyz is not None else "[]"
    return row


def snapshot_raw(s):
    return python_raw_from_feature(s["id"], s["properties"], s["geometry"])


def test_upsert_raw_matches_python(spark, odd):
    snaps = [s for s in load(odd, "quake_snapshots") if s["properties"] is not None]
    best = {}
    for s in snaps:
        u = s["properties"]["updated"]
        key = (u is not None, u or 0, s["fetched_at"], s["fetch_id"])
        if s["id"] not in best or key > best[s["id"]][0]:
            best[s["id"]] = (key, snapshot_raw(s))
    table = {r["id"]: r for r in load(odd, "raw_quakes")}
    for fid, (_, row) in best.items():
        table[fid] = row
    want = Counter(raw_key(r) for r in table.values())
    got = Counter(raw_key(r.asDict()) for r in snapshots.upsert_raw(spark, odd).collect())
    assert got == want


def last_fetched_table(raw_rows, snaps):
    best = {}
    for s in snaps:
        if s["properties"] is None:
            continue
        key = (s["fetched_at"], s["fetch_id"])
        if s["id"] not in best or key > best[s["id"]][0]:
            best[s["id"]] = (key, snapshot_raw(s))
    table = {r["id"]: r for r in raw_rows}
    for fid, (_, row) in best.items():
        table[fid] = row
    return table


def test_snapshot_stream_equals_batch_in_any_split_and_after_restart(spark, odd, scratch_dir):
    snaps = load(odd, "quake_snapshots")
    want = Counter(raw_key(r) for r in last_fetched_table(load(odd, "raw_quakes"), snaps).values())
    one = snapshot_jobs.ingest_snapshot_stream(spark, odd, location=f"{scratch_dir}/one")
    assert Counter(raw_key(r.asDict()) for r in one.collect()) == want
    # Split the snapshots into monthly files, newest month first, and stream
    # them one file per micro-batch; stop half-way and resume from the checkpoint.
    df = spark.read.parquet(f"{odd}/quake_snapshots.parquet")
    months = sorted({r[0] for r in df.select(F.date_format("fetched_at", "yyyy-MM")).distinct().collect()},
                    reverse=True)
    src = f"{scratch_dir}/src"
    half = len(months) // 2
    for m in months[:half]:
        df.where(F.date_format("fetched_at", "yyyy-MM") == m).coalesce(1).write.parquet(f"{src}/m={m}")
    loc, ckpt = f"{scratch_dir}/split", f"{scratch_dir}/ckpt"
    snapshot_jobs.ingest_snapshot_stream(spark, odd, location=loc, checkpoint=ckpt, source=f"{src}/*",
                                         max_files_per_trigger=1)
    for m in months[half:]:
        df.where(F.date_format("fetched_at", "yyyy-MM") == m).coalesce(1).write.parquet(f"{src}/m={m}")
    split = snapshot_jobs.ingest_snapshot_stream(spark, odd, location=loc, checkpoint=ckpt, source=f"{src}/*",
                                                 max_files_per_trigger=1)
    assert Counter(raw_key(r.asDict()) for r in split.collect()) == want


def test_load_metrics_matches_python(spark, odd):
    snaps = load(odd, "quake_snapshots")
    raw = {r["id"]: r for r in load(odd, "raw_quakes")}
    applied = last_fetched_table([], snaps)
    inserted = sum(1 for i in applied if i not in raw)
    unchanged = sum(1 for i, r in applied.items() if i in raw and raw_key(r)[1:] == raw_key(raw[i])[1:])
    want = (len(snaps), sum(1 for s in snaps if s["properties"] is None), len(applied), inserted,
            len(applied) - inserted - unchanged, unchanged)
    assert tuple(snapshots.load_metrics(spark, odd).first()) == want


def test_duplicate_snapshots_matches_python(spark, odd):
    snaps = load(odd, "quake_snapshots")
    by_id = defaultdict(list)
    for s in snaps:
        by_id[s["id"]].append(s)
    want = Counter()
    for i, rows in by_id.items():
        distinct = {json.dumps(r, sort_keys=True, default=str) for r in rows}
        repeats = len(rows) - len(distinct)
        stale = 0
        for r in rows:
            if r["properties"] is None or r["properties"]["updated"] is None:
                continue
            earlier = [o["properties"]["updated"] for o in rows if o["properties"] is not None
                       and o["properties"]["updated"] is not None and o["fetched_at"] < r["fetched_at"]]
            if earlier and r["properties"]["updated"] < max(earlier):
                stale += 1
        if repeats or stale:
            want[(i, len(rows), repeats, stale)] += 1
    got = Counter(tuple(r) for r in snapshots.duplicate_snapshots(spark, odd).collect())
    assert got == want


def test_event_history_intervals_are_consistent(spark, odd):
    hist = snapshots.event_version_history(spark, odd).collect()
    by_id = defaultdict(list)
    for r in hist:
        by_id[r["id"]].append(r)
    for rows in by_id.values():
        rows.sort(key=lambda r: r["updated"])
        assert [r["version_number"] for r in rows] == list(range(1, len(rows) + 1))
        assert [r["is_current"] for r in rows] == [False] * (len(rows) - 1) + [True]
        for a, b in zip(rows, rows[1:]):
            assert a["valid_to"] == b["valid_from"]


def test_approximate_jobs_meet_their_bounds(spark, odd):
    snaps = load(odd, "quake_snapshots")
    per_day = defaultdict(set)
    for s in snaps:
        per_day[s["fetched_at"].astimezone(dt.timezone.utc).date()].add(s["id"])
    got = {r["fetch_day"]: r["distinct_events"] for r in snapshots.approx_distinct_events_daily(spark, odd).collect()}
    assert set(got) == set(per_day)
    assert all(abs(got[d] - len(v)) <= 0.05 * len(v) for d, v in per_day.items())
    from tremor.plans import analytics

    raw = [r for r in load(odd, "raw_quakes") if r["mag"] is not None]
    nets = defaultdict(list)
    for r in raw:
        nets[r["net"]].append(r["mag"])
    for row in analytics.approx_magnitude_quantiles(spark, odd).collect():
        vals = sorted(nets[row["net"]])
        n = len(vals)
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= (0.01 * n if n >= 100 else 0)


def test_replica_and_geojson_round_trip(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_quakes.parquet")
    rep = export.replicate_raw(spark, odd)
    assert rep.exceptAll(raw).count() == 0 and raw.exceptAll(rep).count() == 0
    back = Counter((r["id"], r["mag"], r["time"], r["updated"], r["net"], r["code"], r["magtype"],
                    tuple(r["coordinates"]) if r["coordinates"] is not None else None)
                   for r in export.export_geojson(spark, odd).collect())
    want = Counter()
    for r in load(odd, "raw_quakes"):
        xyz = coords_of(r["coordinates"])
        want[(r["id"], r["mag"], r["time"], r["updated"], r["net"], r["code"], r["magtype"],
              tuple(xyz) if xyz else None)] += 1
    assert back == want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_fact_keys_equal_dimension_lookups(spark, data_dir, tables):
    from tremor.plans import checks, marts

    folder = os.path.join(data_dir, tables)
    stg = marts.stg_quakes(spark, folder)
    dim_location, dim_source = marts.dim_location_from(stg), marts.dim_source_from(stg)
    computed = Counter(map(tuple, marts.fact_quakes_from(stg).collect()))
    joined = Counter(map(tuple, marts.fact_by_lookup(stg, dim_location, dim_source).collect()))
    assert computed == joined
    keys = [r["location_id"] for r in dim_location.collect()]
    assert len(keys) == len(set(keys)) and all(len(k) == 32 for k in keys)
    invalid = {tuple(r)[1:] for r in checks.check_coordinates(spark, folder).collect()}
    assert invalid == {(r["latitude"], r["longitude"], r["depth"]) for r in dim_location.collect()
                       if (r["latitude"] is not None and not -90 <= r["latitude"] <= 90)
                       or (r["longitude"] is not None and not -180 <= r["longitude"] <= 180)
                       or (r["depth"] is not None and r["depth"] < 0)}


@pytest.mark.parametrize("stopped_at", ["replace_rows", "write_days"])
def test_daily_stats_stream_resumes_after_a_stop(spark, sf0001, scratch_dir, monkeypatch, stopped_at):
    want = Counter(map(tuple, snapshot_jobs.stream_daily_stats(spark, sf0001, location=f"{scratch_dir}/clean").collect()))
    loc = f"{scratch_dir}/stopped"
    snapshot_jobs._prepare_raw_state(spark, sf0001, loc, stats=True)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(incremental, stopped_at, stop)
        with pytest.raises(Exception, match="stopped"):
            snapshot_jobs.stream_daily_stats(spark, sf0001, location=loc)
    got = Counter(map(tuple, snapshot_jobs.stream_daily_stats(spark, sf0001, location=loc).collect()))
    assert got == want

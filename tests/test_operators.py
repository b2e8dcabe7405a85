"""Operators checked against brute-force versions on small inputs built here, odd rows included."""

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tremor.functions.keys import surrogate_key
from tremor.functions.numeric import risk_index, rounded_average
from tremor.operators.quantiles import discrete_quantile
from tremor.operators.sequences import gap_sequences
from tremor.plans import marts
from tremor.sources import partitioned


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((np.radians(lon2) - np.radians(lon1)) / 2) ** 2
    return 2 * 6371.0 * np.arcsin(np.sqrt(np.minimum(1.0, a)))


@pytest.fixture(scope="module")
def points():
    rnd = random.Random(7)
    events = [(f"e{i}", rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(400)]
    # Odd rows: poles, the date line, exact duplicates of a site position.
    events += [("pole_n", 90.0, 10.0), ("pole_s", -90.0, -170.0), ("dateline", 0.5, 180.0),
               ("dateline2", 0.5, -180.0), ("on_site", 10.0, 20.0)]
    sites = [(i, rnd.uniform(-80, 80), rnd.uniform(-180, 180), rnd.choice([50.0, 300.0, 1500.0]))
             for i in range(1, 40)]
    sites += [(100, 10.0, 20.0, 100.0), (101, 10.0, 20.0, 100.0), (102, 89.5, 0.0, 200.0),
              (103, 0.0, 179.9, 500.0)]
    return events, sites


def test_gap_sequences_match_sequential_scan(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for cell in range(3):
        t = base
        for _ in range(150):
            t += dt.timedelta(minutes=rnd.choice([0, 1, 30, 359, 360, 361, 600, 2000]))
            rows.append((cell, t, rnd.uniform(0, 5)))
    df = spark.createDataFrame(rows, "cell int, event_time timestamp_ntz, mag double")
    got = {(r["cell"], r["start_time"], r["end_time"], r["events"], round(r["max_mag"], 9))
           for r in gap_sequences(df, ["cell"], "event_time", dt.timedelta(hours=6),
                                  {"max_mag": F.max("mag")}).collect()}
    want = set()
    pdf = pd.DataFrame(rows, columns=["cell", "t", "mag"]).sort_values(["cell", "t"])
    for cell, g in pdf.groupby("cell"):
        start, prev, n, mx = None, None, 0, -1
        for t, m in zip(g["t"], g["mag"]):
            if prev is not None and (t - prev) > pd.Timedelta(hours=6):
                want.add((cell, start.to_pydatetime(), prev.to_pydatetime(), n, round(mx, 9)))
                start, n, mx = None, 0, -1
            if start is None:
                start = t
            prev, n, mx = t, n + 1, max(mx, m)
        want.add((cell, start.to_pydatetime(), prev.to_pydatetime(), n, round(mx, 9)))
    assert got == want


def test_discrete_quantile_matches_sorted_rank(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([1, 2]), float(rnd.randint(0, 50)) / 4)
            for _ in range(700)]
    rows += [("c", 1, 5.0)] * 5 + [("d", 1, None)]
    df = spark.createDataFrame(rows, "g string, h int, v double")
    for q in (0.5, 0.9, 0.01):
        got = {(r["g"], r["h"]): r["quantile"] for r in discrete_quantile(df, ["g", "h"], "v", q, 3.0).collect()}
        want = {}
        for (g, h), part in pd.DataFrame(rows, columns=["g", "h", "v"]).groupby(["g", "h"], dropna=False):
            vals = sorted(x for x in part["v"] if x == x)
            if vals:
                want[(None if g != g else g, h)] = vals[math.ceil(q * len(vals)) - 1]
        assert got == want


def test_surrogate_key_separates_nulls_and_separators(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a-b", "c"), ("a", "b-c"), (None, None)],
                               "net string, code string")
    keys = [r[0] for r in df.select(surrogate_key("net", "code")).collect()]
    assert len(set(keys)) == 5 and all(len(k) == 32 for k in keys)


def test_minus_zero_is_one_location(spark):
    raw = spark.createDataFrame([("a", "[0.0, -0.0, 5]"), ("b", "[-0.0, 0.0, 5]"), ("c", "bad"), ("d", "[]")],
                                "id string, coordinates string")
    for c in ["title", "mag", "place", "time", "updated", "tsunami", "sig", "net", "code", "magtype",
              "type", "status", "inserted_at"]:
        raw = raw.withColumn(c, F.lit(None))
    raw = raw.withColumn("time", F.lit(None).cast("bigint")).withColumn("updated", F.lit(None).cast("bigint"))
    dim = marts.dim_location_from(marts.stg_quakes_from(raw)).collect()
    assert len(dim) == 2
    assert {(r["latitude"], r["longitude"]) for r in dim} == {(0.0, 0.0), (None, None)}


def test_exact_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.25, 25), (2.345, 1000), (-0.005, 1000), (None, 3), (1.0, None)],
                               "mag double, sig int")
    got = [r[0] for r in df.select(risk_index("mag", "sig")).collect()]
    assert got == [0.0313, 2.345, -0.005, None, None]
    sums = spark.createDataFrame([(Decimal("1.0005"), 1), (Decimal("-1.0005"), 1), (Decimal("2"), 3),
                                  (Decimal("0.0015"), 1)], "s decimal(28,6), n long")
    got = [r[0] for r in sums.select(rounded_average(F.col("s"), F.col("n"), 3)).collect()]
    assert got == [1.001, -1.001, 0.667, 0.002]


def test_partitioned_write_after_a_stop_before_the_manifest(spark, scratch_dir):
    rows = spark.createDataFrame([("a", 1)], "day string, n int")
    rows.write.partitionBy("day").parquet(f"{scratch_dir}/data/batch=00000001")
    partitioned.write(rows, rows.select("day"), scratch_dir, "day")
    assert [row.n for row in partitioned.read(spark, scratch_dir, "day").collect()] == [1]

"""Nine hand-written feed features through ingest, the six models and the checks.

The features below are made up for the test: each one exercises a NULL, a
tie, a day boundary or one of the data-quality rules.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tremor.plans import checks, marts

FEATURES = [
    # id, mag, time, sig, tsunami, net, code, coordinates
    ("xa001", 2.0, 1709251200000, 62, 0, "xa", "001", [-116.5, 33.25, 10]),
    ("xa002", 3.5, 1709337599999, 188, 0, "xa", "002", [-116.5, 33.25, 10.0]),
    ("xb003", 7.1, 1709294400000, 776, 1, "xb", "003", [142.25, 38.5, 30]),
    ("xb004", 4.4, 1709298000000, 298, 0, "xb", "004", [142.25, 38.5, 35]),
    ("xa005", None, 1709337600000, 0, 0, "xa", "005", [-150, 61, 5]),
    ("xa006", 1.25, 1709341200000, 25, 0, "xa", "006", None),
    ("xc007", 1.5, 1709344800000, None, 0, "xc", "007", [-155.25, 19.5, -1.5]),
    ("xc008", 10.5, 4102444800000, 1700, 2, "xc", "008", [181, 91, 0]),
    ("xd009", 2.2, None, 74, None, None, "009", [-116.5, 33.25, 10]),
]


def feature(fid, mag, time, sig, tsunami, net, code, coords, **extra):
    props = {"mag": mag, "time": time, "sig": sig, "tsunami": tsunami, "net": net, "code": code}
    props.update(extra)
    out = {"type": "Feature", "id": fid, "properties": props}
    out["geometry"] = None if coords is None else {"type": "Point", "coordinates": coords}
    return out


def pages_df(spark, feats, page_id=1, requested_at=dt.datetime(2024, 3, 3), status=200, body=None):
    text = body if body is not None else json.dumps({"type": "FeatureCollection", "features": feats})
    row = (page_id, requested_at, dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1, 1), "xa", None, status, text)
    return spark.createDataFrame([row], "page_id bigint, requested_at timestamp, window_start timestamp, "
                                        "window_end timestamp, catalog string, min_magnitude double, "
                                        "http_status int, body string")


def test_calendar_dimension(spark):
    cal = marts.dim_date_from(spark, dt.date(2024, 1, 31))
    assert cal.count() == 8796
    last = cal.agg(F.max("date_day")).first()[0]
    assert last == dt.date(2024, 1, 30)
    sunday = cal.where(F.col("date_day") == dt.date(2021, 1, 3)).first()
    assert sunday["day_of_week"] == 1 and sunday["iso_week_of_year"] == 53
    leap = marts.dim_date_from(spark, dt.date(2024, 3, 1)).where(F.col("date_day") == dt.date(2024, 2, 29)).first()
    assert leap["prior_year_date_day"] == dt.date(2023, 2, 28)


def test_calendar_attributes_of_a_spine(spark):
    from tremor.functions.calendar import calendar_attributes, date_spine

    cal = calendar_attributes(date_spine(spark, dt.date(2020, 12, 28), dt.date(2021, 1, 5)))
    rows = {r["date_day"]: r for r in cal.collect()}
    assert len(rows) == 8
    assert rows[dt.date(2021, 1, 3)]["iso_week_of_year"] == 53
    assert rows[dt.date(2021, 1, 4)]["iso_week_start_date"] == dt.date(2021, 1, 4)
    assert rows[dt.date(2021, 1, 1)]["quarter_end_date"] == dt.date(2021, 3, 31)

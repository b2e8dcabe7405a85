"""Loading GeoJSON documents and archives, and fetching the feed, on documents made up for the tests."""

import datetime as dt
import io
import json
import os
import urllib.parse
import urllib.request

import pytest
from tremor.sources import feed_api


def collection(*features) -> str:
    return json.dumps({"type": "FeatureCollection", "features": features})


def feature(id_, updated, **more):
    return {"type": "Feature", "id": id_, "properties": {"updated": updated, "mag": 2.5, **more}, "geometry": None}


def test_full_responses_are_asked_for_again_in_halves(monkeypatch):
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    events = [start + dt.timedelta(milliseconds=1440 * k if k % 3 else k) for k in range(2500)]

    def answer(url, timeout):
        asked = {key: value[0] for key, value in urllib.parse.parse_qs(urllib.parse.urlsplit(url).query).items()}
        low, high = (dt.datetime.fromisoformat(asked[name]).replace(tzinfo=dt.timezone.utc) for name in ("starttime", "endtime"))
        inside = sorted((k for k, time in enumerate(events) if low <= time <= high), key=lambda k: events[k], reverse=True)
        response = io.BytesIO(collection(*(feature(f"e{k}", 1) for k in inside[:int(asked["limit"])])).encode())
        response.status = 200
        assert timeout == 30 and asked["minmagnitude"] == "1.0"
        return response

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    reader = feed_api.QuakeFeedReader({"start": start.isoformat(), "end": (start + dt.timedelta(hours=1)).isoformat(), "min_magnitude": "1.0"})
    rows = [row for part in reader.partitions() for row in reader.read(part)]
    found = [item["id"] for row in rows for item in json.loads(row[7])["features"]]
    assert sorted(found) == sorted(f"e{k}" for k in range(2500)) and len({row[0] for row in rows}) == len(rows) > 2

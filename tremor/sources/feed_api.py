"""A Spark data source that fetches the event feed by time window on the executors.

``spark.read.format("quake_feed")`` plans one input partition per
(time window, catalog). Each task requests its window from the feed API
with ``starttime``/``endtime`` and an optional ``minmagnitude``, using a
timeout, and returns one row per response (the raw page), which
``sources.feed_pages`` then parses like any stored page. A failed request
becomes a row with its HTTP status instead of failing the job, so failed
windows can be listed and fetched again.

The service returns ``limit`` events at most. A response that reaches the limit
may have left out events, so its window is halved and both halves are requested
again, down to a millisecond, the resolution of event times.

Options: ``endpoint`` (URL of the query endpoint), ``start``/``end`` (ISO UTC
times, end exclusive), ``window_hours`` (default 1), ``catalogs`` (comma
list; empty means one request for all catalogs), ``min_magnitude``,
``timeout`` (seconds, default 30), ``limit`` (default 1000).
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_DDL = ("page_id bigint, requested_at timestamp, window_start timestamp, window_end timestamp, "
            "catalog string, min_magnitude double, http_status int, body string")

#: Public endpoint of the global event catalogue, as every FDSN event service offers it.
DEFAULT_ENDPOINT = "https://earthquake.usgs.gov/fdsnws/event/1/query"

_MILLISECOND = dt.timedelta(milliseconds=1)


class WindowPartition(InputPartition):
    def __init__(self, index: int, start: dt.datetime, end: dt.datetime, catalog: str | None):
        super().__init__(index)
        self.index = index
        self.start = start
        self.end = end
        self.catalog = catalog


def _parse_time(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


class QuakeFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.start = _parse_time(options["start"])
        self.end = _parse_time(options["end"])
        self.window = dt.timedelta(hours=float(options.get("window_hours", 1)))
        catalogs = [c.strip() for c in options.get("catalogs", "").split(",") if c.strip()]
        self.catalogs = catalogs or [None]
        mm = options.get("min_magnitude")
        self.min_magnitude = float(mm) if mm not in (None, "") else None
        self.timeout = float(options.get("timeout", 30))
        self.limit = int(options.get("limit", 1000))

    def partitions(self):
        parts, index, t = [], 0, self.start
        while t < self.end:
            nxt = min(t + self.window, self.end)
            for catalog in self.catalogs:
                parts.append(WindowPartition(index, t, nxt, catalog))
                index += 1
            t = nxt
        return parts

    def read(self, partition: WindowPartition):
        """One row per response that holds all events of its window, oldest window first."""
        open_windows, number = [(partition.start, partition.end)], partition.index << 32
        while open_windows:
            start, end = open_windows.pop()
            requested = dt.datetime.now(dt.timezone.utc)
            status, body = self._request(start, end, partition.catalog)
            if status == 200 and end - start > _MILLISECOND and _features(body) >= self.limit:
                middle = start + max((end - start) / 2 // _MILLISECOND, 1) * _MILLISECOND
                open_windows += [(middle, end), (start, middle)]
                continue
            yield number, requested, start, end, partition.catalog, self.min_magnitude, status, body
            number += 1

    def _request(self, start: dt.datetime, end: dt.datetime, catalog: str | None) -> tuple[int, str]:
        written = lambda time: time.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat(timespec="milliseconds")
        # The service includes the end time, a window doesn't.
        query = {"format": "geojson", "orderby": "time", "limit": self.limit,
                 "starttime": written(start), "endtime": written(end - _MILLISECOND)}
        if catalog:
            query["catalog"] = catalog
        if self.min_magnitude is not None:
            query["minmagnitude"] = str(self.min_magnitude)
        url = self.options.get("endpoint", DEFAULT_ENDPOINT) + "?" + urllib.parse.urlencode(query)
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError) as err:
            return 599, str(err)


def _features(body: str) -> int:
    """Features of a response, 0 if it can't be read."""
    try:
        return len(json.loads(body)["features"])
    except (ValueError, KeyError, TypeError):
        return 0


class QuakeFeedDataSource(DataSource):
    """Batch source ``quake_feed``: feed responses, one partition per time window."""

    @classmethod
    def name(cls) -> str:
        return "quake_feed"

    def schema(self) -> str:
        return PAGE_DDL

    def reader(self, schema) -> DataSourceReader:
        return QuakeFeedReader(self.options)


def register(spark) -> None:
    """Register the source; its classes travel to the workers by value, so the
    package need not be installed there."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(QuakeFeedDataSource)

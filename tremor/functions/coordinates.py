"""Coordinates of an event: ``[longitude, latitude, depth_km]``.

The raw table stores them as JSON text. Parsing is lenient: an empty array,
a missing or null element, or text that is not a JSON array gives NULL
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

LONGITUDE, LATITUDE, DEPTH = 0, 1, 2


def parse_coordinates(text: Column | str) -> Column:
    """JSON text to ``array<double>``; NULL when the text is not an array of numbers."""
    c = F.col(text) if isinstance(text, str) else text
    return F.from_json(c, "array<double>")


def coordinate(arr: Column | str, index: int) -> Column:
    """Element ``index`` of a coordinate array, NULL when absent."""
    c = F.col(arr) if isinstance(arr, str) else arr
    return F.get(c, index)


def coordinates_json(arr: Column | str) -> Column:
    """JSON text of a coordinate array, ``[]`` when the array is NULL."""
    c = F.col(arr) if isinstance(arr, str) else arr
    return F.coalesce(F.to_json(c), F.lit("[]"))


def normalize_zero(x: Column | str) -> Column:
    """Map -0.0 to 0.0 so that equal numbers print and hash alike."""
    c = F.col(x) if isinstance(x, str) else x
    return F.when(c == 0, F.lit(0.0)).otherwise(c)

"""Schemas of the feed and of the stored tables.

The feed's feature properties are declared here once; the flattener, the
page parser, the GeoJSON writer and the raw table all derive from them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 feature properties of the event feed, in feed order, with their types.
# Note the capital T in magType: JSON field names are case-sensitive.
PROPERTY_FIELDS: list[tuple[str, T.DataType]] = [
    ("mag", T.DoubleType()),
    ("place", T.StringType()),
    ("time", T.LongType()),
    ("updated", T.LongType()),
    ("tz", T.DoubleType()),
    ("url", T.StringType()),
    ("detail", T.StringType()),
    ("felt", T.DoubleType()),
    ("cdi", T.DoubleType()),
    ("mmi", T.DoubleType()),
    ("alert", T.StringType()),
    ("status", T.StringType()),
    ("tsunami", T.IntegerType()),
    ("sig", T.IntegerType()),
    ("net", T.StringType()),
    ("code", T.StringType()),
    ("ids", T.StringType()),
    ("sources", T.StringType()),
    ("types", T.StringType()),
    ("nst", T.DoubleType()),
    ("dmin", T.DoubleType()),
    ("rms", T.DoubleType()),
    ("gap", T.DoubleType()),
    ("magType", T.StringType()),
    ("type", T.StringType()),
    ("title", T.StringType()),
]

PROPERTY_NAMES = [name for name, _ in PROPERTY_FIELDS]

PROPERTIES_TYPE = T.StructType([T.StructField(n, t) for n, t in PROPERTY_FIELDS])

GEOMETRY_TYPE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])

# One fetched feature snapshot, as the snapshot stream stores it.
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("properties", PROPERTIES_TYPE),
    T.StructField("geometry", GEOMETRY_TYPE),
])


def raw_column_name(prop: str) -> str:
    """Stored column name of a feed property (magType is stored as magtype)."""
    return "magtype" if prop == "magType" else prop


# The 29 columns of the stored raw table, in order.
RAW_FIELDS: list[tuple[str, T.DataType]] = (
    [("id", T.StringType())]
    + [(raw_column_name(n), t) for n, t in PROPERTY_FIELDS]
    + [("coordinates", T.StringType()), ("inserted_at", T.TimestampNTZType())]
)

RAW_COLUMNS = [name for name, _ in RAW_FIELDS]

RAW_SCHEMA = T.StructType(
    [T.StructField(n, t, nullable=(n != "id")) for n, t in RAW_FIELDS]
)

# Columns a new batch overwrites for an existing key.
RAW_VALUE_COLUMNS = RAW_COLUMNS[1:]

# Feed page as the feed API returns it, one row per request.
FEED_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("catalog", T.StringType()),
    T.StructField("min_magnitude", T.DoubleType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Declared schema of a response body. Ids and properties keep their JSON type,
# as only a string is an id and only an object holds properties.
BODY_FEATURE_TYPE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("id", T.VariantType()),
    T.StructField("properties", T.VariantType()),
    T.StructField("geometry", T.StringType()),
])

BODY_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(BODY_FEATURE_TYPE)),
])

PROPERTIES_TEXT_TYPE = T.StructType([T.StructField(n, T.StringType()) for n in PROPERTY_NAMES])

SITE_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("radius_km", T.DoubleType()),
    T.StructField("planned_start", T.DateType()),
    T.StructField("status", T.StringType()),
])

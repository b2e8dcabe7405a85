"""tremor: seismic event feeds turned into analysis-ready tables with PySpark.

The library reads GeoJSON feed responses and fetched feature snapshots, merges
revised events into a keyed raw table (in batch or as a stream), builds a star
schema with staging, date, location and source dimensions, an event fact and
ranked daily location statistics, runs data-quality checks, and answers
seismological and site-exposure questions over those tables.

Layout:

* ``functions``  Column expressions (time, coordinates, keys, rounding, geo).
* ``operators``  Reusable DataFrame -> DataFrame steps (latest-by-key, upsert,
                 dimensions, checks, spatial joins, gap sequences, quantiles).
* ``sources``    Table reading, feed-page parsing, GeoJSON, versioned tables.
* ``plans``      The jobs: each takes a SparkSession and the folder holding the
                 input tables and returns the result DataFrame.
* ``streaming``  Structured Streaming versions of ingest and monitoring.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

"""Design shaking for choosing building locations.

Every grid cell with mainshocks is a source. Its yearly number of earthquakes falls tenfold with each
magnitude, and shaking fades with distance. A place's design intensity is the greatest that earthquakes
reach or exceed at least once in 475 years, which is a chance of 10% in 50 years.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tremor.functions.geo import EARTH_RADIUS_KM, haversine_km
from tremor.plans.clustering import aftershock_declustering, grid_shape, with_cell
from tremor.session import run_dir
from tremor.sources import versioned

REACH_KM = 200.0
RETURN_YEARS = 475


def places_in_reach(sources: DataFrame, cell_degrees: float) -> DataFrame:
    """Pairs of a source cell (``ci``, ``cj``, ``n``) and a place (``i``, ``j``) up to 200 km away, by cell centres.

    Per grid row only the columns that can lie in reach are listed, all of them near a pole.
    """
    n_lat, n_lon = grid_shape(cell_degrees)
    rows = math.ceil(math.degrees(REACH_KM / EARTH_RADIUS_KM) / cell_degrees)
    latitude = lambda row: (F.col(row) + 0.5) * F.lit(cell_degrees) - 90
    half = lambda angle: F.pow(F.sin(angle / 2), 2)
    room = (half(F.lit(REACH_KM / EARTH_RADIUS_KM)) - half(F.radians(F.col("latitude") - F.col("source_latitude")))) \
        / (F.cos(F.radians("latitude")) * F.cos(F.radians("source_latitude")))
    widest = F.degrees(2 * F.asin(F.sqrt(F.least(F.greatest(room, F.lit(0.0)), F.lit(1.0)))))
    columns = F.least(F.ceil(widest / cell_degrees), F.lit(n_lon // 2)).cast("int")
    pairs = (sources.withColumn("source_latitude", latitude("ci"))
             .withColumn("i", F.explode(F.sequence(F.greatest(F.col("ci") - rows, F.lit(0)), F.least(F.col("ci") + rows, F.lit(n_lat - 1)))))
             .withColumn("latitude", latitude("i")).withColumn("columns", columns)
             .withColumn("shift", F.explode(F.sequence(-F.col("columns"), F.least("columns", F.lit(n_lon - 1) - F.col("columns")))))
             .withColumn("j", F.pmod(F.col("cj") + F.col("shift"), F.lit(n_lon))))
    distance = haversine_km(F.col("latitude"), F.lit(0.0), F.col("source_latitude"), F.col("shift") * F.lit(cell_degrees))
    return pairs.withColumn("distance_km", distance).where(F.col("distance_km") <= REACH_KM) \
        .select("i", "j", "latitude", ((F.col("j") + 0.5) * F.lit(cell_degrees) - 180).alias("longitude"), "n", "distance_km")


def design_intensities(mainshocks: DataFrame, cell_degrees: float = 0.5) -> DataFrame:
    """One row per place in reach of a source, from one year of mainshocks (``latitude``, ``longitude``).

    Mainshocks are counted by cell first, so all later work is bounded by the grid, however long the catalogue.
    """
    sources = with_cell(mainshocks, cell_degrees).groupBy("ci", "cj").agg(F.count("*").alias("n"))
    magnitude = F.lit(4.0) + F.col("step") / 10
    shaking = (places_in_reach(sources, cell_degrees).repartition("latitude", "longitude")
               .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(40))))
               .withColumn("intensity", 1.68 * magnitude - 3.29 - 0.0206 * F.col("distance_km"))
               .withColumn("yearly", F.col("n") * (F.pow(F.lit(10.0), 3 - magnitude) - F.pow(F.lit(10.0), 2.9 - magnitude))))
    stronger = Window.partitionBy("latitude", "longitude").orderBy(F.desc("intensity")).rangeBetween(Window.unboundedPreceding, 0)
    return (shaking.withColumn("reached", F.sum("yearly").over(stronger)).groupBy("latitude", "longitude").agg(
        F.sum(F.when(F.col("step") == 0, F.col("n"))).alias("mainshocks"),
        F.max(F.when(F.col("reached") >= 1 / RETURN_YEARS, F.col("intensity"))).alias("design_intensity")))


def hazard_map(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Design intensities around the mainshocks of magnitude 3 or more of 2024, written as a table."""
    mainshocks = aftershock_declustering(spark, tables_dir).where(
        (F.col("role") == "mainshock") & (F.col("magnitude") >= 3) & (F.year("event_time") == 2024))
    target = location or run_dir(spark, "hazard_map")
    versioned.write(design_intensities(mainshocks.select("latitude", "longitude")), target)
    return versioned.read(spark, target)

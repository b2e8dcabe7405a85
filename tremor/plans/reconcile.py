"""Finding and mending the months in which a warehouse copy has drifted from the raw table.

The copy is stored by event month. Each month of both tables is reduced to a number of rows and a sum of row
hashes, which don't depend on row order and add up over tasks. Only months whose sums differ are compared
row by row and copied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tremor.functions.time import epoch_millis_to_ntz
from tremor.schemas import RAW_COLUMNS
from tremor.sources import partitioned, versioned

#: Storage partition of the copy: the event month, or ``none`` without a time, in folders by year.
MONTH, YEAR = "_month", "_year"


def _by_month(rows: DataFrame) -> DataFrame:
    month = F.coalesce(F.date_format(epoch_millis_to_ntz("time"), "yyyy-MM"), F.lit("none"))
    return rows.select(*RAW_COLUMNS, month.alias(MONTH)).withColumn(YEAR, F.substring(MONTH, 1, 4))


def write_copy(rows: DataFrame, location: str) -> None:
    """Store a whole table as the copy."""
    by_month = _by_month(rows)
    partitioned.write(by_month, by_month.select(MONTH), location, MONTH, layout=YEAR)


def read_copy(spark: SparkSession, location: str) -> DataFrame:
    """The copy as readers see it."""
    return partitioned.read(spark, location, MONTH, layout=YEAR).select(*RAW_COLUMNS)


def _sums(rows: DataFrame, side: str) -> DataFrame:
    """Rows of each month, and the sum of their hashes. A null column changes the hash, wherever it stands."""
    row_hash = F.xxhash64(*RAW_COLUMNS, F.array(*[F.col(c).isNull() for c in RAW_COLUMNS]))
    return rows.groupBy(MONTH).agg(F.count(F.lit(1)).alias(f"{side}_rows"), F.sum(row_hash.cast("decimal(20,0)")).alias(f"{side}_sum"))


def reconcile_copy(raw: DataFrame, location: str) -> DataFrame:
    """Make the copy at ``location`` equal to ``raw`` and report what was wrong, one row per month of either.

    ``missing`` and ``extra`` count ids that only the raw table or only the copy has in that month, ``changed``
    those with another value in any column. Readers see the copy before or after the run, never a mix. The report
    is kept under ``<location>/reports``.
    """
    spark = raw.sparkSession
    source, copy = _by_month(raw), partitioned.read(spark, location, MONTH, layout=YEAR)
    sums = _sums(source, "source").join(_sums(copy, "copy"), MONTH, "full")
    months = sums.withColumn("differs", ~F.col("source_sum").eqNullSafe(F.col("copy_sum")) | ~F.col("source_rows").eqNullSafe(F.col("copy_rows")))
    months = spark.createDataFrame(months.collect(), months.schema)  # one row per month of the calendar
    drifted = months.where("differs").select(MONTH)
    side = lambda rows, name: rows.select(MONTH, "id", F.struct(*RAW_COLUMNS).alias(name))
    pairs = side(source.join(F.broadcast(drifted), MONTH, "left_semi"), "s").join(
        side(partitioned.read(spark, location, MONTH, layout=YEAR, only=drifted), "c"), [MONTH, "id"], "full")
    found = pairs.groupBy(MONTH).agg(F.count_if(F.expr("c IS NULL")).alias("missing"), F.count_if(F.expr("s IS NULL")).alias("extra"),
                                     F.count_if(F.expr("s IS NOT NULL AND c IS NOT NULL AND NOT (s <=> c)")).alias("changed"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    report = months.join(found, MONTH, "left").select(
        F.when(F.col(MONTH) != "none", F.concat(MONTH, F.lit("-01"))).cast("date").alias("event_month"),
        *map(count, ["source_rows", "copy_rows", "missing", "extra", "changed"])).withColumn("recopied", F.expr("missing + extra + changed > 0"))
    versioned.write(report, f"{location}/reports")
    if not drifted.isEmpty():
        partitioned.write(source.join(F.broadcast(drifted), MONTH, "left_semi"), drifted, location, MONTH, layout=YEAR)
    return versioned.read(spark, f"{location}/reports")

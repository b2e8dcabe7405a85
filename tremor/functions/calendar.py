"""Calendar: a day spine and the attributes of each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, column: str = "date_day") -> DataFrame:
    """One row per day in ``[start, end)``, generated in parallel by ``spark.range``."""
    days = max((end - start).days, 0)
    parts = max(1, min(days // 4000, 64))
    return spark.range(0, days, 1, numPartitions=parts) \
        .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(column))


def _week_start(d: Column) -> Column:
    return F.date_sub(d, F.dayofweek(d) - 1)


def _week_of_year(d: Column) -> Column:
    return (F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1).cast("int")


def calendar_attributes(df: DataFrame, column: str = "date_day") -> DataFrame:
    """Day, week (Sunday and ISO), month, quarter, year and prior-year attributes of a date column."""
    d = F.col(column)
    py = F.add_months(d, -12)
    yoy = F.date_sub(d, 364)
    return df.select(
        d.alias("date_day"),
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        py.alias("prior_year_date_day"),
        yoy.alias("prior_year_over_year_date_day"),
        F.dayofweek(d).alias("day_of_week"),
        (F.weekday(d) + 1).alias("day_of_week_iso"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "EEE").alias("day_of_week_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        _week_start(d).alias("week_start_date"),
        F.date_add(_week_start(d), 6).alias("week_end_date"),
        _week_start(yoy).alias("prior_year_week_start_date"),
        F.date_add(_week_start(yoy), 6).alias("prior_year_week_end_date"),
        _week_of_year(d).alias("week_of_year"),
        F.trunc(d, "week").alias("iso_week_start_date"),
        F.date_add(F.trunc(d, "week"), 6).alias("iso_week_end_date"),
        F.trunc(yoy, "week").alias("prior_year_iso_week_start_date"),
        F.date_add(F.trunc(yoy, "week"), 6).alias("prior_year_iso_week_end_date"),
        F.weekofyear(d).alias("iso_week_of_year"),
        _week_of_year(yoy).alias("prior_year_week_of_year"),
        F.weekofyear(yoy).alias("prior_year_iso_week_of_year"),
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.trunc(py, "month").alias("prior_year_month_start_date"),
        F.last_day(py).alias("prior_year_month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        F.last_day(F.add_months(F.trunc(d, "quarter"), 2)).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
        F.trunc(d, "year").alias("year_start_date"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("year_end_date"),
    )

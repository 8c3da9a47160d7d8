"""The calendar dimension, generated for an inclusive date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.temporal import date_key, day_of_week_iso, month_name


def date_series(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row (``full_date``) per day from ``start`` to ``end`` inclusive.

    A distributed ``range`` plus ``date_add`` replaces a recursive series, so
    there is no recursion limit.  A start after the end is refused.
    """
    if start > end:
        raise ValueError(f"date range starts {start} after it ends {end}")
    days = (end - start).days + 1
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))


def build_dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """The eight-column calendar: key yyyyMMdd, parts, English month, ISO weekday."""
    d = F.col("full_date")
    return date_series(spark, start, end).select(
        date_key(d).alias("date_sk"),
        d,
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("tinyint").alias("quarter"),
        F.month(d).cast("tinyint").alias("month"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).cast("tinyint").alias("day"),
        day_of_week_iso(d).alias("day_of_week"),
    )


def calendar_days(start: dt.date, end: dt.date) -> int:
    return (end - start).days + 1

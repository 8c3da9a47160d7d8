"""Forecast next month's demand per product from the sales fact."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.reports import report_lines
from starload.session import shared_root

#: Months that a forecast averages, and past months on which its settings are tried.
HISTORY, TRIALS = 6, 3
#: Weight of each month against the one after it, and growth over the average; the best pair is learnt.
FADES = [1.0, 0.85, 0.7, 0.5, 0.3]
LEVELS = [0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 1.1, 1.2, 1.35, 1.5, 1.75, 2.0, 2.5]
#: Line quantities above this quantile count as the quantile: a rare bulk order says nothing about next month.
USUAL = 0.99


def _faded(age, fade: float):
    """Weighted mean of the months from ``age`` on, in an array of units by age."""
    weights = [fade**i for i in range(HISTORY)]
    return reduce(add, [F.get("units_by_age", age + F.lit(i)) * w for i, w in enumerate(weights)]) / sum(weights)


def forecast_units(lines: DataFrame, month: dt.date) -> DataFrame:
    """Units of each product expected in ``month``, from ``lines`` (product_id, date_sk, quantity) before it.

    A product's forecast is its mean over the last months, later ones weighing
    more, times a level for growth.  Both settings are those that would have
    forecast the last TRIALS months with the least absolute error, over all
    products.  Every product with an earlier line gets a forecast of 0 or more.
    """
    shared_root(lines.sparkSession)
    months = month.year * 12 + month.month
    day = F.col("date_sk")
    age = F.lit(months) - (F.floor(day / 10000) * 12 + F.floor(day / 100) % 100)
    before = lines.where(day < month.year * 10000 + month.month * 100).select("product_id", "quantity", age.alias("age"))
    usual = before.agg(F.percentile_approx("quantity", USUAL, 10_000)).first()[0] or 0
    units = F.when(F.col("quantity") > usual, usual).otherwise(F.col("quantity"))
    ages = range(1, HISTORY + TRIALS + 1)
    by_age = F.array(*[F.coalesce(F.sum(F.when(F.col("age") == a, units)), F.lit(0)).cast("double") for a in ages])
    products = before.groupBy("product_id").agg(by_age.alias("units_by_age")).checkpoint()

    # Each trial forecasts the month at an index of the array from those behind it.
    trials = products.withColumn("trial", F.explode(F.array(*map(F.lit, range(TRIALS)))))
    means = trials.select(F.get("units_by_age", F.col("trial")).alias("sold"), *[_faded(F.col("trial") + 1, f).alias(f"mean{i}") for i, f in enumerate(FADES)])
    settings = [(i, level) for i in range(len(FADES)) for level in LEVELS]
    errors = means.agg(*[F.sum(F.abs(F.col("sold") - F.col(f"mean{i}") * level)) for i, level in settings]).first()
    fade, level = settings[min(range(len(settings)), key=lambda k: errors[k] or 0.0)]
    return products.select("product_id", F.greatest(_faded(F.lit(0), FADES[fade]) * level, F.lit(0.0)).alias("units"))


def forecast_product_demand(spark: SparkSession, source_dir: str, month: dt.date = dt.date(2026, 12, 1)) -> DataFrame:
    """How many units of each product will sell in ``month``, so that stock can be ordered."""
    return forecast_units(report_lines(spark, source_dir), month)

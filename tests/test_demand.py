"""The demand forecast: better than repeating the last month, and blind to what comes after it."""

import datetime as dt

from pyspark.sql import functions as F

from starload.plans.demand import forecast_units
from starload.plans.reports import report_lines

DECEMBER = dt.date(2026, 12, 1)


def test_forecast_beats_repeating_the_last_month(spark, sf001):
    lines = report_lines(spark, sf001).select("product_id", "date_sk", "quantity").checkpoint()

    def sold(month):
        return lines.where(F.floor(F.col("date_sk") / 100) == month).groupBy("product_id").agg(F.sum("quantity").alias(f"m{month}"))

    units = forecast_units(lines, DECEMBER)
    products = lines.where("date_sk < 20261201").select("product_id").distinct()
    assert units.count() == products.count() and units.where("units is null or units < 0").count() == 0
    both = units.join(sold(202611), "product_id", "left").join(sold(202612), "product_id", "left").fillna(0)
    row = both.agg(F.sum(F.abs(F.col("units") - F.col("m202612"))), F.sum(F.abs(F.col("m202611") - F.col("m202612")))).first()
    assert row[0] <= 0.9 * row[1]
    assert sorted(forecast_units(lines.where("date_sk < 20261201"), DECEMBER).collect()) == sorted(units.collect())


def test_odd_lines_get_a_forecast_too(spark):
    schema = "product_id long, date_sk int, quantity int"
    rows = [(1, 20261110, None), (2, 20251231, 5), (3, 20261130, -4), (4, 20261201, 9), (5, 20261115, 3), (5, 20261015, 3), (5, 20261015, 3)]
    got = {r["product_id"]: r["units"] for r in forecast_units(spark.createDataFrame(rows, schema), DECEMBER).collect()}
    assert set(got) == {1, 2, 3, 5} and got[1] == got[2] == got[3] == 0 and got[5] > 0
    assert forecast_units(spark.createDataFrame([], schema), DECEMBER).count() == 0

"""Past states of customers, products and order lines, which the type-1 loads overwrite."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.money import line_total
from starload.functions.temporal import date_key
from starload.operators.calendar import build_dim_date
from starload.operators.conform import conform
from starload.operators.versions import history, latest_rows
from starload.plans.refresh import night_sources
from starload.plans.sales import CALENDAR_2026, CUSTOMER_ATTRS, staged
from starload.sources.files import read_source
from starload.sources.specs import STAGING, ColumnSpec, TableSpec

LAST_BATCH = 4


def reported_states(spark: SparkSession, source_dir: str, table: str, updates: str) -> DataFrame:
    """Every reported state of a source table's rows, converted as staging converts them.

    ``batch_no`` is 0 for the landed table, whose ``extracted_at`` is null, and the
    extract's number for the rows of ``updates``.
    """
    versioned = (*STAGING[table].columns, ColumnSpec("batch_no", "int"), ColumnSpec("extracted_at", "timestamp_ntz"))
    spec = TableSpec("stg", updates, versioned)
    landed = read_source(spark, source_dir, table).withColumn("batch_no", F.lit(0))
    return conform(landed, spec).unionByName(conform(read_source(spark, source_dir, updates), spec))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every period in which a customer kept name, city and country, from the landed table through the later extracts.

    The current periods (``to_batch`` null) hold what merging all extracts into the dimension gives.
    """
    states = reported_states(spark, source_dir, "customers", "customer_updates")
    return history(states.withColumnRenamed("batch_no", "batch"), "customer_id", "batch", CUSTOMER_ATTRS)


def current_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last sent version of each order line, so that re-sent and corrected lines count once."""
    order = ["extracted_at", "order_id", "product_id", "quantity", "unit_price"]
    return latest_rows(read_source(spark, source_dir, "order_items"), "order_item_id", order)


def in_force(states: DataFrame, key: str) -> DataFrame:
    """``states`` with the time span in which each was the newest known one of its ``key``.

    A state holds from its extraction (``_from``) until a higher batch was extracted
    (``_to``, excluded).  The lowest batch of a key also covers all time before.
    """
    by_batch = Window.partitionBy(key).orderBy("batch_no")
    first = F.row_number().over(by_batch) == 1
    later = F.min("extracted_at").over(by_batch.rowsBetween(1, Window.unboundedFollowing))
    spans = states.withColumns({"_from": F.when(~first, F.col("extracted_at")), "_to": later, "_first": first})
    # A state that was already outdated when it arrived was never in force.
    return spans.where(F.col("_first") | F.col("_to").isNull() | (F.col("_from") < F.col("_to"))).drop("_first", "batch_no", "extracted_at")


def join_in_force(rows: DataFrame, states: DataFrame, key: str, at: str) -> DataFrame:
    """``rows`` with the state of their ``key`` that was in force at the time ``at``; unknown keys drop out."""
    spans = in_force(states, key).withColumnRenamed(key, "_key")
    covers = (F.col("_from").isNull() | (F.col(at) >= F.col("_from"))) & (F.col("_to").isNull() | (F.col(at) < F.col("_to")))
    return rows.join(spans, (F.col(key) == F.col("_key")) & covers).drop("_key", "_from", "_to")


def fact_sales_as_sold(
    spark: SparkSession, source_dir: str, last_batch: int = LAST_BATCH, calendar: tuple[dt.date, dt.date] = CALENDAR_2026
) -> DataFrame:
    """All sales after ``last_batch`` with the customer's place and the product's category and price when the order was placed.

    The same lines as in the fact of that night, which shows today's attributes instead.
    """
    sources = night_sources(spark, source_dir, last_batch)
    orders, items = (conform(sources[t], STAGING[t]) for t in ("order_headers", "order_items"))
    known = F.col("batch_no") <= last_batch
    customers = reported_states(spark, source_dir, "customers", "customer_updates").where(known)
    products = reported_states(spark, source_dir, "products", "product_updates").where(known)
    names = staged(spark, source_dir, "categories").select("category_id", "category_name")
    products = products.join(names, "category_id", "left")

    days = F.broadcast(build_dim_date(spark, *calendar).select("date_sk"))
    heads = orders.select("order_id", "customer_id", "order_date", date_key(F.col("order_date")).alias("date_sk")).join(days, "date_sk")
    heads = join_in_force(heads, customers.select("customer_id", "city", "country_code", "batch_no", "extracted_at"), "customer_id", "order_date")
    lines = items.select("order_id", "product_id", "quantity", "unit_price").join(heads, "order_id")
    prices = products.select("product_id", "category_name", F.col("unit_price").alias("list_price"), "batch_no", "extracted_at")
    return join_in_force(lines, prices, "product_id", "order_date").select(
        "date_sk",
        "order_id",
        "customer_id",
        "city",
        "country_code",
        "product_id",
        "category_name",
        "list_price",
        "quantity",
        "unit_price",
        line_total(F.col("quantity"), F.col("unit_price")).alias("line_total"),
    )

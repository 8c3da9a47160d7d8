"""Reports over the loaded star schema, and reconciliation of the fact load.

The reports need the fact's rows, not its sale_sk numbering, so they
aggregate the joined fact lines directly: one query with map-side partial
aggregation and no extra write.  Business keys stand in for surrogate keys,
which map one to one (distinct customer_sk = distinct customer_id).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.money import line_total
from starload.functions.temporal import epoch_micros
from starload.operators.calendar import build_dim_date, calendar_days
from starload.operators.conform import conform
from starload.operators.merge import require_unique_key
from starload.plans.sales import CALENDAR_2026, customer_rows, fact_lines, product_rows, raw_order_window, staged
from starload.sources.files import read_source
from starload.sources.specs import STAGING

# Relative standard deviation asked of the distinct-count sketch (HLL++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketches: rank error is about 1 / accuracy.
QUANTILE_ACCURACY = 100_000


def report_lines(
    spark: SparkSession,
    source_dir: str,
    calendar: tuple[dt.date, dt.date] = CALENDAR_2026,
    calendar_cols=(),
    customer_cols=(),
    product_cols=(),
    order_cols=(),
) -> DataFrame:
    """Fact lines as load_fact_sales matches them, with the columns a report needs."""
    customers = customer_rows(staged(spark, source_dir, "customers"))
    products_stg = staged(spark, source_dir, "products")
    require_unique_key(customers, "customer_id", "customers")
    require_unique_key(products_stg, "product_id", "products")
    products = product_rows(products_stg, staged(spark, source_dir, "categories"))
    cal = build_dim_date(spark, *calendar)
    return fact_lines(
        staged(spark, source_dir, "order_items"),
        conform(read_source(spark, source_dir, "order_headers").where(raw_order_window(calendar)), STAGING["order_headers"]),
        customers,
        products,
        cal,
        customer_cols=list(customer_cols),
        product_cols=list(product_cols),
        calendar_cols=list(calendar_cols),
        order_cols=list(order_cols),
        calendar_rows=calendar_days(*calendar),
    )


def _revenue():
    return F.sum("line_total").cast("decimal(24,2)").alias("revenue")


def _lines():
    return F.count(F.lit(1)).alias("lines")


def sales_by_month_category(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = report_lines(spark, source_dir, calendar_cols=["year", "month"], product_cols=["category_name"])
    return lines.groupBy("year", "month", "category_name").agg(
        _lines(), F.sum("quantity").cast("bigint").alias("units"), _revenue()
    )


def top_products_by_revenue(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue; ties by product_id."""
    lines = report_lines(spark, source_dir, product_cols=["product_name"])
    per_product = lines.groupBy("product_id", "product_name").agg(_revenue(), _lines())
    top = per_product.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "product_id", "product_name", "revenue", "lines")


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = report_lines(spark, source_dir, customer_cols=["country_code"])
    return lines.groupBy("country_code").agg(
        _revenue(),
        _lines(),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
    )


def fact_by_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = report_lines(spark, source_dir, order_cols=["status"])
    return lines.groupBy("status").agg(_lines(), _revenue())


def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = report_lines(spark, source_dir, calendar_cols=["day_of_week"])
    return lines.groupBy("day_of_week").agg(_lines(), F.countDistinct("order_id").alias("orders"), _revenue())


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the customers who first bought in a month: how many bought again in each later month, and for how much.

    Lines are summed per customer and month before anything else, so the rest of
    the job handles at most twelve rows a customer and year.
    """
    lines = report_lines(spark, source_dir, calendar_cols=["year", "month"])
    bought = lines.groupBy("customer_id", F.make_date("year", "month", F.lit(1)).alias("_month")).agg(F.sum("line_total").alias("_spent"))
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    later = (F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")
    monthly = bought.withColumn("cohort_month", first).groupBy("cohort_month", later.cast("int").alias("months_later")).agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("_spent"), F.lit(0)).cast("decimal(24,2)").alias("revenue")
    )
    # Everyone in a cohort bought in its first month, which is therefore the largest.
    size = F.max("customers").over(Window.partitionBy("cohort_month")).alias("cohort_customers")
    return monthly.select("cohort_month", "months_later", size, "customers", "revenue")


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buying customers per month from a mergeable HLL++ sketch."""
    lines = report_lines(spark, source_dir, calendar_cols=["year", "month"])
    return lines.groupBy("year", "month").agg(
        _lines(), F.approx_count_distinct("customer_id", rsd=DISTINCT_RSD).cast("double").alias("customers")
    )


def approx_line_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile line value per month, from quantile sketches."""
    lines = report_lines(spark, source_dir, calendar_cols=["year", "month"])
    q = F.percentile_approx(F.col("line_total").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lines.groupBy("year", "month").agg(_lines(), q.alias("_q")).select(
        "year", "month", "lines", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def approx_run_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 95th percentile duration (seconds) of closed runs per pipeline."""
    log = read_source(spark, source_dir, "run_log").where(F.col("finished_at").isNotNull())
    seconds = (epoch_micros(F.col("finished_at")) - epoch_micros(F.col("started_at"))) / 1e6
    q = F.percentile_approx(seconds.cast("double"), [0.5, 0.95], QUANTILE_ACCURACY)
    return log.groupBy("pipeline_name").agg(F.count(F.lit(1)).alias("runs"), q.alias("_q")).select(
        "pipeline_name", "runs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def calendar_coverage_gaps(
    spark: SparkSession, source_dir: str, calendar: tuple[dt.date, dt.date] = CALENDAR_2026
) -> DataFrame:
    """Orders (and their lines) whose rounded order day is outside the calendar or null."""
    start, end = calendar
    day = F.col("order_date").cast("date")
    outside = (
        staged(spark, source_dir, "order_headers")
        .where(F.col("order_date").isNull() | (day < F.lit(start)) | (day > F.lit(end)))
        .groupBy("order_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    # Few orders lie outside, so their lines are picked out before any are counted.
    lines = staged(spark, source_dir, "order_items").join(outside.select("order_id").distinct(), "order_id", "left_semi")
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        outside.join(per_order, "order_id", "left")
        .groupBy("year", "month")
        .agg(F.sum("_orders").alias("orders"), F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("lines"))
    )


DROP_REASONS = ["no_order", "no_customer", "no_product", "no_date"]


def classified_lines(
    spark: SparkSession, source_dir: str, calendar: tuple[dt.date, dt.date] = CALENDAR_2026
) -> DataFrame:
    """Every staged order line with the first reason the fact load drops it (or null).

    Left joins carry presence flags instead of inner joins dropping rows, so
    one pass explains every line.  ``_matches`` is the number of fact rows a line
    becomes: more than one if several headers share its order id.
    """
    customers = customer_rows(staged(spark, source_dir, "customers"))
    products_stg = staged(spark, source_dir, "products")
    require_unique_key(customers, "customer_id", "customers")
    require_unique_key(products_stg, "product_id", "products")
    day = F.col("order_date").cast("date")
    dated = F.coalesce((day >= F.lit(calendar[0])) & (day <= F.lit(calendar[1])), F.lit(False))
    heads = (
        staged(spark, source_dir, "order_headers")
        .where(F.col("order_id").isNotNull())
        .select("order_id", "customer_id", dated.alias("_dated"))
        .join(customers.select("customer_id", F.lit(True).alias("_cust_ok")), "customer_id", "left")
        .groupBy("order_id")
        .agg(F.max("_cust_ok").alias("_cust_ok"), F.count(F.when(F.col("_cust_ok") & F.col("_dated"), True)).alias("_matches"))
        .withColumn("_has_order", F.lit(True))
    )
    prods = products_stg.select("product_id", F.lit(True).alias("_prod_ok"))
    lines = (
        staged(spark, source_dir, "order_items")
        .join(heads, "order_id", "left")
        .join(prods, "product_id", "left")
    )
    reason = (
        F.when(F.col("_has_order").isNull(), "no_order")
        .when(F.col("_cust_ok").isNull(), "no_customer")
        .when(F.col("_prod_ok").isNull(), "no_product")
        .when(F.col("_matches") == 0, "no_date")
    )
    return lines.select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "_matches", reason.alias("reason"))


def fact_dropped_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order lines that the fact load drops, each with its first reason."""
    return classified_lines(spark, source_dir).where(F.col("reason").isNotNull()).select(
        "order_item_id", "order_id", "product_id", "reason"
    )


def fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: staged lines, fact rows, drops per reason and the fact's exact total."""
    lines = classified_lines(spark, source_dir)
    kept = F.col("reason").isNull()
    total = F.sum(F.when(kept, line_total(F.col("quantity"), F.col("unit_price")) * F.col("_matches")))
    return lines.agg(
        F.count(F.lit(1)).alias("staged_lines"),
        F.coalesce(F.sum(F.when(kept, F.col("_matches"))), F.lit(0)).alias("fact_rows"),
        *[F.count(F.when(F.col("reason") == r, True)).alias(r) for r in DROP_REASONS],
        F.coalesce(total, F.lit(0)).cast("decimal(24,2)").alias("fact_total"),
    )


def order_extraction_lag(spark: SparkSession, source_dir: str, late_after_hours: float = 168.0) -> DataFrame:
    """How long orders took to reach the extract, per order month.

    lag is extracted_at minus the rounded order_date, in hours.  The 95th
    percentile is the lateness a stream of order headers must allow for
    before it closes a day.
    """
    heads = staged(spark, source_dir, "order_headers").where(
        F.col("order_date").isNotNull() & F.col("extracted_at").isNotNull()
    )
    hours = (epoch_micros(F.col("extracted_at")) - epoch_micros(F.col("order_date"))) / 3.6e9
    q = F.percentile_approx(hours.cast("double"), [0.5, 0.95], QUANTILE_ACCURACY)
    return heads.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        q[0].alias("p50_hours"),
        q[1].alias("p95_hours"),
        F.count(F.when(hours > late_after_hours, True)).alias("late_orders"),
    )


def product_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each change of a product's list price from the loaded products through the later batches.

    Batch 0 stands for the products table.  A window per product (a product
    has one row per batch, so windows stay small) compares each price with the
    one before it.
    """
    base = staged(spark, source_dir, "products").select("product_id", F.lit(0).alias("batch_no"), "unit_price")
    updates = read_source(spark, source_dir, "product_updates").select(
        "product_id", F.col("batch_no").cast("int"), F.col("unit_price").cast("decimal(12,2)")
    )
    prices = base.unionByName(updates).where(F.col("product_id").isNotNull())
    w = Window.partitionBy("product_id").orderBy("batch_no")
    with_prev = prices.withColumns({"old_price": F.lag("unit_price").over(w), "_known": F.lag("batch_no").over(w).isNotNull()})
    return with_prev.where(F.col("_known") & ~F.col("old_price").eqNullSafe(F.col("unit_price"))).select(
        "product_id", "batch_no", "old_price", F.col("unit_price").alias("new_price")
    )

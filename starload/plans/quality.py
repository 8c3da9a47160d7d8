"""Validation of the landed source extracts, and quarantine of bad order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.constraints import (
    allowed_value_violations,
    decimal_overflow_violations,
    foreign_key_violations,
    key_violations,
    lengths_violations,
    not_null_violations,
    predicate_violations,
    row_check_counts,
)
from starload.operators.conform import conform
from starload.session import new_run_root
from starload.sources.files import read_source
from starload.sources.specs import ORDER_STATUSES, SOURCES, STAGING
from starload.sources.store import TableStore

SOURCE_TABLES = ["categories", "products", "customers", "order_headers", "order_items"]
# Declared keys checked on the landed tables: (table, key column).
PRIMARY_KEYS = [
    ("categories", "category_id"),
    ("products", "product_id"),
    ("customers", "customer_id"),
    ("order_headers", "order_id"),
    ("order_items", "order_item_id"),
    ("copy_config", "config_id"),
    ("run_log", "log_id"),
]
# Source references: (child table, column, parent table, parent key).
REFERENCES = [
    ("products", "category_id", "categories", "category_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
]
BATCH_KEYS = [("customer_updates", "customer_id"), ("product_updates", "product_id")]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _first_column(df: DataFrame) -> str:
    return df.columns[0]


def check_not_null_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    frames = []
    for t in SOURCE_TABLES:
        df = read_source(spark, source_dir, t)
        frames.append(not_null_violations(df, t, SOURCES[t].required(), _first_column(df)))
    return _union(frames)


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return _union([key_violations(read_source(spark, source_dir, t), t, k) for t, k in PRIMARY_KEYS])


def check_unique_batch_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    frames = []
    for t, k in BATCH_KEYS:
        counted = (
            read_source(spark, source_dir, t)
            .groupBy("batch_no", k)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where((F.col("occurrences") > 1) | F.col(k).isNull())
        )
        frames.append(
            counted.select(
                F.lit(t).alias("table_name"),
                F.col("batch_no").cast("int"),
                F.col(k).cast("bigint").alias("key_value"),
                "occurrences",
            )
        )
    return _union(frames)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    frames = []
    for child, fk, parent, pk in REFERENCES:
        c = read_source(spark, source_dir, child)
        frames.append(
            foreign_key_violations(c, fk, read_source(spark, source_dir, parent), pk, f"{child}.{fk}", _first_column(c))
        )
    return _union(frames)


def check_allowed_status(spark: SparkSession, source_dir: str) -> DataFrame:
    heads = read_source(spark, source_dir, "order_headers")
    return allowed_value_violations(heads, "status", ORDER_STATUSES).select("order_id", "status")


def check_positive_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    items = read_source(spark, source_dir, "order_items")
    return predicate_violations(items, F.col("quantity") > 0).select("order_item_id", "order_id", "quantity")


def _overflow(items: DataFrame) -> DataFrame:
    product = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    return decimal_overflow_violations(items, "order_items", "line_total", product, 14, 2, "order_item_id")


def check_column_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Over-long values (one scan per table for all its columns) and overflowing line totals."""
    frames = []
    for t in SOURCE_TABLES:
        limits = STAGING[t].lengths()
        if limits:
            df = read_source(spark, source_dir, t)
            frames.append(lengths_violations(df, t, limits, _first_column(df)))
    frames.append(_overflow(read_source(spark, source_dir, "order_items")))
    return _union(frames)


def _overflowing(items_product) -> F.Column:
    return items_product.isNotNull() & items_product.try_cast("decimal(14,2)").isNull()


def data_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violation counts per (table, check, column), zeros included.

    Row-level checks (not null, allowed values, positive quantity, lengths,
    overflow) are counted in one scan and one aggregation per table; key and
    reference checks each need their own shuffle.  The union runs as one
    Spark query.
    """
    src = {t: read_source(spark, source_dir, t) for t in SOURCE_TABLES + ["copy_config", "run_log"]}
    frames = []
    for t in SOURCE_TABLES:
        checks = [("not_null", c, F.col(c).isNull()) for c in SOURCES[t].required()]
        if t == "order_headers":
            checks.append(("allowed_values", "status", F.col("status").isNotNull() & ~F.col("status").isin(list(ORDER_STATUSES))))
        if t == "order_items":
            checks.append(("positive", "quantity", F.col("quantity") <= 0))
        checks += [("length", c, F.char_length(F.col(c)) > n) for c, n in STAGING[t].lengths()]
        if t == "order_items":
            checks.append(("overflow", "line_total", _overflowing(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price"))))
        frames.append(row_check_counts(src[t], t, checks))

    def counted(table, check, column, violations: DataFrame) -> DataFrame:
        return violations.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.lit(column).alias("column_name"), "violations"
        )

    for t, k in PRIMARY_KEYS:
        frames.append(counted(t, "primary_key", k, key_violations(src[t], t, k)))
    for child, fk, parent, pk in REFERENCES:
        orphans = foreign_key_violations(src[child], fk, src[parent], pk, fk, _first_column(src[child]))
        frames.append(counted(child, "foreign_key", fk, orphans))
    return _union(frames)


QUARANTINE_REASONS = ["null_key", "orphan_order", "orphan_product", "bad_quantity", "repeated_id"]


def classify_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line with its first broken constraint (null when it has none)."""
    items = read_source(spark, source_dir, "order_items")
    orders = read_source(spark, source_dir, "order_headers").select("order_id").distinct().withColumn("_has_order", F.lit(True))
    products = read_source(spark, source_dir, "products").select("product_id").distinct().withColumn("_has_product", F.lit(True))
    repeated = (
        items.groupBy("order_item_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("order_item_id", F.lit(True).alias("_repeated"))
    )
    joined = (
        items.join(orders, "order_id", "left")
        .join(products, "product_id", "left")
        .join(repeated, "order_item_id", "left")
    )
    reason = (
        F.when(F.col("order_id").isNull() | F.col("product_id").isNull(), "null_key")
        .when(F.col("_has_order").isNull(), "orphan_order")
        .when(F.col("_has_product").isNull(), "orphan_product")
        .when(F.col("quantity") <= 0, "bad_quantity")
        .when(F.col("_repeated").isNotNull(), "repeated_id")
    )
    return joined.select(*items.columns, reason.alias("reason"))


def quarantine_order_items(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write accepted lines to staging and quarantined lines, with reasons, to their own table."""
    store = TableStore(spark, root or new_run_root(spark, "quarantine"))
    classified = classify_order_items(spark, source_dir).persist()
    try:
        accepted = classified.where(F.col("reason").isNull()).drop("reason")
        store.write("stg.order_items", conform(accepted, STAGING["order_items"]))
        store.write("stg.order_items_quarantine", classified.where(F.col("reason").isNotNull()))
    finally:
        classified.unpersist()
    ok = store.read("stg.order_items").select(
        "order_item_id", F.lit(False).alias("quarantined"), F.lit(None).cast("string").alias("reason")
    )
    bad = store.read("stg.order_items_quarantine").select("order_item_id", F.lit(True).alias("quarantined"), "reason")
    return ok.unionByName(bad)

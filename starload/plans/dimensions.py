"""Later extracts merged into the type-1 dimensions, change classification, appends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.conform import apply_defaults, conform
from starload.operators.merge import classify_changes
from starload.plans.sales import (
    CUSTOMER_ATTRS,
    PRODUCT_ATTRS,
    customer_rows,
    merge_customers,
    merge_products,
    product_rows,
    staged,
    write_dim_customer,
    write_dim_product,
)
from starload.session import new_run_root
from starload.sources.files import read_source
from starload.sources.specs import CUSTOMERS, STAGING
from starload.sources.store import TableStore


def batch_numbers(updates: DataFrame) -> list[int]:
    """The distinct batch numbers of an extract table, ascending (a short list)."""
    return [r[0] for r in updates.select("batch_no").distinct().orderBy("batch_no").collect() if r[0] is not None]


def staged_batch(updates: DataFrame, batch_no: int, table: str) -> DataFrame:
    """One batch of a later extract, converted as its staging copy would be."""
    rows = updates.where(F.col("batch_no") == batch_no).drop("batch_no", "extracted_at")
    return conform(rows, STAGING[table])


def merge_customer_batches(store: TableStore, dim: DataFrame, updates: DataFrame, batches: list[int]) -> DataFrame:
    """Merge customer batches strictly in order; each result is a new dimension version."""
    for b in batches:
        dim = write_dim_customer(store, merge_customers(dim, staged_batch(updates, b, "customers")))
    return dim


def merge_product_batches(
    store: TableStore, dim: DataFrame, updates: DataFrame, categories: DataFrame, batches: list[int]
) -> DataFrame:
    for b in batches:
        dim = write_dim_product(store, merge_products(dim, staged_batch(updates, b, "products"), categories))
    return dim


def _initial_customers(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    return write_dim_customer(store, merge_customers(None, staged(spark, source_dir, "customers")))


def _initial_products(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    dim = merge_products(None, staged(spark, source_dir, "products"), staged(spark, source_dir, "categories"))
    return write_dim_product(store, dim)


def merge_dim_customer_batches(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    store = TableStore(spark, root or new_run_root(spark, "merge_dim_customer"))
    updates = read_source(spark, source_dir, "customer_updates")
    dim = _initial_customers(spark, source_dir, store)
    return merge_customer_batches(store, dim, updates, batch_numbers(updates))


def merge_dim_customer_one_batch(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    store = TableStore(spark, root or new_run_root(spark, "merge_dim_customer"))
    dim = _initial_customers(spark, source_dir, store)
    return merge_customer_batches(store, dim, read_source(spark, source_dir, "customer_updates"), [1])


def merge_dim_product_batches(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    store = TableStore(spark, root or new_run_root(spark, "merge_dim_product"))
    updates = read_source(spark, source_dir, "product_updates")
    dim = _initial_products(spark, source_dir, store)
    return merge_product_batches(store, dim, updates, staged(spark, source_dir, "categories"), batch_numbers(updates))


def merge_dim_product_one_batch(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    store = TableStore(spark, root or new_run_root(spark, "merge_dim_product"))
    dim = _initial_products(spark, source_dir, store)
    updates = read_source(spark, source_dir, "product_updates")
    return merge_product_batches(store, dim, updates, staged(spark, source_dir, "categories"), [1])


def classify_customer_changes(spark: SparkSession, source_dir: str, batch_no: int = 1) -> DataFrame:
    """inserted / updated / unchanged / retained per customer for one merge."""
    target = customer_rows(staged(spark, source_dir, "customers"))
    source = customer_rows(staged_batch(read_source(spark, source_dir, "customer_updates"), batch_no, "customers"))
    return classify_changes(target, source, "customer_id", CUSTOMER_ATTRS)


def classify_product_changes(spark: SparkSession, source_dir: str, batch_no: int = 1) -> DataFrame:
    categories = staged(spark, source_dir, "categories")
    target = product_rows(staged(spark, source_dir, "products"), categories)
    batch = staged_batch(read_source(spark, source_dir, "product_updates"), batch_no, "products")
    return classify_changes(target, product_rows(batch, categories), "product_id", PRODUCT_ATTRS)


APPENDED_COLUMNS = ["customer_id", "full_name", "email", "city"]


def all_customers(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    """The landed customers and all rows appended to them in ``store``."""
    landed = read_source(spark, source_dir, "customers")
    return landed.unionByName(store.read_all("sales.customers")) if store.exists("sales.customers") else landed


def append_new_customers(
    spark: SparkSession,
    source_dir: str,
    clock: dt.datetime | None = None,
    batch_no: int = 1,
    root: str | None = None,
) -> DataFrame:
    """Append a later extract's new customers, with declared defaults for omitted columns.

    Only the new rows are written.  Later calls under the same ``root`` find them.
    """
    store = TableStore(spark, root or new_run_root(spark, "append_customers"))
    customers = all_customers(spark, source_dir, store)
    batch = read_source(spark, source_dir, "customer_updates").where(F.col("batch_no") == batch_no)
    new = batch.join(customers.select("customer_id"), "customer_id", "left_anti").select(*APPENDED_COLUMNS)
    store.write("sales.customers", apply_defaults(new, CUSTOMERS, clock).select(*customers.columns))
    return all_customers(spark, source_dir, store)

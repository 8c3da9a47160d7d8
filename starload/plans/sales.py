"""The sales star schema: staged copies, type-1 dimensions and the sales fact.

    sales.customers     -> stg.customers     -> dw.dim_customer (type 1) --+
    sales.products      -> stg.products   -+-> dw.dim_product  (type 1) --+
    sales.categories    -> stg.categories -+   dw.dim_date (generated) ---+-> dw.fact_sales
    sales.order_headers -> stg.order_headers ------------------------------+
    sales.order_items   -> stg.order_items --------------------------------+
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.money import line_total
from starload.functions.temporal import date_key
from starload.operators.calendar import build_dim_date, calendar_days
from starload.operators.conform import conform
from starload.operators.constraints import row_check_counts
from starload.operators.keys import in_order, number_places
from starload.operators.merge import KeyViolation, require_unique_key, require_unique_keys, scd1_merge
from starload.session import new_run_root
from starload.sources.files import read_source
from starload.sources.specs import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, STAGING
from starload.sources.store import PACKED, TableStore, WarehouseVersions

CALENDAR_2026 = (dt.date(2026, 1, 1), dt.date(2026, 12, 31))
CUSTOMER_ATTRS = ["full_name", "city", "country_code"]
PRODUCT_ATTRS = ["product_name", "category_name", "unit_price"]
FACT_COLUMNS = FACT_SALES.column_names
FACT_KEYS = ["sale_sk", "date_sk", "customer_sk", "product_sk", "order_id"]
# sale_sk follows the source line id, then the line's own values, so equal
# inputs always number the same way.  The line total follows from these.
FACT_ORDER = ["order_item_id", "quantity", "unit_price", "date_sk", "customer_sk", "product_sk", "order_id"]
# Calendars up to this many days are broadcast to the fact join.
CALENDAR_BROADCAST_DAYS = 200_000


# ---------------------------------------------------------------- staging


def staged(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A source table converted to its staging schema (a narrow select)."""
    return conform(read_source(spark, source_dir, table), STAGING[table])


def _store(spark: SparkSession, root: str | None, job: str) -> TableStore:
    return TableStore(spark, root or new_run_root(spark, job))


def stage_one(spark: SparkSession, source_dir: str, table: str, root: str | None = None) -> DataFrame:
    """Replace ``stg.<table>`` with the converted source rows; return them as written."""
    store = _store(spark, root, f"stage_{table}")
    store.write(f"stg.{table}", staged(spark, source_dir, table))
    return store.read(f"stg.{table}")


def stage_categories(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return stage_one(spark, source_dir, "categories", root)


def stage_products(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return stage_one(spark, source_dir, "products", root)


def stage_customers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return stage_one(spark, source_dir, "customers", root)


def stage_order_headers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return stage_one(spark, source_dir, "order_headers", root)


def stage_order_items(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return stage_one(spark, source_dir, "order_items", root)


# ------------------------------------------------------------- dimensions


def customer_rows(stg_customers: DataFrame) -> DataFrame:
    """Merge input of the customer dimension: email and created_at are not carried."""
    return stg_customers.select("customer_id", *CUSTOMER_ATTRS)


def product_rows(stg_products: DataFrame, stg_categories: DataFrame) -> DataFrame:
    """Merge input of the product dimension, with the category name resolved.

    A product whose category is null or unknown gets a null name.  The
    categories must have unique ids, or the left join would fan out.
    """
    require_unique_key(stg_categories.where(F.col("category_id").isNotNull()), "category_id", "categories")
    cats = stg_categories.select("category_id", "category_name")
    return stg_products.join(cats, "category_id", "left").select("product_id", *PRODUCT_ATTRS)


def validate_dimension(dim: DataFrame, surrogate_key: str, business_key: str) -> None:
    require_unique_keys(dim, [surrogate_key, business_key], "dimension keys")


def merge_customers(target: DataFrame | None, stg_customers: DataFrame) -> DataFrame:
    """Type-1 merge of staged customers into ``target`` (None: an empty dimension)."""
    return scd1_merge(target, customer_rows(stg_customers), "customer_id", CUSTOMER_ATTRS, "customer_sk").select(
        *DIM_CUSTOMER.column_names
    )


def merge_products(target: DataFrame | None, stg_products: DataFrame, stg_categories: DataFrame) -> DataFrame:
    """Type-1 merge of staged products, with category names, into ``target`` (None: empty)."""
    return scd1_merge(
        target, product_rows(stg_products, stg_categories), "product_id", PRODUCT_ATTRS, "product_sk"
    ).select(*DIM_PRODUCT.column_names)


def write_dim_customer(store: TableStore, dim: DataFrame) -> DataFrame:
    store.write("dw.dim_customer", dim, validate=lambda d: validate_dimension(d, "customer_sk", "customer_id"))
    return store.read("dw.dim_customer")


def write_dim_product(store: TableStore, dim: DataFrame) -> DataFrame:
    store.write("dw.dim_product", dim, validate=lambda d: validate_dimension(d, "product_sk", "product_id"))
    return store.read("dw.dim_product")


def load_dim_customer(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The customer dimension loaded from staged customers into an empty dimension."""
    store = _store(spark, root, "load_dim_customer")
    dim = merge_customers(None, staged(spark, source_dir, "customers"))
    return write_dim_customer(store, dim)


def load_dim_product(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The product dimension, with category names, loaded into an empty dimension."""
    store = _store(spark, root, "load_dim_product")
    dim = merge_products(
        None,
        staged(spark, source_dir, "products"),
        staged(spark, source_dir, "categories"),
    )
    return write_dim_product(store, dim)


# ------------------------------------------------------------------- fact


def fact_lines(
    stg_items: DataFrame,
    stg_orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    customer_cols: list[str] = ("customer_sk",),
    product_cols: list[str] = ("product_sk",),
    calendar_cols: list[str] = (),
    order_cols: list[str] = (),
    calendar_rows: int | None = None,
) -> DataFrame:
    """Order lines that reach the fact, with their keys and exact line total.

    A line needs its order, the order's customer, its product and the order's
    day in the calendar; nulls never match, and nothing else filters
    (cancelled orders and inactive products stay).  Orders are reduced to
    (order_id, date_sk, customer columns) before they meet the much larger
    line table.  The calendar is broadcast when its row count is known and
    small; the dimensions are left to Spark's size-checked join selection,
    with adaptive execution splitting hot keys such as a best-selling product.
    """
    cal = calendar.select("date_sk", *calendar_cols)
    if calendar_rows is not None and calendar_rows <= CALENDAR_BROADCAST_DAYS:
        cal = F.broadcast(cal)
    heads = (
        stg_orders.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
        .select("order_id", "customer_id", date_key(F.col("order_date").cast("date")).alias("date_sk"), *order_cols)
        .join(cal, "date_sk")
        .join(customers.select("customer_id", *customer_cols), "customer_id")
    )
    lines = (
        stg_items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_item_id", "order_id", "product_id", "quantity", "unit_price")
        .join(heads, "order_id")
        .join(products.select("product_id", *product_cols), "product_id")
    )
    return lines.withColumn("line_total", line_total(F.col("quantity"), F.col("unit_price")))


def validate_fact(fact: DataFrame) -> None:
    """Every key filled, and sale_sk exactly 1 to n.

    Each task marks the keys it reads in words of 64 bits; only these are shuffled
    and put together, never rows.  Measures may be null, as in the source lines.
    """
    bit = F.expr("shiftleft(1L, cast(sale_sk & 63 as int))")
    marked = fact.groupBy(F.shiftright("sale_sk", 6).alias("word")).agg(
        F.bit_or(bit).alias("keys"),
        F.count(F.lit(1)).alias("rows"),
        F.min("sale_sk").alias("low"),
        F.max("sale_sk").alias("high"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in FACT_KEYS],
    )
    row = marked.agg(
        F.sum("rows").alias("rows"), F.sum(F.bit_count("keys")).alias("keys"), F.min("low").alias("low"), F.max("high").alias("high"), *[F.sum(c).alias(c) for c in FACT_KEYS]
    ).first()
    n, bad = row["rows"] or 0, {c: row[c] for c in FACT_KEYS if row[c]}
    if bad or (n and (row["low"], row["high"], row["keys"]) != (1, n, n)):
        raise KeyViolation(f"fact refused: null keys {bad}, {row['keys']} different sale_sk from {row['low']} to {row['high']} over {n} rows")


def build_fact(
    store: TableStore,
    stg_items: DataFrame,
    stg_orders: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
    calendar_rows: int | None,
) -> DataFrame:
    """Join, write the lines once in the order of their keys, number them and publish ``dw.fact_sales``.

    The sorted lines go to a scratch folder, from where numbering moves no row.
    Only what orders them is moved, and only what the fact needs is written.
    A line total that overflows fails the write of the fact before it is
    published, so the previous one stays current.
    """
    spark = stg_items.sparkSession
    scratch = store.scratch_path("fact_lines")
    lines = fact_lines(stg_items, stg_orders, dim_customer, dim_product, dim_date, calendar_rows=calendar_rows)
    try:
        placed = in_order(lines.select(*FACT_ORDER), FACT_ORDER, known=stg_items).drop("order_item_id")
        placed.write.options(**PACKED).parquet(scratch)
        fact = number_places(spark.read.parquet(scratch), "sale_sk")
        fact = fact.withColumn("line_total", line_total(F.col("quantity"), F.col("unit_price"))).select(*FACT_COLUMNS)
        store.write("dw.fact_sales", fact, validate=validate_fact)
    finally:
        store.drop_scratch(scratch)
    return store.read("dw.fact_sales")


def write_calendar(store: TableStore, spark: SparkSession, calendar: tuple[dt.date, dt.date]) -> DataFrame:
    store.write("dw.dim_date", build_dim_date(spark, *calendar))
    return store.read("dw.dim_date")


def load_fact_from_staged(
    spark: SparkSession,
    stg: dict[str, DataFrame],
    store: TableStore,
    calendar: tuple[dt.date, dt.date] = CALENDAR_2026,
) -> DataFrame:
    """Empty-load both dimensions from staged tables, write the calendar, then the fact."""
    dim_c = write_dim_customer(store, merge_customers(None, stg["customers"]))
    dim_p = write_dim_product(
        store, merge_products(None, stg["products"], stg["categories"])
    )
    dim_d = write_calendar(store, spark, calendar)
    return build_fact(store, stg["order_items"], stg["order_headers"], dim_c, dim_p, dim_d, calendar_days(*calendar))


def load_fact_sales(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    calendar: tuple[dt.date, dt.date] = CALENDAR_2026,
) -> DataFrame:
    """Fully reload the sales fact from staged inputs, empty-loaded dimensions and a calendar."""
    store = _store(spark, root, "load_fact_sales")
    return load_fact_from_staged(spark, staged_sources(spark, source_dir, calendar), store, calendar)


def load_fact_sales_wide_calendar(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The fact against 2025-01-01 to 2027-12-31, so late and future-dated orders stay."""
    return load_fact_sales(spark, source_dir, root, calendar=(dt.date(2025, 1, 1), dt.date(2027, 12, 31)))


# -------------------------------------------------------------- warehouse


def load_warehouse_from(
    spark: SparkSession,
    stg: dict[str, DataFrame],
    warehouse_root: str,
    calendar: tuple[dt.date, dt.date] = CALENDAR_2026,
    full_checks: bool = False,
) -> TableStore:
    """Merge both dimensions, build the calendar and the fact, as one new warehouse version.

    The previous complete version (if any) supplies the dimensions to merge
    into; everything is written under a fresh version root that is marked
    complete only after its checks pass, so a stop at any point leaves the
    previous version current and a rerun starts cleanly.  Keys are checked on
    every table; ``full_checks`` adds the not-null and reference checks of
    ``warehouse_checks`` and refuses to publish if any count is above zero.
    """
    versions = WarehouseVersions(spark, warehouse_root)
    previous = versions.current()
    nxt = versions.begin()
    prev_c = previous.read("dw.dim_customer") if previous else None
    prev_p = previous.read("dw.dim_product") if previous else None
    dim_c = write_dim_customer(nxt, merge_customers(prev_c, stg["customers"]))
    dim_p = write_dim_product(nxt, merge_products(prev_p, stg["products"], stg["categories"]))
    dim_d = write_calendar(nxt, spark, calendar)
    build_fact(nxt, stg["order_items"], stg["order_headers"], dim_c, dim_p, dim_d, calendar_days(*calendar))
    if full_checks:
        nxt.write("dw.load_checks", warehouse_checks(nxt))
        failing = nxt.read("dw.load_checks").where("violations > 0").collect()
        if failing:
            raise ValueError(f"warehouse load refused: {[tuple(r) for r in failing]}")
    versions.complete(nxt)
    return nxt


def warehouse_checks(store: TableStore) -> DataFrame:
    """Violating rows per (table, check, column) of a warehouse version.

    primary_key counts rows whose key is null or repeated; unique counts rows
    whose business key repeats; not_null counts null values; foreign_key
    counts fact rows whose key has no dimension row.
    """
    t = {n: store.read(f"dw.{n}") for n in ("dim_date", "dim_customer", "dim_product", "fact_sales")}
    parts = []

    def add(table, check, column, rows: DataFrame, violations=F.count(F.lit(1))):
        parts.append(
            rows.agg(violations.alias("violations")).select(
                F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.lit(column).alias("column_name"), "violations"
            )
        )

    def repeated_rows(df: DataFrame, key: str, nulls: bool) -> DataFrame:
        counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        bad = (F.col("_n") > 1) & F.col(key).isNotNull()
        if nulls:
            bad = bad | F.col(key).isNull()
        return counted.where(bad)

    summed = F.coalesce(F.sum("_n"), F.lit(0)).cast("long")

    for table, key in (("dim_date", "date_sk"), ("dim_customer", "customer_sk"), ("dim_product", "product_sk"), ("fact_sales", "sale_sk")):
        add(table, "primary_key", key, repeated_rows(t[table], key, True), summed)
    for table, key in (("dim_customer", "customer_id"), ("dim_product", "product_id")):
        add(table, "unique", key, repeated_rows(t[table], key, False), summed)
    for table, cols in (("fact_sales", FACT_COLUMNS), ("dim_customer", ["full_name"]), ("dim_product", ["product_name", "unit_price"])):
        parts.append(row_check_counts(t[table], table, [("not_null", c, F.col(c).isNull()) for c in cols]))
    for fk, dim in (("date_sk", "dim_date"), ("customer_sk", "dim_customer"), ("product_sk", "dim_product")):
        add("fact_sales", "foreign_key", fk, t["fact_sales"].join(t[dim].select(fk), fk, "left_anti"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_warehouse_output(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Full checks of one warehouse load; the load is published only if all are zero."""
    root = warehouse_root or new_run_root(spark, "warehouse")
    store = load_warehouse_from(spark, staged_sources(spark, source_dir), root, full_checks=True)
    return store.read("dw.load_checks")


def staged_sources(
    spark: SparkSession, source_dir: str, calendar: tuple[dt.date, dt.date] | None = None
) -> dict[str, DataFrame]:
    """All five staged tables; with a calendar, orders outside it are skipped at the scan."""
    out = {t: staged(spark, source_dir, t) for t in STAGING}
    if calendar is not None:
        raw = read_source(spark, source_dir, "order_headers").where(raw_order_window(calendar))
        out["order_headers"] = conform(raw, STAGING["order_headers"])
    return out


def raw_order_window(calendar: tuple[dt.date, dt.date], column: str = "order_date"):
    """Raw order times whose half-up rounding to seconds lands on a calendar day.

    Rounding half up gives a day >= start exactly when raw >= start - 0.5 s,
    and a day <= end exactly when raw < end + 1 day - 0.5 s.  Stated on the
    raw column, the bound reaches the Parquet reader as a pushed filter, so
    row groups outside the calendar are skipped; the fact would drop those
    rows anyway.
    """
    half = dt.timedelta(milliseconds=500)
    lo = dt.datetime.combine(calendar[0], dt.time()) - half
    hi = dt.datetime.combine(calendar[1] + dt.timedelta(days=1), dt.time()) - half
    c = F.col(column)
    text = "%Y-%m-%d %H:%M:%S.%f"
    return (c >= F.lit(lo.strftime(text)).cast("timestamp_ntz")) & (c < F.lit(hi.strftime(text)).cast("timestamp_ntz"))


def load_warehouse(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Entry point of the warehouse load; returns the new fact."""
    root = warehouse_root or new_run_root(spark, "warehouse")
    store = load_warehouse_from(spark, staged_sources(spark, source_dir, CALENDAR_2026), root)
    return store.read("dw.fact_sales")


def warehouse_row_counts(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Row counts of the four warehouse tables after one full load."""
    root = warehouse_root or new_run_root(spark, "warehouse")
    store = load_warehouse_from(spark, staged_sources(spark, source_dir), root)
    return count_tables(store, ["dim_date", "dim_customer", "dim_product", "fact_sales"], "dw")


def count_tables(store: TableStore, tables: list[str], namespace: str) -> DataFrame:
    """(table_name, row_count) for each table: one aggregation per table, unioned."""
    parts = [
        store.read(f"{namespace}.{t}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), F.col("row_count")
        )
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_fingerprints(store: TableStore) -> DataFrame:
    """(table_name, row_count, fingerprint): sum of surrogate key * 7 + business key.

    Equal fingerprints after a rerun show that no key was renumbered and no
    row was lost or duplicated.
    """
    keys = [("dim_customer", "customer_sk", "customer_id"), ("dim_product", "product_sk", "product_id"), ("fact_sales", "sale_sk", "order_id")]
    parts = []
    for table, sk, bk in keys:
        value = F.col(sk).cast("decimal(38,0)") * F.lit(7) + F.col(bk).cast("decimal(38,0)")
        parts.append(
            store.read(f"dw.{table}").agg(
                F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,0)").alias("fingerprint")
            ).select(F.lit(table).alias("table_name"), "row_count", "fingerprint")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

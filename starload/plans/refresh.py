"""Successive warehouse loads from later extracts, and what each of them changes.

Every night the sources are staged and loaded onto the warehouse of the night
before.  Customers and products arrive as extracts of the changed ones, which the
dimensions are merged with; orders and lines arrive as additions to the landed
tables, and the fact is replaced whole.
"""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starload.operators.conform import conform
from starload.operators.merge import KeyViolation
from starload.operators.versions import replace_by_key, row_changes
from starload.plans.runs import LOG_TABLE, begin_run, end_run
from starload.plans.sales import FACT_COLUMNS, load_warehouse_from
from starload.session import new_run_root
from starload.sources.files import read_source
from starload.sources.specs import STAGING
from starload.sources.store import TableStore, WarehouseVersions

MONEY = "decimal(24,2)"


def later_rows(spark: SparkSession, source_dir: str, table: str, last_batch: int) -> DataFrame:
    """Rows of a later extract table up to ``last_batch``."""
    return read_source(spark, source_dir, table).where(F.col("batch_no") <= last_batch)


def orders_up_to(spark: SparkSession, source_dir: str, last_batch: int) -> DataFrame:
    """All order headers known after ``last_batch``; an order of a later batch replaces its earlier row."""
    later = later_rows(spark, source_dir, "later_order_headers", last_batch)
    newest = later.groupBy("order_id").agg(F.max("batch_no").alias("_newest"))
    # An order without an id has no newest batch and stays, as it replaces nothing.
    later = later.join(newest, "order_id", "left").where(F.col("_newest").isNull() | (F.col("batch_no") == F.col("_newest")))
    return replace_by_key(read_source(spark, source_dir, "order_headers"), later, "order_id")


def night_sources(spark: SparkSession, source_dir: str, batch_no: int) -> dict[str, DataFrame]:
    """The five source tables as the night of ``batch_no`` finds them; 0 is the first load, of the landed tables."""
    if batch_no == 0:
        return {t: read_source(spark, source_dir, t) for t in STAGING}

    def changed(table: str) -> DataFrame:
        return read_source(spark, source_dir, table).where(F.col("batch_no") == batch_no).drop("batch_no", "extracted_at")

    items = read_source(spark, source_dir, "order_items")
    later_items = later_rows(spark, source_dir, "later_order_items", batch_no).select(*items.columns)
    return {
        "categories": read_source(spark, source_dir, "categories"),
        "products": changed("product_updates"),
        "customers": changed("customer_updates"),
        "order_headers": orders_up_to(spark, source_dir, batch_no),
        "order_items": items.unionByName(later_items),
    }


def load_night(spark: SparkSession, source_dir: str, batch_no: int, warehouse_root: str) -> TableStore:
    """Load the sources of one night onto the current warehouse under ``warehouse_root``."""
    sources = night_sources(spark, source_dir, batch_no)
    return load_warehouse_from(spark, {t: conform(df, STAGING[t]) for t, df in sources.items()}, warehouse_root)


# ------------------------------------------------------------ nightly run


def stage_sources(store: TableStore, sources: dict[str, DataFrame]) -> int:
    """Replace the ``stg`` table of each source; returns the rows written to all of them."""
    rows = 0
    for table, df in sources.items():
        seen = Observation()
        store.write(f"stg.{table}", conform(df, STAGING[table]).observe(seen, F.count(F.lit(1)).alias("rows")))
        rows += seen.get["rows"]
    return rows


def refresh(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    root: str,
    run_id: str,
    landed_log: DataFrame,
    clock: dt.datetime | None = None,
) -> None:
    """One nightly run: log its start, stage the sources, load the warehouse, log its end.

    Warehouse, staging tables and run log live under ``root`` and continue from
    the run before; the first run continues ``landed_log``.  If anything fails,
    the run is closed as FAILED, the warehouse of the last good run stays current,
    and the error is raised again.
    """
    store = TableStore(spark, root)
    begin_run(store, landed_log, run_id, "nightly_refresh", clock)
    try:
        rows = stage_sources(store, sources)
        load_warehouse_from(spark, {t: store.read(f"stg.{t}") for t in sources}, f"{root}/warehouse")
    except Exception:
        end_run(store, run_id, "FAILED", None, clock)
        raise
    end_run(store, run_id, "SUCCESS", rows, clock)


def warehouse_totals(spark: SparkSession, root: str) -> tuple:
    """Customers, products, fact rows and revenue of the current warehouse of nightly runs; zeros if there is none."""
    store = WarehouseVersions(spark, f"{root}/warehouse").current()
    if store is None:
        return 0, 0, 0, Decimal("0.00")
    fact = store.read("dw.fact_sales").agg(F.count(F.lit(1)), F.coalesce(F.sum("line_total"), F.lit(0)).cast(MONEY)).first()
    return store.read("dw.dim_customer").count(), store.read("dw.dim_product").count(), *fact


def nightly_runs(spark: SparkSession, nights: list[dict[str, DataFrame]], landed_log: DataFrame, root: str | None = None) -> DataFrame:
    """Run the refresh for the sources of each night in turn; one row per run with the warehouse it leaves.

    A night whose sources break a key is reported as FAILED, and the next one goes
    on from the last good warehouse.  Any other error ends the series.
    """
    root = root or new_run_root(spark, "nightly_refresh")
    results = []
    for run_no, sources in enumerate(nights):
        run_id = str(uuid.uuid4())
        try:
            refresh(spark, sources, root, run_id, landed_log)
        except KeyViolation:
            pass  # the log says so
        results.append((run_no, run_id, *warehouse_totals(spark, root)))
    runs = spark.createDataFrame(results, f"run_no int, run_id string, customers long, products long, fact_rows long, revenue {MONEY}")
    return runs.join(TableStore(spark, root).read(LOG_TABLE), "run_id").select("run_no", "log_id", "status", "rows_copied", "customers", "products", "fact_rows", "revenue")


# ------------------------------------------------------------ second load


def two_loads(spark: SparkSession, source_dir: str, root: str | None) -> tuple[TableStore, TableStore]:
    """The warehouse of the landed tables, and the one after the first later batch; both stay readable."""
    root = root or new_run_root(spark, "two_loads")
    return load_night(spark, source_dir, 0, root), load_night(spark, source_dir, 1, root)


def member_sales(dim: DataFrame, fact: DataFrame, dimension: str, name: str) -> DataFrame:
    """Each row of a dimension with the number of fact rows booked on it and their revenue."""
    sk = f"{dimension}_sk"
    sales = fact.groupBy(sk).agg(F.count(F.lit(1)).alias("lines"), F.sum("line_total").alias("revenue"))

    def own(column: str, kind: str):
        return (F.col(column) if column in dim.columns else F.lit(None).cast(kind)).alias(column)

    return dim.join(sales, sk, "left").select(
        F.lit(dimension).alias("dimension"),
        F.col(sk).alias("surrogate_key"),
        F.col(f"{dimension}_id").alias("business_id"),
        F.col(name).alias("name"),
        own("city", "string"),
        own("country_code", "string"),
        own("category_name", "string"),
        own("unit_price", "decimal(12,2)"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
    )


def load_warehouse_second_batch(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every customer and product after a second load, with the sales booked on its key.

    Shows what a load over an existing warehouse must keep: keys of the first
    load stay, changed attributes are overwritten, new members get new keys, and
    those absent from the extract go on taking sales.
    """
    _, store = two_loads(spark, source_dir, root)
    fact = store.read("dw.fact_sales")
    customers = member_sales(store.read("dw.dim_customer"), fact, "customer", "full_name")
    return customers.unionByName(member_sales(store.read("dw.dim_product"), fact, "product", "product_name"))


# ------------------------------------------------------------- differences

# What makes two fact rows the same sale; sale_sk only numbers them.
SALE = [c for c in FACT_COLUMNS if c != "sale_sk"]


def order_months(fact: DataFrame) -> DataFrame:
    """One row per month and order: how many sales it has there, their revenue, and a digest of them.

    The digest adds up a 64-bit hash of each sale, its halves apart, so it depends
    on every value and on how often a sale occurs, but not on the order of rows.
    """
    sale = F.xxhash64(*SALE)
    return fact.groupBy(F.floor(F.col("date_sk") / 100).cast("int").alias("_month"), "order_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("line_total").alias("revenue"),
        F.sum(sale.bitwiseAND(F.lit((1 << 32) - 1))).alias("low"),
        F.sum(F.shiftrightunsigned(sale, 32)).alias("high"),
    )


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Revenue per month in two versions of the fact, and the orders that make the difference.

    An order is added or removed if only one version has rows of it in the month,
    and changed if both have but the rows, or how often each occurs, differ.  Each
    version is first reduced to a row per month and order, and these are compared.
    """
    one, other = order_months(before), order_months(after)
    orders = row_changes(one, other, one.columns).groupBy("_month", "order_id").agg(
        F.sum("times_before").alias("_before"),
        F.sum("times_after").alias("_after"),
        F.max(F.col("times_before") != F.col("times_after")).alias("_differs"),
        *[F.sum(F.when(F.col(f"times_{v}") > 0, F.col("revenue"))).alias(f"_revenue_{v}") for v in ("before", "after")],
    )
    return orders.groupBy("_month").agg(
        *[F.coalesce(F.sum(f"_revenue_{v}"), F.lit(0)).cast(MONEY).alias(f"revenue_{v}") for v in ("before", "after")],
        F.count_if(F.col("_before") == 0).alias("orders_added"),
        F.count_if(F.col("_after") == 0).alias("orders_removed"),
        F.count_if((F.col("_before") > 0) & (F.col("_after") > 0) & F.col("_differs")).alias("orders_changed"),
    ).select(
        F.floor(F.col("_month") / 100).cast("smallint").alias("year"),
        (F.col("_month") % 100).cast("tinyint").alias("month"),
        "revenue_before",
        "revenue_after",
        "orders_added",
        "orders_removed",
        "orders_changed",
    )


def sales_restated_by_month(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Which months' sales figures a second load has changed."""
    first, second = two_loads(spark, source_dir, root)
    return restated_months(first.read("dw.fact_sales"), second.read("dw.fact_sales"))


def fact_change_feed(spark: SparkSession, source_dir: str, nights: int = 5, root: str | None = None) -> DataFrame:
    """What each of the first ``nights`` loads changed in the fact, for copies kept elsewhere.

    One row per run and different sale that occurs more or less often than
    before; ``change`` says by how much.  Each run appends its part, so a copy that
    adds up all changes it has seen holds the current fact.
    """
    root = root or new_run_root(spark, "fact_change_feed")
    feed, before = TableStore(spark, root), None
    for run_no in range(nights):
        after = load_night(spark, source_dir, run_no, f"{root}/warehouse").read("dw.fact_sales")
        changes = row_changes(after.limit(0) if before is None else before, after, SALE)
        changes = changes.withColumn("change", F.col("times_after") - F.col("times_before")).where("change <> 0")
        feed.write_named("dw.fact_changes", changes.select(F.lit(run_no).alias("run_no"), *SALE, "change"), f"run{run_no:06d}")
        before = after
    return feed.read_all("dw.fact_changes")

"""A small warehouse worked out by hand, then one change at a time."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starload.operators.conform import apply_defaults
from starload.operators.keys import assign_dense_keys
from starload.operators.merge import KeyViolation
from starload.plans import quality, reports, sales
from starload.sources.specs import CATEGORIES, CUSTOMERS, ORDER_HEADERS, ORDER_ITEMS, PRODUCTS
from starload.sources.store import WarehouseVersions

CLOCK = dt.datetime(2026, 1, 15, 12, 0, 0)
D = Decimal

# Rows made up for this test; identity and defaulted columns are left out on purpose.
SEED = {
    "categories": (CATEGORIES, "category_name string", [("Jardín",), ("Música",)]),
    "products": (
        PRODUCTS,
        "product_name string, category_id long, unit_price decimal(12,2)",
        [("Maceta", 1, D("12.50")), ("Guitarra", 2, D("310.00")), ("Tijera", 1, D("7.25")), ("Ñandú de barro", 1, D("48.00")), ("Atril", 2, D("33.40"))],
    ),
    "customers": (
        CUSTOMERS,
        "full_name string, email string, city string",
        [("Ana Prueba", None, "Cusco"), ("Beto Prueba", "b@example.org", "Piura"), ("Ñusta Prueba", "n@example.org", None), ("Dora Prueba", None, None)],
    ),
    "order_headers": (
        ORDER_HEADERS,
        "customer_id long, order_date timestamp_ntz, status string",
        [
            (3, dt.datetime(2026, 2, 11, 8, 0), "SHIPPED"),
            (1, dt.datetime(2026, 2, 11, 19, 30), "CONFIRMED"),
            (4, dt.datetime(2026, 9, 5, 0, 0, 1), "CONFIRMED"),
            (3, dt.datetime(2026, 12, 31, 12, 0), "DELIVERED"),
        ],
    ),
    "order_items": (
        ORDER_ITEMS,
        "order_id long, product_id long, quantity int, unit_price decimal(12,2)",
        [
            (1, 2, 1, D("299.00")),
            (1, 5, 1, D("33.40")),
            (2, 1, 6, D("12.50")),
            (2, 3, 2, D("7.00")),
            (3, 4, 1, D("48.00")),
            (4, 1, 10, D("11.90")),
        ],
    ),
}

GOLDEN = [
    (1, 20260211, 3, 2, 1, 1, D("299.00"), D("299.00")),
    (2, 20260211, 3, 5, 1, 1, D("33.40"), D("33.40")),
    (3, 20260211, 1, 1, 2, 6, D("12.50"), D("75.00")),
    (4, 20260211, 1, 3, 2, 2, D("7.00"), D("14.00")),
    (5, 20260905, 4, 4, 3, 1, D("48.00"), D("48.00")),
    (6, 20261231, 3, 1, 4, 10, D("11.90"), D("119.00")),
]


def seed_tables(spark) -> dict:
    """The seed as source DataFrames: identity keys numbered in listed order, defaults filled."""
    out = {}
    for name, (spec, schema, rows) in SEED.items():
        df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"_pos int, {schema}")
        key = spec.primary_key[0]
        df = assign_dense_keys(df, key, ["_pos"]).drop("_pos")
        df = apply_defaults(df, spec, CLOCK).select(*spec.column_names)
        out[name] = df
    return out


def land(spark, tables: dict) -> str:
    folder = tempfile.mkdtemp(prefix="starload-seed-")
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def load(spark, tables: dict, root: str | None = None):
    root = root or tempfile.mkdtemp(prefix="starload-wh-")
    fact = sales.load_warehouse(spark, land(spark, tables), root)
    return root, fact


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def seed(spark):
    return seed_tables(spark)


def test_golden_load(spark, seed):
    root, fact = load(spark, seed)
    assert rows(fact) == GOLDEN
    wh = WarehouseVersions(spark, root).current()
    assert wh.read("dw.dim_date").count() == 365
    assert [r["country_code"] for r in wh.read("dw.dim_customer").collect()] == ["PE"] * 4
    assert fact.agg(F.sum("line_total")).first()[0] == D("588.40")


def test_cancelled_orders_and_inactive_products_stay(spark, seed):
    seed["order_headers"] = seed["order_headers"].withColumn(
        "status", F.when(F.col("order_id") == 2, "CANCELLED").otherwise(F.col("status"))
    )
    seed["products"] = seed["products"].withColumn("is_active", F.col("product_id") != 3)
    assert rows(load(spark, seed)[1]) == GOLDEN


def test_orphan_lines_drop_and_are_reported(spark, seed):
    extra = seed["order_items"].where(F.col("order_item_id") <= 2).withColumns(
        {
            "order_item_id": F.col("order_item_id") + 10,
            "order_id": F.when(F.col("order_item_id") == 1, 99).otherwise(F.col("order_id")),
            "product_id": F.when(F.col("order_item_id") == 2, 99).otherwise(F.col("product_id")),
        }
    )
    seed["order_items"] = seed["order_items"].unionByName(extra)
    folder = land(spark, seed)
    assert rows(sales.load_warehouse(spark, folder, tempfile.mkdtemp())) == GOLDEN
    refs = sorted((r["reference"], r["missing_value"]) for r in quality.check_foreign_keys(spark, folder).collect())
    assert refs == [("order_items.order_id", 99), ("order_items.product_id", 99)]


def test_orders_outside_the_calendar_vanish(spark, seed):
    seed["order_headers"] = seed["order_headers"].withColumn(
        "order_date", F.when(F.col("order_id") == 3, F.lit("2027-01-01 00:00:00").cast("timestamp_ntz")).otherwise(F.col("order_date"))
    )
    fact = load(spark, seed)[1]
    assert fact.count() == 5 and fact.agg(F.sum("line_total")).first()[0] == D("540.40")


def test_rounding_moves_an_order_out_of_the_year(spark, seed):
    seed["order_headers"] = seed["order_headers"].withColumn(
        "order_date", F.when(F.col("order_id") == 3, F.lit("2026-12-31 23:59:59.6").cast("timestamp_ntz")).otherwise(F.col("order_date"))
    )
    assert load(spark, seed)[1].count() == 5


def test_repeated_order_line_repeats_in_the_fact(spark, seed):
    seed["order_items"] = seed["order_items"].unionByName(seed["order_items"].where(F.col("order_item_id") == 1))
    fact = load(spark, seed)[1]
    assert fact.count() == 7 and fact.agg(F.sum("line_total")).first()[0] == D("887.40")
    assert sorted(r["sale_sk"] for r in fact.collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_second_load_keeps_keys_and_overwrites_with_nulls(spark, seed):
    root, _ = load(spark, seed)
    seed["customers"] = (
        seed["customers"].where(F.col("customer_id") != 1).withColumn(
            "city", F.when(F.col("customer_id") == 2, F.lit(None)).otherwise(F.col("city"))
        ).unionByName(seed["customers"].where(F.col("customer_id") == 3).withColumn("customer_id", F.lit(10).cast("long")))
    )
    seed["products"] = seed["products"].withColumn("category_id", F.when(F.col("product_id") == 4, 99).otherwise(F.col("category_id")))
    _, fact = load(spark, seed, root)
    dim = {r["customer_id"]: r for r in WarehouseVersions(spark, root).current().read("dw.dim_customer").collect()}
    assert dim[1]["customer_sk"] == 1 and dim[2]["city"] is None and dim[2]["customer_sk"] == 2 and dim[10]["customer_sk"] == 5
    prod = {r["product_id"]: r for r in WarehouseVersions(spark, root).current().read("dw.dim_product").collect()}
    assert prod[4]["category_name"] is None
    assert rows(fact) == GOLDEN


@pytest.mark.parametrize("table", ["customers", "categories"])
def test_repeated_keys_refuse_the_load(spark, seed, table):
    key = {"customers": "customer_id", "categories": "category_id"}[table]
    seed[table] = seed[table].unionByName(seed[table].where(F.col(key) == 1))
    root = tempfile.mkdtemp(prefix="starload-wh-")
    with pytest.raises(KeyViolation):
        load(spark, seed, root)
    assert WarehouseVersions(spark, root).current() is None


def test_null_customer_key_refuses_the_load(spark, seed):
    seed["customers"] = seed["customers"].withColumn("customer_id", F.when(F.col("customer_id") == 2, F.lit(None)).otherwise(F.col("customer_id")))
    with pytest.raises(KeyViolation):
        load(spark, seed)


def test_status_and_quantity_checks(spark, seed):
    seed["order_headers"] = seed["order_headers"].withColumn("status", F.when(F.col("order_id") == 2, "shipped").otherwise(F.col("status")))
    seed["order_items"] = seed["order_items"].withColumn("quantity", F.when(F.col("order_item_id") == 4, 0).otherwise(F.col("quantity")))
    folder = land(spark, seed)
    assert [tuple(r) for r in quality.check_allowed_status(spark, folder).collect()] == [(2, "shipped")]
    assert [tuple(r) for r in quality.check_positive_quantity(spark, folder).collect()] == [(4, 2, 0)]


def test_null_measures_reach_the_fact(spark, seed):
    seed["order_items"] = seed["order_items"].withColumn("quantity", F.when(F.col("order_item_id") != 2, F.col("quantity")))
    fact = load(spark, seed)[1]
    assert fact.count() == 6 and fact.where("line_total is null").count() == 1


def test_null_category_id_is_no_repeated_key(spark, seed):
    extra = seed["categories"].where("category_id = 1").withColumn("category_id", F.lit(None).cast("long"))
    seed["categories"] = seed["categories"].unionByName(extra).unionByName(extra)
    assert rows(load(spark, seed)[1]) == GOLDEN


def test_line_reports_with_repeated_order_ids(spark, seed):
    """Order 1 has a second header outside the calendar, and order 4 two of them outside."""
    heads, late = seed["order_headers"], F.lit("2027-03-01 00:00:00").cast("timestamp_ntz")
    moved = heads.withColumn("order_date", F.when(F.col("order_id") == 4, late).otherwise(F.col("order_date")))
    seed["order_headers"] = moved.unionByName(heads.where("order_id in (1, 4)").withColumn("order_date", late))
    folder = land(spark, seed)
    assert [tuple(r) for r in reports.fact_dropped_lines(spark, folder).collect()] == [(6, 4, 1, "no_date")]
    report = reports.fact_reconciliation(spark, folder).first()
    assert (report["staged_lines"], report["fact_rows"], report["no_date"], report["fact_total"]) == (6, 5, 1, D("469.40"))
    assert [tuple(r) for r in reports.calendar_coverage_gaps(spark, folder).collect()] == [(2027, 3, 3, 3)]

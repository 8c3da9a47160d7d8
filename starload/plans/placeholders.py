"""Keep sales whose customer or product no extract has brought yet.

The fact's inner joins would lose such lines.  Here every id that orders and lines
name and the dimension lacks gets a placeholder row, on which the sales are booked.
When an extract brings the member later, the type-1 merge fills its attributes
under the same key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.calendar import calendar_days
from starload.operators.conform import conform
from starload.operators.keys import assign_dense_keys
from starload.operators.merge import known_keys
from starload.plans.refresh import member_sales, night_sources
from starload.plans.sales import (
    CALENDAR_2026,
    build_fact,
    merge_customers,
    merge_products,
    write_calendar,
    write_dim_customer,
    write_dim_product,
)
from starload.session import new_run_root, shared_root
from starload.sources.specs import STAGING
from starload.sources.store import TableStore, WarehouseVersions

UNKNOWN_CUSTOMER = {"full_name": "UNKNOWN"}
UNKNOWN_PRODUCT = {"product_name": "UNKNOWN", "unit_price": 0}
LOG = "dw.placeholders"


def missing_members(dim: DataFrame, named: DataFrame, surrogate_key: str, business_key: str, values: dict) -> DataFrame:
    """A row like those of ``dim`` for every non-null id in ``named`` that it lacks.

    Keys go on from the largest, by ascending id; attributes are ``values`` or null.
    """
    ids = named.select(business_key).where(F.col(business_key).isNotNull()).distinct().join(known_keys(dim, business_key), business_key, "left_anti")
    top = dim.agg(F.max(surrogate_key)).first()[0] or 0
    keyed = assign_dense_keys(ids, surrogate_key, [business_key], start=top + 1, key_type="int")
    given = {surrogate_key, business_key}
    return keyed.select(*[F.col(f.name) if f.name in given else F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in dim.schema])


def _logged(earlier: DataFrame | None, added: DataFrame, batch: DataFrame, dimension: str, business_key: str, run_no: int) -> DataFrame:
    """The placeholders of a dimension after a run: those of ``earlier``, filled if ``batch`` has them, and the new ones."""
    new = added.select(
        F.lit(dimension).alias("dimension"), F.col(business_key).alias("business_id"), F.lit(run_no).alias("placeholder_run"), F.lit(None).cast("int").alias("filled_run")
    )
    if earlier is None:
        return new
    brought = batch.select(F.col(business_key).alias("business_id"), F.lit(run_no).alias("_run"))
    old = earlier.where(F.col("dimension") == dimension).join(brought, "business_id", "left")
    return old.withColumn("filled_run", F.coalesce("filled_run", "_run")).select(*new.columns).unionByName(new)


def load_with_placeholders(
    spark: SparkSession, stg: dict[str, DataFrame], warehouse_root: str, run_no: int, calendar: tuple[dt.date, dt.date] = CALENDAR_2026
) -> TableStore:
    """Load staged tables as a new warehouse version in which no order or line lacks its customer or product.

    The version also has ``dw.placeholders``: which run added each placeholder, and which one filled it.
    """
    shared_root(spark)
    versions = WarehouseVersions(spark, warehouse_root)
    previous = versions.current()
    store = versions.begin()

    def last(table: str) -> DataFrame | None:
        return previous.read(table) if previous else None

    customers = merge_customers(last("dw.dim_customer"), stg["customers"]).checkpoint()
    products = merge_products(last("dw.dim_product"), stg["products"], stg["categories"]).checkpoint()
    new_customers = missing_members(customers, stg["order_headers"], "customer_sk", "customer_id", UNKNOWN_CUSTOMER)
    new_products = missing_members(products, stg["order_items"], "product_sk", "product_id", UNKNOWN_PRODUCT)
    log = _logged(last(LOG), new_customers, stg["customers"], "customer", "customer_id", run_no)
    store.write(LOG, log.unionByName(_logged(last(LOG), new_products, stg["products"], "product", "product_id", run_no)))
    dim_c = write_dim_customer(store, customers.unionByName(new_customers))
    dim_p = write_dim_product(store, products.unionByName(new_products))
    build_fact(store, stg["order_items"], stg["order_headers"], dim_c, dim_p, write_calendar(store, spark, calendar), calendar_days(*calendar))
    versions.complete(store)
    return store


def load_warehouse_placeholders(spark: SparkSession, source_dir: str, nights: int = 5, root: str | None = None) -> DataFrame:
    """Every customer and product after successive loads with placeholders, and the sales booked on it.

    ``placeholder_run`` is the run that added the row before any extract had it,
    ``filled_run`` the one whose extract then brought it.
    """
    root = root or new_run_root(spark, "placeholders")
    for run_no in range(nights):
        sources = night_sources(spark, source_dir, run_no)
        store = load_with_placeholders(spark, {t: conform(df, STAGING[t]) for t, df in sources.items()}, root, run_no)
    fact = store.read("dw.fact_sales")
    members = member_sales(store.read("dw.dim_customer"), fact, "customer", "full_name").unionByName(
        member_sales(store.read("dw.dim_product"), fact, "product", "product_name")
    )
    return members.join(store.read(LOG), ["dimension", "business_id"], "left").select(
        "dimension", "surrogate_key", "business_id", "name", "placeholder_run", "filled_run", "lines", "revenue"
    )

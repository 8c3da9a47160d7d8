"""Declared schemas of the sales source, staging, warehouse and control tables.

A spec is more than a ``StructType``: it also records declared text lengths,
fixed-width ``char`` columns, whole-second timestamps, defaults, required
columns and keys.  Spark's Parquet reader treats every column as nullable and
enforces none of this, so the checks in ``starload.operators.constraints`` turn
the declarations into jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructField, StructType, _parse_datatype_string

NOW = "now"
COLUMN_METADATA = ("length", "fixed", "whole_seconds")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: str
    length: int | None = None
    fixed: bool = False
    whole_seconds: bool = False
    required: bool = False
    default: object = None


@dataclass(frozen=True)
class TableSpec:
    namespace: str
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    references: tuple[tuple[str, str, str], ...] = field(default=())

    @property
    def qualified(self) -> str:
        return f"{self.namespace}.{self.name}"

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(c.name, _parse_datatype_string(c.dtype), True) for c in self.columns]
        )

    @property
    def described_schema(self) -> StructType:
        """The schema with each column's length and rounding as metadata, which Parquet keeps."""
        return StructType(
            [
                StructField(f.name, f.dataType, True, {k: getattr(c, k) for k in COLUMN_METADATA if getattr(c, k)})
                for f, c in zip(self.schema.fields, self.columns, strict=True)
            ]
        )

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.qualified} has no column {name}")

    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    def lengths(self) -> list[tuple[str, int]]:
        return [(c.name, c.length) for c in self.columns if c.length is not None]

    def relaxed(self, namespace: str) -> "TableSpec":
        """The same columns with no required flags, defaults or keys (a staging copy)."""
        cols = tuple(
            ColumnSpec(c.name, c.dtype, c.length, c.fixed, c.whole_seconds) for c in self.columns
        )
        return TableSpec(namespace, self.name, cols)


def _c(name, dtype, **kw) -> ColumnSpec:
    return ColumnSpec(name, dtype, **kw)


TS0 = dict(whole_seconds=True)

CATEGORIES = TableSpec(
    "sales",
    "categories",
    (
        _c("category_id", "bigint", required=True),
        _c("category_name", "string", length=100, required=True),
        _c("created_at", "timestamp_ntz", required=True, default=NOW, **TS0),
    ),
    primary_key=("category_id",),
)

PRODUCTS = TableSpec(
    "sales",
    "products",
    (
        _c("product_id", "bigint", required=True),
        _c("product_name", "string", length=200, required=True),
        _c("category_id", "bigint", required=True),
        _c("unit_price", "decimal(12,2)", required=True),
        _c("is_active", "boolean", required=True, default=True),
        _c("created_at", "timestamp_ntz", required=True, default=NOW, **TS0),
    ),
    primary_key=("product_id",),
    references=(("category_id", "categories", "category_id"),),
)

CUSTOMERS = TableSpec(
    "sales",
    "customers",
    (
        _c("customer_id", "bigint", required=True),
        _c("full_name", "string", length=200, required=True),
        _c("email", "string", length=200),
        _c("city", "string", length=100),
        _c("country_code", "string", length=2, fixed=True, required=True, default="PE"),
        _c("created_at", "timestamp_ntz", required=True, default=NOW, **TS0),
    ),
    primary_key=("customer_id",),
)

ORDER_HEADERS = TableSpec(
    "sales",
    "order_headers",
    (
        _c("order_id", "bigint", required=True),
        _c("customer_id", "bigint", required=True),
        _c("order_date", "timestamp_ntz", required=True, **TS0),
        _c("status", "string", length=20, required=True, default="CONFIRMED"),
        _c("extracted_at", "timestamp_ntz"),
    ),
    primary_key=("order_id",),
    references=(("customer_id", "customers", "customer_id"),),
)

ORDER_ITEMS = TableSpec(
    "sales",
    "order_items",
    (
        _c("order_item_id", "bigint", required=True),
        _c("order_id", "bigint", required=True),
        _c("product_id", "bigint", required=True),
        _c("quantity", "int", required=True),
        _c("unit_price", "decimal(12,2)", required=True),
        _c("extracted_at", "timestamp_ntz"),
    ),
    primary_key=("order_item_id",),
    references=(
        ("order_id", "order_headers", "order_id"),
        ("product_id", "products", "product_id"),
    ),
)

# Allowed order statuses, compared exactly.
ORDER_STATUSES = ("CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED")

SOURCES = {s.name: s for s in (CATEGORIES, PRODUCTS, CUSTOMERS, ORDER_HEADERS, ORDER_ITEMS)}
STAGING = {name: spec.relaxed("stg") for name, spec in SOURCES.items()}

DIM_DATE = TableSpec(
    "dw",
    "dim_date",
    (
        _c("date_sk", "int", required=True),
        _c("full_date", "date", required=True),
        _c("year", "smallint", required=True),
        _c("quarter", "tinyint", required=True),
        _c("month", "tinyint", required=True),
        _c("month_name", "string", length=20, required=True),
        _c("day", "tinyint", required=True),
        _c("day_of_week", "tinyint", required=True),
    ),
    primary_key=("date_sk",),
)

DIM_CUSTOMER = TableSpec(
    "dw",
    "dim_customer",
    (
        _c("customer_sk", "int", required=True),
        _c("customer_id", "bigint", required=True),
        _c("full_name", "string", length=200, required=True),
        _c("city", "string", length=100),
        _c("country_code", "string", length=2, fixed=True),
    ),
    primary_key=("customer_sk",),
    unique=(("customer_id",),),
)

DIM_PRODUCT = TableSpec(
    "dw",
    "dim_product",
    (
        _c("product_sk", "int", required=True),
        _c("product_id", "bigint", required=True),
        _c("product_name", "string", length=200, required=True),
        _c("category_name", "string", length=100),
        _c("unit_price", "decimal(12,2)", required=True),
    ),
    primary_key=("product_sk",),
    unique=(("product_id",),),
)

FACT_SALES = TableSpec(
    "dw",
    "fact_sales",
    (
        _c("sale_sk", "bigint", required=True),
        _c("date_sk", "int", required=True),
        _c("customer_sk", "int", required=True),
        _c("product_sk", "int", required=True),
        _c("order_id", "bigint", required=True),
        _c("quantity", "int", required=True),
        _c("unit_price", "decimal(12,2)", required=True),
        _c("line_total", "decimal(14,2)", required=True),
    ),
    primary_key=("sale_sk",),
    references=(
        ("date_sk", "dim_date", "date_sk"),
        ("customer_sk", "dim_customer", "customer_sk"),
        ("product_sk", "dim_product", "product_sk"),
    ),
)

ETL_LOG = TableSpec(
    "dw",
    "etl_log",
    (
        _c("log_id", "bigint", required=True),
        _c("run_id", "string", length=100, required=True),
        _c("pipeline_name", "string", length=100, required=True),
        _c("started_at", "timestamp_ntz", required=True, **TS0),
        _c("finished_at", "timestamp_ntz", **TS0),
        _c("status", "string", length=20, required=True),
        _c("rows_copied", "bigint"),
    ),
    primary_key=("log_id",),
)

COPY_CONFIG = TableSpec(
    "etl",
    "copy_config",
    (
        _c("config_id", "bigint", required=True),
        _c("source_schema", "string", length=20, required=True),
        _c("source_table", "string", length=50, required=True),
        _c("sink_schema", "string", length=20, required=True),
        _c("sink_table", "string", length=50, required=True),
        _c("load_order", "int", required=True, default=0),
        _c("is_active", "boolean", required=True, default=True),
    ),
    primary_key=("config_id",),
)

WAREHOUSE = {s.name: s for s in (DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, ETL_LOG)}

# Every table that a reset replaces, in creation order.
RESET_TABLES = [*STAGING.values(), DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, ETL_LOG, COPY_CONFIG]


def spec_of(qualified: str, schema: StructType) -> TableSpec:
    """The spec of an existing table, from its columns and their metadata."""
    namespace, _, name = qualified.partition(".")
    known = [{k: f.metadata[k] for k in COLUMN_METADATA if k in f.metadata} for f in schema.fields]
    return TableSpec(namespace, name, tuple(_c(f.name, f.dataType.simpleString(), **m) for f, m in zip(schema.fields, known, strict=True)))


def is_declared(qualified: str) -> bool:
    try:
        spec_for(qualified)
    except KeyError:
        return False
    return True


def spec_for(qualified: str) -> TableSpec:
    """Look up a spec by ``namespace.table`` (case-insensitive)."""
    ns, _, name = qualified.lower().partition(".")
    pools = {"sales": SOURCES, "stg": STAGING, "dw": WAREHOUSE, "etl": {"copy_config": COPY_CONFIG}}
    try:
        return pools[ns][name]
    except KeyError as e:
        raise KeyError(f"no declared table {qualified}") from e

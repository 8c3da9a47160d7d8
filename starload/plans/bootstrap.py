"""Creating empty typed tables and filling the calendar for a new warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.calendar import build_dim_date
from starload.plans.sales import count_tables, staged
from starload.session import new_run_root
from starload.sources.files import read_source
from starload.sources.specs import DIM_DATE, RESET_TABLES
from starload.sources.store import TableStore

NAMESPACES = ["stg", "dw", "etl"]


def _schemas(spark: SparkSession, source_dir: str) -> dict:
    """Schema per table: staging and config tables take the given tables' columns."""
    out = {}
    for spec in RESET_TABLES:
        if spec.namespace == "stg" or spec.qualified == "etl.copy_config":
            given = read_source(spark, source_dir, spec.name).schema
            declared = {f.name: f for f in spec.schema.fields}
            out[spec.qualified] = type(given)([declared.get(f.name, f) for f in given.fields])
        else:
            out[spec.qualified] = spec.schema
    return out


def reset_store(spark: SparkSession, source_dir: str, store: TableStore) -> list[str]:
    """Create missing namespaces and replace every listed table with an empty one."""
    for ns in NAMESPACES:
        store.create_namespace(ns)
    schemas = _schemas(spark, source_dir)
    for name, schema in schemas.items():
        store.write_empty(name, schema)
    return list(schemas)


def reset_tables(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """(table_name, column_count, row_count) of every table after the reset."""
    store = TableStore(spark, root or new_run_root(spark, "reset_tables"))
    names = reset_store(spark, source_dir, store)
    frames = []
    for name in names:
        df = store.read(name)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(len(df.columns)).alias("column_count"), "row_count"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def bootstrap_warehouse(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    calendar: tuple[dt.date, dt.date] = (dt.date(2026, 1, 1), dt.date(2026, 12, 31)),
) -> DataFrame:
    """Empty tables, a filled calendar, and the warehouse row counts."""
    store = TableStore(spark, root or new_run_root(spark, "bootstrap"))
    reset_store(spark, source_dir, store)
    store.write("dw.dim_date", build_dim_date(spark, *calendar))
    return count_tables(store, ["dim_date", "dim_customer", "dim_product", "fact_sales"], "dw")


def build_dim_date_range(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The calendar for the whole years that the (rounded) order dates span."""
    span = staged(spark, source_dir, "order_headers").agg(
        F.min(F.year("order_date")).alias("lo"), F.max(F.year("order_date")).alias("hi")
    ).first()
    store = TableStore(spark, root or new_run_root(spark, "dim_date"))
    if span["lo"] is None:
        store.write("dw.dim_date", spark.createDataFrame([], DIM_DATE.schema))
    else:
        store.write("dw.dim_date", build_dim_date(spark, dt.date(span["lo"], 1, 1), dt.date(span["hi"], 12, 31)))
    return store.read("dw.dim_date")


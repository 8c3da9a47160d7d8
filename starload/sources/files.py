"""Reading landed extracts: one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.functions.names import is_plain_identifier


def source_path(source_dir: str, table: str) -> str:
    if not is_plain_identifier(table):
        raise ValueError(f"table name {table!r} is not a plain identifier")
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """All rows and columns of one landed table."""
    return spark.read.parquet(source_path(source_dir, table))


def scan_table(spark: SparkSession, source_dir: str, table: str = "order_items") -> DataFrame:
    """Read a table whose name is given at run time.

    The name must be a plain identifier (it becomes part of a path); a table
    that does not exist fails at once instead of reading as empty.
    """
    return read_source(spark, source_dir, table)

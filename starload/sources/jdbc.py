"""A SQL database as a source (table or query) and as a sink.

Reads of large tables are split into parallel ranges of a numeric column, so
no single task pulls the whole table; the range bounds come from one
``min``/``max`` query pushed to the database.  Writes replace a table's rows
with ``TRUNCATE`` so its definition (types, keys, grants) stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.functions.names import is_plain_identifier


def _check_table(table: str) -> None:
    parts = table.split(".")
    if not all(is_plain_identifier(p) for p in parts) or len(parts) > 2:
        raise ValueError(f"table name {table!r} is not a plain (schema.)table identifier")


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    properties: dict | None = None,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table (or the rows of a query) over JDBC.

    With ``partition_column``, a column of the table or of the query's result, the
    read runs as ``num_partitions`` range queries between its minimum and maximum.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    opts = dict(properties or {})
    opts.update(url=url, fetchsize=str(fetch_size))
    if table is not None:
        _check_table(table)
        source = table
    else:
        source = f"({query}) q"
    reader = spark.read.format("jdbc").options(**opts)
    if partition_column is None:
        return reader.option("dbtable", source).load()
    if not is_plain_identifier(partition_column):
        raise ValueError(f"partition column {partition_column!r} is not a plain identifier")
    bounds = (
        spark.read.format("jdbc")
        .options(**opts)
        .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {source}")
        .load()
        .first()
    )
    if bounds["lo"] is None:
        return reader.option("dbtable", source).load()
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        reader.option("dbtable", source)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(bounds["hi"]))
        .option("numPartitions", str(parts))
        .load()
    )


def write_jdbc(
    df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000, truncate: bool = True
) -> None:
    """Replace the rows of ``table``; with ``truncate`` its definition is kept."""
    _check_table(table)
    opts = dict(properties or {})
    opts.update(url=url, dbtable=table, batchsize=str(batch_size), truncate=str(truncate).lower())
    df.write.format("jdbc").options(**opts).mode("overwrite").save()


def jdbc_table_io(
    spark: SparkSession, customers: DataFrame, url: str, table: str, properties: dict | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write ``customers`` to ``table``, then read it back by name and by query, both in parallel ranges."""
    write_jdbc(customers, url, table, properties)
    ranges = {"properties": properties, "partition_column": "customer_id"}
    by_name = read_jdbc(spark, url, table=table, **ranges)
    by_query = read_jdbc(spark, url, query=f"SELECT * FROM {table} WHERE customer_id > 0", **ranges)
    return by_name, by_query

"""Declared constraints as distributed checks.

Each check returns its violations as a DataFrame instead of rejecting a write,
so the same code reports on staging (which has no constraints) and guards the
warehouse loads (which refuse to publish when a check is not empty).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_null_violations(df: DataFrame, table: str, columns: list[str], row_id: str) -> DataFrame:
    """One row per (row, required column) that is null; a single scan, no shuffle."""
    flagged = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return df.select(
        F.lit(table).alias("table_name"),
        F.explode(F.filter(flagged, lambda x: x.isNotNull())).alias("column_name"),
        F.col(row_id).cast("bigint").alias("row_id"),
    )


def key_violations(df: DataFrame, table: str, key: str, include_nulls: bool = True) -> DataFrame:
    """Key values on more than one row, plus (optionally) one row for null keys."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    cond = F.col("occurrences") > 1
    if include_nulls:
        cond = cond | F.col(key).isNull()
    else:
        cond = cond & F.col(key).isNotNull()
    return counted.where(cond).select(
        F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), "occurrences"
    )


def foreign_key_violations(
    child: DataFrame, fk: str, parent: DataFrame, pk: str, reference: str, row_id: str
) -> DataFrame:
    """Child rows whose non-null reference matches no parent key (repeats kept)."""
    parents = parent.select(F.col(pk).alias(fk))
    return (
        child.where(F.col(fk).isNotNull())
        .join(parents, fk, "left_anti")
        .select(
            F.lit(reference).alias("reference"),
            F.col(row_id).cast("bigint").alias("row_id"),
            F.col(fk).cast("bigint").alias("missing_value"),
        )
    )


def allowed_value_violations(df: DataFrame, column: str, values: tuple) -> DataFrame:
    """Rows whose non-null value is not exactly one of ``values``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def predicate_violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; null passes, as in a SQL CHECK."""
    return df.where(~predicate)


def lengths_violations(df: DataFrame, table: str, limits: list[tuple[str, int]], row_id: str) -> DataFrame:
    """Over-long values of several columns in one scan: one row per (row, column)."""
    found = F.array(
        *[
            F.when(F.char_length(F.col(c)) > n, F.struct(F.lit(c).alias("column_name"), F.char_length(F.col(c)).cast("int").alias("length")))
            for c, n in limits
        ]
    )
    return df.select(
        F.col(row_id).cast("bigint").alias("row_id"), F.explode(F.filter(found, lambda x: x.isNotNull())).alias("_v")
    ).select(F.lit(table).alias("table_name"), "_v.column_name", "row_id", "_v.length")


def row_check_counts(df: DataFrame, table: str, checks: list[tuple[str, str, F.Column]]) -> DataFrame:
    """Counts of several row-level checks in one scan and one aggregation.

    ``checks`` holds (check_name, column_name, violated) triples; the result
    has one (table_name, check_name, column_name, violations) row per check,
    zeros included.
    """
    counts = df.agg(*[F.count(F.when(v, True)).alias(f"_c{i}") for i, (_, _, v) in enumerate(checks)])
    pairs = ", ".join(f"'{name}', '{col}', _c{i}" for i, (name, col, _) in enumerate(checks))
    return counts.selectExpr(f"stack({len(checks)}, {pairs}) AS (check_name, column_name, violations)").select(
        F.lit(table).alias("table_name"), "check_name", "column_name", F.col("violations").cast("bigint")
    )


def decimal_overflow_violations(
    df: DataFrame, table: str, column: str, value: Column, precision: int, scale: int, row_id: str
) -> DataFrame:
    """Rows whose computed ``value`` does not fit ``decimal(precision, scale)``."""
    return df.where(value.isNotNull() & value.try_cast(f"decimal({precision},{scale})").isNull()).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(row_id).cast("bigint").alias("row_id"),
        F.lit(None).cast("int").alias("length"),
    )

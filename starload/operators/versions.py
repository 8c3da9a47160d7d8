"""Tables over time: the latest version of a row, its history, and what differs between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row of ``df`` per ``key``: the largest by ``order``, then by the columns not named there.

    Nulls are below every value, and every column takes part in the comparison, so
    the choice never depends on the order of the input.  All values of a row
    come from the same input row.  Repeats are reduced before the shuffle, so a
    row sent many times does not crowd one task.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    latest = df.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("_latest"))
    return latest.select(*[F.col(key) if c == key else F.col("_latest")[c].alias(c) for c in df.columns])


def replace_by_key(base: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """``base`` without the rows whose ``key`` is in ``newer``, and all rows of ``newer``.

    A null key replaces nothing.
    """
    return base.join(newer.select(key).distinct(), key, "left_anti").select(*base.columns).unionByName(newer.select(*base.columns))


def history(states: DataFrame, key: str, version: str, attributes: list[str]) -> DataFrame:
    """The periods in which each ``key`` kept the same ``attributes``.

    ``states`` has one row per key and version in which the key was reported; in
    between, it keeps its last state.  Columns: key, ``from_<version>``,
    ``to_<version>`` (the version that replaced it, null for the current period)
    and the attributes.  Two nulls are equal.  Attributes that come back after a
    change start a period of their own.
    """
    order = Window.partitionBy(key).orderBy(version)
    state = F.struct(*attributes)
    before = F.lag(state).over(order)
    opened = states.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state))
    return opened.select(
        key, F.col(version).alias(f"from_{version}"), F.lead(version).over(order).alias(f"to_{version}"), *attributes
    )


def row_changes(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Every different row of two tables with ``times_before`` and ``times_after``, how often each holds it."""
    both = before.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        after.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    return both.groupBy(*columns).agg(F.sum("_old").alias("times_before"), F.sum("_new").alias("times_after"))

"""Type-1 dimension merges: overwrite matched rows, insert new ones, keep the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.keys import assign_dense_keys


class KeyViolation(ValueError):
    """A merge or load input whose business key is null or repeated."""


def require_unique_key(df: DataFrame, key: str, what: str) -> None:
    require_unique_keys(df, [key], what)


def require_unique_keys(df: DataFrame, keys: list[str], what: str) -> None:
    """Raise KeyViolation unless every column in ``keys`` is non-null and unique.

    All columns are checked in one aggregation: a column is a key when its
    non-null count equals the row count and its distinct count equals both.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for k in keys:
        aggs += [F.count(F.col(k)).alias(f"_nn_{k}"), F.countDistinct(F.col(k)).alias(f"_nd_{k}")]
    row = df.agg(*aggs).first()
    problems = []
    for k in keys:
        nulls = row["_rows"] - row[f"_nn_{k}"]
        repeats = row[f"_nn_{k}"] - row[f"_nd_{k}"]
        if nulls or repeats:
            problems.append(f"{nulls} row(s) with null {k}, {repeats} extra row(s) repeating a {k}")
    if problems:
        raise KeyViolation(f"{what}: " + "; ".join(problems))


def known_keys(dim: DataFrame, business_key: str) -> DataFrame:
    """The business keys of a dimension, to join with; they are shuffled and never collected for a broadcast."""
    return dim.select(business_key).hint("merge")


def scd1_merge(
    target: DataFrame | None,
    source: DataFrame,
    business_key: str,
    attributes: list[str],
    surrogate_key: str,
    key_type: str = "int",
) -> DataFrame:
    """Merge ``source`` into the dimension ``target`` (type 1).

    A business key in both takes every source attribute, nulls included, and
    keeps its surrogate key; a key only in the source gets a new surrogate key
    above the target's largest, in ascending business-key order; a key only in
    the target stays as it is.  The source must have unique, non-null keys:
    a repeated key would make the result depend on row order.  A ``None``
    target is an empty dimension: every source row is new, keys from 1.
    """
    require_unique_key(source, business_key, "merge source")
    src = source.select(business_key, *attributes)
    if target is None:
        keyed = assign_dense_keys(src, surrogate_key, [business_key], start=1, key_type=key_type)
        return keyed.select(surrogate_key, business_key, *attributes)
    tgt = target.select(surrogate_key, business_key, *attributes)

    incoming = src.select(
        business_key,
        *[F.col(a).alias(f"_src_{a}") for a in attributes],
        F.lit(True).alias("_in_src"),
    )
    kept = tgt.join(incoming, business_key, "left").select(
        surrogate_key,
        business_key,
        *[F.when(F.col("_in_src"), F.col(f"_src_{a}")).otherwise(F.col(a)).alias(a) for a in attributes],
    )
    new_rows = src.join(known_keys(tgt, business_key), business_key, "left_anti")
    top = tgt.agg(F.max(surrogate_key)).first()[0]
    keyed = assign_dense_keys(new_rows, surrogate_key, [business_key], start=(top or 0) + 1, key_type=key_type)
    return kept.unionByName(keyed.select(surrogate_key, business_key, *attributes))


def classify_changes(target: DataFrame, source: DataFrame, business_key: str, attributes: list[str]) -> DataFrame:
    """Label each business key of a merge: inserted, updated, unchanged or retained.

    Attribute comparison is exact and null-safe (two nulls are equal).
    """
    t = target.select(business_key, *[F.col(a).alias(f"_t_{a}") for a in attributes], F.lit(True).alias("_in_t"))
    s = source.select(business_key, *[F.col(a).alias(f"_s_{a}") for a in attributes], F.lit(True).alias("_in_s"))
    same = F.lit(True)
    for a in attributes:
        same = same & F.col(f"_t_{a}").eqNullSafe(F.col(f"_s_{a}"))
    both = t.join(s, business_key, "full_outer")
    change = (
        F.when(F.col("_in_t").isNull(), "inserted")
        .when(F.col("_in_s").isNull(), "retained")
        .when(same, "unchanged")
        .otherwise("updated")
    )
    return both.select(business_key, change.alias("change"))

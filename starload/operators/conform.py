"""Converting copied rows to a sink's declared types, and declared defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.temporal import round_to_seconds, utc_now
from starload.functions.text import fit_length, fixed_char
from starload.sources.specs import NOW, ColumnSpec, TableSpec


def _convert(c, col: ColumnSpec, allow_truncation: bool):
    c = c.cast(col.dtype)
    if col.whole_seconds:
        c = round_to_seconds(c)
    if col.length is not None:
        if not allow_truncation:
            c = F.when(
                F.char_length(c) > col.length,
                F.raise_error(F.lit(f"{col.name} is longer than {col.length} characters")),
            ).otherwise(c)
        c = fixed_char(c, col.length) if col.fixed else fit_length(c, col.length)
    return c


def conform(df: DataFrame, spec: TableSpec, allow_truncation: bool = True) -> DataFrame:
    """Match columns by name (case-insensitive) and convert them to ``spec``.

    Over-long text is cut to its declared length (or refused when truncation
    is off), ``char(n)`` columns are blank-padded, whole-second timestamps are
    rounded half up, and numeric casts that overflow raise.  A sink column the
    source lacks becomes null; a source column the sink lacks is an error.
    No row is added, dropped or deduplicated: this is one narrow ``select``.
    """
    by_lower = {c.lower(): c for c in df.columns}
    wanted = {c.name.lower() for c in spec.columns}
    extra = sorted(set(by_lower) - wanted)
    if extra:
        raise ValueError(f"{spec.qualified} has no column for source column(s) {extra}")
    out = []
    for col in spec.columns:
        src = by_lower.get(col.name.lower())
        c = F.col(f"`{src}`") if src is not None else F.lit(None)
        out.append(_convert(c, col, allow_truncation).alias(col.name))
    return df.select(*out)


def apply_defaults(df: DataFrame, spec: TableSpec, clock: dt.datetime | None = None) -> DataFrame:
    """Give every spec column that ``df`` omits its declared default.

    Only absent columns are filled: a null the caller inserted stays null,
    as with a SQL ``INSERT`` that names the column.
    """
    present = {c.lower() for c in df.columns}
    fills = {}
    for col in spec.columns:
        if col.name.lower() in present:
            continue
        if col.default == NOW:
            fills[col.name] = utc_now(clock)
        else:
            fills[col.name] = F.lit(col.default).cast(col.dtype)
    return df.withColumns(fills) if fills else df

"""Exact decimal arithmetic for fact measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fits_decimal(value: Column, precision: int, scale: int) -> Column:
    """True when a non-null value fits ``decimal(precision, scale)``; null for null input."""
    return F.when(value.isNull(), F.lit(None).cast("boolean")).otherwise(
        value.try_cast(f"decimal({precision},{scale})").isNotNull()
    )


def line_total(quantity: Column, unit_price: Column, precision: int = 14, scale: int = 2) -> Column:
    """quantity * unit_price as ``decimal(precision, scale)``, exact.

    The product of an int and a ``decimal(12,2)`` is computed as a wider
    decimal and then narrowed.  A value that does not fit stops the job with an
    error instead of becoming null, whether or not ANSI mode is on.
    """
    product = quantity.cast("decimal(10,0)") * unit_price
    narrowed = product.try_cast(f"decimal({precision},{scale})")
    return F.when(
        product.isNotNull() & narrowed.isNull(),
        F.raise_error(F.lit(f"line total does not fit decimal({precision},{scale})")),
    ).otherwise(narrowed).cast(f"decimal({precision},{scale})")

"""Declared-length text conversions used when copying into typed sinks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fit_length(c: Column, n: int) -> Column:
    """Cut text to its first ``n`` characters (code points); null stays null."""
    return F.substring(c, 1, n)


def fixed_char(c: Column, n: int) -> Column:
    """A fixed-width ``char(n)`` value: cut to ``n`` or blank-padded on the right."""
    return F.rpad(c, n, " ")

"""Identifier rules for names that end up in paths or SQL text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain identifier: ASCII letters, digits and underscores, not starting with a digit.
PLAIN_IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_]*"
_PLAIN = re.compile(PLAIN_IDENTIFIER)


def is_plain_identifier(name: object) -> bool:
    """Python-side check for a single name taken from configuration."""
    return isinstance(name, str) and _PLAIN.fullmatch(name) is not None


def plain_identifier_col(c: Column) -> Column:
    """Column-side check; null is not a plain identifier."""
    return F.coalesce(c.rlike(rf"\A{PLAIN_IDENTIFIER}\z"), F.lit(False))


def qualified_name(schema: Column, table: Column) -> Column:
    """``schema.table`` of a config row."""
    return F.concat(schema, F.lit("."), table)

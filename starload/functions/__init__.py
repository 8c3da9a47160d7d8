"""Column expressions shared by the loads: temporal, text, money, names."""

from starload.functions.money import fits_decimal, line_total
from starload.functions.names import PLAIN_IDENTIFIER, is_plain_identifier, plain_identifier_col, qualified_name
from starload.functions.temporal import (
    date_key,
    day_of_week_iso,
    epoch_micros,
    month_name,
    round_to_seconds,
    utc_now,
    whole_second_clock,
)
from starload.functions.text import fit_length, fixed_char

__all__ = [
    "PLAIN_IDENTIFIER",
    "date_key",
    "day_of_week_iso",
    "epoch_micros",
    "fit_length",
    "fits_decimal",
    "fixed_char",
    "is_plain_identifier",
    "line_total",
    "month_name",
    "plain_identifier_col",
    "qualified_name",
    "round_to_seconds",
    "utc_now",
    "whole_second_clock",
]

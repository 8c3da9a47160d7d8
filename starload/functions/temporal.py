"""Calendar and clock expressions.

All work is done on ``timestamp_ntz`` values, which carry no zone, so the
results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def round_to_seconds(ts: Column) -> Column:
    """Round a timestamp half up to whole seconds (.5 s goes up).

    The result is a ``timestamp_ntz``; rounding can carry into the next day,
    month or year.  Computed on microseconds since the epoch of the zone-free
    value: add half a second, floor to a whole second (``pmod`` keeps the
    floor right before 1970), add back.  The same in every session time zone.
    """
    shifted = epoch_micros(ts) + F.lit(500_000)
    floored = shifted - F.pmod(shifted, F.lit(1_000_000))
    return F.timestamp_add("MICROSECOND", floored, F.expr(_EPOCH_NTZ))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-free timestamp, as a long."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ts.cast("timestamp_ntz"))


def as_utc_instant(ts: Column) -> Column:
    """A ``timestamp_ntz`` wall time read as a UTC instant (``timestamp``), whatever the session zone.

    Event-time watermarks need an instant; windows over it then align with
    the wall-clock days of the original value.
    """
    return F.timestamp_micros(epoch_micros(ts))


def utc_wall_time(ts: Column) -> Column:
    """The UTC wall time of an instant, as ``timestamp_ntz``; the inverse of ``as_utc_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def date_key(d: Column) -> Column:
    """The day of a date or timestamp as the integer yyyyMMdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(d: Column) -> Column:
    """Full English month name with a capital first letter ('January').

    Spark formats dates with a fixed US locale, so the name does not depend on
    the machine's language.
    """
    return F.date_format(d, "MMMM")


def day_of_week_iso(d: Column) -> Column:
    """1 for Monday to 7 for Sunday, whatever the session's first weekday."""
    return (F.weekday(d) + 1).cast("tinyint")


def whole_second_clock(clock: dt.datetime | None = None) -> dt.datetime:
    """A naive UTC time in whole seconds: ``clock`` rounded, or now."""
    if clock is None:
        clock = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if clock.tzinfo is not None:
        clock = clock.astimezone(dt.timezone.utc).replace(tzinfo=None)
    rounded = clock.replace(microsecond=0)
    if clock.microsecond >= 500_000:
        rounded += dt.timedelta(seconds=1)
    return rounded


def utc_now(clock: dt.datetime | None = None) -> Column:
    """The current UTC time (or the given clock) as a whole-second literal."""
    text = whole_second_clock(clock).strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(text).cast("timestamp_ntz")

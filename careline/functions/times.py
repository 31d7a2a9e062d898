"""Column expressions for clinical time arithmetic on ``timestamp_ntz`` columns.

None depends on the session's time zone: clinical times have no zone, so no hour is
skipped or repeated when clocks change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_hours(start: Column, end: Column) -> Column:
    """Whole hours elapsed from ``start`` to ``end``, truncated toward zero (10:59 -> 11:01 is 0)."""
    return F.call_function("div", end - start, F.expr("INTERVAL '1' HOUR"))


def fractional_hours(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` with their fraction, exact to the microsecond."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND")) / F.lit(3_600_000_000.0)


def whole_years(start: Column, end: Column) -> Column:
    """Whole years from ``start`` to ``end``; a year counts once its anniversary is reached."""
    return F.timestamp_diff("YEAR", start, end)


def bucket(ts: Column, width: str = "1 hour") -> Column:
    """Half-open clock bucket ``[start, end)`` of width ``width`` containing ``ts``.

    Buckets are aligned to the clock (hours start at :00, days at midnight), not to
    the stay, and keep the ``timestamp_ntz`` type of ``ts``.
    """
    return F.window(ts, width)


def hour_of(ts: Column) -> Column:
    """The full hour that ``ts`` lies in."""
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=F.date_part(F.lit("SECOND"), ts))

"""Column expressions for time spans, ratios and rounding.

All timestamps are TIMESTAMP_NTZ wall-clock values. Spans are taken from the
day-time interval that NTZ subtraction yields, so they never depend on the
session time zone or its daylight-saving rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact microseconds from ``start`` to ``end`` as bigint (negative if end is earlier)."""
    span = _col(end) - _col(start)
    return (span.cast("decimal(20,6)") * F.lit(1_000_000)).cast("long")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end``: exact microseconds divided by 3.6e9, as double."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_HOUR))


def hour_bucket(ts: Column | str) -> Column:
    """Hours since 1970-01-01 00:00, rounded down: a non-decreasing bucket of a
    timestamp, so equal timestamps always share one."""
    since = micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
    return F.floor(since.cast("double") / F.lit(float(MICROS_PER_HOUR))).cast("long")


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    From 18:00 on the 1st to 00:00 on the 11th this is 9, where a date
    difference would give 10.
    """
    micros = micros_between(start, end).cast("decimal(20,0)")
    # Exact decimal quotient; the cast to bigint truncates toward zero.
    return (micros / F.lit(MICROS_PER_DAY)).cast("long")


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Number of midnights between the calendar dates of two timestamps."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("long")


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double; NULL when either side is NULL or ``den`` is zero."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def cents_to_dollars(cents: Column | str) -> Column:
    """Cents as a double number of dollars (NULL stays NULL)."""
    return _col(cents).cast("double") / F.lit(100.0)


def round_half_away(cents: Column | str) -> Column:
    """Cents to whole dollars, halves rounded away from zero (5050 -> 51, -1250 -> -13)."""
    return F.round(_col(cents).cast("decimal(38,0)") / F.lit(100), 0).cast("long")


def ln_shifted(x: Column | str, eps: float = 1e-6) -> Column:
    """``ln(x + eps)``; NULL when ``x`` is NULL or ``x + eps <= 0``."""
    shifted = _col(x).cast("double") + F.lit(eps)
    return F.when(shifted > 0, F.log(shifted))

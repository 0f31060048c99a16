"""Exact time arithmetic on zone-less time stamps.

All differences are taken in whole microseconds with ``timestamp_diff`` and
then divided with integer arithmetic, so no floating-point step or time zone
can move a boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Earliest instant used as the origin of time buckets.
EPOCH = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Whole microseconds from ``start`` to ``end`` (negative if ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less time stamp."""
    return micros_between(F.lit(EPOCH).cast("timestamp_ntz"), ts)


def hours_rounded(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end``, rounded half up to two decimals, as DOUBLE.

    Exact for non-negative spans shorter than about 280 years: the microseconds
    are rounded to whole hundredths of an hour before any fractional value is
    formed (an 18-second span gives 0.01, 17 seconds give 0.00).
    """
    us = micros_between(start, end)
    # floor((us + 0.005 h) / 0.01 h): half up for positive spans, half toward
    # +infinity for negative ones.
    hundredths = F.floor((us + F.lit(MICROS_PER_HOUR // 200)) / F.lit(MICROS_PER_HOUR // 100))
    return (hundredths.cast("long") / F.lit(100.0)).cast("double")


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed 24-hour periods from ``start`` to ``end``, truncated toward zero, as INT.

    ``end`` may be a DATE, which counts from its midnight: entry at 10:00 and
    death the next day give 0.
    """
    end_ts = _col(end).cast("timestamp_ntz")
    us = micros_between(start, end_ts)
    return (us / F.lit(MICROS_PER_DAY)).cast("long").cast("int")

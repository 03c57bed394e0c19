"""UTC calendar buckets for epoch-millisecond columns.

Computed with integer arithmetic so the result never depends on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _floor_to(ms: Column, width: int) -> Column:
    return ms - F.pmod(ms, F.lit(width))


def utc_date(ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date((_floor_to(ms, MS_PER_DAY) / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour_start(ms: Column) -> Column:
    """The start of the UTC clock hour holding an epoch-millisecond value, as a timestamp."""
    return F.timestamp_millis(_floor_to(ms, MS_PER_HOUR))


def utc_week_start(ms: Column) -> Column:
    """The Monday starting the UTC week of an epoch-millisecond value, as a date.

    Day 0 (1970-01-01) was a Thursday, so a day number ``d`` lies
    ``(d + 3) mod 7`` days after its Monday.
    """
    days = (_floor_to(ms, MS_PER_DAY) / F.lit(MS_PER_DAY)).cast("bigint")
    return F.date_from_unix_date((days - F.pmod(days + F.lit(3), F.lit(7))).cast("int"))

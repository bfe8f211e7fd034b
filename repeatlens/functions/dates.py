"""Calendar helpers; the session time zone is UTC (see sources.tables.pin_utc)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def month_start(ts: Column) -> Column:
    """First instant of the timestamp's calendar month."""
    return F.date_trunc("month", ts)


def month_date(ts: Column) -> Column:
    """First day of the timestamp's calendar month as a date."""
    return F.trunc(ts.cast("date"), "month")


def month_index(ts: Column) -> Column:
    """year × 12 + month, so month differences are plain subtraction."""
    return F.year(ts) * 12 + F.month(ts)


def whole_days(later: Column, earlier: Column) -> Column:
    """Whole 24-hour days between two instants (floor), not calendar days."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.call_function("div", micros, F.lit(MICROS_PER_DAY)).cast("bigint")


def interval_seconds(later: Column, earlier: Column) -> Column:
    """Length of ``later - earlier`` in (fractional) seconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)

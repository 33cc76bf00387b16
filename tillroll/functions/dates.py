"""Calendar helpers: month, Monday week and quarter starts, whole-unit differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def week_start(d: Column) -> Column:
    """Monday of the week holding ``d``."""
    return F.trunc(d, "week")


def quarter_start(d: Column) -> Column:
    return F.trunc(d, "quarter")


def month_diff(later: Column, earlier: Column) -> Column:
    """Calendar months from ``earlier`` to ``later`` (month boundaries crossed)."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from start to end, truncated toward zero."""
    return F.timestamp_diff("HOUR", start, end).cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    """Whole days between two dates."""
    return F.datediff(end, start).cast("bigint")

"""Exact money arithmetic and report rounding.

All prices and costs in the source are whole cents stored as doubles.  Summing
doubles depends on partition order, so every money sum goes through
``DECIMAL(18,2)``: the cast of a cent-valued double is exact and decimal sums do
not depend on the order rows arrive in.  Reports round half away from zero,
which is what Spark's ``round`` does on both decimals and doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money(c: Column | str) -> Column:
    """A cent-valued double as an exact decimal."""
    return F.col(c).cast(MONEY) if isinstance(c, str) else c.cast(MONEY)


def dsum(c: Column | str) -> Column:
    """Exact sum of a money column (NULL over no non-NULL values)."""
    return F.sum(money(c))


def to_double(c: Column) -> Column:
    return c.cast("double")


def rnd(c: Column, places: int) -> Column:
    """Round half away from zero and return a double."""
    return F.round(c, places).cast("double")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column, places: int = 1) -> Column:
    """100 x num / den rounded half away from zero, exactly; for counts and cent amounts."""
    return ratio_round(num, den, places, 100)


def ratio_round(num: Column, den: Column, places: int, mult: int = 1) -> Column:
    """round(mult * num / den, places), half away from zero, computed exactly.

    Inputs must be exact: integers or amounts with at most two decimals (cents).
    Both are scaled to integers and the rounded quotient is an integer division,
    so a true half-way value such as 433.83 / 6 = 72.305 rounds to 72.31 (a
    double quotient, 72.30499..., would not).  NULL when den is 0 or NULL.
    """
    n = (num.cast("decimal(38,2)") * 100).cast("decimal(38,0)")
    d = (den.cast("decimal(38,2)") * 100).cast("decimal(38,0)")
    two_d = (F.abs(d) * 2).cast("decimal(38,0)")
    top = (F.abs(n) * F.lit(2 * mult * 10 ** places) + F.abs(d)).cast("decimal(38,0)")
    quotient = ((top - F.pmod(top, two_d)) / two_d).cast("decimal(38,0)")
    sign = F.signum(n) * F.signum(d)
    value = (quotient * sign).cast("double") / float(10 ** places)
    return F.when(d != 0, value + F.lit(0.0))

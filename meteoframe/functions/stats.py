"""Exact rounded statistics.

Means of floating-point measures are rounded to two decimals in every
report.  ``round(avg(x), 2)`` on doubles gives a summation-order dependent
answer whenever the mean lies on a rounding tie (1.005 may become 1.0 or
1.01).  These helpers instead sum the measures as exact decimals (six
fraction digits, more than any reading carries) and round the exact ratio
half away from zero with integer arithmetic, so the result is the same on
any partitioning.  NaN is treated as missing.

Values of 10**12 or more in size, infinite ones included, don't fit the exact
sum.  A mean over any of them is the plain one of doubles: infinite if one
value is, and NaN for infinities of both signs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_SCALE = 6  # fraction digits kept when measures are turned into exact decimals
HUGE = 1e12  # size from which values don't fit them


def finite(col: Column) -> Column:
    """The value, with NaN turned into NULL."""
    return F.when(~F.isnan(col), col)


def huge(col: Column) -> Column:
    """The value if it is too large for exact sums, else NULL."""
    return F.when(~F.isnan(col) & (F.abs(col) >= HUGE), col.cast("double"))


def decimal_units(col: Column, scale: int = UNIT_SCALE) -> Column:
    """A measure as an exact integer count of ``10**-scale`` units (NaN and huge values -> NULL)."""
    exact = F.when(~F.isnan(col) & (F.abs(col) < HUGE), col).cast(f"decimal(18,{scale})")
    return (exact * F.lit(10 ** scale)).cast("decimal(24,0)")


def rounded_ratio(units_total: Column, count: Column, digits: int = 2, scale: int = UNIT_SCALE) -> Column:
    """``units_total / count`` in measure units, rounded half away from zero.

    ``units_total`` is a sum of :func:`decimal_units`.  The division is done on
    integers: ``q = (2|S| + n*c) div (2*n*c)`` with ``c = 10**(scale-digits)``,
    which is exact for any magnitude a decimal(38) sum can hold.
    """
    c = 10 ** (scale - digits)
    magnitude = F.abs(units_total)
    numerator = magnitude * F.lit(2) + count.cast("decimal(20,0)") * F.lit(c)
    denominator = count.cast("decimal(20,0)") * F.lit(2 * c)
    safe_den = F.when(count > 0, denominator).otherwise(F.lit(1))
    quotient = ((numerator - F.pmod(numerator, safe_den)) / safe_den).cast("long")
    value = F.signum(units_total) * quotient / F.lit(10 ** digits)
    return F.when(count > 0, value.cast("double"))


def rounded_mean(col: Column, digits: int = 2) -> Column:
    """Aggregate: exact mean of the non-NULL, non-NaN values, rounded half away
    from zero to ``digits`` decimals; NULL when there is none.  Usable in
    ``groupBy().agg()`` and over windows."""
    return _mean(F.sum(decimal_units(col)), F.sum(huge(col)), F.count(finite(col)), digits)


def _mean(units_total: Column, huge_total: Column, count: Column, digits: int) -> Column:
    plain = (huge_total + F.coalesce(units_total.cast("double"), F.lit(0.0)) / 10 ** UNIT_SCALE) / count
    return F.when(huge_total.isNull(), rounded_ratio(units_total, count, digits)).otherwise(plain)


def rounded_difference(a: Column, b: Column, digits: int = 2) -> Column:
    """``a - b`` computed on exact decimals and rounded half away from zero."""
    diff = finite(a).cast("decimal(20,6)") - finite(b).cast("decimal(20,6)")
    return F.round(diff, digits).cast("double")


def rounded_mean_over(col: Column, window, digits: int = 2) -> Column:
    """Window version of :func:`rounded_mean` over ``window``."""
    return _mean(F.sum(decimal_units(col)).over(window), F.sum(huge(col)).over(window), F.count(finite(col)).over(window), digits)

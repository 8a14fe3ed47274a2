"""Exact rounding of ratios and means, half away from zero.

Spark averages money in decimal(p, 6) and integers in double, and rounding such an intermediate
again can move a value by one unit in the last place. These helpers work on integer sums and
counts instead and round once, so results are exact at any data size.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _div_half_away(num: Column, den: Column) -> Column:
    """Integer num / den rounded half away from zero, for den > 0."""
    q = F.call_function("div", F.abs(num) * 2 + den, den * 2)
    return F.when(num < 0, -q).otherwise(q)


def round_ratio(num: Column, den: Column, places: int, precision: int = 38, num_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as decimal(precision, places).

    ``num`` is an integer count of units of 10^-num_scale (cents for num_scale=2), ``den`` a
    positive integer. NULL when den is 0 or NULL.
    """
    shift = places - num_scale
    n = num.cast("long")
    d = den.cast("long")
    if shift >= 0:
        n = n * (10 ** shift)
    else:
        d = d * (10 ** (-shift))
    q = _div_half_away(n, d)
    value = q.cast(T.DecimalType(38, 0)) * F.lit(Decimal(1).scaleb(-places))
    return F.when(den != 0, value.cast(T.DecimalType(precision, places)))


def pct(part: Column, whole: Column, places: int = 2, precision: int = 5) -> Column:
    """100 * part / whole, rounded half away from zero."""
    return round_ratio(part.cast("long") * 100, whole, places, precision)


def unscaled(dec: Column, scale: int) -> Column:
    """A decimal with ``scale`` places as an integer count of its smallest unit."""
    return (dec * (10 ** scale)).cast("long")


def mean_decimal(total: Column, count: Column, scale: int, places: int, precision: int) -> Column:
    """Mean of decimal values from their exact sum (with ``scale`` places) and count."""
    whole = T.DecimalType(38, 0)
    doubled = F.abs((total * F.lit(Decimal(10 ** scale))).cast(whole)) * 2 * F.lit(Decimal(10 ** max(places - scale, 0)))
    step = count.cast(T.DecimalType(19, 0)) * F.lit(Decimal(2 * 10 ** max(scale - places, 0)))
    # Whole-number division in decimals: BIGINT would overflow on the totals of large tables.
    shifted = (doubled.cast(whole) + (step / 2).cast(whole)).cast(whole)
    quotient = ((shifted - shifted % step).cast(whole) / step).cast(whole)
    value = F.when(total < 0, -quotient).otherwise(quotient) * F.lit(Decimal(1).scaleb(-places))
    return F.when(count != 0, value.cast(T.DecimalType(precision, places)))


def mean_double(total: Column, count: Column, scale: int = 0) -> Column:
    """Mean as a double from an exact sum (with ``scale`` decimal places) and a count.

    The sum is taken as an integer count of its smallest unit, so the mean is one IEEE division
    of two exactly represented integers: the correctly rounded double, whatever the engine.
    NULL when the count is 0.
    """
    num = unscaled(total, scale) if scale else total
    return F.when(count != 0, num.cast("double") / (count * (10 ** scale)).cast("double"))

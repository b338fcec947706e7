"""Exact means and half-up rounding.

Reports average values that the warehouse stores with 4 decimals and round the mean half
away from zero to 0, 1 or 2 decimals. Doing that on doubles misses half-way cases, so the
helpers below work on integer "units" (the value times 10^scale) and divide once:

* ``units(x, 4)`` – the value rounded half-up at its 4th decimal, as an integer count of 1e-4;
* ``half_up_quotient(n, d, k)`` – n / d rounded half away from zero to k decimals, exactly;
* ``ratio(n, d)`` – n / d as a double, from exact integer operands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_decimal(value: Column, scale: int = 4, precision: int = 19) -> Column:
    """``value`` as ``decimal(precision, scale)``: a double is rounded half-up at the given
    decimal of its shortest decimal form."""
    return value.cast(f"decimal({precision},{scale})")


def units(value: Column, scale: int = 4) -> Column:
    """``value`` rounded half-up to ``scale`` decimals, as an exact ``bigint`` of 10^-scale units."""
    return (as_decimal(value, scale, 38) * F.lit(10**scale)).cast("bigint")


def half_up_quotient(numerator: Column, denominator: Column, digits: int) -> Column:
    """numerator / denominator rounded half away from zero to ``digits`` decimals.

    Both operands are integers; the result is a double (NULL when the denominator is 0 or
    NULL). Integer arithmetic in ``decimal(38,0)`` keeps large sums exact."""
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    scale = F.lit(10**digits).cast("decimal(38,0)")
    # floor((2|n|·10^k + d) / 2d), computed as an exact integer division
    top = F.abs(num) * scale * F.lit(2) + den
    bottom = den * F.lit(2)
    magnitude = (top - top % bottom) / bottom
    rounded = magnitude.cast("double") * F.signum(num)
    return F.when(den != 0, rounded / F.lit(float(10**digits)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def mean_of_units(unit_sum: Column, count: Column, scale: int, digits: int | None = None) -> Column:
    """Mean of values given as a sum of 10^-scale units over ``count`` values, optionally
    rounded half away from zero to ``digits`` decimals."""
    den = count * F.lit(10**scale)
    if digits is None:
        return ratio(unit_sum, den)
    return half_up_quotient(unit_sum, den, digits)

"""Exact decimal rounding of ratios, kept inside Spark's generated code.

Scorecard ratios (average wait, dialer hours) are reported rounded half-up to
a fixed number of places. Dividing in floating point and rounding afterwards
can land on the wrong side of a half, and decimal division rounds once at its
own scale before the final rounding. Both are avoided by integer arithmetic:
``round_half_up(n / d, p) = sign(n) * floor((2 * 10**p * |n| + d) / (2 * d)) / 10**p``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """``numerator / denominator`` rounded half away from zero, as a double.

    Both inputs are integral columns; the denominator must be positive.
    NULL when either input is NULL or the denominator is not positive.
    """
    scale = 10**places
    num = numerator.cast("long")
    den = denominator.cast("long")
    units = F.call_function("div", F.abs(num) * F.lit(2 * scale) + den, den * F.lit(2))
    signed = F.when(num < 0, -units).otherwise(units)
    return F.when(den > 0, signed.cast("double") / F.lit(float(scale))).otherwise(F.lit(None).cast("double"))


def units_of(value: Column, places: int = 4) -> Column:
    """A value already rounded to ``places`` decimals, as an exact long count of units."""
    return F.round(value * F.lit(float(10**places))).cast("long")

"""Exact ratios and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for sums of 16-digit amounts over billions of rows while
# leaving Spark twelve fractional digits in the quotient.
_NUM = "decimal(28,2)"
_DEN = "decimal(20,0)"


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2,
                  scale: int = 1) -> Column:
    """numerator * scale / denominator rounded half away from zero, as double.

    The division is done in decimal, so counts and money round exactly;
    a zero or null denominator gives null.
    """
    num = numerator.cast(_NUM) * F.lit(scale).cast("decimal(10,0)")
    q = F.try_divide(num.cast(_NUM), denominator.cast(_DEN))
    return F.round(q, places).cast("double")


def percent(numerator: Column, denominator: Column) -> Column:
    """Percentage to two places, halves away from zero."""
    return rounded_ratio(numerator, denominator, 2, 100)


def fraction(numerator: Column, denominator: Column) -> Column:
    """Unrounded numerator / denominator as double; null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))

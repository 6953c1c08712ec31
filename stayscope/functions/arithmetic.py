"""Rounding and ratio expressions.

Both rounding functions scale the binary double first. Spark's two-argument ``round`` and ``bround``
use the decimal representation instead, so they give different results for values such as 1.005.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column) -> Column:
    """Round to two decimal places, with ties to even."""
    return F.rint(value * 100) / 100


def round_half_away(value: Column) -> Column:
    """Round to two decimal places, with ties away from zero."""
    return F.round(value * 100) / 100


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if ``denominator`` is zero."""
    return F.try_divide(F.try_multiply(F.lit(100.0), numerator), denominator)


def positive_or_null(value: Column) -> Column:
    """Replace non-positive values with null so that aggregates ignore them."""
    return F.when(value > 0, value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)

"""Rounding helpers that give the same answer on every engine and partitioning.

Spark's ``round`` on doubles goes through ``BigDecimal`` and differs from other engines at ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even(x: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even (banker's rounding)."""
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def half_up(x: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, ties away from zero.

    A tie like 0.145 has no exact double; as a DECIMAL of 12 places it is one.
    """
    return F.round(x.try_cast("decimal(38,12)"), digits).cast("double")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is NULL or zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))

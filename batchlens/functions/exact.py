"""Exact whole-number sums of up to 38 digits."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"  # holds any product of two 64-bit integers
HALF = Decimal(10 ** 19)


def exact_sum(value: Column) -> Column:
    """The sum of ``decimal(38,0)`` values; an error only if the sum itself has over 38 digits.

    A plain sum also fails where a partial sum is too large and later values bring it back. Each
    value is therefore split in two halves of 19 digits that are summed apart.
    """
    high = (value / F.lit(HALF)).cast("decimal(20,0)")
    low = (value - high * F.lit(HALF)).cast("decimal(21,0)")
    return (F.sum(high) * F.lit(HALF) + F.sum(low)).cast(EXACT)

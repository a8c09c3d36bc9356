"""Numeric column helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    """Return whether a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < math.inf


def div(number: Column, divisor: int) -> Column:
    """Divide integers, truncating toward zero. Unlike ``/``, this is exact for all 64-bit values."""
    return F.call_function("div", number, F.lit(divisor))


def power_of_two_floor(count: Column) -> Column:
    """Round a positive integer down to the nearest power of two."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(count)) - 1
    )

"""Bucketing of mean ratings into integer tenths, the grouping key for all rating histograms."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

Rounding = Literal["floor", "trunc"]


def to_tenths(value: Column, rounding: Rounding = "floor") -> Column:
    """Multiply the value by 10, then floor it or truncate it toward zero.

    For example, 5/3 maps to 16, and -4/3 maps to -14 (``floor``) or -13 (``trunc``). Results are
    clamped to the 64-bit range.
    """
    tenths = value * 10
    if rounding == "floor":
        return F.floor(tenths)
    if rounding == "trunc":
        return F.when(tenths < 0, F.ceil(tenths)).otherwise(F.floor(tenths))
    raise ValueError(f"rounding must be 'floor' or 'trunc', not {rounding!r}")


def from_tenths(bucket: Column) -> Column:
    """Return the rating at a bucket's lower bound, e.g. 1.6 for bucket 16."""
    return bucket / 10

"""Column expressions for vertex labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def merge_label(current: Column, incoming: Column) -> Column:
    """Return the smaller of two labels, ignoring nulls, which mean unlabeled."""
    return F.least(current, incoming)

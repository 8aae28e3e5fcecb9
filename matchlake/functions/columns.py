"""Helpers for columns of any type."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream steps can reference it without recomputing it.

    Spark inlines a column's expression into every filter and window that references it, but it never inlines a
    generator. This generator emits exactly one row per input row.
    """
    return F.explode(F.array(expr))

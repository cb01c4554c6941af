"""Helpers for avoiding repeated evaluation of Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(expr: Column) -> Column:
    """Prevent an expensive expression from being inlined into downstream filters.

    Predicate pushdown moves a filter below a projection by inlining the projected expression
    once per reference. A generator blocks this, and this one yields exactly one row per input.
    """
    return F.explode(F.array(expr))

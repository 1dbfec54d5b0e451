"""Aggregate expressions with results that do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_units(col: Column | str) -> Column:
    """A double as a decimal with ten places, so that sums are exact in any order.

    Amounts are stored as doubles. As decimals they add up to the same total
    whatever the partitioning or the order in which partial sums meet.
    Pre-aggregate with ``F.sum`` and finish with :func:`units_to_double`.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("decimal(28,10)")


def units_to_double(col: Column | str) -> Column:
    """Turn a sum of exact units back into a double value."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def exact_sum(col: Column | str) -> Column:
    """Exact sum of a double column, as a double; null inputs are ignored, and only nulls give null."""
    return units_to_double(F.sum(exact_units(col)))

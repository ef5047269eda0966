"""Reductions across the columns of one row, skipping missing values.

All are higher-order array functions, evaluated inside whole-stage codegen
with no shuffle: the row is its own group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_array(cols) -> Column:
    if isinstance(cols, Column):
        return cols
    return F.array(*[F.col(c).cast("double") if isinstance(c, str) else c.cast("double")
                     for c in cols])


def present(cols) -> Column:
    """The non-NULL values of the columns, as an array."""
    return F.filter(_as_array(cols), lambda x: x.isNotNull())


def row_count(cols) -> Column:
    return F.size(present(cols))


def row_sum(cols) -> Column:
    """Sum of the non-NULL values; 0 when every value is missing."""
    return F.aggregate(present(cols), F.lit(0.0), lambda acc, x: acc + x)


def row_mean(cols) -> Column:
    """Mean of the non-NULL values; NULL when every value is missing."""
    vals = present(cols)
    n = F.size(vals)
    return F.when(n > 0, F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x) / n)


def sorted_median(sorted_vals: Column) -> Column:
    """Median of an already sorted array without NULLs; NULL when empty."""
    n = F.size(sorted_vals)
    lo = F.element_at(sorted_vals, ((n + 1) / 2).cast("int"))
    hi = F.element_at(sorted_vals, (n / 2).cast("int") + 1)
    return F.when(n > 0, (lo + hi) / 2.0)


def row_median(cols) -> Column:
    """Median of the non-NULL values (mean of the middle two for an even count)."""
    return sorted_median(F.array_sort(present(cols)))

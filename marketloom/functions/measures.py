"""Change, ratio and aggregate expressions shared across reports."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    try_divide,
    when,
    xxhash64,
)

# Log2 of the number of registers in a HyperLogLog sketch.
SKETCH_PRECISION = 14


def relative_change(start: Column, end: Column) -> Column:
    """Return ``(end - start) / start``, or null if ``start`` is zero."""
    return try_divide(end - start, start)


def simple_return(start: Column, end: Column) -> Column:
    """Return ``end / start - 1``, or null if ``start`` is zero."""
    return try_divide(end, start) - 1


def ratio_to_positive(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(denominator > 0, try_divide(numerator, denominator))


def varies(col_name: str) -> Column:
    """Check whether a group has multiple distinct values, avoiding the floating-point error of a variance check."""
    return F.min(col_name) < F.max(col_name)


def approx_distinct(*col_names: str) -> Column:
    """Estimate a group's distinct count to within about 1%, ignoring rows with a null in any given column.

    The HyperLogLog sketch starts sparse, so it stays small and exact for small groups. ``approx_count_distinct``
    would use 13 KB per group at the same precision.
    """
    all_non_null = reduce(and_, [col(col_name).isNotNull() for col_name in col_names])
    return hll_sketch_estimate(
        hll_sketch_agg(when(all_non_null, xxhash64(*col_names)), SKETCH_PRECISION)
    )

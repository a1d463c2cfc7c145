"""Numeric and conditional column helpers shared by several operators."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences below this tolerance are floating-point error caused by summation order.
EPSILON = 1e-9


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of several column expressions."""
    return reduce(add, terms)


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs. The first matching condition applies."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first)).otherwise(
        otherwise
    )


def clamp_non_negative(value: Column) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(value, F.lit(0.0))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``[low, high]``. Null input returns ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def round_for_comparison(value: Column, decimals: int = 6) -> Column:
    """Round a value so that floating-point summation error cannot affect threshold checks or tie-breaking.

    Unlike ``round``, this uses floating-point arithmetic and avoids allocating a BigDecimal per row.
    """
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with exactly 0."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def interpolated_percentile(sorted_values: Column, quantile: float) -> Column:
    """Compute the exact percentile of a sorted array, interpolated at ``quantile * (n - 1)``; null if empty."""
    position = (F.size(sorted_values) - 1) * quantile
    lower = F.get(sorted_values, F.floor(position).cast("int"))
    upper = F.get(sorted_values, F.ceil(position).cast("int"))
    return lower + (upper - lower) * (position % 1)

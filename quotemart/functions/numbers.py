"""Numeric expressions for measures that may be null, NaN, infinite, zero or negative."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(name: str) -> Column:
    """Return true for finite values. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(name) < math.inf


def is_positive(name: str) -> Column:
    """Return true for finite positive values, as required for a valid price, market cap or volume."""
    return (F.col(name) > 0) & (F.col(name) < math.inf)


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide an integer by a positive divisor without casting to double."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def midpoint(low: Column, high: Column) -> Column:
    """Return the mean of two numbers without overflow."""
    return F.when(low == high, low).otherwise(low / 2 + high / 2)


def median_of_sorted(name: str) -> Column:
    """Return the exact median of a sorted array, or null if it is empty."""
    size = F.size(name)
    return midpoint(
        F.get(name, F.shiftright(size - 1, 1)), F.get(name, F.shiftright(size, 1))
    )


def weighted_sum(name: str, weights: Iterable[float]) -> Column:
    """Return the dot product of an array column and ``weights``, to apply a linear model as a native expression."""
    return sum(
        (F.col(name)[index] * float(weight) for index, weight in enumerate(weights)),
        F.lit(0.0),
    )


def sum_if(condition: Column, weight_col: str) -> Column:
    """Sum ``weight_col`` over a group's matching rows. Equivalent to ``count_if`` for pre-aggregated counts."""
    return F.sum(F.when(condition, F.col(weight_col)).otherwise(0))


def has_multiple_values(name: str) -> Column:
    """Return true if a group has at least two distinct values. This is exact, unlike a variance check."""
    return F.min(name) < F.max(name)


def safe_corr(x: str, y: str) -> Column:
    """Return the per-group correlation of two non-null columns, or null where ``corr`` would divide by zero."""
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )

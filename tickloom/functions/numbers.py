"""Numeric helpers for prices and returns. All are safe against division by zero, with or without ANSI mode."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_positive(col_name: str) -> Column:
    """Return whether a value is finite and positive. Spark orders NaN above infinity, so NaN is excluded too."""
    return (F.col(col_name) > 0) & (F.col(col_name) < math.inf)


def percent_change(price: Column, base: Column) -> Column:
    """Return the percent change from ``base``, rounded HALF_UP to two decimals, or null if ``base`` is zero or null.

    Both arguments are evaluated several times, so pass plain columns rather than window expressions.
    """
    return _round_to_hundredths(F.try_divide(price - base, base) * 100)


def _round_to_hundredths(value: Column) -> Column:
    """Match ``round(value, 2)`` exactly, using its slow decimal string conversion only near ties or for huge values."""
    scaled = value * 100
    nearest = F.rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.499) & (F.abs(scaled) < 1e9)
    without_negative_zero = nearest / 100 + 0.0
    return F.when(use_fast_path, without_negative_zero).otherwise(F.round(value, 2))


def zero_if_negligible(value: Column, tolerance: Column | float) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with 0 to suppress floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def clip(value: Column, bound: float) -> Column:
    """Clamp ``value`` to ``[-bound, bound]``, preserving nulls."""
    return F.when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``columns``."""
    return reduce(operator.add, columns)


def sorted_median(values: Column, count: Column) -> Column:
    """Return the median of the first ``count`` elements of a sorted array."""
    return (
        F.get(values, F.shiftright(count - 1, 1))
        + F.get(values, F.shiftright(count, 1))
    ) / 2


def has_multiple_values(col_name: str) -> Column:
    """Aggregate: return whether a column is non-constant, without the floating-point noise of a variance check."""
    return F.min(col_name) < F.max(col_name)


def correlation(x_col: str, y_col: str) -> Column:
    """Aggregate: return the Pearson correlation of two non-null columns, or null if either is constant.

    Magnitudes below 1e-12 are returned as 0.
    """
    pearson = F.try_divide(
        F.covar_pop(x_col, y_col), F.stddev_pop(x_col) * F.stddev_pop(y_col)
    )
    return F.when(
        has_multiple_values(x_col) & has_multiple_values(y_col),
        zero_if_negligible(clip(pearson, 1.0), 1e-12),
    )

"""Aggregate expressions. All support map-side partial aggregation, so skewed keys add no cost."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    max_by,
    min_by,
    sqrt,
    stddev_pop,
    struct,
    try_sum,
    when,
)

from tracegap.functions.numeric import FLOAT_TOLERANCE, safe_ratio


def value_at_first(value_col: str, order: list[str], condition: Column) -> Column:
    """Return ``value_col`` from the first row matching ``condition``, sorted ascending with nulls last."""
    sort_keys = [key for name in order for key in (col(name).isNull(), col(name))]
    return min_by(value_col, when(condition, struct(*sort_keys)))


def value_at_last(value_col: str, order: str) -> Column:
    """Return the last non-null value of ``value_col``, sorted by ``order``."""
    return max_by(value_col, when(col(value_col).isNotNull(), col(order)))


def deterministic_mean(value_col: str) -> Column:
    """Compute a mean that is bit-for-bit identical regardless of row order.

    Use this when the mean is bucketed downstream: floating-point summation could move a value
    across a bucket boundary on a task retry. Falls back to ``avg`` if the decimal sum overflows.
    """
    decimal_value = col(value_col).try_cast("decimal(38,16)")
    mean = safe_ratio(try_sum(decimal_value).cast("double"), count(value_col))
    return coalesce(
        when(count(decimal_value) == count(value_col), mean), avg(value_col)
    )


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the weighted mean of non-null values, or null if their total weight is zero or null."""
    value = value.cast("double")
    return safe_ratio(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def value_range(value_col: str) -> Column:
    """Return the maximum minus the minimum."""
    return F.max(value_col) - F.min(value_col)


def root_mean_square(value: Column) -> Column:
    """Return the square root of the mean squared value."""
    return sqrt(avg(value * value))


def correlation(x_col: str, y_col: str) -> Column:
    """Compute the Pearson correlation, or null if either column is constant within tolerance."""
    both_vary = (value_range(x_col) >= FLOAT_TOLERANCE) & (
        value_range(y_col) >= FLOAT_TOLERANCE
    )
    return when(
        both_vary,
        safe_ratio(covar_pop(x_col, y_col), stddev_pop(x_col) * stddev_pop(y_col)),
    )

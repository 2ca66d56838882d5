"""Arithmetic expressions that return null instead of raising on degenerate input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, try_divide, when

# Differences smaller than this are treated as floating-point rounding error.
FLOAT_TOLERANCE = 1e-9

MICROSECONDS_PER_SECOND = 1_000_000


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if the denominator is zero."""
    return try_divide(numerator, denominator)


def relative_to(value: Column, extent: Column) -> Column:
    """Return ``value`` as a fraction of ``extent``, or null if the extent is not positive."""
    return when(extent > 0, value / extent)


def interpolate_linear(
    x: Column, x0: Column, y0: Column, x1: Column, y1: Column
) -> Column:
    """Linearly interpolate at ``x`` from two points, returning null if ``x0`` equals ``x1``."""
    return y0 + safe_ratio((y1 - y0) * (x - x0), x1 - x0)


def has_bucket(value: Column, width: int) -> Column:
    """Check whether both bounds of the bucket for ``value`` are guaranteed to fit a 32-bit integer."""
    return F.abs(value) < 2**31 - width


def bucket_start(value: Column, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``, returning null if the bucket could overflow."""
    return when(has_bucket(value, width), (floor(value / width) * width).cast("int"))


def exceeds_tolerance(a: Column, b: Column, tolerance: float) -> Column:
    """Check whether two values differ by strictly more than ``tolerance``."""
    return F.abs(a - b) > tolerance


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def interval_seconds(interval: Column) -> Column:
    """Convert a day-time interval to seconds with microsecond precision."""
    return interval.cast("interval day to second").cast("decimal(20,6)").cast("double")

"""Window helpers for partitions of bounded size, such as the segments of one lap.

A standard window sorts each partition in a single task. For partitions of unbounded size, use
``tracegap.operators.series.Series``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import col, count_if, lead


def asc_nulls_last_order(order: Sequence[str]) -> list[Column]:
    """Return sort expressions in the library's standard order: ascending, nulls last."""
    return [col(name).asc_nulls_last() for name in order]


def ordered_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and sorted by ``order``, ascending with nulls last."""
    return Window.partitionBy(*keys).orderBy(*asc_nulls_last_order(order))


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return the whole-partition frame. Keeping the ordering lets it share a pass with ordered functions."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def lead_columns(columns: Sequence[str], window: WindowSpec) -> dict[str, Column]:
    """Map ``next_<column>`` to each column's value in the next row, or null in the last row."""
    return {f"next_{name}": lead(name).over(window) for name in columns}


def run_number(is_run_start: Column, window: WindowSpec) -> Column:
    """Return a running count that increments on each row where ``is_run_start`` is true."""
    return count_if(is_run_start).over(cumulative_frame(window))

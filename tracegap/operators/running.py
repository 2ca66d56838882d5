"""Window functions that can also be evaluated block by block. ``Series.running`` takes them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from tracegap.functions.windows import (
    preceding_frame,
    cumulative_frame,
    unbounded_frame,
)

# In a series that is cut into blocks, this column increases from row to row.
ROW_COLUMN = "_row"

Value = Column | str


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function, and how to complete it when a window holds only one block of a series.

    ``local`` is the function itself. ``summary`` aggregates a block. ``inherit`` works out, over
    a window of a series' summaries, what each block must know of the others. ``merge`` combines
    the local result with that, and also gets the window of the block.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[], Column]
    inherit: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column, WindowSpec], Column]


def _additive_window_function(
    local: Callable[[WindowSpec], Column], summary: Callable[[], Column]
) -> BlockWindowFunction:
    return BlockWindowFunction(
        local,
        summary,
        inherit=lambda total, blocks: F.sum(total).over(preceding_frame(blocks)),
        merge=lambda own, earlier, _: coalesce(earlier + own, own, earlier),
    )


def row_number() -> BlockWindowFunction:
    """The position in the series, from 1, as a long."""
    return _additive_window_function(
        lambda w: F.row_number().over(w).cast("long"), lambda: count("*")
    )


def running_sum(value: Value) -> BlockWindowFunction:
    """The sum up to and including this row."""
    return _additive_window_function(
        lambda w: F.sum(value).over(cumulative_frame(w)), lambda: F.sum(value)
    )


def running_count_if(condition: Column) -> BlockWindowFunction:
    """How many rows up to and including this one satisfy a condition."""
    return running_sum(when(condition, 1).otherwise(0))


def _preceding_extreme(
    value: Value, extreme: Callable, of_two: Callable
) -> BlockWindowFunction:
    return BlockWindowFunction(
        local=lambda w: extreme(value).over(preceding_frame(w)),
        summary=lambda: extreme(value),
        inherit=lambda summary, blocks: extreme(summary).over(preceding_frame(blocks)),
        merge=lambda own, earlier, _: of_two(own, earlier),
    )


def preceding_min(value: Value) -> BlockWindowFunction:
    """The least value on earlier rows."""
    return _preceding_extreme(value, F.min, least)


def preceding_max(value: Value) -> BlockWindowFunction:
    """The greatest value on earlier rows."""
    return _preceding_extreme(value, F.max, greatest)


def series_aggregate(
    aggregate: Callable[[Value], Column], value: Value
) -> BlockWindowFunction:
    """``F.min``, ``F.max`` or ``F.sum`` of a value over the whole series."""
    return BlockWindowFunction(
        local=lambda w: aggregate(value).over(unbounded_frame(w)),
        summary=lambda: aggregate(value),
        inherit=lambda summary, blocks: aggregate(summary).over(
            unbounded_frame(blocks)
        ),
        merge=lambda _own, of_all, _: of_all,
    )


def series_size() -> BlockWindowFunction:
    """The number of rows in the series."""
    return series_aggregate(F.sum, lit(1))


def first(value: Value) -> BlockWindowFunction:
    """The value on the first row."""
    return BlockWindowFunction(
        local=lambda w: F.first(value).over(cumulative_frame(w)),
        summary=lambda: min_by(value, ROW_COLUMN),
        inherit=lambda summary, blocks: F.first(summary).over(cumulative_frame(blocks)),
        merge=lambda _own, of_all, _: of_all,
    )


def lag(value: Value) -> BlockWindowFunction:
    """The value on the previous row; null on the first."""
    return BlockWindowFunction(
        local=lambda w: F.lag(value).over(w),
        summary=lambda: max_by(value, ROW_COLUMN),
        inherit=lambda summary, blocks: F.lag(summary).over(blocks),
        merge=lambda own, edge, w: when(
            F.lag(ROW_COLUMN).over(w).isNull(), edge
        ).otherwise(own),
    )


def lead(value: Value) -> BlockWindowFunction:
    """The value on the next row; null on the last."""
    return BlockWindowFunction(
        local=lambda w: F.lead(value).over(w),
        summary=lambda: min_by(value, ROW_COLUMN),
        inherit=lambda summary, blocks: F.lead(summary).over(blocks),
        merge=lambda own, edge, w: when(
            F.lead(ROW_COLUMN).over(w).isNull(), edge
        ).otherwise(own),
    )


def last_before(value: Value) -> BlockWindowFunction:
    """The last value that is not null on earlier rows."""
    return BlockWindowFunction(
        local=lambda w: last(value, ignorenulls=True).over(preceding_frame(w)),
        summary=lambda: max_by(value, when(isnotnull(value), col(ROW_COLUMN))),
        inherit=lambda summary, blocks: last(summary, ignorenulls=True).over(
            preceding_frame(blocks)
        ),
        merge=lambda own, earlier, _: coalesce(own, earlier),
    )


def first_after(value: Value) -> BlockWindowFunction:
    """The first value that is not null on later rows."""

    def next_present(column: Value) -> Column:
        # A frame to the end of the window would be evaluated afresh for every row; lead is not.
        return call_function("lead", column, lit(1), lit(None), lit(True))

    return BlockWindowFunction(
        local=lambda w: next_present(value).over(w),
        summary=lambda: min_by(value, when(isnotnull(value), col(ROW_COLUMN))),
        inherit=lambda summary, blocks: next_present(summary).over(blocks),
        merge=lambda own, later, _: coalesce(own, later),
    )


def trailing_values(value: str, rows: int) -> BlockWindowFunction:
    """An array of a column's last ``rows`` values, up to this row. It must have no nulls."""

    def tail(values: Column) -> Column:
        return F.slice(values, greatest(size(values) - rows + 1, lit(1)), rows)

    def earlier_tails(summary: Column, blocks: WindowSpec) -> Column:
        return flatten(collect_list(summary).over(blocks.rowsBetween(-rows, -1)))

    return BlockWindowFunction(
        local=lambda w: collect_list(value).over(w.rowsBetween(1 - rows, 0)),
        summary=lambda: tail(
            sort_array(collect_list(struct(ROW_COLUMN, value)))[value]
        ),
        inherit=earlier_tails,
        merge=lambda own, earlier, _: tail(concat(earlier, own)),
    )

"""Point-in-interval range join that avoids a per-key cross join.

The axis is binned into fixed-width cells. Each point falls in one cell and each interval is
replicated to every cell it overlaps, so an equi-join on key and cell produces each matching pair
exactly once. Skewed keys are spread across their cells, and the points are shuffled at most once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, explode, lit, sequence, struct

from tracegap.operators.columns import all_not_null
from tracegap.sources.scratch import materialize

# Intervals that span more cells than this are replicated only to cells that contain a point.
MAX_CELLS = 64


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    by: Sequence[str],
    *,
    at: str,
    start: str,
    end: str,
    cell: int,
    how: str = "inner",
) -> DataFrame:
    """Join points to intervals with equal ``by`` keys and ``start <= at <= end``.

    Positions must be integers, and nulls never match. Pass ``how="left"`` to keep unmatched points.
    ``cell`` is the bin width. It performs best near the typical interval length, but the result is
    correct for any width and length. The two tables must not share column names other than ``by``.
    """

    def cell_index(position_col: str) -> Column:
        return call_function(
            "div", col(position_col).cast("long"), lit(cell).cast("long")
        )

    intervals = materialize(
        intervals.where(all_not_null(by) & (col(start) <= col(end)))
    )
    is_long = cell_index(end) - MAX_CELLS >= cell_index(start)
    cells = explode(sequence(cell_index(start), cell_index(end)))
    binned_df = intervals.where(~is_long).withColumn("_cell", cells)
    if not intervals.where(is_long).isEmpty():
        point_cells_df = points.select(*by, cell_index(at).alias("_cell")).distinct()
        overlaps = col("_cell").between(cell_index(start), cell_index(end))
        binned_df = binned_df.unionByName(
            intervals.where(is_long).join(point_cells_df, [*by]).where(overlaps)
        )

    interval = col("_entry")
    join_conditions = [
        *[col(key) == interval[key] for key in by],
        cell_index(at) == interval["_cell"],
        col(at).between(interval[start], interval[end]),
    ]
    interval_cols = [
        interval[name].alias(name) for name in intervals.columns if name not in by
    ]
    lookup_df = materialize(binned_df.select(struct("*").alias("_entry")))
    return (
        points.join(lookup_df, join_conditions, how)
        .select("*", *interval_cols)
        .drop("_entry")
    )

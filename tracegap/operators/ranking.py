"""Selecting and ranking rows within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, row_number

from tracegap.functions.numeric import FLOAT_TOLERANCE
from tracegap.functions.windows import ordered_window, run_number
from tracegap.operators import running
from tracegap.operators.series import Series
from tracegap.sources.scratch import materialize


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group. Columns given by name sort ascending, nulls last.

    Spark keeps one candidate per group and task before the shuffle, so hot keys do not cause skew.
    """
    sort_cols = [
        col(column).asc_nulls_last() if isinstance(column, str) else column
        for column in order
    ]
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    return rows.withColumn("_place", row_num).where(col("_place") == 1).drop("_place")


def place_by_score(
    rows: DataFrame, keys: Sequence[str], score: Column, ties: Sequence[str]
) -> DataFrame:
    """Add ``place``, the 1-based rank by descending score per group. Group sizes must be bounded.

    Scores within floating-point tolerance are treated as equal and ordered by ``ties``, so
    summation order cannot affect the ranking.
    """
    score_window = Window.partitionBy(*keys).orderBy(col("_score").desc(), *ties)
    is_lower_score = lag("_score").over(score_window) - col("_score") > FLOAT_TOLERANCE
    return (
        rows.withColumn("_score", score)
        .withColumn("_level", run_number(is_lower_score, score_window))
        .withColumn("place", row_number().over(ordered_window(keys, ["_level", *ties])))
        .drop("_score", "_level")
    )


def exact_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median of ``value_col`` per group as ``output_col``, ignoring nulls.

    The built-in median collects a group's values in one buffer. This sorts them as a ``Series``.
    """
    values_df = materialize(
        rows.select(*keys, value_col).where(col(value_col).isNotNull())
    )
    return (
        Series.of(values_df, keys, [value_col])
        .running(_place=running.row_number(), _size=running.series_size())
        .where(F.abs(2 * col("_place") - col("_size") - 1) <= 1)
        .finish(
            lambda middle_df: middle_df.groupBy(*keys).agg(
                avg(value_col).alias(output_col)
            )
        )
    )

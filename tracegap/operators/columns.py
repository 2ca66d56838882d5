"""Projections and filters driven by a schema or a list of column names."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import DayTimeIntervalType, NumericType, StructType

from tracegap.functions.numeric import MICROSECONDS_PER_SECOND, interval_seconds


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all of ``columns`` are non-null."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports pushdown."""
    return df.where(all_not_null(columns))


def within_bounds_of(keys_df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate that each column is between its min and max in ``keys_df``.

    The bounds are computed eagerly. Applied before an equi-join with a small set of keys, the
    filter is pushed down to the scan, which can then skip most of a large table.
    """
    bounds = keys_df.agg(
        *[struct(F.min(name), F.max(name)) for name in columns]
    ).first()
    return reduce(
        and_, [col(name).between(*min_max) for name, min_max in zip(columns, bounds)]
    )


def conform_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, in order; missing columns become null."""
    existing_columns = set(df.columns)
    return df.select(
        *[
            (col(field.name) if field.name in existing_columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def durations_to_seconds(df: DataFrame) -> DataFrame:
    """Replace each duration column with a double ``<name>_seconds``, placed after other columns.

    A duration is a day-time interval, or a numeric column of microseconds named ``<name>_us``.
    """
    other_columns, seconds_columns = [], []
    for field in df.schema:
        column = col(f"`{field.name}`")
        if isinstance(field.dataType, DayTimeIntervalType):
            seconds_columns.append(
                interval_seconds(column).alias(f"{field.name}_seconds")
            )
        elif isinstance(field.dataType, NumericType) and field.name.endswith("_us"):
            name = f"{field.name.removesuffix('_us')}_seconds"
            seconds_columns.append(
                (column.cast("double") / MICROSECONDS_PER_SECOND).alias(name)
            )
        else:
            other_columns.append(column)
    return df.select(*other_columns, *seconds_columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)

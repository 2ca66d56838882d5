"""Data quality checks. Each check returns the violating rows, so an empty result is a pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline_outer,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
)

from tracegap.functions.numeric import exceeds_tolerance
from tracegap.operators.columns import all_not_null, drop_null_rows
from tracegap.operators.skew import join_by_group

# Number of consecutively numbered keys counted in one aggregation bucket.
KEYS_PER_ENTRY = 16


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, naming the column in ``column_name``."""
    null_columns = array(*[when(col(name).isNull(), name) for name in columns])
    return df.where(~all_not_null(columns)).withColumn(
        "column_name", explode(array_compact(null_columns))
    )


def check_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys, ignoring keys that contain a null.

    ``row_count`` is the number of rows per key and ``distinct_rows`` the number of distinct ones:
    1 means exact duplicates and more means conflicting rows.
    """
    return (
        drop_null_rows(df, key)
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*key)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
        .where(col("row_count") > 1)
    )


def check_relationship(
    child: DataFrame, parent: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return child rows whose key is missing from the parent, ignoring keys that contain a null."""
    parent_keys = parent.select(*key).distinct()
    return join_by_group(
        drop_null_rows(child, key), parent_keys, key, "left_anti"
    ).select(*child.columns)


def check_parts_sum(
    df: DataFrame, parts: Sequence[str], total: str, tolerance: float
) -> DataFrame:
    """Return rows whose ``parts`` do not sum to ``total`` within ``tolerance``.

    Adds ``sum_of_parts`` and ``difference``. Rows with a null part or total are ignored.
    """
    parts_sum = sum((col(name) for name in parts[1:]), start=col(parts[0]))
    return (
        drop_null_rows(df, [*parts, total])
        .where(exceeds_tolerance(parts_sum, col(total), tolerance))
        .withColumns(
            {"sum_of_parts": parts_sum, "difference": F.abs(parts_sum - col(total))}
        )
    )


def violation_counter(check_name: str, column_name: str, violations: Column) -> Column:
    """Build an aggregate that counts one check's violations, for ``aggregate_violations``."""
    return struct(
        lit(check_name).alias("check_name"),
        lit(column_name).alias("column_name"),
        coalesce(violations, lit(0)).alias("violations"),
    )


def aggregate_violations(
    df: DataFrame, counters: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``check_name``, ``column_name`` and ``violations`` per counter and ``by`` group."""
    counts_df = df.groupBy(*by).agg(array(*counters).alias("tallies"))
    return counts_df.select(*by, inline_outer("tallies"))


def count_violations(
    violations_df: DataFrame,
    check_name: str,
    column_name: str = "",
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the rows returned by a check, in the output schema of ``aggregate_violations``."""
    return aggregate_violations(
        violations_df, [violation_counter(check_name, column_name, count("*"))], by
    )


def count_orphans(
    child: DataFrame, parent: DataFrame, key: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows that fail ``check_relationship``, reported under the last key column.

    Child rows are pre-aggregated, so each key is looked up once and no child row is shuffled or
    sorted.
    """
    key_counts = child.groupBy(*dict.fromkeys([*by, *key])).agg(
        count("*").alias("_rows")
    )
    orphans = check_relationship(key_counts, parent, key)
    return aggregate_violations(
        orphans, [violation_counter("relationship", key[-1], F.sum("_rows"))], by
    )


def count_column_violations(
    df: DataFrame,
    key: str,
    required: Sequence[str],
    scope: Sequence[str] = (),
    by: Sequence[str] = (),
    numbered_by: str | None = None,
) -> DataFrame:
    """Count duplicate ``key`` values and nulls in ``key`` and ``required`` in a single pass.

    The key must be unique within ``scope`` and ``by``. Input that is already partitioned by
    ``scope`` is not shuffled.

    If an integer column maps one-to-one to the keys within a scope, pass it as ``numbered_by``.
    Each key still has its own counter, but consecutive keys share one aggregation bucket.
    """
    if numbered_by is None:
        bucket_size, bucket, slot = 1, col(key), lit(0)
    else:
        bucket_size, slot = KEYS_PER_ENTRY, pmod(col(numbered_by), lit(KEYS_PER_ENTRY))
        bucket = col(numbered_by) - slot
    not_null_columns = [key, *required]
    bucketed_df = df.withColumns(
        {"_entry": bucket, "_place": when(isnotnull(key), slot)}
    )
    bucket_counts = bucketed_df.groupBy(*dict.fromkeys([*by, *scope, "_entry"])).agg(
        *[
            count(when(col("_place") == i, 1)).alias(f"_rows_{i}")
            for i in range(bucket_size)
        ],
        *[
            count_if(col(name).isNull()).alias(f"_null_{name}")
            for name in not_null_columns
        ],
    )
    duplicate_count = F.sum(
        sum((col(f"_rows_{i}") > 1).cast("int") for i in range(bucket_size))
    )
    null_counters = [
        violation_counter("not_null", name, F.sum(f"_null_{name}"))
        for name in not_null_columns
    ]
    return aggregate_violations(
        bucket_counts,
        [violation_counter("unique", key, duplicate_count), *null_counters],
        by,
    )

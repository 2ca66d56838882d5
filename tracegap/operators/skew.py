"""Attach group-level values to rows when the group sizes may be heavily skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    first,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tracegap.operators.sizing import repartition_by_size

SHARD_COLUMN = "shard"

# Groups of up to this many rows are not worth sharding.
MAX_UNSHARDED_GROUP_ROWS = 32


def join_by_group(
    rows: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to group-level data in a form that allows Spark's skew join optimization.

    Adaptive execution broadcasts ``groups_df`` if it is small at runtime, and otherwise splits hot
    keys across tasks. It only splits a join that reads both sides directly from a shuffle and
    whose partitioning is not reused downstream, and a plain join to an aggregate on the same keys
    fails both conditions. Adding a hash of the keys to the join key satisfies them. It also stops
    later windows on finer keys from inheriting the coarse partitioning.
    """
    # Cast first: equal values only produce the same hash if they have the same type.
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*[col(key).try_cast(dtypes[key]) for key in keys])
    return (
        rows.withColumn("_group", key_hash)
        .join(groups_df.withColumn("_group", key_hash), ["_group", *keys], how)
        .drop("_group")
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without forcing a group into one task."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return join_by_group(rows, rows.groupBy(*keys).agg(*agg_exprs), keys)


def attach_baseline(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    member: Sequence[str],
    is_baseline: Column,
    columns: Sequence[str],
    group_size: Column,
    size: int = 0,
    unpack: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``baseline_<column>`` to every row, taken from its group's single baseline row.

    ``member`` identifies a row within its group. Groups without a baseline get nulls. The input is
    read and shuffled once, whereas a self-join would compute it twice.

    Large groups are salted into shards, with the baseline replicated to each. The shard count
    scales with the square root of ``group_size``, which may be an estimate, so both replication and
    shard size grow sublinearly. The result is partitioned by ``keys`` and the added ``shard``
    column, so an aggregation whose keys include them needs no further shuffle.

    ``size`` is the estimated row count passed to ``repartition_by_size``. Rows may be shuffled in a
    compact form, from which ``unpack`` computes their ``columns`` after the shuffle and sort.
    """
    num_shards = ceil(sqrt(group_size / MAX_UNSHARDED_GROUP_ROWS)).cast("int")
    target_shards = when(is_baseline, sequence(lit(0), num_shards - 1)).otherwise(
        array("_home")
    )
    baseline = first(when(is_baseline, struct(*columns)), ignorenulls=True)
    assigned_df = rows.withColumn("_home", pmod(F.hash(*member), num_shards))
    salted_df = assigned_df.withColumn(SHARD_COLUMN, explode(target_shards))
    if unpack is None:
        salted_df = repartition_by_size(salted_df, [*keys, SHARD_COLUMN], size)
    else:
        salted_df = repartition_by_size(
            salted_df.repartition(*keys, SHARD_COLUMN), [*keys, SHARD_COLUMN], size
        )
        salted_df = unpack(salted_df.sortWithinPartitions(*keys, SHARD_COLUMN))
    return (
        salted_df.withColumn(
            "_baseline", baseline.over(Window.partitionBy(*keys, SHARD_COLUMN))
        )
        .where(col(SHARD_COLUMN) == col("_home"))
        .select(
            *salted_df.drop("_home", SHARD_COLUMN).columns,
            SHARD_COLUMN,
            *[col("_baseline")[name].alias(f"baseline_{name}") for name in columns],
        )
    )

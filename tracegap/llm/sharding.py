"""Uniform random shuffle into evenly sized shards, using only built-in Spark functions.

Implements Gustedt, "Efficient sampling of random permutations" (2008). Each input partition is
permuted locally. A communication matrix, sampled from the multivariate hypergeometric distribution,
determines how many of its rows go to each shard. Rows are then shuffled once and permuted again
within their shard, which makes every row order equally likely.

The matrix is sampled in Spark by recursively bisecting the partitions, and each shard is permuted
in pieces, so no single process holds a whole matrix or shard.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tracegap.functions.windows import preceding_frame
from tracegap.llm.expressions import count_at_most, uniform
from tracegap.llm.frames import lookup_join, unique_column_name, store

# Shards are split into this many pieces per shuffle partition, so hash partitioning stays balanced.
PIECES_PER_PARTITION = 8

# monotonically_increasing_id stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33
# Repartition after this many tree levels to spread the sampling across the cluster.
_LEVELS_PER_STEP = 6


def assign_shards(df: DataFrame, num_shards: int, *, seed: int = 0) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, the contiguous zero-based position in the shard.

    Shard sizes differ by at most one, with the larger shards first. Assignment ignores column
    values, so nulls, ties and duplicates are shuffled like any other row. With fewer rows than
    shards, the last shards are empty. The result is deterministic for the same seed, input
    partitions and configuration.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    row_id_col, routing_col, piece_col, offset_col = (
        unique_column_name(df, name) for name in ("place", "sender", "piece", "start")
    )
    # Materialise so that counting and routing see the same partitions, even if executors are
    # lost in between.
    permuted_df = store(
        df.withColumn(row_id_col, xxhash64(lit(seed), monotonically_increasing_id()))
        .sortWithinPartitions(row_id_col)
        .withColumn(row_id_col, monotonically_increasing_id())
    )
    partition_id = shiftright(row_id_col, _ROW_BITS)
    sizes_df = store(
        permuted_df.groupBy(partition_id.alias("partition")).agg(
            F.count("*").alias("rows")
        )
    )
    total_rows = sizes_df.agg(F.sum("rows")).first()[0] or 0
    matrix_df = communication_matrix(
        sizes_df, even_quotas(total_rows, num_shards), seed
    )
    routing_df = store(
        matrix_df.select("partition", _running_totals(col("counts")).alias("ends"))
    )

    random_key = uniform(lit(seed), lit("arrival"), row_id_col)
    routed_df = lookup_join(
        permuted_df, routing_df, {"partition": partition_id}, routing_col
    ).withColumns(
        {
            "shard": count_at_most(
                col(routing_col)["ends"], col(row_id_col) % (1 << _ROW_BITS)
            ),
            piece_col: floor(
                random_key
                * math.ceil(
                    PIECES_PER_PARTITION * _get_shuffle_partitions(df) / num_shards
                )
            ),
        }
    )
    preceding_rows = F.sum("count").over(
        preceding_frame(Window.partitionBy("shard").orderBy("piece"))
    )
    offsets_df = store(
        routed_df.groupBy("shard", col(piece_col).alias("piece"))
        .count()
        .select("shard", "piece", coalesce(preceding_rows, lit(0)).alias("slot"))
    )
    rank_in_piece = row_number().over(
        Window.partitionBy("shard", piece_col).orderBy(random_key, row_id_col)
    )
    return (
        lookup_join(
            routed_df.drop(routing_col),
            offsets_df,
            {"shard": col("shard"), "piece": col(piece_col)},
            offset_col,
        )
        .withColumn("slot", col(offset_col)["slot"] + rank_in_piece - 1)
        .drop(row_id_col, piece_col, offset_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet under ``path/shard=N/``.

    Reading a shard's files in name order yields contiguous, ascending slots starting at 0.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def even_quotas(total_rows: int, num_shards: int) -> list[int]:
    """Return shard sizes that sum to ``total_rows`` and differ by at most one."""
    return [
        total_rows // num_shards + (shard < total_rows % num_shards)
        for shard in range(num_shards)
    ]


def communication_matrix(sizes: DataFrame, quotas: list[int], seed: int) -> DataFrame:
    """Sample the per-shard ``counts`` of the ``rows`` in each ``partition`` of ``sizes``.

    The quotas must sum to the total row count. They start at the root of a binary tree over the
    partitions. Each node splits its counts between its two children by sampling the left child's
    rows without replacement.
    """
    depth = (sizes.agg(F.max("partition")).first()[0] or 0).bit_length()
    ancestor = call_function("shiftright", col("partition"), col("level"))
    tree_df = store(
        sizes.withColumn("level", explode(sequence(lit(0), lit(depth))))
        .groupBy("level", ancestor.alias("node"))
        .agg(F.sum("rows").alias("rows"))
    )
    nodes_df = tree_df.where(col("level") == depth).select(
        "node", "rows", lit(quotas).cast("array<long>").alias("counts")
    )
    for num_splits, level in enumerate(reversed(range(depth))):
        if num_splits and num_splits % _LEVELS_PER_STEP == 0:
            nodes_df = store(nodes_df).repartition(
                min(1 << num_splits, _get_shuffle_partitions(sizes)), "node"
            )
        nodes_df = _split_nodes(
            nodes_df, tree_df.where(col("level") == level), lit(f"{seed}/{level}")
        )
    return nodes_df.select(col("node").alias("partition"), "counts")


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws from a population without replacement.

    Uses weighted reservoir sampling: each outcome in turn replaces the current sample with
    probability equal to its share of the cumulative mass. This only needs the ratio of consecutive
    probabilities. The scan covers nine standard deviations plus 30 outcomes on either side of the
    mean; the remaining tail mass is below double precision.
    """
    mean = draws * coalesce(try_divide(successes, population), lit(0.0))
    variance = mean * coalesce(1 - try_divide(draws, population), lit(0.0))
    half_width = 9 * sqrt(variance) + 30
    lower_bound = greatest(
        lit(0), draws + successes - population, floor(mean - half_width)
    )
    upper_bound = least(successes, draws, ceil(mean + half_width))

    def make_state(sample: Column, share: Column) -> Column:
        return struct(sample.alias("pick"), share.alias("share"))

    def update_state(acc: Column, k: Column) -> Column:
        ratio = (
            (successes - k + 1)
            / k
            * ((draws - k + 1) / (population - successes - draws + k))
        )
        share = when(isnull(acc["pick"]), 1.0).otherwise(
            1 - 1 / (1 + acc["share"] * ratio)
        )
        return make_state(
            when(uniform(seed, k) < share, k).otherwise(acc["pick"]), share
        )

    initial_state = make_state(lit(None).cast("long"), lit(0.0))
    return aggregate(sequence(lower_bound, upper_bound), initial_state, update_state)[
        "pick"
    ]


def _split_nodes(
    nodes_df: DataFrame, children_df: DataFrame, seed: Column
) -> DataFrame:
    left_rows = coalesce("left_child.rows", lit(0))

    def make_state(
        population: Column, remaining_draws: Column, counts: Column
    ) -> Column:
        return struct(
            population.alias("population"),
            remaining_draws.alias("to_draw"),
            counts.alias("counts"),
        )

    def sample_shard_count(acc: Column, quota: Column) -> Column:
        shard_seed = xxhash64(seed, "node", size(acc["counts"]))
        sampled_count = sample_hypergeometric(
            acc["population"], quota, acc["to_draw"], shard_seed
        )
        return transform(
            array(sampled_count),
            lambda n: make_state(
                acc["population"] - quota,
                acc["to_draw"] - n,
                concat(acc["counts"], array(n)),
            ),
        )[0]

    def make_child(side: int, row_count: Column, counts: Column) -> Column:
        node_id = 2 * col("node") + side
        return struct(
            node_id.alias("node"), row_count.alias("rows"), counts.alias("counts")
        )

    def make_children(final_state: Column) -> Column:
        right_counts = zip_with(
            "counts", final_state["counts"], lambda total, left: total - left
        )
        return array(
            make_child(0, left_rows, final_state["counts"]),
            make_child(1, col("rows") - left_rows, right_counts),
        )

    initial_state = make_state(col("rows"), left_rows, array().cast("array<long>"))
    return (
        lookup_join(nodes_df, children_df, {"node": 2 * col("node")}, "left_child")
        .select(
            inline(
                aggregate("counts", initial_state, sample_shard_count, make_children)
            )
        )
        .where(col("rows") > 0)
    )


def _running_totals(counts: Column) -> Column:
    def append_total(totals: Column, count: Column) -> Column:
        previous_total = coalesce(try_element_at(totals, lit(-1)), lit(0))
        return concat(totals, array(previous_total + count))

    return aggregate(counts, array().cast("array<long>"), append_total)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

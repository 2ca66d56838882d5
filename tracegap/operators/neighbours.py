"""Approximate nearest neighbour search within groups of any size, without all-pairs comparison.

Each group is recursively partitioned into cells around random pivots until every cell fits in one
small matrix multiplication. Neighbours separated by a cell boundary are found by partitioning the
group again with different pivots. This repeats until a sample of probe items, whose true neighbours
are found by brute force, reaches the target recall. A group that fits one cell is searched exactly.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tracegap.functions.numeric import FLOAT_TOLERANCE
from tracegap.operators.columns import union_all
from tracegap.operators.skew import join_by_group
from tracegap.sources.scratch import materialize

MAX_CELL_ROWS = 2048
MAX_PIVOTS = 16
# Items sampled per group to estimate recall, which gives a standard error under 1%.
NUM_PROBES = 256


class RecallNotReachedError(RuntimeError):
    """Raised when a group does not reach the target recall within the iteration limit."""


def nearest_neighbours(
    items: DataFrame,
    group_col: str,
    k: int,
    max_cell_rows: int = MAX_CELL_ROWS,
    *,
    recall: float = 0.98,
    max_divisions: int = 64,
) -> DataFrame:
    """Return each item's ``k`` nearest neighbours in its group, or all of them if there are fewer.

    ``items`` must have a unique string ``item``, a ``vector`` and the ``group_col`` column. It is
    read many times, so materialize it first. The result has ``item``, ``match``, the exact
    Euclidean ``distance`` and the rank ``place``. Ties are broken arbitrarily. Raises
    ``RecallNotReachedError`` if any group misses ``recall`` after ``max_divisions`` iterations.
    """
    distance_window = Window.partitionBy("item").orderBy("distance", "match")
    group_sizes = items.groupBy(group_col).agg(count("*").alias("rows"))
    pending_groups = materialize(group_sizes.where(col("rows") > max_cell_rows))
    radii = (
        None
        if pending_groups.isEmpty()
        else _compute_probe_radii(items, pending_groups, group_col, k, max_cell_rows)
    )
    converged_dfs, previous_dfs = [], []
    for iteration in range(max_divisions):
        candidates = _search_cells(
            _assign_cells(items, group_col, max_cell_rows, seed=iteration), group_col, k
        )
        top_k = materialize(
            union_all([*previous_dfs, candidates])
            .repartition("item")
            .groupBy(group_col, "item", "match")
            .agg(F.min("distance").alias("distance"))
            .withColumn("place", row_number().over(distance_window))
            .where(col("place") <= k)
        )
        if radii is not None:
            pending_groups = materialize(
                _find_low_recall_groups(
                    pending_groups, top_k, radii, group_col, k, recall
                )
            )
        if pending_groups.isEmpty():
            return union_all([*converged_dfs, top_k]).select(
                "item", "match", "distance", "place"
            )
        converged_dfs.append(
            join_by_group(top_k, pending_groups, [group_col], "left_anti")
        )
        previous_dfs = [
            join_by_group(top_k, pending_groups, [group_col], "left_semi").drop("place")
        ]
        items = join_by_group(items, pending_groups, [group_col], "left_semi")
    raise RecallNotReachedError(
        f"{pending_groups.count()} groups stay below a recall of {recall}"
    )


def _compute_probe_radii(
    items: DataFrame, groups: DataFrame, group_col: str, k: int, max_cell_rows: int
) -> DataFrame:
    """Compute each probe's exact distance to its ``k``-th nearest neighbour, block by block."""
    num_blocks = ceil(col("rows") / max_cell_rows)
    group_items = join_by_group(items, groups, [group_col])
    sample_rank = row_number().over(
        Window.partitionBy(group_col).orderBy(xxhash64("item"), "item")
    )
    probes = group_items.withColumn("draw", sample_rank).where(
        col("draw") <= NUM_PROBES
    )
    replicated_probes = probes.withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    candidates = group_items.withColumn("block", pmod(xxhash64("item"), num_blocks))

    def search_block(block_pdf: pd.DataFrame) -> pd.DataFrame:
        is_probe = block_pdf["draw"].notna().to_numpy()
        vectors = np.stack(block_pdf["vector"].to_numpy())
        item_ids = block_pdf["item"].to_numpy()
        records = []
        for probe_id, vector in zip(item_ids[is_probe], vectors[is_probe]):
            distances = np.linalg.norm(
                vectors[~is_probe & (item_ids != probe_id)] - vector, axis=1
            )
            records += [(probe_id, distance) for distance in np.sort(distances)[:k]]
        return pd.DataFrame(records, columns=["item", "radius"])

    return materialize(
        union_all([replicated_probes, candidates])
        .groupBy(group_col, "block")
        .applyInPandas(search_block, "item string, radius double")
        .withColumn(
            "place", row_number().over(Window.partitionBy("item").orderBy("radius"))
        )
        .where(col("place") <= k)
        .groupBy("item")
        .agg(F.max("radius").alias("radius"))
    )


def _find_low_recall_groups(
    groups: DataFrame,
    top_k: DataFrame,
    radii: DataFrame,
    group_col: str,
    k: int,
    recall: float,
) -> DataFrame:
    """Return the groups with incomplete neighbour lists or a probe recall below the target."""
    is_true_neighbour = (col("distance") <= col("radius") + FLOAT_TOLERANCE).cast("int")
    group_stats = (
        top_k.join(radii, "item", "left")
        .groupBy(group_col)
        .agg(count("*").alias("listed"), avg(is_true_neighbour).alias("recall"))
    )
    is_complete = col("listed") == col("rows") * least(col("rows") - 1, lit(k))
    is_converged = (is_complete & (col("recall") >= recall)).eqNullSafe(True)
    return (
        groups.join(group_stats, group_col, "left")
        .where(~is_converged)
        .select(group_col, "rows")
    )


def _assign_cells(
    items: DataFrame, group_col: str, max_cell_rows: int, seed: int
) -> DataFrame:
    """Assign every item to a ``cell`` of at most ``max_cell_rows`` items."""
    cell_keys = [group_col, "cell"]
    pending_df = items.withColumn("cell", lit(seed).cast("long"))
    assigned_dfs = []
    while True:
        oversized_cells = (
            pending_df.groupBy(*cell_keys)
            .agg(
                ceil(1.5 * count("*") / max_cell_rows).alias("parts"),
                count("*").alias("rows"),
            )
            .where(col("rows") > max_cell_rows)
        )
        if oversized_cells.isEmpty():
            return union_all([*assigned_dfs, pending_df])
        sample_rank = row_number().over(Window.partitionBy(*cell_keys).orderBy("lot"))
        pivots = materialize(
            pending_df.withColumn("lot", xxhash64("item", "cell"))
            .withColumn("draw", sample_rank)
            .where(col("draw") <= MAX_PIVOTS)
            .join(oversized_cells, cell_keys)
            .where(col("draw") <= col("parts"))
            .groupBy(*cell_keys)
            .agg(collect_list(struct("lot", "vector")).alias("pivots"))
        )
        assigned_dfs.append(join_by_group(pending_df, pivots, cell_keys, "left_anti"))
        pending_df = materialize(
            join_by_group(pending_df, pivots, cell_keys)
            .withColumn("cell", array_min(transform("pivots", _pivot_sort_key))["lot"])
            .drop("pivots")
        )


def _pivot_sort_key(pivot: Column) -> Column:
    """Build a sort key by distance, with a hash tiebreaker to spread duplicate vectors evenly."""
    differences = zip_with("vector", pivot["vector"], lambda a, b: a - b)
    squared_distance = aggregate(differences, lit(0.0), lambda acc, d: acc + d * d)
    return struct(
        squared_distance, xxhash64("item", pivot["lot"]), pivot["lot"].alias("lot")
    )


def _search_cells(cells: DataFrame, group_col: str, k: int) -> DataFrame:
    group_type = cells.schema[group_col].dataType.simpleString()
    schema = f"{group_col} {group_type}, item string, match string, distance double"

    def search(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        return _search_cell(cell_pdf, group_col, k)

    return cells.groupBy(group_col, "cell").applyInPandas(search, schema)


def _search_cell(cell_pdf: pd.DataFrame, group_col: str, k: int) -> pd.DataFrame:
    cell_pdf = cell_pdf.sort_values("item")
    item_ids = cell_pdf["item"].to_numpy()
    vectors = np.stack(cell_pdf["vector"].to_numpy())
    k = min(k, len(cell_pdf) - 1)
    centred = vectors - vectors.mean(axis=0)
    # Squared distances, minus a per-row constant that does not affect the ranking.
    distance_scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
    np.fill_diagonal(distance_scores, np.inf)
    match_indices = np.argpartition(distance_scores, k, axis=1)[:, :k].ravel()
    query_indices = np.repeat(np.arange(len(cell_pdf)), k)
    return pd.DataFrame(
        {
            group_col: cell_pdf[group_col].to_numpy()[query_indices],
            "item": item_ids[query_indices],
            "match": item_ids[match_indices],
            "distance": np.linalg.norm(
                vectors[query_indices] - vectors[match_indices], axis=1
            ),
        }
    )

"""Simplify a series to the smallest subset of its points that reproduces it within a tolerance.

The result is optimal for any series length (see ``cones``). A series that is too long for one task
is searched in blocks. Each block passes its open cones to the next, so a line segment can span any
number of blocks and a block boundary never forces a point to be kept.

Blocks are searched in parallel. Each first runs speculatively, as if it started the series, and
then again with the previous block's output. Shortest paths from different starts converge quickly,
so the second run almost always produces the same output as the first, which ends the search
(Maleki, Musuvathi and Mytkowicz, 2014). Otherwise the change is propagated block by block. Along a
stretch covered by a single line, that costs one iteration per block and 48 bytes per point.
"""

from dataclasses import replace
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    pandas_udf,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from tracegap.operators import running
from tracegap.operators.columns import union_all
from tracegap.operators.cones import CONE_DTYPE, BlockSearch, fewest_points
from tracegap.operators.series import Series
from tracegap.sources.scratch import materialize

BLOCK_POINTS = 50_000
# Series up to this length are searched in batches, which is faster for short series.
_MAX_BATCHED_POINTS = 2048

_BLOCK_KEY = ["series", "block"]
_SEARCH_RESULT_SCHEMA = (
    "parents binary, cones binary, exits array<long>, entries array<long>"
)


def simplify_series(
    series: Series, x: str, y: str, tolerance: float, block_points: int = BLOCK_POINTS
) -> DataFrame:
    """Keep each series' endpoints and the points needed to interpolate ``y`` for all others.

    ``x`` must be strictly increasing within a series. ``series_points`` is the original point count.
    """
    point = struct(col(x).alias("x"), col(y).alias("y"))
    sorted_points = sort_array(collect_list(point))
    short_df = replace(series, long=None).aggregate(
        series_points=F.count("*"), points=sorted_points
    )
    search_udf = pandas_udf(
        lambda xs, ys: _search_whole_series(tolerance, xs, ys), "array<int>"
    )
    result_df = short_df.select(
        *short_df.columns, search_udf("points.x", "points.y").alias("kept")
    )
    if series.long is not None:
        numbered = series.running(
            _number=running.row_number(), series_points=running.series_size()
        )
        block = floor((col("_number") - 1) / block_points).alias("block")
        key = struct(*series.keys).alias("series")
        grouped = numbered.long.groupBy(key, block, "series_points")
        blocks_df = materialize(grouped.agg(sorted_points.alias("points")))
        indices_df = _backtrack_across_blocks(
            _search_blocks(blocks_df, block_points, tolerance), block_points
        )
        result_df = result_df.union(
            blocks_df.join(indices_df, _BLOCK_KEY).select(
                "series.*", *result_df.columns[-3:]
            )
        )
    selected_points = transform("kept", lambda index: col("points")[index])
    return result_df.select(
        *series.keys, inline(selected_points).alias(x, y), "series_points"
    )


def _search_blocks(
    blocks_df: DataFrame, block_points: int, tolerance: float
) -> DataFrame:
    """Search the blocks iteratively until no block's incoming cones change."""
    first = col("block") * block_points
    is_last = first + block_points >= col("series_points")
    search_udf = pandas_udf(
        lambda *columns: _search_block(tolerance, *columns), _SEARCH_RESULT_SCHEMA
    )
    search_result = search_udf("points.x", "points.y", first, is_last, "incoming")
    next_block = (col("block") + 1).alias("block")

    # Per-block state: a digest of the latest incoming cones, and the cones while a search is pending.
    state_df = blocks_df.select(
        *_BLOCK_KEY, lit("").alias("digest"), lit(b"").alias("incoming")
    )
    iteration_dfs = []
    for iteration in count():
        pending_df = state_df.where(isnotnull("incoming"))
        if pending_df.isEmpty() and iteration_dfs:
            break
        if iteration > 1:
            pending_df = pending_df.join(
                pending_df.select("series", next_block), _BLOCK_KEY, "left_anti"
            )
        input_df = blocks_df.join(pending_df, _BLOCK_KEY).repartition(
            _get_shuffle_partitions(blocks_df), *_BLOCK_KEY
        )
        searched_df = materialize(
            input_df.select(
                *_BLOCK_KEY, is_last.alias("is_last"), search_result.alias("found")
            )
        ).select(*_BLOCK_KEY, "is_last", "found.*", lit(iteration).alias("turn"))
        iteration_dfs.append(searched_df)
        outgoing_df = searched_df.where(~col("is_last")).select(
            "series", next_block, "cones"
        )
        digest = coalesce(sha2("cones", 256), "digest")
        incoming = when(digest != col("digest"), col("cones")).when(
            isnull("turn"), col("incoming")
        )
        state_df = materialize(
            state_df.join(outgoing_df, _BLOCK_KEY, "left")
            .join(searched_df.select(*_BLOCK_KEY, "turn"), _BLOCK_KEY, "left")
            .select(*_BLOCK_KEY, digest.alias("digest"), incoming.alias("incoming"))
        )
    results_df = union_all(iteration_dfs).drop("cones")
    latest_df = results_df.groupBy(*_BLOCK_KEY).agg(F.max("turn").alias("turn"))
    return materialize(results_df.join(latest_df, [*_BLOCK_KEY, "turn"], "left_semi"))


def _backtrack_across_blocks(results_df: DataFrame, block_points: int) -> DataFrame:
    """Backtrack from each series' last point and return the ``kept`` indices of each block.

    Each block maps its exit points to the earlier points that their paths enter from. These edges
    between blocks are followed by pointer doubling until they span the series.
    """
    exit_entry_pairs = inline(arrays_zip("exits", "entries")).alias("exit", "entry")
    exits = results_df.select("series", "is_last", exit_entry_pairs)
    path_df = exits.where("is_last").select("series", "exit")
    edges_df = exits.where(col("entry") >= 0).drop("is_last")
    while not edges_df.isEmpty():
        reached_df = edges_df.join(path_df, ["series", "exit"], "left_semi").select(
            "series", "entry"
        )
        path_df = materialize(path_df.union(reached_df))
        two_hop_df = edges_df.join(
            edges_df.toDF("series", "entry", "further"), ["series", "entry"]
        )
        edges_df = materialize(
            two_hop_df.select("series", "exit", col("further").alias("entry"))
        )
    backtrack_udf = pandas_udf(_backtrack_batch, "array<int>")
    kept_indices = backtrack_udf("parents", col("block") * block_points, "exit")
    block_exits_df = path_df.withColumn("block", floor(col("exit") / block_points))
    return results_df.join(block_exits_df, _BLOCK_KEY).select(
        *_BLOCK_KEY, kept_indices.alias("kept")
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _search_whole_series(tolerance: float, xs: pd.Series, ys: pd.Series) -> pd.Series:
    lengths = xs.map(len).to_numpy(dtype=int)
    kept_indices = [None] * len(xs)
    if len(batched_rows := np.flatnonzero(lengths <= _MAX_BATCHED_POINTS)):
        x, y = (np.hstack(list(values.iloc[batched_rows])) for values in (xs, ys))
        keep_mask = fewest_points(x, y, lengths[batched_rows], tolerance)
        for row, row_mask in zip(
            batched_rows, np.split(keep_mask, lengths[batched_rows].cumsum())
        ):
            kept_indices[row] = np.flatnonzero(row_mask)
    for row in np.flatnonzero(lengths > _MAX_BATCHED_POINTS):
        search = BlockSearch(xs.iloc[row], ys.iloc[row], 0, tolerance)
        search.run(np.empty(0, CONE_DTYPE), is_last=True)
        kept_indices[row] = _backtrack(search.parents, 0, lengths[row] - 1)
    return pd.Series(kept_indices)


def _search_block(
    tolerance: float,
    xs: pd.Series,
    ys: pd.Series,
    block_offsets: pd.Series,
    is_last_flags: pd.Series,
    incoming_cones: pd.Series,
) -> pd.DataFrame:
    rows = []
    for x, y, first, is_last, incoming in zip(
        xs, ys, block_offsets, is_last_flags, incoming_cones
    ):
        search = BlockSearch(x, y, first, tolerance)
        cones = search.run(np.frombuffer(incoming, CONE_DTYPE), is_last)
        exits = cones["point"][cones["point"] >= first]
        rows.append(
            (search.parents.tobytes(), cones.tobytes(), exits, search.entries(exits))
        )
    return pd.DataFrame(rows)


def _backtrack_batch(
    parents: pd.Series, block_offsets: pd.Series, exits: pd.Series
) -> pd.Series:
    parent_arrays = (np.frombuffer(buffer, np.int64) for buffer in parents)
    return pd.Series(list(map(_backtrack, parent_arrays, block_offsets, exits)))


def _backtrack(parents: np.ndarray, first: int, point: int) -> np.ndarray:
    """Return the block-relative indices of the path that ends at ``point``."""
    indices = []
    while point >= first:
        indices.append(point - first)
        point = parents[point - first]
    return np.array(indices[::-1], np.int64)

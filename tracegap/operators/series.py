"""Skew-safe windows over ordered series, e.g. a lap's samples, a session's field or a career.

A plain window sorts each group in a single task. That is cheapest for nearly all series, but fails
on a skewed one that holds a large share of the table, as with a stuck logger, mass duplicates or an
open qualifier. ``Series`` counts rows first and handles short and long series separately, with
identical results.

Short series use plain windows and are shuffled once. Long series are sorted across the cluster and
split into blocks. Each block is summarized, a window over the summaries computes its carry-over
from the other blocks, and its rows are then windowed like a short series.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tracegap.functions.windows import asc_nulls_last_order, ordered_window
from tracegap.operators.running import ROW_COLUMN, BlockWindowFunction
from tracegap.operators.sieve import bloom_prefilter
from tracegap.operators.sizing import is_bucketed, estimate_task_count
from tracegap.operators.skew import fits_broadcast, join_by_group
from tracegap.sources.scratch import Step, materialize

# Spark config key for the maximum number of rows per window partition, and its default.
BLOCK_ROWS_SETTING = "spark.tracegap.series.blockRows"
DEFAULT_BLOCK_ROWS = 100_000


def get_block_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per block of a series."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


@dataclass(frozen=True)
class Series:
    """A table of series, each identified by ``keys`` and sorted by ``order``, nulls last.

    Null keys are grouped like any other value. ``long`` is None if all series are short. ``tasks``
    is the target partition count for the short series, if there are many and they still need
    a shuffle.
    """

    keys: Sequence[str]
    order: Sequence[str]
    short: DataFrame
    long: DataFrame | None = None
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sizes: DataFrame | None = None,
        *,
        copies_matter: bool = True,
    ) -> "Series":
        """Eagerly count the rows per series and separate the long series from the short ones.

        Pass ``sizes`` (the keys with an approximate ``count``) to skip the counting pass.
        If ``copies_matter`` is False, long series are deduplicated before any shuffle.
        """
        block_rows = get_block_rows(df.sparkSession)
        # Counting by hash is cheaper than by key. A collision at worst treats a series as long.
        key_hash = xxhash64(*keys).alias("_key")
        sizes = (
            df.groupBy(key_hash).count()
            if sizes is None
            else sizes.select(key_hash, "count")
        )
        is_long = col("count") > block_rows
        short_row_sum = F.sum(when(~is_long, col("count")))
        num_long_series, num_short_rows = sizes.agg(
            count_if(is_long), short_row_sum
        ).first()
        num_tasks = estimate_task_count(df.sparkSession, num_short_rows or 0)
        if num_tasks and is_bucketed(df, keys):
            num_tasks = None
        if num_long_series == 0:
            return cls(keys, order, df, tasks=num_tasks)

        hashed_df = df.select("*", key_hash)
        long_keys_df = materialize(sizes.where(is_long).select("_key"))
        short_df, long_df = (
            join_by_group(hashed_df, long_keys_df, ["_key"], how).drop("_key")
            for how in ("left_anti", "left_semi")
        )
        long_df = long_df if copies_matter else long_df.distinct()
        return cls(
            keys,
            order,
            short_df,
            _split_into_blocks(long_df, keys, order, block_rows),
            num_tasks,
        )

    def running(self, **functions: BlockWindowFunction) -> "Series":
        """Add window functions from ``tracegap.operators.running`` as columns."""
        window = ordered_window(self.keys, self.order)
        return self._shuffled()._step(
            lambda df: df.withColumns(
                {name: f.local(window) for name, f in functions.items()}
            ),
            lambda df: _apply_block_windows(df, self.keys, functions),
        )

    def where(self, condition: Column) -> "Series":
        """Keep the rows that satisfy a condition."""
        return self._step(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> "Series":
        """Add columns that depend only on the current row."""
        return self._step(lambda df: df.withColumns(columns))

    def only(self, filter_df: DataFrame) -> "Series":
        """Keep the series whose keys are in ``filter_df``, avoiding a shuffle of the others.

        Materialize ``filter_df`` first so that its size is known. If it is too large to broadcast,
        a Bloom filter sized for it is applied before the exact join.
        """
        keys_df = filter_df.select(*self.keys)
        if fits_broadcast(keys_df):
            return self._join(broadcast(keys_df), "left_semi")
        prefiltered = self._step(lambda df: bloom_prefilter(df, keys_df))
        # Spark would push a semi join below the repartition, causing a second shuffle.
        return (
            prefiltered.join(keys_df.distinct())
            if self.tasks
            else prefiltered.join(keys_df, "left_semi")
        )

    def join(self, per_series_df: DataFrame, how: str = "inner") -> "Series":
        """Join a table with one row per series."""
        return self._shuffled()._join(per_series_df, how)

    def rows(self) -> DataFrame:
        """Return the rows of all series as a single DataFrame."""
        return self.finish(lambda df: df)

    def aggregate(self, *extra_keys: str | Column, **measures: Column) -> DataFrame:
        """Aggregate ``measures``, grouped by the series keys and any ``extra_keys``."""
        agg_exprs = [measure.alias(name) for name, measure in measures.items()]
        return self.finish(
            lambda df: df.groupBy(*self.keys, *extra_keys).agg(*agg_exprs)
        )

    def finish(self, step: Step, shorten: Step = lambda df: df) -> DataFrame:
        """Apply a final per-series step to the short and long series, then union the results.

        Before the union, the short series are still partitioned by key and need no further shuffle.
        Long series are first reduced with ``shorten``.
        """
        if self.long is None:
            return step(self.short)
        return step(self.short).unionByName(
            step(shorten(self.long.drop(ROW_COLUMN, "_block")))
        )

    def _shuffled(self) -> "Series":
        if self.tasks is None:
            return self
        return replace(
            self, short=self.short.repartition(self.tasks, *self.keys), tasks=None
        )

    def _join(self, per_series_df: DataFrame, how: str) -> "Series":
        return self._step(
            lambda df: df.join(per_series_df, list(self.keys), how),
            lambda df: join_by_group(df, per_series_df, self.keys, how),
        )

    def _step(self, short_step: Step, long_step: Step | None = None) -> "Series":
        long_df = None if self.long is None else (long_step or short_step)(self.long)
        return replace(self, short=short_step(self.short), long=long_df)


def _split_into_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], block_rows: int
) -> DataFrame:
    """Sort rows globally, recording their order in ``ROW_COLUMN`` and their block in ``_block``.

    A unique row ID lets the sort spread even duplicate rows across partitions. Both ID assignments
    are materialized immediately, since a retried task may generate different IDs.
    """
    with_ids_df = materialize(df.withColumn(ROW_COLUMN, monotonically_increasing_id()))
    return materialize(
        with_ids_df.orderBy(*asc_nulls_last_order([*keys, *order, ROW_COLUMN]))
        .withColumn(ROW_COLUMN, monotonically_increasing_id())
        .withColumn(
            "_block",
            struct(
                *keys,
                (col(ROW_COLUMN) - col(ROW_COLUMN) % block_rows).alias(ROW_COLUMN),
            ),
        )
    )


def _apply_block_windows(
    df: DataFrame, keys: Sequence[str], functions: dict[str, BlockWindowFunction]
) -> DataFrame:
    summary_window = ordered_window(
        [f"_block.{key}" for key in keys], [f"_block.{ROW_COLUMN}"]
    )
    carry_cols = [
        f.inherit(col(name), summary_window).alias(name)
        for name, f in functions.items()
    ]
    carry_df = (
        df.groupBy("_block")
        .agg(*[f.summary().alias(name) for name, f in functions.items()])
        .select("_block", struct(*carry_cols).alias("_inherited"))
    )
    block_window = ordered_window(["_block"], [ROW_COLUMN])
    result_cols = {
        name: f.merge(f.local(block_window), col("_inherited")[name], block_window)
        for name, f in functions.items()
    }
    return df.join(carry_df, "_block").withColumns(result_cols).drop("_inherited")

"""Resampling of irregular series onto a regular grid, without a join.

The anchor of a grid point is the sample with the greatest position at or below it; ties go to the
last sample in series order. Equivalently, each sample anchors the run of grid points from its own
position up to the next higher one. Two windows with the same partitioning compute these runs, so
the samples are shuffled once and no pairwise comparison is needed.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    desc_nulls_first,
    explode,
    flatten,
    floor,
    greatest,
    lead,
    least,
    lit,
    rint,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tracegap.functions.numeric import interpolate_linear, relative_to
from tracegap.functions.windows import ordered_window
from tracegap.operators import running
from tracegap.operators.ranking import first_per_group
from tracegap.operators.series import Series


class Grid(ABC):
    """Evenly spaced positions, indexed from 0."""

    @abstractmethod
    def position(self, index: Column) -> Column:
        """Return the position of the grid point at ``index``."""

    @abstractmethod
    def last_index(self) -> Column:
        """Return the index of the last grid point."""

    @abstractmethod
    def locate(self, axis: Column, extent: Column) -> Column:
        """Return a sample's position, where ``extent`` is the maximum axis value of its series."""

    @abstractmethod
    def past_the_end(self, last_value: Column) -> Column:
        """Return the fill value for grid points whose anchor has no next sample."""

    def first_index_from(self, position: Column) -> Column:
        """Return the index of the first grid point at or after a position.

        Floating-point division can be off by one near a grid point, so this rounds to the nearest
        index and then corrects it by comparing against that grid point's position.
        """
        position = greatest(position, lit(0.0))
        nearest_index = rint(position / self.position(lit(1))).cast("long")
        return nearest_index + (self.position(nearest_index) < position).cast("long")


@dataclass(frozen=True)
class RelativeGrid(Grid):
    """``steps + 1`` positions from 0 to 1, where 1 is the maximum axis value of each series."""

    steps: int

    def position(self, index: Column) -> Column:
        return index / float(self.steps)

    def last_index(self) -> Column:
        return lit(self.steps)

    def locate(self, axis: Column, extent: Column) -> Column:
        return relative_to(axis, extent)

    def past_the_end(self, last_value: Column) -> Column:
        return last_value


@dataclass(frozen=True)
class AbsoluteGrid(Grid):
    """Multiples of ``step`` in axis units, up to the value of the ``end`` column."""

    step: int
    end: str

    def position(self, index: Column) -> Column:
        return index * self.step

    def last_index(self) -> Column:
        return floor(floor(self.end) / self.step)

    def locate(self, axis: Column, extent: Column) -> Column:
        return axis

    def past_the_end(self, last_value: Column) -> Column:
        return lit(None)


@dataclass(frozen=True)
class Resampler:
    """Resamples channels onto a grid by linear interpolation or zero-order hold.

    ``axis`` is the column that gives each sample's position. Channels in ``linear`` are
    interpolated between the anchor and the next sample in series order. Channels in ``hold`` keep
    the anchor's value, even if it is null.
    """

    axis: str
    linear: Sequence[str]
    hold: Sequence[str] = ()

    def to_rows(self, series: Series, grid: Grid) -> DataFrame:
        """Return one row per grid point that has an anchor.

        Each row has the anchor's columns, plus ``grid_index`` and ``<channel>_at_grid`` for each
        linear channel.
        """
        index = col("grid_index")
        interpolated_cols = {
            f"{name}_at_grid": _interpolate_channel(name, index, grid)
            for name in self.linear
        }

        def explode_runs(runs_df: DataFrame) -> DataFrame:
            points_df = runs_df.withColumn(
                "grid_index", explode(sequence("_from", "_to"))
            )
            return points_df.withColumns(interpolated_cols).select(
                *series.short.columns, index, *interpolated_cols
            )

        return self._from_runs(series, grid, explode_runs)

    def to_arrays(self, series: Series, grid: Grid) -> DataFrame:
        """Return one row per series, with each channel as an array indexed by grid point.

        Elements before ``first_index`` have no anchor and are null. Prefer this format for
        shuffles: row size is bounded by the grid regardless of the sample count, and the keys are
        stored once per series instead of once per point.
        """
        run_arrays = [
            self._run(name, grid, col).alias(name)
            for name in (*self.linear, *self.hold)
        ]
        sorted_runs = sort_array(collect_list(struct("_from", *run_arrays)))
        first_index = col("_runs")[0]["_from"]
        padding = array_repeat(lit(None), first_index)
        channels = [
            concat(padding, flatten(col("_runs")[name])).alias(name)
            for name in (*self.linear, *self.hold)
        ]

        def collect_runs(runs_df: DataFrame) -> DataFrame:
            collected_df = runs_df.groupBy(*series.keys).agg(sorted_runs.alias("_runs"))
            return collected_df.select(
                *series.keys, first_index.alias("first_index"), *channels
            )

        return self._from_runs(series, grid, collect_runs)

    def to_anchors(self, series: Series, grid: Grid) -> DataFrame:
        """Like ``to_arrays``, but return each series' ``anchors`` instead of its channel arrays.

        This format is cheaper to shuffle when the grid is much finer than the samples.
        Use ``from_anchors`` to expand it.
        """
        bound_cols = ["_from", "_to", "_position", "_next_position"]
        lead_cols = [f"_next_{name}" for name in self.linear]
        sorted_anchors = sort_array(
            collect_list(struct(*bound_cols, *self.linear, *lead_cols, *self.hold))
        )

        def collect_anchors(runs_df: DataFrame) -> DataFrame:
            collected_df = runs_df.groupBy(*series.keys).agg(
                sorted_anchors.alias("anchors")
            )
            return collected_df.withColumn("first_index", col("anchors")[0]["_from"])

        return self._from_runs(series, grid, collect_anchors)

    def from_anchors(self, df: DataFrame, grid: Grid) -> DataFrame:
        """Expand each row's ``anchors`` into the channel arrays that ``to_arrays`` returns."""

        def expand_channel(name: str) -> Column:
            runs = transform(
                "anchors", lambda anchor: self._run(name, grid, anchor.getField)
            )
            return concat(array_repeat(lit(None), col("first_index")), flatten(runs))

        channels = {name: expand_channel(name) for name in (*self.linear, *self.hold)}
        return df.withColumns(channels).drop("anchors")

    def _run(
        self, channel: str, grid: Grid, get_field: Callable[[str], Column]
    ) -> Column:
        """Return a channel's values over one run. ``get_field`` reads a field of its anchor."""
        if channel in self.hold:
            return array_repeat(
                get_field(channel), get_field("_to") - get_field("_from") + 1
            )
        indexes = sequence(get_field("_from"), get_field("_to"))
        return transform(
            indexes, lambda index: _interpolate_channel(channel, index, grid, get_field)
        )

    def _from_runs(
        self, series: Series, grid: Grid, build: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Call ``build`` on the anchors, each with its grid index range ``_from`` to ``_to``."""
        extent = col("_extent")
        position = col("_position")
        lead_functions = {
            f"_next_{name}": running.lead(name) for name in (self.axis, *self.linear)
        }
        candidates = (
            series.running(
                _extent=running.series_aggregate(F.max, self.axis), **lead_functions
            )
            .with_columns(
                _position=grid.locate(col(self.axis), extent),
                _next_position=grid.locate(col(f"_next_{self.axis}"), extent),
            )
            .where(position.isNotNull() & ~position.eqNullSafe(col("_next_position")))
            .with_columns(_from=grid.first_index_from(position))
        )
        position_order = ["_position", *series.order]

        def keep_last_per_grid_point(samples_df: DataFrame) -> DataFrame:
            descending_order = [desc_nulls_first(name) for name in position_order]
            in_range_df = samples_df.where(col("_from") <= grid.last_index())
            return first_per_group(
                in_range_df, [*series.keys, "_from"], descending_order
            )

        def build_from_runs(samples_df: DataFrame) -> DataFrame:
            next_from = lead("_from").over(ordered_window(series.keys, position_order))
            return build(
                samples_df.withColumn("_to", least(next_from - 1, grid.last_index()))
                .where(col("_from") <= col("_to"))
                .withColumns(
                    {bound: col(bound).cast("int") for bound in ("_from", "_to")}
                )
            )

        return candidates.finish(build_from_runs, shorten=keep_last_per_grid_point)


def _interpolate_channel(
    channel: str, index: Column, grid: Grid, get_field: Callable[[str], Column] = col
) -> Column:
    """Linearly interpolate a channel at a grid point within the anchor's run."""
    value = get_field(channel)
    next_position = get_field("_next_position")
    interpolated = interpolate_linear(
        grid.position(index),
        get_field("_position"),
        value,
        next_position,
        get_field(f"_next_{channel}"),
    )
    return when(next_position.isNotNull(), interpolated).otherwise(
        grid.past_the_end(value)
    )


def grid_spine(df: DataFrame, keys: Sequence[str], grid: RelativeGrid) -> DataFrame:
    """Return one row per series and grid point, including points that have no anchor."""
    return (
        df.select(*keys)
        .distinct()
        .withColumn("grid_index", explode(sequence(lit(0), grid.last_index())))
        .withColumn("grid_relative_position", grid.position(col("grid_index")))
    )

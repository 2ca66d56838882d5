"""Resample laps onto a shared grid and pair each with its baseline lap.

Each car measures its own distance, and cars differ by a few tenths of a percent, so "5,000 m" is a
different track position for each. The fraction of the lap is consistent across cars, so laps are
compared at relative positions. Metres are only a nominal scale, the session's mean lap length.

The module uses three kinds of DataFrame:

* a *roster* has one narrow row per lap, with its driver and session metadata;
* a *profile* is a roster row plus the arrays ``elapsed_seconds`` and ``speed_kph`` on the grid;
* a *pair* is a profile plus its baseline's arrays, named ``baseline_...``.

All joins by session or team run on rosters. The samples of the roster's laps are shuffled once,
by lap, and profiles once, by salted session key.
"""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from tracegap.functions.aggregates import deterministic_mean
from tracegap.functions.text import composite_key
from tracegap.keys import ENTRANT_KEY, LAP_KEY, SESSION_KEY
from tracegap.operators.resample import RelativeGrid, Resampler
from tracegap.operators.series import Series
from tracegap.operators.skew import (
    attach_baseline,
    fits_broadcast,
    join_by_group,
    with_group_totals,
)
from tracegap.plans import timing, traces
from tracegap.sources.scratch import Step, materialize

GRID_STEPS = 500

# A pair and its segments use about as much task memory as this many plain rows.
ROWS_PER_PAIR = 128

TIME_AND_SPEED_RESAMPLER = Resampler(
    "distance_m", linear=["elapsed_seconds"], hold=["speed_kph"]
)
TIME_RESAMPLER = Resampler("distance_m", linear=["elapsed_seconds"])


def is_pole_driver() -> Column:
    """Return a predicate for roster rows that belong to the session's pole driver."""
    return col("driver_code") == col("pole_code")


def with_roster(resampled_df: DataFrame, roster: DataFrame) -> DataFrame:
    """Join resampled arrays to the roster to produce profiles.

    The arrays are already partitioned by lap, so the roster is broadcast if it is known to be
    small, and otherwise joined with a sort-merge join, which can spill. Without the hint, Spark
    underestimates the size of the arrays and might broadcast them.
    """
    return resampled_df.join(
        roster.hint("broadcast" if fits_broadcast(roster) else "merge"), LAP_KEY
    )


def pair_with_baseline(
    profiles: DataFrame,
    group_keys: Sequence[str],
    is_baseline: Column,
    also: Sequence[str] = (),
    *,
    laps: int = 0,
    unpack: Step | None = None,
) -> DataFrame:
    """Pair each profile with its group's baseline. ``field_size`` must hold the group's size.

    ``first_index`` becomes the first grid point present in both laps. Groups without a baseline
    are dropped. ``also`` lists extra columns to copy from the baseline. ``laps`` is the estimated
    profile count, used to size the shuffle. ``unpack`` is passed to ``attach_baseline``.
    """
    return select_pairs(
        with_baseline(profiles, group_keys, is_baseline, also, laps=laps, unpack=unpack)
    )


def with_baseline(
    profiles: DataFrame,
    group_keys: Sequence[str],
    is_baseline: Column,
    also: Sequence[str] = (),
    *,
    laps: int = 0,
    unpack: Step | None = None,
) -> DataFrame:
    """Add the group's baseline arrays to every profile, or nulls if the group has no baseline."""
    baseline_cols = ["first_index", "elapsed_seconds", "speed_kph", *also]
    available_cols = (profiles if unpack is None else unpack(profiles)).columns
    return attach_baseline(
        profiles,
        group_keys,
        member=["driver_code", "lap_number"],
        is_baseline=is_baseline,
        columns=[name for name in baseline_cols if name in available_cols],
        group_size=col("field_size"),
        size=laps * ROWS_PER_PAIR,
        unpack=unpack,
    )


def select_pairs(profiles: DataFrame) -> DataFrame:
    """Keep the ``with_baseline`` rows that have a baseline, and align their ``first_index``."""
    return (
        profiles.where(col("baseline_first_index").isNotNull())
        .withColumn("first_index", greatest("first_index", "baseline_first_index"))
        .drop("baseline_first_index")
    )


class LapComparison:
    """Builds rosters, profiles and pairs for any number of sessions."""

    def __init__(
        self,
        laps: DataFrame,
        samples: DataFrame,
        lap_stats: DataFrame | None = None,
        *,
        exclude_deleted: bool = False,
    ):
        """Initialize from staged laps and staged samples, which may cover all laps.

        Unless ``lap_stats`` is given, ``compute_lap_stats`` runs eagerly on the samples. With
        ``exclude_deleted``, laps deleted by the stewards contribute no trace or time.
        """
        self.laps = timing.nullify_deleted_times(laps) if exclude_deleted else laps
        self.samples = samples
        self.census = (
            materialize(traces.compute_lap_stats(samples))
            if lap_stats is None
            else lap_stats
        )

    def all_series(self, through: str = "speed_kph") -> Series:
        """Return all traces with channels up to ``through``. Duplicates do not affect comparisons."""
        return traces.build_trace_series(
            self.samples, through, self.census, copies_matter=False
        )

    def best_series(self, through: str = "speed_kph") -> Series:
        """Return each driver's fastest-lap trace if its length is positive, with no fallback lap."""
        return self.all_series(through).only(self.roster)

    @cached_property
    def lap_count(self) -> int:
        """The number of laps with samples, an upper bound on the number of profiles."""
        return self.census.count()

    @cached_property
    def best_times(self) -> DataFrame:
        """Each driver's fastest lap, with their team."""
        return timing.best_times(self.laps)

    @cached_property
    def trace_lengths(self) -> DataFrame:
        """The maximum distance of each trace."""
        return self.census.select(*LAP_KEY, "lap_distance_m").where(
            isnotnull("lap_distance_m")
        )

    @cached_property
    def best_traces(self) -> DataFrame:
        """The fastest laps that have a trace, with the trace length."""
        return self.trace_lengths.join(self.best_times, LAP_KEY)

    @cached_property
    def sessions(self) -> DataFrame:
        """One row per session with a best trace: its pole, best-trace count and length statistics."""
        length = col("lap_distance_m")
        session_stats_df = self.best_traces.groupBy(*SESSION_KEY).agg(
            count("*").alias("field_size"),
            deterministic_mean("lap_distance_m").alias("nominal_length_m"),
            F.min(when(length > 0, length)).alias("shortest_length_m"),
        )
        return session_stats_df.join(timing.get_session_poles(self.laps), SESSION_KEY)

    @cached_property
    def roster(self) -> DataFrame:
        """The best traces that have a positive length and can therefore be resampled.

        Materialized on first use, so that samples can be filtered to these laps before any shuffle.
        """
        valid_df = self.best_traces.where(col("lap_distance_m") > 0)
        return materialize(join_by_group(valid_df, self.sessions, SESSION_KEY))

    def grid(self, steps: int = GRID_STEPS) -> DataFrame:
        """Resample best traces to one row per grid point: time interpolated, speed forward-filled."""
        grid = RelativeGrid(steps)
        position = grid.position(col("grid_index"))
        series = self.best_series().join(
            self.roster.select(*LAP_KEY, "nominal_length_m"), "left"
        )
        return TIME_AND_SPEED_RESAMPLER.to_rows(series, grid).select(
            composite_key(*ENTRANT_KEY, "grid_index").alias("grid_point_id"),
            "driver_code",
            *SESSION_KEY,
            "grid_index",
            position.alias("grid_relative_position"),
            (position * col("nominal_length_m")).alias("nominal_distance_m"),
            "speed_kph",
            "elapsed_seconds_at_grid",
        )

    def profiles(
        self,
        steps: int = GRID_STEPS,
        channels: Resampler = TIME_AND_SPEED_RESAMPLER,
        roster: DataFrame | None = None,
    ) -> DataFrame:
        """Build profiles of the best traces. Pass a custom ``roster`` to add columns or filter."""
        series, roster = self._picked(channels, roster)
        return with_roster(channels.to_arrays(series, RelativeGrid(steps)), roster)

    def stored_profiles(self) -> DataFrame:
        """Materialize the profiles once, for reuse by the grid and, via ``select_pairs``, deltas."""
        profiles = with_baseline(
            self.profiles(), SESSION_KEY, is_pole_driver(), laps=self.lap_count
        )
        return materialize(profiles)

    def against_pole(
        self,
        steps: int = GRID_STEPS,
        channels: Resampler = TIME_AND_SPEED_RESAMPLER,
        roster: DataFrame | None = None,
    ) -> DataFrame:
        """Pair each best trace with the pole driver's, dropping sessions without a pole trace.

        On a grid finer than the default, a lap's arrays are much larger than its samples, so they
        are only built after the shuffle.
        """
        if steps <= GRID_STEPS:
            return self._paired(
                self.profiles(steps, channels, roster), SESSION_KEY, is_pole_driver()
            )
        grid = RelativeGrid(steps)
        series, roster = self._picked(channels, roster)
        packed_df = with_roster(channels.to_anchors(series, grid), roster)
        unpack = partial(channels.from_anchors, grid=grid)
        return self._paired(packed_df, SESSION_KEY, is_pole_driver(), unpack)

    def pole_profiles(self, steps: int = GRID_STEPS) -> DataFrame:
        """Build the profile of each session's pole driver, resampling only those laps."""
        return self.profiles(steps, roster=self.roster.where(is_pole_driver()))

    def against_team_leader(self, steps: int = GRID_STEPS) -> DataFrame:
        """Pair each best trace with that of the team's fastest driver, ``leader_code``."""
        team_keys = [*SESSION_KEY, "team"]
        roster = with_group_totals(
            self.roster.drop("field_size"),
            team_keys,
            field_size=count("*"),
            leader_code=min_by(
                "driver_code", struct("lap_time_seconds", "driver_code")
            ),
        )
        is_leader = col("driver_code") == col("leader_code")
        return self._paired(
            self.profiles(steps, roster=roster), team_keys, is_leader
        ).where(~is_leader)

    def all_laps_against_pole(self, steps: int = GRID_STEPS) -> DataFrame:
        """Pair every trace with the pole driver's best, adding an ``is_best_trace`` flag."""
        best_laps_df = self.best_times.select(
            *LAP_KEY, lit(True).alias("is_best_trace")
        )
        flagged_df = self.trace_lengths.join(best_laps_df, LAP_KEY, "left").fillna(
            {"is_best_trace": False}
        )
        trace_counts_df = self.trace_lengths.groupBy(*SESSION_KEY).agg(
            count("*").alias("field_size")
        )
        sessions_df = self.sessions.drop("field_size").join(
            trace_counts_df, SESSION_KEY
        )
        profiles = with_roster(
            TIME_AND_SPEED_RESAMPLER.to_arrays(self.all_series(), RelativeGrid(steps)),
            join_by_group(flagged_df, sessions_df, SESSION_KEY),
        )
        return self._paired(
            profiles, SESSION_KEY, is_pole_driver() & col("is_best_trace")
        )

    def _picked(
        self, channels: Resampler, roster: DataFrame | None
    ) -> tuple[Series, DataFrame]:
        """Return the traces of the roster's laps, along with the materialized roster."""
        roster = self.roster if roster is None else materialize(roster)
        return (
            self.all_series(through=[channels.axis, *channels.hold][-1]).only(roster),
            roster,
        )

    def _paired(
        self,
        df: DataFrame,
        group_keys: Sequence[str],
        is_baseline: Column,
        unpack: Step | None = None,
    ) -> DataFrame:
        return pair_with_baseline(
            df, group_keys, is_baseline, laps=self.lap_count, unpack=unpack
        )

"""Diagnostics for the resampling method: distance axis, grid resolution and interpolation."""

from collections.abc import Sequence
from math import lcm

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    try_element_at,
    when,
    zip_with,
)

from tracegap.functions.aggregates import (
    correlation,
    root_mean_square,
    deterministic_mean,
    value_range,
)
from tracegap.functions.numeric import FLOAT_TOLERANCE, interpolate_linear, safe_ratio
from tracegap.keys import ENTRANT_KEY, LAP_KEY, SESSION_KEY
from tracegap.operators.resample import AbsoluteGrid, RelativeGrid
from tracegap.operators.series import Series
from tracegap.operators.skew import SHARD_COLUMN, join_by_group
from tracegap.operators.warping import warping_cost
from tracegap.plans import gaps, timing
from tracegap.plans.comparison import (
    GRID_STEPS,
    TIME_AND_SPEED_RESAMPLER,
    TIME_RESAMPLER,
    LapComparison,
    is_pole_driver,
    pair_with_baseline,
    with_roster,
)
from tracegap.plans.sessions import with_circuit

METRE_GRID = AbsoluteGrid(step=10, end="shortest_length_m")


def _series_with_shortest_length(
    comparison: LapComparison, last_channel: str
) -> Series:
    grid_ends = comparison.roster.select(*LAP_KEY, METRE_GRID.end)
    return comparison.best_series(last_channel).join(grid_ends, "left")


def resample_absolute(comparison: LapComparison) -> DataFrame:
    """Resample the best traces every 10 m of recorded distance, up to the session's shortest lap.

    Distance drift biases this grid, so no mart uses it. ``reconciliation_bias`` measures
    the bias.
    """
    return (
        TIME_AND_SPEED_RESAMPLER.to_rows(
            _series_with_shortest_length(comparison, "speed_kph"), METRE_GRID
        )
        .where(col("elapsed_seconds_at_grid").isNotNull())
        .select(
            *ENTRANT_KEY,
            METRE_GRID.position(col("grid_index")).alias("grid_distance_m"),
            "elapsed_seconds_at_grid",
            "speed_kph",
        )
    )


def reconciliation_bias(comparison: LapComparison) -> DataFrame:
    """Summarize the error of the metre grid's final gap against official timing, per session.

    Includes the error's correlation with lap length and with lap time.
    """
    arrays = TIME_RESAMPLER.to_arrays(
        _series_with_shortest_length(comparison, "distance_m"), METRE_GRID
    )
    profiles = with_roster(arrays, comparison.roster)
    deltas = zip_with(
        "elapsed_seconds",
        "baseline_elapsed_seconds",
        lambda elapsed, baseline: elapsed - baseline,
    )
    final_delta = try_element_at(array_compact(deltas), lit(-1))
    error = col("error")
    return (
        pair_with_baseline(
            profiles, SESSION_KEY, is_pole_driver(), laps=comparison.lap_count
        )
        .withColumn(
            "error", final_delta - timing.official_gap_columns()["total_gap_seconds"]
        )
        .where(~is_pole_driver() & error.isNotNull())
        .groupBy(*SESSION_KEY)
        .agg(
            count("*").alias("drivers"),
            count_if(error < -FLOAT_TOLERANCE).alias("underestimated"),
            F.min(error).alias("min_error_seconds"),
            F.max(error).alias("max_error_seconds"),
            avg(error).alias("mean_error_seconds"),
            correlation("error", "lap_distance_m").alias("corr_lap_length"),
            correlation("error", "lap_time_seconds").alias("corr_lap_time"),
        )
    )


def axis_spread(
    comparison: LapComparison, calendar: DataFrame, circuits: DataFrame
) -> DataFrame:
    """Compute each session's spread of recorded lap lengths and error against surveyed length."""
    length_column = "lap_distance_m"
    spread = (
        comparison.best_traces.groupBy(*SESSION_KEY)
        .agg(
            count("*").alias("traces"),
            F.min(length_column).alias("min_length_m"),
            F.max(length_column).alias("max_length_m"),
            deterministic_mean(length_column).alias("mean_length_m"),
            value_range(length_column).alias("range_m"),
        )
        .withColumn("range_share", safe_ratio(col("range_m"), col("mean_length_m")))
    )
    circuit_spread = with_circuit(spread, calendar, "left")
    return join_by_group(circuit_spread, circuits, ["circuit_id"], "left").select(
        *spread.columns,
        "circuit_id",
        (col("mean_length_m") - col("length_m")).alias("survey_error_m"),
    )


def hold_error(comparison: LapComparison, steps: int = GRID_STEPS) -> DataFrame:
    """Compute the time error that forward filling would introduce compared with interpolation."""
    error = F.abs(col("elapsed_seconds_at_grid") - col("elapsed_seconds"))
    return (
        TIME_RESAMPLER.to_rows(
            comparison.best_series("distance_m"), RelativeGrid(steps)
        )
        .groupBy(*LAP_KEY)
        .agg(
            count("*").alias("grid_points"),
            F.max(error).alias("max_error_seconds"),
            avg(error).alias("mean_error_seconds"),
            root_mean_square(error).alias("rms_error_seconds"),
        )
        .drop("lap_number")
    )


def grid_resolution_error(
    comparison: LapComparison, alternative_steps: Sequence[int] = (100, 5000)
) -> DataFrame:
    """Compare segment delta changes at alternative grid resolutions with the standard grid.

    Laps are resampled once, on the coarsest grid that contains all the others.
    """
    common_steps = lcm(GRID_STEPS, *alternative_steps)
    step_counts = sorted({GRID_STEPS, *alternative_steps})
    pairs = comparison.against_pole(common_steps, TIME_RESAMPLER).withColumn(
        "steps", explode(lit(step_counts))
    )
    points = gaps.explode_delta_points(
        pairs, stride=(common_steps / col("steps")).cast("int")
    )

    change_by_steps = {
        n: F.max(when(col("steps") == n, col("delta_change_seconds")))
        for n in step_counts
    }
    standard_change = change_by_steps[GRID_STEPS].alias("standard")
    comparison_structs = [
        struct(
            lit(n).alias("grid_steps"), change_by_steps[n].alias("own"), standard_change
        )
        for n in alternative_steps
    ]
    difference = F.abs(col("own") - col("standard"))
    return (
        gaps.aggregate_segments(points, ["steps"])
        .groupBy(*LAP_KEY, SHARD_COLUMN, "segment_start_m")
        .agg(array(*comparison_structs).alias("sides"))
        .select(*SESSION_KEY, inline("sides"))
        .where(coalesce("own", "standard").isNotNull())
        .groupBy(*SESSION_KEY, "grid_steps")
        .agg(
            count(difference).alias("paired_segments"),
            count_if(difference.isNull()).alias("unpaired_segments"),
            avg(difference).alias("mean_abs_difference_seconds"),
            F.max(difference).alias("max_abs_difference_seconds"),
        )
    )


def sector_line_errors(comparison: LapComparison) -> DataFrame:
    """Compare the interpolated and official gaps to the pole at the ends of sectors 1 and 2.

    The finish line is a recorded sample, so agreement there does not validate the interpolation,
    whereas agreement at the sector lines does. Each sector line is located where the baseline lap
    first reaches its own split time.
    """
    sector1 = col("sector1_seconds")
    sector2 = col("sector2_seconds")
    splits = timing.get_fastest_laps(comparison.laps).select(
        *LAP_KEY, array(sector1, sector1 + sector2).alias("splits")
    )
    profiles = comparison.profiles(
        channels=TIME_RESAMPLER, roster=comparison.roster.join(splits, LAP_KEY)
    )
    pole_split = col("pole_split")
    upper_index = col("past_the_line")

    def pole_time_at(index: Column) -> Column:
        return get("baseline_elapsed_seconds", index)

    crossing_indexes = F.filter(
        sequence(lit(1), gaps.last_index()),
        lambda index: (pole_time_at(index - 1) < pole_split)
        & (pole_split <= pole_time_at(index)),
    )
    interpolated_gap = interpolate_linear(
        pole_split,
        pole_time_at(upper_index - 1),
        gaps.delta_at(upper_index - 1),
        pole_time_at(upper_index),
        gaps.delta_at(upper_index),
    )
    official_gap = get("splits", "line") - pole_split
    lap_count = comparison.lap_count
    return (
        pair_with_baseline(
            profiles, SESSION_KEY, is_pole_driver(), also=["splits"], laps=lap_count
        )
        .select("*", posexplode("baseline_splits").alias("line", "pole_split"))
        .withColumn("past_the_line", explode(F.slice(crossing_indexes, 1, 1)))
        .select(
            *ENTRANT_KEY,
            (col("line") + 1).alias("sector"),
            interpolated_gap.alias("interpolated_gap_seconds"),
            official_gap.alias("official_gap_seconds"),
            (interpolated_gap - official_gap).alias("error_seconds"),
        )
        .where(col("error_seconds").isNotNull())
    )


def warp_to_pole(comparison: LapComparison, band: int = 10) -> DataFrame:
    """Compute how much of each lap's speed difference to the pole dynamic time warping explains.

    The share removed by warping within ``band`` grid points is residual misalignment. The
    remainder is a true difference in speed.
    """
    paired_speeds = F.filter(
        arrays_zip("speed_kph", "baseline_speed_kph"),
        lambda point: point["speed_kph"].isNotNull()
        & point["baseline_speed_kph"].isNotNull(),
    )
    speeds = col("both.speed_kph")
    pole_speeds = col("both.baseline_speed_kph")
    return (
        comparison.against_pole()
        .select(*ENTRANT_KEY, paired_speeds.alias("both"))
        .select(
            *ENTRANT_KEY,
            size("both").cast("long").alias("points"),
            warping_cost(speeds, pole_speeds, band=0).alias("straight_cost"),
            warping_cost(speeds, pole_speeds, band).alias("warped_cost"),
        )
        .where(col("points") > 0)
        .withColumn(
            "explained_share", 1 - safe_ratio(col("warped_cost"), col("straight_cost"))
        )
    )

"""Benchmarks other than the session's pole: the ideal lap and the circuit's previous pole."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from tracegap.functions.numeric import FLOAT_TOLERANCE
from tracegap.keys import ENTRANT_KEY, SESSION_KEY
from tracegap.operators.asof import asof_join
from tracegap.operators.skew import join_by_group, with_group_totals
from tracegap.plans.comparison import (
    GRID_STEPS,
    TIME_RESAMPLER,
    LapComparison,
    is_pole_driver,
)
from tracegap.plans.sessions import get_session_venues
from tracegap.sources.scratch import materialize


def ideal_lap(comparison: LapComparison, minisectors: int = 25) -> DataFrame:
    """Find the fastest driver in each minisector and sum the best times into an ideal lap."""
    times = col("elapsed_seconds")
    minisector = col("minisector")
    seconds = col("seconds")
    profiles = materialize(
        comparison.profiles(minisectors, TIME_RESAMPLER).select(
            *ENTRANT_KEY, "pole_code", "elapsed_seconds"
        )
    )
    splits_df = (
        profiles.withColumn("minisector", explode(sequence(lit(1), lit(minisectors))))
        .withColumn("seconds", get(times, minisector) - get(times, minisector - 1))
        .where(seconds > FLOAT_TOLERANCE)
        .drop("elapsed_seconds")
    )
    fastest_driver = when(
        seconds - col("best_seconds") <= FLOAT_TOLERANCE, col("driver_code")
    )
    session_window = Window.partitionBy(*SESSION_KEY)
    is_complete = count("*").over(session_window) == minisectors
    return (
        with_group_totals(
            splits_df, [*SESSION_KEY, "minisector"], best_seconds=F.min(seconds)
        )
        .groupBy(*SESSION_KEY, minisector)
        .agg(
            count("*").alias("drivers"),
            F.min(fastest_driver).alias("driver_code"),
            F.min(seconds).alias("best_seconds"),
            F.min(when(is_pole_driver(), seconds)).alias("pole_seconds"),
        )
        .withColumn(
            "ideal_lap_seconds",
            when(is_complete, F.sum("best_seconds").over(session_window)),
        )
    )


def pole_to_previous_pole(
    comparison: LapComparison, calendar: DataFrame, steps: int = GRID_STEPS
) -> DataFrame:
    """Compare each pole lap with the previous pole at the same circuit, per grid point.

    The as-of join uses only calendar columns, and the traces are joined afterwards.
    """
    lap = struct("driver_code", "first_index", "elapsed_seconds", "speed_kph")
    dated_sessions_df = get_session_venues(calendar).where(col("starts_at").isNotNull())
    poles_df = materialize(
        dated_sessions_df.join(
            comparison.pole_profiles(steps).select(*SESSION_KEY, lap.alias("lap")),
            SESSION_KEY,
        )
    )
    previous_poles_df = poles_df.select(
        "circuit_id",
        col("session_id").alias("previous_session_id"),
        col("starts_at").alias("previous_starts_at"),
        col("lap").alias("previous"),
    )
    session_pairs_df = asof_join(
        poles_df.select("circuit_id", "session_id", "starts_at"),
        previous_poles_df.drop("previous"),
        ["circuit_id"],
        "starts_at",
        "previous_starts_at",
        ties=["previous_session_id"],
        strict=True,
    ).select("session_id", "previous_session_id")
    joined_df = join_by_group(
        poles_df.join(session_pairs_df, "session_id"),
        previous_poles_df.drop("circuit_id"),
        ["previous_session_id"],
    )
    shared_indices = sequence(
        greatest("lap.first_index", "previous.first_index"), lit(steps)
    )
    time_delta, speed_delta = (
        get(f"lap.{channel}", "grid_index") - get(f"previous.{channel}", "grid_index")
        for channel in ("elapsed_seconds", "speed_kph")
    )
    return joined_df.withColumn("grid_index", explode(shared_indices)).select(
        *SESSION_KEY,
        "grid_index",
        "circuit_id",
        "previous_session_id",
        "lap.driver_code",
        col("previous.driver_code").alias("previous_driver_code"),
        time_delta.alias("delta_seconds"),
        speed_delta.alias("speed_delta_kph"),
    )

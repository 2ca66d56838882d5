"""Queries that break down gaps by corner, teammate, track section and over time."""

from pyspark.sql import DataFrame, SparkSession

from tracegap.plans import benchmarks, corners, gaps, insights
from tracegap.queries import inputs


def corner_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver's time and minimum speed with the pole lap in every named corner."""
    calendar = inputs.load_calendar(spark, data_dir)
    corner_map = inputs.load_corners(spark, data_dir)
    return corners.corner_gaps(inputs.comparison(spark, data_dir), calendar, corner_map)


def corner_phase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's time loss to pole on entry and exit of every corner with an apex."""
    calendar = inputs.load_calendar(spark, data_dir)
    corner_map = inputs.load_corners(spark, data_dir)
    return corners.corner_phase_gaps(
        inputs.comparison(spark, data_dir), calendar, corner_map
    )


def recurring_corner_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three corners per circuit where each driver loses the most time across sessions."""
    calendar = inputs.load_calendar(spark, data_dir)
    corner_map = inputs.load_corners(spark, data_dir)
    comparison = inputs.comparison(spark, data_dir)
    gaps_per_corner = corners.corner_gaps(comparison, calendar, corner_map)
    return corners.recurring_corner_losses(gaps_per_corner, laps=comparison.lap_count)


def braking_points_to_pole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much earlier or later each driver brakes than the pole sitter."""
    return corners.braking_points_to_pole(inputs.comparison(spark, data_dir))


def teammate_segment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's gap to their team's fastest driver per 100 m segment."""
    return gaps.teammate_segment_gaps(inputs.comparison(spark, data_dir))


def all_lap_segment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap to pole per 100 m segment for every lap with telemetry."""
    return gaps.all_lap_segment_gaps(inputs.comparison(spark, data_dir))


def pole_to_previous_pole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pole lap with the previous pole lap at the same circuit, point by point."""
    comparison = inputs.comparison(spark, data_dir)
    return benchmarks.pole_to_previous_pole(
        comparison, inputs.load_calendar(spark, data_dir)
    )


def ideal_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest driver in each of 25 minisectors and the resulting ideal lap time."""
    return benchmarks.ideal_lap(inputs.comparison(spark, data_dir))


def lap_turning_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find how long each driver was ahead of the pole lap and where they last lost the lead."""
    return insights.lap_turning_point(inputs.compute_gap_fact(spark, data_dir))


def gain_then_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments where a driver gains time and then loses it in the next 100 m."""
    return insights.gain_then_payback(inputs.compute_gap_fact(spark, data_dir))


def loss_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each driver's runs of consecutive segments that lose time, ranked by total loss."""
    return insights.loss_stretches(inputs.compute_gap_fact(spark, data_dir))


def team_loss_by_speed_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's time loss per season by speed class: slow, medium or fast."""
    return insights.team_loss_by_speed_class(inputs.compute_gap_fact(spark, data_dir))

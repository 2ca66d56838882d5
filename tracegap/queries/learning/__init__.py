"""Queries that fit machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from tracegap.learning import (
    anomalies,
    corner_detection,
    lap_forecast,
    patterns,
    ratings,
    segment_types,
    similarity,
    track_evolution,
    wing_flap,
)
from tracegap.plans import gaps
from tracegap.queries import inputs


def driver_pace_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all drivers on a common pace scale, where 100 is average and lower is faster."""
    return ratings.driver_pace_ratings(inputs.laps(spark, data_dir))


def track_evolution_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of track evolution, tyre age and compound on lap time, per season."""
    return track_evolution.track_evolution_fit(inputs.laps(spark, data_dir))


def predict_lap_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest season's lap times from their first sectors."""
    calendar = inputs.load_calendar(spark, data_dir)
    return lap_forecast.predict_lap_time(inputs.laps(spark, data_dir), calendar)


def impute_drs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that DRS is open for unlabelled samples and the latest season."""
    return wing_flap.impute_drs(
        inputs.samples(spark, data_dir), inputs.load_calendar(spark, data_dir)
    )


def cluster_segment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the pole laps' segments into five segment types."""
    return segment_types.cluster_segment_types(inputs.comparison(spark, data_dir))


def team_loss_by_segment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate time loss by team, season and clustered segment type."""
    comparison = inputs.comparison(spark, data_dir)
    clustered_segments = segment_types.cluster_segment_types(comparison)
    return segment_types.team_loss_by_segment_type(
        gaps.gap_fact(comparison.against_pole()), clustered_segments
    )


def loss_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each circuit's three main patterns of time loss along the lap."""
    calendar = inputs.load_calendar(spark, data_dir)
    return patterns.loss_patterns(inputs.comparison(spark, data_dir), calendar)


def similar_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fastest lap's five nearest neighbours at the same circuit by time distribution."""
    calendar = inputs.load_calendar(spark, data_dir)
    return similarity.similar_laps(inputs.comparison(spark, data_dir), calendar)


def detect_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect corners from telemetry and report the error where a reference map exists."""
    calendar = inputs.load_calendar(spark, data_dir)
    mapped_corners = inputs.load_corners(spark, data_dir)
    return corner_detection.detect_corners(
        inputs.samples(spark, data_dir), calendar, mapped_corners
    )


def anomalous_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each lap's deviation from its circuit's typical trace, with a preliminary diagnosis."""
    laps = inputs.laps(spark, data_dir)
    samples = inputs.samples(spark, data_dir)
    return anomalies.anomalous_traces(
        laps, samples, inputs.load_calendar(spark, data_dir)
    )

"""Queries on per-lap telemetry and on the full telemetry archive."""

from pyspark.sql import DataFrame, SparkSession

from tracegap.plans import archive, corners, traces
from tracegap.queries import inputs
from tracegap.sources.scratch import new_scratch_path
from tracegap.sources.tables import read_table
from tracegap.sources.versioned import VersionedTable


def sampling_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each lap's sampling density and regularity."""
    return traces.sampling_profile(inputs.samples(spark, data_dir))


def distance_from_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lap's recorded distance with the distance integrated from speed."""
    return traces.distance_from_speed(inputs.samples(spark, data_dir))


def braking_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lap's braking zones with their position, length and speeds."""
    return traces.braking_zones(
        traces.build_trace_series(inputs.samples(spark, data_dir), "is_braking")
    )


def lap_control_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lap's time-weighted throttle, brake, DRS and gear usage."""
    return traces.lap_control_usage(inputs.samples(spark, data_dir))


def asof_apex_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last sample at or before each apex on every lap (an as-of join)."""
    calendar = inputs.load_calendar(spark, data_dir)
    mapped_corners = inputs.load_corners(spark, data_dir)
    return corners.get_apex_samples(
        inputs.samples(spark, data_dir), calendar, mapped_corners
    )


def thin_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each lap to the fewest samples that reconstruct its distance to within 2 m."""
    return archive.simplify_traces(inputs.samples(spark, data_dir))


def approx_speed_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the low, typical and high speed at 100 m intervals along each circuit."""
    return archive.compute_speed_envelope(
        inputs.samples(spark, data_dir), inputs.load_calendar(spark, data_dir)
    )


def approx_archive_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-season sketches and use them to estimate session, driver and lap counts."""
    sketches = VersionedTable(spark, new_scratch_path(spark, "season-sketches"))
    sketches.write(archive.build_season_sketches(inputs.samples(spark, data_dir)))
    return archive.estimate_counts(sketches.read())


def session_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an order-independent fingerprint of each session's raw laps and raw telemetry."""
    laps = read_table(spark, data_dir, "laps")
    telemetry = read_table(spark, data_dir, "telemetry")
    return archive.compute_session_fingerprints(laps, telemetry)

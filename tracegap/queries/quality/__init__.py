"""Queries that run data quality checks, individually or as a suite."""

from pyspark.sql import DataFrame, SparkSession

from tracegap.jobs.quarantine import TelemetryQuarantineStore
from tracegap.plans import gaps, quality, suite
from tracegap.plans.comparison import select_pairs
from tracegap.queries import inputs
from tracegap.sources.scratch import materialize, new_scratch_path


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations for each of the 35 data quality checks."""
    comparison = inputs.comparison(spark, data_dir)
    profiles = comparison.stored_profiles()
    gap_fact = materialize(gaps.gap_fact(select_pairs(profiles)))
    return suite.quality_report(comparison.laps, comparison.census, profiles, gap_fact)


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that are missing a required value."""
    laps = inputs.laps(spark, data_dir)
    samples = inputs.samples(spark, data_dir)
    return quality.check_required_values(laps, samples)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate lap keys and dimension keys."""
    return quality.check_unique_keys(inputs.laps(spark, data_dir))


def check_orphan_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the telemetry with no matching session, driver or lap in the laps table."""
    laps = inputs.laps(spark, data_dir)
    samples = inputs.samples(spark, data_dir)
    return quality.check_orphan_traces(laps, samples)


def check_sector_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the laps whose summed sector times differ from the lap time by more than 0.05 s."""
    return quality.check_sector_sums(inputs.laps(spark, data_dir))


def compare_final_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver's final gap from telemetry with the official gap."""
    laps = inputs.laps(spark, data_dir)
    samples = inputs.samples(spark, data_dir)
    return quality.compare_finish_times(laps, samples)


def check_final_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drivers whose final gap differs from the official gap by more than 0.01 s."""
    return compare_final_gap(spark, data_dir).where(
        quality.exceeds_final_gap_tolerance()
    )


def session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of loaded sessions."""
    return quality.count_sessions(inputs.laps(spark, data_dir))


def check_single_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session count if more than one session is loaded."""
    return quality.check_single_session(inputs.laps(spark, data_dir))


def check_session_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session with any issues that would silently drop some or all of its gap rows."""
    laps = inputs.laps(spark, data_dir)
    samples = inputs.samples(spark, data_dir)
    return quality.check_session_consistency(laps, samples)


def quarantine_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the telemetry into clean and quarantine tables and return each lap's status."""
    store = TelemetryQuarantineStore(spark, new_scratch_path(spark, "sorted-telemetry"))
    store.sort(inputs.laps(spark, data_dir), inputs.samples(spark, data_dir))
    return store.verdicts()

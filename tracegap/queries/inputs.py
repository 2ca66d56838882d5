"""Shared helpers that load and prepare query inputs."""

from pyspark.sql import DataFrame, SparkSession

from tracegap.plans import gaps, staging
from tracegap.plans.comparison import LapComparison
from tracegap.sources.archive import RawArchive
from tracegap.sources.marts import Marts
from tracegap.sources.scratch import new_scratch_path
from tracegap.sources.tables import read_table


def laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and stage the laps."""
    return staging.stage_laps(read_table(spark, data_dir, "laps"))


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and stage the telemetry samples."""
    return staging.stage_samples(read_table(spark, data_dir, "telemetry"))


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the session calendar."""
    return read_table(spark, data_dir, "session_calendar")


def load_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mapped corners of all circuits."""
    return read_table(spark, data_dir, "corners")


def comparison(spark: SparkSession, data_dir: str) -> LapComparison:
    """Build a ``LapComparison`` from the staged laps and samples."""
    return LapComparison(laps(spark, data_dir), samples(spark, data_dir))


def compute_gap_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap fact table from the staged laps and samples."""
    return gaps.compute_segment_gaps(laps(spark, data_dir), samples(spark, data_dir))


def create_gap_fact_marts(spark: SparkSession, data_dir: str) -> Marts:
    """Create marts populated with the gap fact table for all sessions."""
    marts = Marts(spark, new_scratch_path(spark, "marts"))
    marts.commit(gaps=compute_gap_fact(spark, data_dir))
    return marts


def create_empty_archive(spark: SparkSession) -> RawArchive:
    """Create an empty raw archive."""
    return RawArchive(spark, new_scratch_path(spark, "raw"))


def create_populated_archive(spark: SparkSession, data_dir: str) -> RawArchive:
    """Create a raw archive populated with a copy of the laps and telemetry."""
    archive = create_empty_archive(spark)
    archive.laps.write(read_table(spark, data_dir, "laps"))
    archive.telemetry.write(read_table(spark, data_dir, "telemetry"))
    return archive

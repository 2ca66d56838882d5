"""Pipeline stages that transform raw laps and telemetry into the gap fact table."""

from pyspark.sql import DataFrame, SparkSession

from tracegap.keys import ENTRANT_KEY, SESSION_KEY
from tracegap.operators import resample
from tracegap.plans import gaps, staging, teams, traces
from tracegap.plans.comparison import GRID_STEPS
from tracegap.queries import inputs
from tracegap.sources.scratch import new_scratch_path


def stage_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw laps in the staged schema, with a lap ID."""
    return inputs.laps(spark, data_dir)


def stage_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw samples in the staged schema, with a per-lap index and a sample ID."""
    return staging.assign_sample_ids(inputs.samples(spark, data_dir))


def normalize_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trace's samples on a relative distance axis that ends at 1."""
    return traces.normalize_traces(
        inputs.laps(spark, data_dir), inputs.samples(spark, data_dir)
    )


def best_lap_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trace of each driver's fastest lap, with all channels."""
    return traces.best_lap_samples(
        inputs.laps(spark, data_dir), inputs.samples(spark, data_dir)
    )


def axis_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trace's length as recorded by the car."""
    return inputs.comparison(spark, data_dir).trace_lengths


def nominal_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's mean best-trace length, used to convert relative positions to metres."""
    return inputs.comparison(spark, data_dir).sessions.select(
        *SESSION_KEY, "nominal_length_m"
    )


def grid_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate all 501 grid points per driver with a trace, as the left side of an as-of join."""
    trace_samples = traces.trace_samples(inputs.samples(spark, data_dir))
    return resample.grid_spine(
        trace_samples, ENTRANT_KEY, resample.RelativeGrid(GRID_STEPS)
    )


def resample_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each driver's fastest lap to a shared grid of 501 relative positions."""
    return inputs.comparison(spark, data_dir).grid()


def baseline_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pole sitter's time and speed at every grid point for each session."""
    return gaps.baseline_trace(inputs.comparison(spark, data_dir))


def delta_to_pole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's time and speed deltas to the pole sitter at every grid point."""
    return gaps.build_delta_table(inputs.comparison(spark, data_dir).against_pole())


def segment_gaps_legal_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap fact table, excluding deleted laps from all lap selection and timing."""
    laps = inputs.laps(spark, data_dir)
    samples = inputs.samples(spark, data_dir)
    return gaps.compute_segment_gaps(laps, samples, exclude_deleted=True)

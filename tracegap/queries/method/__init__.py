"""Queries that validate the accuracy of the lap comparison method."""

from pyspark.sql import DataFrame, SparkSession

from tracegap.plans import method, validation
from tracegap.queries import inputs
from tracegap.sources.tables import read_table


def resample_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the fastest laps onto a 10 m grid of recorded distance (the biased alternative)."""
    return method.resample_absolute(inputs.comparison(spark, data_dir))


def reconciliation_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the 10 m grid's error against official timing.

    Also shows whether lap length or lap time explains the error.
    """
    return method.reconciliation_bias(inputs.comparison(spark, data_dir))


def trace_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each trace spans exactly one timed lap."""
    return validation.trace_coverage(
        inputs.laps(spark, data_dir), inputs.samples(spark, data_dir)
    )


def axis_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the spread of recorded lap lengths across the cars in each session."""
    calendar = inputs.load_calendar(spark, data_dir)
    circuits = read_table(spark, data_dir, "circuits")
    return method.axis_spread(inputs.comparison(spark, data_dir), calendar, circuits)


def hold_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time error from forward-filling samples instead of interpolating."""
    return method.hold_error(inputs.comparison(spark, data_dir))


def grid_resolution_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how segment gains and losses change on grids of 100 and 5,000 steps."""
    return method.grid_resolution_error(inputs.comparison(spark, data_dir))


def warp_to_pole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of each speed difference to the pole lap is residual misalignment."""
    return method.warp_to_pole(inputs.comparison(spark, data_dir))


def sector_line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the interpolated delta's error against official timing at both sector lines."""
    return method.sector_line_errors(inputs.comparison(spark, data_dir))

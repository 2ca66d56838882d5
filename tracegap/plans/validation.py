"""Validate lap telemetry before it is used in comparisons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tracegap.functions.aggregates import value_range
from tracegap.functions.numeric import MICROSECONDS_PER_SECOND
from tracegap.keys import LAP_KEY
from tracegap.operators import running
from tracegap.operators.columns import all_not_null
from tracegap.operators.series import Series
from tracegap.plans import timing, traces

ACCEPTED = "accepted"
MISSING_KEY = "missing_key"
COVERAGE_TOLERANCE_US = 10_000


def _covers_lap(surplus_seconds: Column) -> Column:
    """Check the tolerance in whole microseconds to avoid floating-point error at the boundary."""
    surplus_us = F.round(surplus_seconds * MICROSECONDS_PER_SECOND)
    return coalesce(F.abs(surplus_us) <= COVERAGE_TOLERANCE_US, lit(False))


def trace_coverage(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Check whether each trace's duration matches its lap time, as the relative axis assumes."""
    return (
        traces.trace_samples(samples)
        .groupBy(*LAP_KEY)
        .agg(value_range("elapsed_seconds").alias("duration_seconds"))
        .join(timing.get_lap_times(laps), LAP_KEY, "left")
        .withColumn(
            "surplus_seconds", col("duration_seconds") - col("lap_time_seconds")
        )
        .withColumn("covers_lap", _covers_lap(col("surplus_seconds")))
    )


def validate_samples(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Label each sample with its lap's ``verdict``: the first failed check, or ``accepted``.

    Samples with a null in the lap key are labeled ``missing_key`` and bypass the shuffle.
    """
    step_m = col("step_m")
    duration = col("last_seconds") - col("first_seconds")
    verdict = (
        when(col("has_gap"), "missing_value")
        .when(col("lap_time_seconds").isNull(), "no_lap_time")
        .when((duration == 0) | (col("lap_distance_m") <= 0), "degenerate")
        .when(col("has_conflict"), "conflicting_time")
        .when(col("least_step_m") < 0, "backward")
        .when(~_covers_lap(duration - col("lap_time_seconds")), "incomplete")
        .otherwise(ACCEPTED)
    )
    has_lap_key = all_not_null(LAP_KEY)
    series = Series.of(
        samples.where(has_lap_key), LAP_KEY, traces.get_trace_sort_columns("distance_m")
    )
    validated_samples = (
        traces.with_step_deltas(series.join(timing.get_lap_times(laps), "left"))
        .running(
            has_gap=running.series_aggregate(
                F.max, ~all_not_null(["distance_m", "elapsed_seconds"])
            ),
            has_conflict=running.series_aggregate(
                F.max, (col("step_seconds") == 0) & (step_m != 0)
            ),
            least_step_m=running.series_aggregate(F.min, step_m),
            lap_distance_m=running.series_aggregate(F.max, "distance_m"),
            first_seconds=running.series_aggregate(F.min, "elapsed_seconds"),
            last_seconds=running.series_aggregate(F.max, "elapsed_seconds"),
        )
        .rows()
        .select(*samples.columns, verdict.alias("verdict"))
    )
    null_key_samples = samples.where(~has_lap_key).withColumn(
        "verdict", lit(MISSING_KEY)
    )
    return validated_samples.unionByName(null_key_samples)

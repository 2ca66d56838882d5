"""Staging layer: rename and cast raw columns and add readable keys. No rows are dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tracegap.functions.text import composite_key, zero_padded
from tracegap.keys import ENTRANT_KEY, LAP_KEY
from tracegap.operators import running
from tracegap.operators.series import Series

# Samples within a lap are sorted by time. The other channels are deterministic tie-breakers.
SAMPLE_ORDER = [
    "elapsed_seconds",
    "distance_m",
    "speed_kph",
    "throttle_pct",
    "is_braking",
    "gear",
    "rpm",
    "drs",
]


def is_deleted() -> Column:
    """Cast the raw ``deleted`` flag to a boolean, treating null as not deleted."""
    return coalesce(col("deleted").cast("boolean"), lit(False))


def lap_id(*suffix_cols: str) -> Column:
    """Build a lap's composite key, with optional suffix columns to identify a part of the lap."""
    padded_round = zero_padded("round_number")
    return composite_key(
        "season",
        padded_round,
        "session_name",
        "driver_code",
        "lap_number",
        *suffix_cols,
    )


def stage_laps(raw_laps: DataFrame) -> DataFrame:
    """Convert raw laps to the staged schema, adding a ``lap_id`` such as ``2024-01-Q-ZAV1-7``."""
    return raw_laps.withColumn("lap_number", col("lap_number").cast("int")).select(
        lap_id().alias("lap_id"),
        *ENTRANT_KEY,
        "driver_number",
        "team",
        "lap_number",
        col("stint").cast("int"),
        col("track_position").cast("int").alias("position"),
        "lap_time_seconds",
        *[
            col(f"sector{n}_time_seconds").alias(f"sector{n}_seconds")
            for n in (1, 2, 3)
        ],
        "lap_start_time_seconds",
        "lap_start_date",
        *[
            col(f"speed_{trap}").alias(f"speed_{trap}_kph")
            for trap in ("i1", "i2", "fl", "st")
        ],
        "compound",
        col("tyre_life").cast("int").alias("tyre_life_laps"),
        col("fresh_tyre").alias("is_fresh_tyre"),
        "is_personal_best",
        "is_accurate",
        is_deleted().alias("is_deleted"),
        "deleted_reason",
        "track_status",
    )


def stage_samples(raw_telemetry: DataFrame) -> DataFrame:
    """Convert raw telemetry to the staged schema. This is a projection only, with no sort."""
    return raw_telemetry.select(
        *ENTRANT_KEY,
        col("lap_number").cast("int"),
        col("distance").alias("distance_m"),
        col("time_seconds").alias("elapsed_seconds"),
        col("speed").alias("speed_kph"),
        col("throttle").alias("throttle_pct"),
        col("brake").alias("is_braking"),
        col("n_gear").alias("gear"),
        "rpm",
        "drs",
    )


def assign_sample_ids(
    samples: DataFrame, lap_stats: DataFrame | None = None
) -> DataFrame:
    """Add a 1-based, time-ordered index within each lap and a composite key to every sample.

    Pass the output of ``compute_lap_stats`` as ``lap_stats`` to avoid recounting the samples.
    """
    indexed = Series.of(samples, LAP_KEY, SAMPLE_ORDER, lap_stats).running(
        sample_index=running.row_number()
    )
    return indexed.rows().select(
        lap_id("sample_index").alias("telemetry_sample_id"),
        *LAP_KEY,
        "sample_index",
        *[name for name in samples.columns if name not in LAP_KEY],
    )

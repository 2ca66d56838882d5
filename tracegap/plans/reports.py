"""Metrics and display labels for driver reports, derived from the gap fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, explode, lit, max_by, when

from tracegap.functions.text import fixed_decimals, signed_decimals, zero_padded
from tracegap.keys import ENTRANT_KEY, SESSION_KEY
from tracegap.operators.ranking import place_by_score
from tracegap.operators.skew import with_group_totals
from tracegap.sources.scratch import materialize


def gain_or_loss(change: Column) -> Column:
    """Return ``loss`` for a positive change and ``gain`` otherwise."""
    return when(change > 0, "loss").otherwise("gain")


def filter_by_driver(fact: DataFrame, driver_code: str) -> DataFrame:
    """Filter to one driver's rows. ``driver_code`` is case-insensitive."""
    return fact.where(col("driver_code") == driver_code.upper())


def build_gap_profile(fact: DataFrame) -> DataFrame:
    """Return per-segment gains and losses, sorted by session, driver and track position."""
    return fact.select(
        *ENTRANT_KEY,
        "segment_start_m",
        "segment_end_m",
        "delta_change_seconds",
        "cumulative_delta_seconds",
        "min_speed_kph",
        gain_or_loss(col("delta_change_seconds")).alias("outcome"),
    ).orderBy(*ENTRANT_KEY, "segment_start_m")


def compute_lap_totals(fact: DataFrame) -> DataFrame:
    """Compute the official gap, final delta and largest segment change per session and driver."""
    return fact.groupBy(
        *ENTRANT_KEY, "team", "total_gap_seconds", "is_pole_sitter"
    ).agg(
        count("*").alias("segments"),
        max_by("cumulative_delta_seconds", "segment_start_m").alias(
            "final_delta_seconds"
        ),
        F.max(F.abs("delta_change_seconds")).alias("largest_swing_seconds"),
    )


def driver_summary(fact: DataFrame) -> DataFrame:
    """Build the summary row for each driver's report. Pole ties go to the lowest driver code."""
    pole_sitter = F.min(when(col("is_pole_sitter"), col("driver_code")))
    totals = materialize(compute_lap_totals(fact))
    return with_group_totals(totals, SESSION_KEY, pole_driver_code=pole_sitter).select(
        *ENTRANT_KEY,
        "team",
        "total_gap_seconds",
        "pole_driver_code",
        "segments",
        "largest_swing_seconds",
        concat(lit("R"), zero_padded("round_number")).alias("round_label"),
        concat(fixed_decimals(col("total_gap_seconds"), 3), lit(" s")).alias(
            "gap_label"
        ),
    )


def extreme_segments(fact: DataFrame, worst: int = 2, best: int = 1) -> DataFrame:
    """Return each driver's worst and best segments with labels. Ties go to the earlier segment."""
    change = col("delta_change_seconds")
    speed = col("min_speed_kph")
    is_worst = col("kind") == "worst"
    return (
        fact.withColumn("kind", explode(lit(["worst", "best"])))
        .transform(
            place_by_score,
            [*ENTRANT_KEY, "kind"],
            when(is_worst, change).otherwise(-change),
            ["segment_start_m"],
        )
        .where(col("place") <= when(is_worst, worst).otherwise(best))
        .select(
            *ENTRANT_KEY,
            "kind",
            "place",
            "segment_start_m",
            change,
            speed,
            concat(signed_decimals(change, 3), lit("s")).alias("change_label"),
            concat(fixed_decimals(speed, 0), lit(" km/h")).alias("speed_label"),
        )
    )


def build_report_index(fact: DataFrame) -> DataFrame:
    """Build one index row per driver report, with the lap totals and the worst segment."""
    worst_segments = extreme_segments(fact, worst=1, best=0).select(
        *ENTRANT_KEY,
        col("segment_start_m").alias("worst_segment_start_m"),
        col("delta_change_seconds").alias("worst_change_seconds"),
    )
    return (
        compute_lap_totals(fact)
        .drop("is_pole_sitter", "largest_swing_seconds")
        .join(worst_segments, ENTRANT_KEY)
    )

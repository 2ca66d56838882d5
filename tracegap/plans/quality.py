"""Data quality checks for laps, telemetry and gaps. Unless noted, an empty result is a pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from tracegap.keys import ENTRANT_KEY, LAP_KEY, SESSION_KEY
from tracegap.operators import checks
from tracegap.operators.columns import all_not_null, union_all
from tracegap.operators.skew import join_by_group
from tracegap.plans import gaps, staging, teams, timing, traces
from tracegap.plans.comparison import is_pole_driver
from tracegap.sources.scratch import materialize

# Sector times are rounded individually, so their sum may differ slightly from the lap time.
SECTOR_SUM_TOLERANCE_SECONDS = 0.05
# The finish line is never interpolated, so the final delta should closely match the official gap.
FINAL_DELTA_TOLERANCE_SECONDS = 0.01

# Non-nullable columns for each relation. The first column is the key and must be unique.
REQUIRED_COLUMNS = {
    "stage_laps": ["lap_id", "driver_code", "lap_number", "season"],
    "stage_telemetry": [
        "telemetry_sample_id",
        "driver_code",
        "distance_m",
        "elapsed_seconds",
    ],
    "resample_to_grid": [
        "grid_point_id",
        "driver_code",
        "grid_index",
        "grid_relative_position",
        "elapsed_seconds_at_grid",
    ],
    "delta_to_pole": [
        "grid_point_id",
        "driver_code",
        "grid_index",
        "delta_to_pole_seconds",
    ],
    "driver_dimension": ["driver_code", "team"],
    "segment_gaps": [
        "gap_id",
        "driver_code",
        "segment_start_m",
        "delta_change_seconds",
        "cumulative_delta_seconds",
        "team",
    ],
}


def check_required_values(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Return one row for each null in a required column of the staged laps or samples.

    A sample's ID depends only on its own lap, so only laps with invalid samples are sorted and
    assigned IDs.
    """
    invalid_laps = materialize(
        traces.compute_lap_stats(samples).where(col("stray_samples") > 0)
    )
    candidate_samples = join_by_group(
        samples, invalid_laps, LAP_KEY, "left_semi"
    ).unionByName(samples.where(~all_not_null(LAP_KEY)))
    staged = {
        "stage_laps": laps,
        "stage_telemetry": staging.assign_sample_ids(candidate_samples, invalid_laps),
    }
    return union_all(
        checks.check_not_null(df, REQUIRED_COLUMNS[relation]).select(
            lit(relation).alias("relation"),
            "column_name",
            *LAP_KEY,
            col(REQUIRED_COLUMNS[relation][0]).alias("row_id"),
        )
        for relation, df in staged.items()
    )


def check_unique_keys(laps: DataFrame) -> DataFrame:
    """Return lap keys and driver dimension keys that are duplicated within a session."""

    def find_duplicate_keys(relation: str, df: DataFrame) -> DataFrame:
        key = REQUIRED_COLUMNS[relation][0]
        duplicates = checks.check_unique(df, [*SESSION_KEY, key]).withColumnRenamed(
            key, "key_value"
        )
        return duplicates.select(lit(relation).alias("relation"), "*")

    dimension = teams.build_driver_dimension(laps)
    return find_duplicate_keys("stage_laps", laps).unionByName(
        find_duplicate_keys("driver_dimension", dimension)
    )


def check_orphan_traces(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Return sampled laps absent from the lap table, with the coarsest missing key level."""
    lap_stats = traces.compute_lap_stats(samples).withColumnRenamed(
        "count", "sample_rows"
    )
    orphans = checks.check_relationship(lap_stats, laps, LAP_KEY)
    for flag, key in {
        "knows_driver": ENTRANT_KEY,
        "knows_session": SESSION_KEY,
    }.items():
        existing_keys = laps.select(*key).distinct().withColumn(flag, lit(True))
        orphans = join_by_group(orphans, existing_keys, key, "left")
    missing_level = (
        when(col("knows_driver"), "lap")
        .when(col("knows_session"), "driver")
        .otherwise("session")
    )
    return orphans.select(*LAP_KEY, missing_level.alias("missing"), "sample_rows")


def check_sector_sums(laps: DataFrame) -> DataFrame:
    """Return laps whose three sector times do not sum to the lap time."""
    return checks.check_parts_sum(
        laps, timing.SECTOR_COLUMNS, "lap_time_seconds", SECTOR_SUM_TOLERANCE_SECONDS
    ).select(
        "lap_id",
        *LAP_KEY,
        "lap_time_seconds",
        col("sum_of_parts").alias("sum_of_sectors_seconds"),
        col("difference").alias("difference_seconds"),
    )


def compare_final_gap(pairs: DataFrame) -> DataFrame:
    """Return the telemetry and official gaps at the finish for every lap paired with the pole."""
    return _compare_with_official_gap(pairs, gaps.delta_at(gaps.last_index()))


def compare_finish_times(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the same rows as ``compare_final_gap`` without resampling.

    Samples are scanned once and are not shuffled.
    """
    best_laps = traces.get_finish_times(samples).join(timing.best_times(laps), LAP_KEY)
    finish_times = materialize(
        join_by_group(best_laps, timing.get_session_poles(laps), SESSION_KEY)
    )
    pole_times = finish_times.where(is_pole_driver()).select(
        *SESSION_KEY, col("finish_seconds").alias("pole_finish_seconds")
    )
    gap = col("finish_seconds") - col("pole_finish_seconds")
    return _compare_with_official_gap(
        join_by_group(finish_times, pole_times, SESSION_KEY), gap
    )


def _compare_with_official_gap(
    best_laps: DataFrame, interpolated_gap: Column
) -> DataFrame:
    official_gap = timing.official_gap_columns()["total_gap_seconds"]
    return best_laps.select(
        *ENTRANT_KEY,
        interpolated_gap.alias("interpolated_gap_seconds"),
        official_gap.alias("official_gap_seconds"),
        F.abs(interpolated_gap - official_gap).alias("difference_seconds"),
    )


def exceeds_final_gap_tolerance() -> Column:
    """Return whether the telemetry and official final gaps differ by more than the tolerance."""
    return col("difference_seconds") > FINAL_DELTA_TOLERANCE_SECONDS


def check_final_delta(pairs: DataFrame) -> DataFrame:
    """Return drivers whose resampled gap at the finish does not match the official gap."""
    return compare_final_gap(pairs).where(exceeds_final_gap_tolerance())


def check_fact_drivers(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return fact rows with no matching session and driver in the dimension."""
    return checks.check_relationship(fact, dimension, ENTRANT_KEY)


def count_sessions(laps: DataFrame) -> DataFrame:
    """Return a single row with the exact count of distinct sessions."""
    return laps.select(*SESSION_KEY).distinct().agg(count("*").alias("session_count"))


def check_single_session(laps: DataFrame) -> DataFrame:
    """Return the session count if it exceeds one. Only needed by single-session consumers."""
    return count_sessions(laps).where(col("session_count") > 1)


def check_session_consistency(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Return one row per session, counting issues that silently drop some or all of its gaps."""
    lap_stats = materialize(traces.compute_lap_stats(samples))
    entrants = timing.get_entrants(laps)
    sample_counts = lap_stats.groupBy(*ENTRANT_KEY).agg(
        F.sum("count").alias("sample_rows"), count("lap_number").alias("sampled_laps")
    )
    grid_flags = lap_stats.select(
        *LAP_KEY, (col("lap_distance_m") > 0).alias("has_grid")
    )
    drivers = sample_counts.join(
        entrants.join(grid_flags, LAP_KEY, "left"), ENTRANT_KEY, "full"
    ).fillna({"has_grid": False})
    has_driver_code = col("driver_code").isNotNull()
    has_grid = col("has_grid")
    issues = {
        "drivers_without_laps": has_driver_code & col("lap_rows").isNull(),
        "timed_drivers_without_grid": col("lap_time_seconds").isNotNull() & ~has_grid,
        "drivers_with_several_laps": has_driver_code & (col("sampled_laps") > 1),
    }
    sessions = (
        join_by_group(drivers, timing.get_session_poles(laps), SESSION_KEY, "left")
        .groupBy(*SESSION_KEY)
        .agg(
            F.sum("sample_rows").alias("sample_rows"),
            bool_or(col("pole_code").isNotNull()).alias("has_pole"),
            bool_or(has_grid & is_pole_driver()).alias("has_pole_trace"),
            *[count_if(condition).alias(name) for name, condition in issues.items()],
        )
    )
    no_missing_drivers = (
        col("drivers_without_laps") + col("timed_drivers_without_grid") == 0
    )
    return (
        laps.groupBy(*SESSION_KEY)
        .agg(count("*").alias("lap_rows"))
        .join(sessions, SESSION_KEY, "full")
        .fillna(0)
        .fillna(False)
        .withColumn("is_consistent", col("has_pole_trace") & no_missing_drivers)
    )

"""Each data quality check passes on a valid session and detects an injected fault."""

import pytest
from pyspark.sql.functions import col

from tests import worked_session as worked
from tests.builders import comparison, lap, make_staged_laps, make_staged_samples, trace
from tests.compare import assert_same_rows, collect_sorted_rows, collect_sorted_values
from tracegap.jobs.quarantine import TelemetryQuarantineStore
from tracegap.operators import checks
from tracegap.plans import gaps, quality, suite, teams
from tracegap.plans.comparison import select_pairs
from tracegap.sources.scratch import materialize


def build_quality_report(lap_comparison, profiles):
    fact_df = materialize(gaps.gap_fact(select_pairs(profiles)))
    return suite.quality_report(
        lap_comparison.laps, lap_comparison.census, profiles, fact_df
    )


def test_valid_session_passes_all_checks(spark):
    lap_comparison = comparison(spark, worked.laps(), worked.samples())
    profiles = lap_comparison.stored_profiles()
    assert (
        collect_sorted_values(build_quality_report(lap_comparison, profiles), "passed")
        == [True] * 35
    )
    assert_same_rows(
        gaps.build_grid_table(profiles).toArrow(), lap_comparison.grid().toArrow()
    )
    assert (
        quality.check_session_consistency(lap_comparison.laps, lap_comparison.samples)
        .first()
        .is_consistent
    )


def test_column_checks_count_null_rows_and_duplicate_values(spark):
    rows = [("a", 1), ("a", None), ("a", None), ("b", 1), (None, 1), (None, 1)]
    df = spark.createDataFrame(rows, "k string, x int")
    counts_df = checks.count_column_violations(df, "k", ["x"])
    assert collect_sorted_rows(counts_df) == [
        ("not_null", "k", 2),
        ("not_null", "x", 2),
        ("unique", "k", 1),
    ]


def test_null_driver_code_also_makes_lap_id_null(spark):
    laps = make_staged_laps(
        spark, worked.override_first_lap(worked.laps(), "DDD", driver_code=None)
    )
    samples = make_staged_samples(
        spark, worked.samples() + trace("AAA", 1, [(None, 5)])
    )
    assert collect_sorted_rows(
        quality.check_required_values(laps, samples), "column_name", "row_id"
    ) == [
        ("distance_m", "2025-01-Q-AAA-1-3"),
        ("driver_code", None),
        ("lap_id", None),
    ]


def test_unique_key_check_distinguishes_exact_duplicates_from_conflicts(spark):
    laps = [*worked.laps(), worked.laps()[0], lap("BBB", 1, 12.0, team="Blue")]
    violations_df = quality.check_unique_keys(make_staged_laps(spark, laps))
    assert collect_sorted_rows(
        violations_df, "key_value", "row_count", "distinct_rows"
    ) == [
        ("2025-01-Q-AAA-1", 2, 1),
        ("2025-01-Q-BBB-1", 2, 2),
        ("BBB", 2, 2),
    ]


@pytest.mark.parametrize("sector1, flagged", [(3.04, []), (3.06, ["BBB"]), (None, [])])
def test_sector_sums_outside_tolerance_are_flagged(spark, sector1, flagged):
    laps = make_staged_laps(
        spark,
        worked.override_first_lap(worked.laps(), "BBB", sector1_time_seconds=sector1),
    )
    assert (
        collect_sorted_values(quality.check_sector_sums(laps), "driver_code") == flagged
    )


def test_orphan_check_reports_highest_missing_key_level(spark):
    points = [(0, 0)]
    orphans = (
        trace("AAA", 9, points)
        + trace("ZZZ", 1, points)
        + trace("AAA", 1, points, season=1999)
    )
    violations_df = quality.check_orphan_traces(
        make_staged_laps(spark, worked.laps()),
        make_staged_samples(spark, worked.samples() + orphans),
    )
    assert collect_sorted_values(violations_df, "missing") == [
        "driver",
        "lap",
        "session",
    ]


def test_lap_time_mismatch_and_unknown_driver_are_flagged(spark):
    laps = worked.override_first_lap(worked.laps(), "BBB", lap_time_seconds=11.5)
    lap_comparison = comparison(spark, laps, worked.samples())
    pairs_df = materialize(lap_comparison.against_pole(4))
    mismatches_df = quality.check_final_delta(pairs_df)
    assert collect_sorted_rows(mismatches_df, "driver_code", "difference_seconds") == [
        ("BBB", 0.5)
    ]
    raw_comparison_df = quality.compare_finish_times(
        lap_comparison.laps, lap_comparison.samples
    )
    assert collect_sorted_rows(raw_comparison_df) == collect_sorted_rows(
        quality.compare_final_gap(pairs_df)
    )
    driver_dim_df = teams.build_driver_dimension(lap_comparison.laps).where(
        col("driver_code") != "CCC"
    )
    unmatched_df = quality.check_fact_drivers(gaps.gap_fact(pairs_df), driver_dim_df)
    assert collect_sorted_values(unmatched_df, "driver_code") == ["CCC"] * 3


def test_every_sample_is_routed_to_clean_or_quarantine_table(any_spark, tmp_path):
    points_by_verdict = {
        "accepted": [(0, 0), (5, 4), (5, 4), (5, 6), (9, 10.01)],
        "missing_value": [(0, 0), (None, 4), (9, 10)],
        "no_lap_time": [(0, 0), (9, 10)],
        "degenerate": [(0, 0), (0, 10)],
        "conflicting_time": [(0, 0), (4, 5), (5, 5), (9, 10)],
        "backward": [(0, 0), (5, 4), (4, 5), (9, 10)],
        "incomplete": [(0, 0), (9, 9.98)],
    }
    laps = [
        lap(verdict, 1, 10.0)
        for verdict in points_by_verdict
        if verdict != "no_lap_time"
    ]
    rows = [
        row
        for verdict, points in points_by_verdict.items()
        for row in trace(verdict, 1, points)
    ]
    samples = make_staged_samples(
        any_spark, rows + trace("missing_key", None, [(0, 0)])
    )
    store = TelemetryQuarantineStore(any_spark, str(tmp_path))
    store.sort(make_staged_laps(any_spark, laps), samples)

    assert set(collect_sorted_values(store.clean(), "driver_code")) == {"accepted"}
    assert store.quarantine().where("verdict <> driver_code").isEmpty()
    assert collect_sorted_rows(
        store.clean().union(store.quarantine().drop("verdict"))
    ) == collect_sorted_rows(samples)

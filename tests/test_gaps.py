import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import max_by

from tests import worked_session as worked
from tests.builders import (
    comparison,
    lap,
    make_staged_laps,
    make_staged_samples,
    make_constant_speed_trace,
    trace,
)
from tests.compare import assert_same_rows, get_executed_plan, collect_sorted_rows
from tracegap.plans import gaps, method, quality, timing
from tracegap.queries import inputs
from tracegap.sources.bucketed import write_bucketed_by_lap


def build_gap_fact(spark, laps, samples, **options):
    return gaps.compute_segment_gaps(
        make_staged_laps(spark, laps), make_staged_samples(spark, samples), 4, **options
    )


def test_deltas_match_worked_example(spark):
    deltas = gaps.build_delta_table(
        comparison(spark, worked.laps(), worked.samples()).against_pole(4)
    )
    columns = [
        "driver_code",
        "nominal_distance_m",
        "elapsed_seconds_at_grid",
        "speed_kph",
    ]
    assert collect_sorted_rows(
        deltas, *columns, "delta_to_pole_seconds", "delta_change_seconds"
    ) == [
        ("AAA", 0, 0, 100, 0, None),
        ("AAA", 50, 2, 100, 0, 0),
        ("AAA", 100, 4, 200, 0, 0),
        ("AAA", 150, 7, 200, 0, 0),
        ("AAA", 200, 10, 150, 0, 0),
        ("BBB", 0, 0, 90, 0, None),
        ("BBB", 50, 3, 0, 1, 1),
        ("BBB", 100, 5.5, 0, 1.5, 0.5),
        ("BBB", 150, 8, 180, 1, -0.5),
        ("BBB", 200, 11, 160, 1, 0),
        ("CCC", 50, 2.5, 120, 0.5, None),
        ("CCC", 100, 5, 130, 1, 0.5),
        ("CCC", 150, 7.75, 130, 0.75, -0.25),
        ("CCC", 200, 10.5, 140, 0.5, -0.25),
    ]


def test_gap_fact_matches_worked_example(spark):
    fact = build_gap_fact(spark, worked.laps(), worked.samples())
    time_columns = [
        "delta_change_seconds",
        "cumulative_delta_seconds",
        "total_gap_seconds",
    ]
    speed_columns = ["avg_speed_kph", "pole_avg_speed_kph", "min_speed_kph"]
    assert collect_sorted_rows(
        fact, "gap_id", *time_columns, *speed_columns, "grid_points"
    ) == [
        ("2025-1-Q-AAA-0", 0, 0, 0, 100, 100, 100, 2),
        ("2025-1-Q-AAA-100", 0, 0, 0, 200, 200, 200, 2),
        ("2025-1-Q-AAA-200", 0, 0, 0, 150, 150, 150, 1),
        ("2025-1-Q-BBB-0", 1, 1, 1, 45, 100, 0, 2),
        ("2025-1-Q-BBB-100", 0, 1, 1, 90, 200, 0, 2),
        ("2025-1-Q-BBB-200", 0, 1, 1, 160, 150, 160, 1),
        ("2025-1-Q-CCC-0", 0, 0.5, 0.5, 120, 100, 120, 1),
        ("2025-1-Q-CCC-100", 0.25, 0.75, 0.5, 130, 200, 130, 2),
        ("2025-1-Q-CCC-200", -0.25, 0.5, 0.5, 140, 150, 140, 1),
    ]


def collect_final_gaps(fact):
    by_driver = fact.groupBy("driver_code", "is_pole_sitter")
    return collect_sorted_rows(
        by_driver.agg(max_by("cumulative_delta_seconds", "segment_start_m"))
    )


def test_deleted_fastest_lap_keeps_pole_flag_but_is_not_baseline(spark):
    laps = worked.override_first_lap(worked.laps(), "AAA", deleted=1)
    assert collect_final_gaps(build_gap_fact(spark, laps, worked.samples())) == [
        ("AAA", True, -0.5),
        ("BBB", False, 0.5),
        ("CCC", False, 0),
    ]
    fact_without_deleted = build_gap_fact(
        spark, laps, worked.samples(), exclude_deleted=True
    )
    assert collect_final_gaps(fact_without_deleted) == [
        ("BBB", False, 0.5),
        ("CCC", True, 0),
    ]


def test_missing_pole_telemetry_does_not_fall_back_to_slower_lap(spark):
    samples = worked.override_first_lap(worked.samples(), "AAA", lap_number=2)
    assert build_gap_fact(spark, worked.laps(), samples).isEmpty()


def test_fastest_laps_exclude_untimed_laps_and_drivers_without_time_are_listed(spark):
    laps = make_staged_laps(spark, [*worked.laps(), lap("AAA", 3, None)])
    fastest = timing.get_fastest_laps(laps)
    assert collect_sorted_rows(fastest, "driver_code", "lap_number") == [
        ("AAA", 1),
        ("BBB", 1),
        ("CCC", 1),
    ]
    assert collect_sorted_rows(
        timing.find_drivers_without_time(laps), "driver_code"
    ) == [("DDD",)]
    assert timing.find_drivers_without_time(timing.timed_laps(laps)).isEmpty()


TRACE_STEPS = st.lists(
    st.tuples(st.integers(0, 90), st.integers(1, 9)), min_size=3, max_size=9
)


@settings(max_examples=3)
@given(drivers=st.lists(TRACE_STEPS, min_size=3, max_size=5))
def test_gap_fact_invariants(spark, drivers):
    laps, samples = [], []
    for code, steps in zip("ABCDE", drivers):
        points = [(1, 0, 100)]
        for metres, seconds in steps:
            points.append((points[-1][0] + metres, points[-1][1] + seconds, metres))
        laps.append(lap(code, 1, points[-1][1]))
        samples += trace(code, 1, points)

    def duplicate_into_round_two(rows):
        duplicated = [{**row, "round_number": 2} for row in rows * 2]
        return random.Random(1).sample(duplicated, len(duplicated))

    laps += duplicate_into_round_two(laps) + worked.laps(round_number=3)
    samples += duplicate_into_round_two(samples) + worked.samples(round_number=3)
    fact = (
        build_gap_fact(spark, laps, samples)
        .toPandas()
        .sort_values(["driver_code", "segment_start_m"])
    )
    round_one, round_two = (fact[fact.round_number == n].iloc[:, 3:] for n in (1, 2))
    assert round_one.values.tolist() == round_two.values.tolist()
    final_segments = round_one.groupby("driver_code").last()
    assert (
        final_segments.cumulative_delta_seconds.tolist()
        == final_segments.total_gap_seconds.tolist()
    )


def test_distance_drift_biases_metre_grid_but_not_relative_grid(spark):
    cars = [
        ("A", 60.0, 1000.0),
        ("B", 60.5, 1004.0),
        ("C", 60.2, 1008.0),
        ("D", 60.9, 1012.0),
    ]
    lap_comparison = comparison(
        spark,
        [lap(code, 1, seconds) for code, seconds, _ in cars],
        [
            row
            for code, *measurements in cars
            for row in make_constant_speed_trace(code, 1, *measurements)
        ],
    )
    bias = method.reconciliation_bias(lap_comparison).first()
    assert (bias.drivers, bias.underestimated) == (3, 3)
    assert bias.corr_lap_length == pytest.approx(-1, abs=1e-3)
    assert quality.check_final_delta(lap_comparison.against_pole()).isEmpty()


def test_warping_corrects_distance_shift_but_not_speed_offset(spark):
    def make_dip_trace(code, dip_step, speed_deficit=0):
        speeds = [
            (100 if step == dip_step else 200) - speed_deficit for step in range(101)
        ]
        return trace(
            code, 1, [(10 * step, step / 2, speed) for step, speed in enumerate(speeds)]
        )

    laps = [lap(code, 1, 50.0) for code in "ABCD"]
    samples = (
        make_dip_trace("A", 50)
        + make_dip_trace("B", 51)
        + make_dip_trace("C", 50, 10)
        + trace("D", 1, [(0, 0), (1000, 50)])
    )
    warped = method.warp_to_pole(comparison(spark, laps, samples))
    assert collect_sorted_rows(warped, *warped.columns[3:]) == [
        ("A", 501, 0, 0, None),
        ("B", 501, 1000, 0, 1),
        ("C", 501, 5010, 5010, 0),
    ]


def test_plan_avoids_python_udfs_and_shuffles_pruned_samples_once(spark, data_root):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_executed_plan(
        inputs.compute_gap_fact(session, str(data_root / "sf0.001"))
    )
    for forbidden_node in (
        "Python",
        "Pandas",
        "Cartesian",
        "NestedLoop",
        "ShuffledHash",
        "SinglePartition",
    ):
        assert forbidden_node not in plan
    assert all(
        "_sieve_word" in line
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line
    )
    (scan,) = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and ",distance#" in line
    ]
    assert "throttle" not in scan and "IsNotNull" in scan
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert "shard#" in exchanges[0] and "segment" not in exchanges[0]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize(
    "build", [gaps.baseline_trace, lambda c: gaps.gap_fact(c.against_pole())]
)
def test_samples_are_filtered_by_semi_join_before_shuffle(
    spark, data_root, build, broadcast_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    plan = get_executed_plan(
        build(inputs.comparison(session, str(data_root / "sf0.001")))
    )
    plan_above_scan = plan[: plan.index("telemetry.parquet")].rpartition("FileScan")[0]
    pre_shuffle_plan = plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    assert "BroadcastHashJoin" in pre_shuffle_plan and "LeftSemi" in pre_shuffle_plan


def test_bucketed_write_rejects_oversized_lap(cramped_spark, tmp_path):
    with pytest.raises(ValueError, match="overload"):
        write_bucketed_by_lap(
            make_staged_samples(cramped_spark, worked.samples()),
            "flood",
            str(tmp_path),
            2,
        )


def test_bucketed_samples_give_same_fact_with_one_fewer_shuffle(
    spark, data_root, tmp_path
):
    session = spark.newSession()
    folder = str(data_root / "sf0.001")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    laps = inputs.laps(session, folder)
    samples = inputs.samples(session, folder)
    bucketed_samples = write_bucketed_by_lap(
        samples, "samples_by_lap", str(tmp_path / "samples"), buckets=8
    )
    unbucketed_fact = gaps.compute_segment_gaps(laps, samples)
    bucketed_fact = gaps.compute_segment_gaps(laps, bucketed_samples)
    assert "Bucketed: true" in get_executed_plan(bucketed_fact)
    shuffle_counts = [
        get_executed_plan(fact).count("- Exchange")
        for fact in (unbucketed_fact, bucketed_fact)
    ]
    assert shuffle_counts[1] == shuffle_counts[0] - 1
    assert_same_rows(bucketed_fact.toArrow(), unbucketed_fact.toArrow())

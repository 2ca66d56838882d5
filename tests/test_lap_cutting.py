from datetime import datetime, timedelta
from random import Random

import pytest

from tests.builders import timestamp_at, feed, make_feed_lap
from tests.compare import get_executed_plan, collect_sorted_rows
from tracegap.jobs.lap_cutting import LapAssignmentStore, samples_by_lap
from tracegap.operators.intervals import interval_join
from tracegap.session import temporary_setting


def sample(seconds, code="A", download_id=1, **columns):
    sampled_at = None if seconds is None else timestamp_at(seconds)
    return {
        "download_id": download_id,
        "driver_code": code,
        "sampled_at": sampled_at,
        **columns,
    }


@pytest.mark.parametrize("cell", [1, 7, 10_000])
def test_interval_join_matches_brute_force(cramped_spark, cell):
    rng = Random(cell)
    points = [(rng.choice("aab"), n, rng.randint(-200, 200)) for n in range(300)]
    starts = [(rng.choice("abc"), rng.randint(-200, 200)) for _ in range(40)]
    intervals = [
        (key, start, start + rng.choice([-3, 0, 5, 90])) for key, start in starts
    ]
    intervals.append(("b", 150, 2**63 - 1))
    expected = [
        (n, *bounds)
        for key, n, position in points
        for bounds in sorted(
            row[1:]
            for row in intervals
            if row[0] == key and row[1] <= position <= row[2]
        )
        or [(None, None)]
    ]
    joined_df = interval_join(
        cramped_spark.createDataFrame(
            [*points, (None, 300, 0), ("a", 301, None)], ["k", "n", "x"]
        ),
        cramped_spark.createDataFrame(
            [*intervals, (None, -9, 9), ("a", None, 9)], ["k", "lo", "hi"]
        ),
        ["k"],
        at="x",
        start="lo",
        end="hi",
        cell=cell,
        how="left",
    )
    assert collect_sorted_rows(joined_df, "n", "lo", "hi") == [
        *expected,
        (300, None, None),
        (301, None, None),
    ]
    assert get_executed_plan(joined_df).count("Exchange hashpartitioning") == 2


def test_samples_are_assigned_to_laps_by_timestamp_or_stored_as_unmatched(
    spark, tmp_path
):
    laps = [
        make_feed_lap(1, "A", 1, 61.0, lap_start_date=timestamp_at(0)),
        make_feed_lap(1, "A", 1, 60.0, lap_start_date=timestamp_at(5)),
        *[make_feed_lap(1, "A", 2, 60.0, lap_start_date=timestamp_at(60), deleted=1)]
        * 2,
        make_feed_lap(1, "A", 3, None, lap_start_date=timestamp_at(120)),
        make_feed_lap(1, None, 1, 60.0, lap_start_date=timestamp_at(0)),
    ]
    matched = [
        sample(0),
        *[sample(30.000001, lap_number=9)] * 2,
        sample(60),
        sample(120),
    ]
    unmatched = [
        sample(120.000001),
        sample(None),
        sample(1, None),
        sample(1, "a"),
        sample(1, "A", 2),
    ]
    store = LapAssignmentStore(spark, str(tmp_path))
    for _ in range(2):
        store.cut(feed(spark, [], laps, matched + unmatched))
    assert collect_sorted_rows(
        store.samples(), "lap_number", "time_seconds", "stated_lap_number"
    ) == [
        (1, 0.0, None),
        *[(1, 30.000001, 9)] * 2,
        (1, 60.0, None),
        (2, 0.0, None),
        (2, 60.0, None),
    ]
    assert store.set_aside().count() == len(unmatched)


def test_lap_assignment_handles_dst_change_and_max_lap_duration(spark):
    start = datetime(2025, 3, 30, 1, 59, 30)
    laps = [
        {
            **make_feed_lap(1, "A", 1, None, lap_start_date=start),
            "lap_time_us": 2**63 - 1,
        }
    ]
    source_feed = feed(
        spark, [], laps, [{**sample(0), "sampled_at": start + timedelta(hours=2)}]
    )
    with temporary_setting(spark, "spark.sql.session.timeZone", "Europe/Berlin"):
        assigned_df = samples_by_lap(source_feed.laps, source_feed.samples)
        assert collect_sorted_rows(assigned_df, "time_seconds") == [(7200.0,)]

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.compare import collect_sorted_rows
from tracegap.operators.asof import asof_join
from tracegap.operators.resample import (
    AbsoluteGrid,
    RelativeGrid,
    Resampler,
    grid_spine,
)
from tracegap.operators.series import Series

RESAMPLER = Resampler("axis", linear=["time"], hold=["speed"])

# Integer values make ties, backward steps and samples exactly on a grid point likely.
AXES = st.lists(
    st.lists(st.integers(-3, 30).map(float), min_size=1, max_size=40), min_size=12
)


def make_series(spark, axes):
    rows = [
        (key, position, float(n * n), None if n % 3 == 2 else float(n), 25.0)
        for key, axis in enumerate(axes)
        for n, position in enumerate(axis)
    ]
    df = spark.createDataFrame(
        rows, "k int, axis double, time double, speed double, end double"
    )
    return Series.of(df, ["k"], ["time"])


def reference_resample(positions, grid_points, hold_end):
    """Yield (index, time, speed) by brute force for each grid point with a sample at or before it."""
    for index, x in enumerate(grid_points):
        anchors = [
            (position, n) for n, position in enumerate(positions) if position <= x
        ]
        if anchors:
            position, n = max(anchors)
            if n + 1 < len(positions):
                time = n * n + (2 * n + 1) * (x - position) / (
                    positions[n + 1] - position
                )
            else:
                time = n * n if hold_end else None
            yield index, time, None if n % 3 == 2 else n


def reference_relative_resample(axes, steps):
    grid_points = [index / steps for index in range(steps + 1)]
    return [
        (key, *point)
        for key, axis in enumerate(axes)
        if max(axis) > 0
        for point in reference_resample(
            [value / max(axis) for value in axis], grid_points, hold_end=True
        )
    ]


def collect_grid_rows(series, grid):
    return collect_sorted_rows(
        RESAMPLER.to_rows(series, grid), "k", "grid_index", "time_at_grid", "speed"
    )


@given(axes=AXES, steps=st.sampled_from([3, 10, 70]))
def test_row_and_array_outputs_match_brute_force(spark, axes, steps):
    series = make_series(spark, axes)
    expected = reference_relative_resample(axes, steps)
    assert collect_grid_rows(series, RelativeGrid(steps)) == expected
    exploded_rows = [
        (key, index, times[index], speeds[index])
        for key, first_index, times, speeds in collect_sorted_rows(
            RESAMPLER.to_arrays(series, RelativeGrid(steps))
        )
        for index in range(first_index, steps + 1)
    ]
    assert exploded_rows == expected


@given(axes=AXES)
def test_absolute_grid_does_not_extrapolate_past_last_sample(spark, axes):
    expected = [
        (key, *point)
        for key, axis in enumerate(axes)
        for point in reference_resample(axis, range(0, 26, 4), hold_end=False)
    ]
    assert (
        collect_grid_rows(make_series(spark, axes), AbsoluteGrid(4, "end")) == expected
    )


def test_downsampling_matches_reference_with_and_without_blocks(any_spark):
    axes = [[float(n - 9 * (n % 7 == 0)) for n in range(200)], [0.0, 5.0]]
    assert collect_grid_rows(
        make_series(any_spark, axes), RelativeGrid(10)
    ) == reference_relative_resample(axes, 10)


@pytest.mark.parametrize("steps", [500, 5000])
def test_positions_within_one_ulp_of_grid_point_get_correct_index(spark, steps):
    cases = [
        (math.nextafter(index / steps, towards), index + (towards > 1))
        for index in range(steps)
        for towards in (-1, index / steps, 2)
    ]
    df = spark.createDataFrame(cases, "position double, expected long")
    actual_index = RelativeGrid(steps).first_index_from(col("position"))
    assert df.where(actual_index != col("expected")).isEmpty()


def test_anchors_match_asof_join_to_grid_spine(spark):
    series = make_series(spark, [[0.2, 0.5, 0.5, 0.4, 1.0], [0.0, 1.0]])
    spine_df = grid_spine(series.rows(), ["k"], RelativeGrid(10))
    joined_df = asof_join(
        spine_df, series.rows(), ["k"], "grid_relative_position", "axis", ties=["time"]
    )
    anchors_df = RESAMPLER.to_rows(series, RelativeGrid(10))
    columns = ["k", "grid_index", "time"]
    assert spine_df.count() == 22
    assert collect_sorted_rows(
        joined_df.where("time IS NOT NULL"), *columns
    ) == collect_sorted_rows(anchors_df, *columns)

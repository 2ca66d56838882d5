"""Tests that large shuffles use compact rows and scale their partition count with the data."""

import pytest

from tests import worked_session as worked
from tests.builders import comparison
from tests.compare import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    run_reference_query,
)
from tracegap.keys import SESSION_KEY
from tracegap.operators import running
from tracegap.operators.series import Series
from tracegap.operators.sizing import TASK_ROWS_SETTING
from tracegap.plans import corners, gaps
from tracegap.queries.catalog import get_all_queries

SIZED_SHUFFLE = "REPARTITION_BY_NUM"


@pytest.fixture(scope="module")
def small_tasks(spark):
    """Return a Spark session sized so that 800 rows produce one full task per core."""
    session = spark.newSession()
    session.conf.set(
        TASK_ROWS_SETTING, str(max(800 // spark.sparkContext.defaultParallelism, 1))
    )
    return session


def assert_bounded_and_correct(session, folder, query_name):
    result_df = get_all_queries()[query_name](session, folder)
    assert SIZED_SHUFFLE in get_executed_plan(result_df)
    assert_same_rows(result_df.toArrow(), run_reference_query(folder, query_name))


def test_fine_grid_is_interpolated_after_last_shuffle_with_same_values(spark):
    lap_comparison = comparison(spark, worked.laps(), worked.samples())
    pairs_df = lap_comparison.against_pole(1000)
    columns = ["driver_code", "elapsed_seconds", "speed_kph"]
    assert "flatten(" in get_executed_plan(pairs_df).partition("Exchange")[0]
    assert collect_sorted_rows(pairs_df, *columns) == collect_sorted_rows(
        lap_comparison.profiles(1000), *columns
    )


def test_grid_resolution_error_uses_bounded_partitions(small_tasks, awkward_dir):
    assert_bounded_and_correct(small_tasks, awkward_dir, "grid_resolution_error")


@pytest.mark.parametrize("size", [2000, 8000])
def test_window_partition_size_does_not_grow_with_table_size(small_tasks, size):
    df = small_tasks.range(size).selectExpr("id DIV 4 AS key", "id")
    numbered_df = (
        Series.of(df, ["key"], ["id"]).running(place=running.row_number()).rows()
    )
    result_pdf = numbered_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert result_pdf.task.value_counts().max() < 3 * int(
        small_tasks.conf.get(TASK_ROWS_SETTING)
    )
    assert len(result_pdf) == size and (result_pdf.place == result_pdf.id % 4 + 1).all()


def test_filtered_series_shuffle_once_and_bucketed_series_avoid_shuffle(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "10")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(20 * spark.sparkContext.defaultParallelism).selectExpr(
        "id % 5 key", "id"
    )
    keys_df = session.range(2).selectExpr("3 + id DIV 2 AS key")
    filtered_df = (
        Series.of(df, ["key"], ["id"])
        .only(keys_df)
        .running(n=running.row_number())
        .rows()
    )
    assert collect_sorted_rows(filtered_df, "id") == collect_sorted_rows(
        df.where("key = 3"), "id"
    )
    plan_above_join, _, plan_below_join = get_executed_plan(filtered_df).partition(
        "SortMergeJoin"
    )
    assert "Exchange" not in plan_above_join and SIZED_SHUFFLE in plan_below_join

    df.write.bucketBy(2, "key").saveAsTable(
        "series_by_key", path=str(tmp_path / "table")
    )
    bucketed_series = Series.of(session.table("series_by_key"), ["key"], ["id"])
    assert "Exchange" not in get_executed_plan(
        bucketed_series.running(n=running.row_number()).rows()
    )


def test_corner_gaps_use_bounded_partitions(small_tasks, awkward_dir):
    assert_bounded_and_correct(small_tasks, awkward_dir, "corner_gaps")


def test_corner_phase_gaps_use_bounded_partitions(small_tasks, awkward_dir):
    assert_bounded_and_correct(small_tasks, awkward_dir, "corner_phase_gaps")


def test_legal_lap_segment_gaps_use_bounded_partitions(small_tasks, awkward_dir):
    assert_bounded_and_correct(small_tasks, awkward_dir, "segment_gaps_legal_laps")


def test_reconciliation_bias_uses_bounded_partitions(small_tasks, awkward_dir):
    assert_bounded_and_correct(small_tasks, awkward_dir, "reconciliation_bias")


def test_recurring_corner_losses_use_bounded_partitions(small_tasks, awkward_dir):
    assert_bounded_and_correct(small_tasks, awkward_dir, "recurring_corner_losses")


@pytest.mark.parametrize("per_core", [50, 200])
def test_corner_ranking_partition_size_does_not_grow_with_driver_count(spark, per_core):
    session = spark.newSession()
    num_drivers = per_core * spark.sparkContext.defaultParallelism
    session.conf.set(TASK_ROWS_SETTING, str(25 * corners.CORNERS_PER_LAP))
    corner_gaps_df = session.range(4 * num_drivers).selectExpr(
        "string(id DIV 4) AS driver_code",
        "id DIV 4 % 2 AS circuit_id",
        "id % 4 AS corner_id",
        "id % 4 AS corner_number",
        "string(NULL) AS corner_name",
        "double(id % 4) AS delta_change_seconds",
    )
    worst_corners_df = corners.recurring_corner_losses(
        corner_gaps_df, top=1, laps=num_drivers
    )
    result_pdf = worst_corners_df.selectExpr(
        "*", "spark_partition_id() AS task"
    ).toPandas()
    assert result_pdf.task.value_counts().max() < 2 * 25
    assert len(result_pdf) == num_drivers and (result_pdf.corner_id == 3).all()

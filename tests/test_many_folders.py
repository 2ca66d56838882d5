"""Cost of writing, listing and reading tables with many session partitions."""

import uuid

import pyarrow.parquet as pq

from tests.compare import collect_sorted_rows
from tracegap.jobs.ingest import folder_inventory
from tracegap.jobs.transform import find_orphaned_facts
from tracegap.operators.columns import conform_columns
from tracegap.sources.gap_csv import GapCsvFolder


def test_reports_are_listed_and_read_on_executors(spark, tmp_path):
    partition_dir = tmp_path / "season=2025/round=01/session=a%2Fb"
    partition_dir.mkdir(parents=True)
    header = "trecho_inicio_m,trecho_fim_m,ganho_perda_s,acumulado_s,vel_minima_kph\n"
    (partition_dir / "gap_A_20.csv").write_text(
        header + "0,100,0.5000,1.5000,\n100,200,,,87.3\n"
    )
    (partition_dir / "gap_B.csv").write_text(header)
    (partition_dir / "notes.csv").write_text("not\na report\n")
    reports_df = GapCsvFolder(spark, str(tmp_path)).read()
    assert reports_df.inputFiles() == []
    assert collect_sorted_rows(reports_df) == [
        (2025, 1, "a/b", "A ", 0, 100, 0.5, 1.5, None),
        (2025, 1, "a/b", "A ", 100, 200, None, None, 87.3),
    ]


def make_many_sessions(spark, schema):
    """Build a DataFrame with one row per session and far more sessions than cores."""
    session_count = 40 + 8 * spark.sparkContext.defaultParallelism
    key_exprs = [
        "2025 AS season",
        "id AS round_number",
        "'Q' AS session_name",
        "'A' AS driver_code",
    ]
    return conform_columns(spark.range(session_count).selectExpr(*key_exprs), schema)


def assert_listed_in_bulk(spark, action):
    """Run a listing action, assert that each stage has at most two tasks per core, and return its result."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    task_counts = [
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    ]
    assert max(task_counts) <= 2 * sc.defaultParallelism
    return result

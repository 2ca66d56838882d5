"""Archive file layout: sort order, file size, and distributed partition listing and deletion."""

import uuid
from math import ceil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.builders import lap, make_parquet_bytes, table
from tests.compare import list_data_files, collect_sorted_rows, collect_sorted_values
from tracegap.queries import ingest
from tracegap.sources import files, schemas, task_files
from tracegap.sources.provider_folders import read_files_from_folders
from tracegap.sources.session_table import SessionTable, session_path_column


def count_spark_jobs(spark, action):
    """Run an action and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def make_round_sessions(spark, count):
    rounds_df = spark.range(count).withColumnRenamed("id", "round_number")
    return rounds_df.withColumns({"season": lit(2025), "session_name": lit("Q")})


def make_skewed_samples(spark):
    """Build samples skewed to round 0, where half share a sort key. Nine other rounds have 300 each."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "2025 AS season",
        "if(id < 3000, id % 10, 0) AS round_number",
        "'Q' AS session_name",
        "if(id % 4 < 2, 'B', elt(int(id % 5) + 1, 'é', 'a', 'Z', 'A ', NULL)) AS driver_code",
        "if(id % 4 < 2, 0, double(nullif(hash(id) % 97, 5))) AS distance",
        "id AS extra",
    )


def test_job_count_for_clearing_sessions_is_independent_of_session_count(
    spark, tmp_path
):
    def count_jobs_to_clear(session_count):
        root = tmp_path / str(session_count)
        for round_number in range(session_count + 1):
            partition_dir = root / f"season=2025/round={round_number:02d}/session=Q"
            partition_dir.mkdir(parents=True)
            pq.write_table(
                pa.table({"driver_code": [f"D{round_number}"]}),
                partition_dir / "part-0.parquet",
            )
        session_table = SessionTable(spark, str(root), schemas.LAPS)
        sessions_df = make_round_sessions(spark, session_count)
        empty_df = table(spark, "laps", [])
        job_count = count_spark_jobs(
            spark, lambda: session_table.replace(sessions_df, empty_df)
        )
        assert pq.read_table(root)["driver_code"].to_pylist() == [f"D{session_count}"]
        return job_count

    assert count_jobs_to_clear(1000) == count_jobs_to_clear(10) < 10


def test_session_paths_match_spark_partition_escaping(spark, tmp_path):
    names = [
        "",
        "é😀 +",
        *["".join(map(chr, range(start, start + 32))) for start in range(1, 128, 32)],
    ]
    laps_df = table(
        spark, "laps", [lap("A", 1, 60.0, session_name=name) for name in names]
    )
    session_table = SessionTable(spark, str(tmp_path / "a table"), schemas.LAPS)
    session_table.write(laps_df)
    written_paths = [
        str(file.parent.relative_to(tmp_path / "a table"))
        for file in list_data_files(tmp_path)
    ]
    assert collect_sorted_values(
        laps_df.select(session_path_column()), "path"
    ) == sorted(written_paths)
    assert collect_sorted_values(session_table.sessions(), "session_name") == sorted(
        names
    )
    assert collect_sorted_rows(session_table.read(laps_df)) == collect_sorted_rows(
        laps_df
    )
    session_table.replace_all(laps_df.limit(0))
    assert session_table.read().isEmpty()


def test_list_tree_matches_one_glob_per_level(spark, tmp_path):
    for path in (
        "a=1/x.txt",
        "a=1/x.csv",
        "a=1/_x.txt",
        "a=2/y.txt/z.txt",
        "b=1/x.txt",
        "a=3",
    ):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("four")
    listing_df = task_files.list_tree(spark, str(tmp_path), ["a=*", "*.txt"])
    assert collect_sorted_rows(listing_df) == [("a=1/x.txt", 4), ("a=2/y.txt", None)]
    assert task_files.list_tree(spark, str(tmp_path / "nowhere"), ["*"]).isEmpty()


def test_provider_files_are_listed_on_executors(spark, tmp_path, monkeypatch):
    for round_number in range(200):
        partition_dir = (
            tmp_path
            / f"laps/season={2000 + round_number % 3}/round={round_number:02d}/session=Q"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "laps.parquet").write_bytes(
            make_parquet_bytes(Driver=["A"]) if round_number else b""
        )
    monkeypatch.delattr(files, "matching")
    files_df = read_files_from_folders(spark, str(tmp_path))
    assert not any(str(tmp_path) in path for path in files_df.inputFiles())
    assert collect_sorted_values(files_df, "round_number") == [*range(200)]
    assert collect_sorted_values(
        files_df.where("length(content) = 0"), "round_number"
    ) == [0]

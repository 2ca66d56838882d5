from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.builders import SESSION, lap, table, trace
from tests.compare import (
    list_data_files,
    read_with_plain_spark,
    collect_sorted_rows,
    collect_sorted_values,
)
from tracegap.operators.columns import conform_columns
from tracegap.sources import files, schemas, scratch, versioned
from tracegap.sources.gap_csv import GapCsvFolder
from tracegap.sources.session_table import SessionTable
from tracegap.sources.versioned import KeyedChangelog, VersionedTable


def make_laps_for_rounds(spark, driver_code, *rounds):
    return table(
        spark,
        "laps",
        [
            lap(driver_code, 1, 60.0, round_number=round_number)
            for round_number in rounds
        ],
    )


def test_sessions_are_written_as_sorted_files_to_deterministic_partition_paths(
    spark, tmp_path
):
    session_table = SessionTable(
        spark, str(tmp_path), schemas.LAPS, ["driver_code", "lap_number"]
    )
    assert session_table.read().isEmpty()
    laps_df = table(
        spark, "laps", [lap("B", 1, 60.0), lap("A", 2, 60.0), lap("A", 1, 60.0)]
    )
    for _ in range(2):
        session_table.write(laps_df)
    (file,) = list_data_files(tmp_path)
    assert file.parent == tmp_path / "season=2025/round=01/session=Q"
    content = pq.ParquetFile(file).read().to_pydict()
    assert (content["driver_code"], content["lap_number"]) == (
        ["A", "A", "B"],
        [1, 2, 1],
    )
    assert "season" not in content and "round_number" not in content
    assert collect_sorted_rows(session_table.read()) == collect_sorted_rows(laps_df)


def test_small_sessions_are_written_in_parallel_with_one_file_per_session(
    spark, tmp_path
):
    original_min_size = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    )
    SessionTable(spark, str(tmp_path), schemas.LAPS).write(
        make_laps_for_rounds(spark, "A", *range(16))
    )
    task_ids = [file.name.split("-")[1] for file in list_data_files(tmp_path)]
    assert len(task_ids) == 16 and len(set(task_ids)) >= min(
        2, spark.sparkContext.defaultParallelism
    )
    assert (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.minPartitionSize")
        == original_min_size
    )


def test_replace_overwrites_or_truncates_only_target_partitions(spark, tmp_path):
    session_table = SessionTable(spark, str(tmp_path), schemas.LAPS)
    session_table.write(make_laps_for_rounds(spark, "old", 1, 2, 345))
    untouched_files = list_data_files(tmp_path / "season=2025/round=345")
    session_table.replace(
        make_laps_for_rounds(spark, "any", 1, 2), make_laps_for_rounds(spark, "new", 1)
    )
    assert collect_sorted_rows(session_table.read(), "round_number", "driver_code") == [
        (1, "new"),
        (345, "old"),
    ]
    assert list_data_files(tmp_path / "season=2025/round=345") == untouched_files

    session_table.replace_all(make_laps_for_rounds(spark, "newest", 2))
    assert collect_sorted_rows(session_table.read(), "round_number", "driver_code") == [
        (2, "newest")
    ]


def test_truncated_partition_is_empty_for_plain_spark_readers(spark, tmp_path):
    session_table = SessionTable(spark, str(tmp_path), schemas.LAPS)
    session_table.write(make_laps_for_rounds(spark, "A", 1))
    original_rows = read_with_plain_spark(spark, tmp_path)
    edge_case_df = table(
        spark,
        "laps",
        [lap("B", 1, 60.0, session_name=name) for name in ("a/b=% {*}+", "")],
    )
    session_table.write(edge_case_df)
    session_table.replace(
        edge_case_df.union(make_laps_for_rounds(spark, "never stored", 9)),
        edge_case_df.limit(0),
    )
    assert read_with_plain_spark(spark, tmp_path) == original_rows
    assert len(list_data_files(tmp_path)) == 3


def test_read_session_prunes_other_partitions(spark, tmp_path):
    session_table = SessionTable(spark, str(tmp_path), schemas.LAPS)
    session_table.write(make_laps_for_rounds(spark, "A", 1))
    for other_partition in ("round=01/session=SQ", "round=02/session=Q"):
        partition_dir = tmp_path / "season=2025" / other_partition
        partition_dir.mkdir(parents=True)
        # Simulate a corrupt file, so that the test fails if it is opened.
        (partition_dir / "part-0.parquet").write_text("not Parquet")
    assert collect_sorted_values(
        session_table.read_session(2025, 1), "driver_code"
    ) == ["A"]
    assert session_table.read_session(2025, 3).isEmpty()


def test_column_missing_from_file_reads_as_null(spark, tmp_path):
    session_table = SessionTable(spark, str(tmp_path), schemas.TELEMETRY)
    session_table.write(table(spark, "telemetry", trace("A", 1, [(0, 0)])).drop("drs"))
    session_table.write(
        table(spark, "telemetry", trace("A", 1, [(0, 0)], round_number=2, drs=12))
    )
    assert [
        "drs" in pq.read_schema(file).names for file in list_data_files(tmp_path)
    ] == [False, True]
    assert collect_sorted_rows(session_table.scan(), "round", "drs") == [
        ("01", None),
        ("02", 12),
    ]


def test_uncommitted_version_is_ignored_and_never_reused(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versioned_table.read()
    versioned_table.write(spark.range(1))
    (tmp_path / "version=2").mkdir()
    versioned_table.write(versioned_table.read().union(spark.range(5, 6)))
    assert collect_sorted_values(versioned_table.read(), "id") == [0, 5]
    # Simulate a writer that crashed while overwriting the latest-version hint file.
    (tmp_path / "_latest").write_bytes(b"")
    assert versioned_table.current() == f"{tmp_path}/version=3"


def test_changelog_reads_from_latest_snapshot_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "SNAPSHOT_INTERVAL", 3)
    entries = [spark.sql(f"SELECT {i % 4} AS key, {i} AS value") for i in range(7)]
    changelog = KeyedChangelog(spark, str(tmp_path), entries[0].schema, ["key"])
    for entry in entries:
        changelog.put(entry)
    monkeypatch.delattr(files, "matching")
    assert collect_sorted_rows(changelog.read()) == [(0, 4), (1, 5), (2, 6), (3, 3)]
    assert {path.split("/")[-2] for path in changelog.read().inputFiles()} == {
        "version=6",
        "version=7",
    }


def test_csv_export_formats_sorts_and_overwrites_files(spark, tmp_path):
    def make_gap_fact(*segments):
        column_names = (
            "driver_code segment_start_m delta_change_seconds cumulative_delta_seconds"
        )
        df = spark.createDataFrame(
            segments, [*column_names.split(), "min_speed_kph"]
        ).withColumns({name: lit(value) for name, value in SESSION.items()})
        segments_df = df.withColumn("segment_end_m", col("segment_start_m") + 100)
        return conform_columns(segments_df, schemas.GAP_FACT)

    header = "trecho_inicio_m,trecho_fim_m,ganho_perda_s,acumulado_s,vel_minima_kph\n"
    csv_folder = GapCsvFolder(spark, str(tmp_path))
    unsorted_segments = [
        ("A", 1000, 1e-7, 1234.5, None),
        ("A", 900, -0.01236, 0.0, 87.26),
    ]
    csv_folder.replace_all(make_gap_fact(*unsorted_segments, ("B", 0, 0.0, 0.0, 1.0)))
    assert [file.read_text() for file in sorted(tmp_path.rglob("*.csv"))] == [
        header + "900,1000,-0.0124,0.0000,87.3\n1000,1100,0.0000,1234.5000,\n",
        header + "0,100,0.0000,0.0000,1.0\n",
    ]
    csv_folder.replace_all(make_gap_fact(("A", 0, 0.5, 0.5, 90.0)))
    csv_folder.replace_all(make_gap_fact(("A", 0, 0.5, 0.5, 90.0)))
    file_contents = {file.name: file.read_text() for file in tmp_path.rglob("*.csv")}
    assert file_contents == {
        "gap_A.csv": header + "0,100,0.5000,0.5000,90.0\n",
        "gap_B.csv": header,
    }
    assert collect_sorted_rows(csv_folder.read()) == [
        (2025, 1, "Q", "A", 0, 100, 0.5, 0.5, 90.0)
    ]


def test_scratch_path_on_cluster_requires_configured_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.new_scratch_path(configured_session, "step").startswith(
        "hdfs:///shared/tracegap/step-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_cluster_session({}), "step")


def test_temporary_steps_cleans_up_only_checkpoints_created_in_scope(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.temporary_steps(spark):
        file, *_ = scratch.materialize(outer_df).inputFiles()
        assert files.exists(spark, file)
    assert not files.exists(spark, file)
    assert outer_df.count() == 3


def test_chained_steps_retain_only_latest_checkpoint(spark, tmp_path):
    def increment_ids(df):
        checkpoint_counts.append(len(list(tmp_path.glob("tracegap/*"))))
        return scratch.materialize(df).withColumn("id", col("id") + 1)

    checkpoint_counts = []
    with pytest.MonkeyPatch.context() as patch, scratch.temporary_steps(spark):
        patch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
        assert collect_sorted_values(
            scratch.apply_steps_with_checkpoints(spark.range(1), [increment_ids] * 3),
            "id",
        ) == [3]
    assert checkpoint_counts == [0, 1, 1] and not list(tmp_path.glob("tracegap/*"))


def test_local_session_without_checkpoint_dir_reuses_temp_dir_and_leaves_conf_unchanged():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert scratch.shared_folder(session) == scratch.shared_folder(session)
    assert session.conf == {}

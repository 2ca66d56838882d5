import pyarrow as pa
import pytest

from tests.builders import (
    lap,
    make_parquet_bytes,
    make_provider_folder,
    table,
    trace,
    write_tables,
)
from tests.compare import collect_sorted_rows, collect_sorted_values
from tracegap.jobs.takeover import import_files
from tracegap.queries import ingest
from tracegap.sources.provider_folders import read_files_from_table

LAPS_PARQUET = make_parquet_bytes(
    Driver=["A", "A"], LapTime_seconds=[60.0, 60.0], Deleted=[True, False]
)
SAMPLES_PARQUET = make_parquet_bytes(
    Driver=["A"] * 3, Brake=[1.0, 0.0, None], DRS=[None] * 3
)
# Simulate a file truncated by an interrupted write.
TRUNCATED_PARQUET = SAMPLES_PARQUET[:-20]


def test_latest_provider_folder_overwrites_session_or_is_rejected(spark, tmp_path):
    provider_folders = [
        make_provider_folder(1, TRUNCATED_PARQUET, None, round_number=1),
        make_provider_folder(2, LAPS_PARQUET, SAMPLES_PARQUET, round_number=1),
        make_provider_folder(3, LAPS_PARQUET, None, round_number=2),
        make_provider_folder(4, LAPS_PARQUET, SAMPLES_PARQUET, round_number=3),
        make_provider_folder(5, LAPS_PARQUET, TRUNCATED_PARQUET, round_number=3),
        make_provider_folder(6, None, SAMPLES_PARQUET, round_number=5),
        make_provider_folder(
            7, make_parquet_bytes(Driver=[]), SAMPLES_PARQUET, round_number=6
        ),
    ]
    data_dir = write_tables(
        tmp_path,
        provider_folders=provider_folders,
        laps=[
            lap("Z", 1, 70.0, round_number=round_number) for round_number in (2, 3, 4)
        ],
        telemetry=[
            row
            for n in (2, 3)
            for row in trace("Z", 1, [(0, 0)], round_number=n, drs=0)
        ],
    )
    assert collect_sorted_rows(
        ingest.import_provider_folders(spark, data_dir).drop("season", "session_name")
    ) == [
        (1, "imported", 2, 3, 1, 120, None, 1, 0),
        (2, "imported", 2, 0, 1, 120, None, 0, 0),
        (3, "rejected", 1, 1, 0, 70, None, 0, 1),
        (4, "kept", 1, 0, 0, 70, None, 0, 0),
        (5, "rejected", 0, 0, 0, None, None, 0, 0),
        (6, "rejected", 0, 0, 0, None, None, 0, 0),
    ]


def test_provider_folders_from_single_partition_are_decoded_in_parallel(spark):
    provider_folders = [
        make_provider_folder(n, LAPS_PARQUET, SAMPLES_PARQUET, round_number=n)
        for n in range(40)
    ]
    files_df = read_files_from_table(
        table(spark, "provider_folders", provider_folders).coalesce(1)
    )
    partition_ids = collect_sorted_values(
        files_df.selectExpr("spark_partition_id() AS task"), "task"
    )
    assert len(partition_ids) == 80 and len(set(partition_ids)) >= min(
        spark.sparkContext.defaultParallelism, 2
    )

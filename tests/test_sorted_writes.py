"""Tests for the cost of sorted writes: the number of passes over the data and the task size."""

from pathlib import Path

import pytest

from tests.compare import list_data_files
from tracegap.keys import SESSION_KEY
from tracegap.sources.new_folders import fill_folders
from tracegap.sources.scratch import shared_folder


def samples(spark):
    """Return skewed samples: 10,000 in round 0 and 10 in each of 100 other rounds."""
    return spark.range(11_000, numPartitions=4).selectExpr(
        "2025 AS season",
        "if(id < 1000, 1 + id % 100, 0) AS round_number",
        "'Q' AS session_name",
        "'A' AS driver_code",
        "double(hash(id)) AS distance",
    )


def test_partition_directory_names_match_spark_writer(spark, tmp_path):
    partition_keys = [
        (-7, "a/b", True),
        (0, "", False),
        (None, None, None),
        (2**40, "é", True),
    ]
    df = spark.createDataFrame(
        [(*key, 1) for key in partition_keys], "n long, t string, b boolean, v int"
    )
    fill_folders(df, str(tmp_path / "tasks"), ["n", "t", "b"])
    df.write.partitionBy("n", "t", "b").parquet(str(tmp_path / "spark"))
    actual_dirs, expected_dirs = (
        {file.parent.relative_to(root) for file in list_data_files(root)}
        for root in (tmp_path / "tasks", tmp_path / "spark")
    )
    assert actual_dirs == expected_dirs and len(actual_dirs) == len(partition_keys)

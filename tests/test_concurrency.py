"""Test concurrent writes to one archive. Each writer uses its own objects, as a process would."""

from functools import partial
from threading import Barrier

import pytest
from tests.compare import collect_sorted_values
from tracegap.jobs import ingest
from tracegap.session import run_concurrently, temporary_setting
from tracegap.sources import files, versioned
from tracegap.sources.versioned import KeyedChangelog


def test_concurrent_commits_lose_no_updates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "SNAPSHOT_INTERVAL", 2)
    read_barrier = Barrier(5, timeout=120)

    def open_log():
        return KeyedChangelog(
            spark, str(tmp_path), spark.sql("SELECT 0 key, 0 seen").schema, ["key"]
        )

    def write(key):
        observed_counts = []

        def build_entry(current_df):
            observed_counts.append(current_df.count())
            if len(observed_counts) == 1:
                read_barrier.wait()
            return spark.sql(f"SELECT {key} AS key, {observed_counts[-1]} AS seen")

        open_log().update(build_entry)

    run_concurrently(spark, [partial(write, key) for key in range(5)])
    entries = open_log().read()
    assert (
        collect_sorted_values(entries, "key")
        == collect_sorted_values(entries, "seen")
        == [*range(5)]
    )
    assert [path.name for path in sorted(tmp_path.iterdir()) if path.is_dir()] == [
        f"version={version}" for version in range(1, 6)
    ]


def test_existing_folder_is_not_overwritten_on_hadoop_file_system(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.cluster.link./shared"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    path = "viewfs://cluster/shared/table"
    assert files.create_folder_atomically(spark, path, spark.range(1).write.parquet)
    assert not files.create_folder_atomically(spark, path, spark.range(5).write.parquet)
    assert collect_sorted_values(spark.read.parquet(path), "id") == [0]
    assert [path.name for path in tmp_path.iterdir()] == ["table"]


def test_overlapping_temporary_settings_restore_original_value(spark):
    key = "spark.sql.shuffle.partitions"
    original = spark.conf.get(key)
    first = temporary_setting(spark, key, "3")
    second = temporary_setting(spark, key, "5")
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key) == original

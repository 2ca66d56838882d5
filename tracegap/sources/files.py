"""Path utilities and partitioned writes for any file system that Spark supports."""

import errno
import os
import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import partial

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, struct
from pyspark.sql.types import StructField, StructType

from tracegap.session import temporary_setting

_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# Alternative to Spark's writer that writes partitioned, sorted rows to a staging directory.
TableWriter = Callable[[DataFrame, str], None]


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_existing_paths(
    spark: SparkSession, root: str, names: Sequence[str]
) -> list[str]:
    """Return the full paths of the ``names`` that exist under ``root``, without glob expansion."""
    fs, hadoop_path = resolve_path(spark, root)
    return [
        f"{root}/{name}" for name in names if fs.exists(hadoop_path.suffix(f"/{name}"))
    ]


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on a locally mounted file system (the ``file`` scheme)."""
    return resolve_path(spark, path)[0].getUri().getScheme() == "file"


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits partition discovery to two tasks per core.

    Spark otherwise launches one task per directory. That overhead far exceeds the listing time,
    and the tasks send the driver far more data than the listed paths.
    """
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    return temporary_setting(spark, _LISTING_PARALLELISM_SETTING, str(num_tasks))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create or overwrite an empty file, which updates its modification time on any file system."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.create(hadoop_path, True).close()


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return a file's modification time in milliseconds (file system clock), or None if missing."""
    fs, hadoop_path = resolve_path(spark, path)
    statuses = fs.globStatus(hadoop_path)
    return statuses[0].getModificationTime() if statuses else None


def remove_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Use only for files or directories created by the current run."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.delete(hadoop_path, True)


def create_folder_atomically(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> bool:
    """Populate a staging directory with ``write_fn``, then rename it to ``path`` if that is absent.

    Returns whether the rename succeeded. Exactly one concurrent writer succeeds on file systems
    with atomic renames: HDFS, mounted disks, and object stores with a hierarchical namespace.
    """
    staging_path = f"{resolve_path(spark, path)[1].getParent().toString() or '.'}/.draft-{uuid.uuid4().hex}"
    try:
        write_fn(staging_path)
        return _rename_if_absent(spark, staging_path, path)
    finally:
        remove_owned_path(spark, staging_path)


def _rename_if_absent(spark: SparkSession, source: str, target: str) -> bool:
    fs = resolve_path(spark, source)[0]
    source_path, target_path = (
        fs.makeQualified(resolve_path(spark, path)[1]) for path in (source, target)
    )
    try:
        if fs.getScheme() == "file":
            # Hadoop's local rename is not atomic: it checks first and falls back to copying on
            # failure, so two concurrent writers could both succeed.
            os.rename(source_path.toUri().getPath(), target_path.toUri().getPath())
        else:
            hadoop = spark._jvm.org.apache.hadoop.fs
            file_context = hadoop.FileContext.getFileContext(
                target_path.toUri(), fs.getConf()
            )
            no_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
            file_context.rename(source_path, target_path, no_options)
    except OSError as error:
        if error.errno not in (errno.EEXIST, errno.ENOTEMPTY):
            raise
        return False
    except Py4JJavaError as error:
        if (
            error.java_exception.getClass().getSimpleName()
            == "UnsupportedFileSystemException"
        ):
            return not fs.exists(target_path) and fs.rename(source_path, target_path)
        if not (fs.exists(source_path) and fs.exists(target_path)):
            raise
        return False
    return True


def read_files(
    spark: SparkSession, root: str, folders: list[StructField], pattern: str = "*"
) -> DataFrame:
    """Return one row per non-empty file, with its binary ``content`` and partition columns."""
    metadata_schema = StructType.fromDDL(
        "path string, modificationTime timestamp, length long"
    )
    schema = StructType([*metadata_schema.add("content", "binary"), *folders])
    return spark.read.load(root, "binaryFile", schema, pathGlobFilter=pattern)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame for an unwritten table. The optimizer knows that it is empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)


def write_folders(
    rows: DataFrame,
    root: str,
    folders: Sequence[str],
    order: Sequence[str] = (),
    fill: TableWriter | None = None,
) -> None:
    """Write rows partitioned by ``folders``, overwriting only the partitions that receive rows.

    Each file is sorted by ``order``. Small partitions are written as one file, and large ones are
    split across multiple tasks.
    """
    rebalanced = prevent_partition_constant_folding(rows, folders).hint(
        "rebalance", *folders
    )
    overwrite_partitions(
        rebalanced.sortWithinPartitions(*folders, *order), root, folders, fill
    )


def prevent_partition_constant_folding(
    rows: DataFrame, folders: Sequence[str]
) -> DataFrame:
    """Hide partition columns from constant folding so a partitioned write preserves the sort.

    If Spark can fold a partition column into a constant, it replaces the requested sort with one
    on the partition columns alone. The optimizer does not fold constants through a generator.
    """
    rows = rows.withColumn("_folder", explode(array(struct(*folders))))
    return rows.withColumns({name: col("_folder")[name] for name in folders}).drop(
        "_folder"
    )


def overwrite_partitions(
    rows: DataFrame,
    root: str,
    folders: Sequence[str],
    fill: TableWriter | None = None,
    **options: int,
) -> None:
    """Overwrite the partitions that receive rows, without repartitioning the input.

    Other writers may run concurrently. If ``fill`` is given, it is used to write new tables on a
    mounted file system.
    """
    spark = rows.sparkSession
    writer = rows.write.partitionBy(*folders).options(**options)
    write_new_table = (
        partial(fill, rows) if fill and is_mounted(spark, root) else writer.parquet
    )
    # Each output partition has a fixed overhead, so even a small table needs all cores.
    with temporary_setting(spark, _MIN_PARTITION_SIZE_SETTING, "1"):
        # Dynamic overwrite commits one partition at a time. New tables skip it and commit much faster.
        if exists(spark, root) or not create_folder_atomically(
            spark, root, write_new_table
        ):
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(root)

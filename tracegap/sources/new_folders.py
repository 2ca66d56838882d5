"""Write many small new partitions to a new or existing table on a mounted file system.

Without its native library, Hadoop spawns a process to set permissions on every directory, data file
and checksum file there. For a small session, that takes many times longer than writing the rows.
Here Spark still partitions and sorts the rows, but its tasks write the same layout through Arrow.
"""

import errno
import os
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count, isnotnull, struct
from pyspark.sql.types import IntegralType

from tracegap.operators.skew import join_by_group
from tracegap.sources import files, task_files
from tracegap.sources.scratch import materialize

# Spark's partition naming: the characters it percent-encodes, and its name for null or empty values.
PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1F"#%'*/:=?\[\\\]^{\x7F]"""
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

# Approximate number of bytes a task buffers before it flushes a row group.
ROW_GROUP_BYTES = 32 << 20

# Below this many new partitions, a separate write is not worth the overhead.
MIN_NEW_PARTITIONS = 32

# Parquet footer key from which Spark reads its own schema.
_SPARK_SCHEMA_METADATA_KEY = "org.apache.spark.sql.parquet.row.metadata"


def fill_folders(
    rows: DataFrame, root: str, folders: Sequence[str], file_rows: int | None = None
) -> None:
    """Write rows to ``root``, partitioned by the columns in ``folders``.

    Each Spark partition must already be sorted by ``folders``, and ``root`` must have no readers yet.
    File name order follows Spark partition and row order, with at most ``file_rows`` rows per file.
    Files stay hidden until their task succeeds, so failed or retried tasks add no extra rows.
    """
    spark = rows.sparkSession
    files.create_marker(spark, f"{root}/_SUCCESS")
    # Integers are cheaper to transfer uncast, and Arrow formats them the same way as Spark.
    non_integral_cols = [
        name
        for name in folders
        if not isinstance(rows.schema[name].dataType, IntegralType)
    ]
    string_casts = {name: col(name).cast("string") for name in non_integral_cols}
    metadata = {_SPARK_SCHEMA_METADATA_KEY: rows.drop(*folders).schema.json()}
    write = partial(
        _write_staging_files,
        task_files.resolve_arrow_uri(spark, root),
        [*folders],
        file_rows,
        metadata,
    )
    staged_df = rows.withColumns(string_casts).mapInArrow(
        write, "path string, hidden string, name string"
    )
    task_files.for_each_path(
        staged_df, root, partial(_commit_staged_file, uuid.uuid4())
    )


def write_new_partitions_separately(
    rows: DataFrame,
    partitions_df: DataFrame,
    root: str,
    write: Callable[[DataFrame, str], None],
) -> None:
    """Produce the same result as ``write(rows, root)``, bypassing the overwrite for new partitions.

    ``partitions_df`` holds the distinct partition values of ``rows``. New partitions are written to
    a staging table, then executors move each into place atomically. ``rows`` may be evaluated twice.
    """
    spark = rows.sparkSession
    partition_cols = partitions_df.columns
    exists_on_mount = files.is_mounted(spark, root) and files.exists(spark, root)
    if (
        not exists_on_mount
        or len(partitions_df.take(MIN_NEW_PARTITIONS)) < MIN_NEW_PARTITIONS
    ):
        return write(rows, root)
    partitions_df = materialize(_with_new_partition_path(partitions_df, root))
    total_count, new_count = partitions_df.agg(count("*"), count("path")).first()
    if new_count < MIN_NEW_PARTITIONS:
        return write(rows, root)

    new_partitions_df = partitions_df.where(isnotnull("path"))
    staging_dir = f"{root}/.draft-{uuid.uuid4().hex}"
    try:
        new_rows_df = join_by_group(
            rows, new_partitions_df.drop("path"), partition_cols, "left_semi"
        )
        write(new_rows_df if new_count < total_count else rows, staging_dir)
        move = partial(
            _move_if_absent,
            FileSystem.from_uri(task_files.resolve_arrow_uri(spark, root))[1],
        )
        task_files.for_each_path(
            new_partitions_df.select("path", col("path").alias("name")),
            staging_dir,
            move,
        )
        all_moved = (
            task_files.list_folders(new_partitions_df, staging_dir, "*").count() == 0
        )
    finally:
        files.remove_owned_path(spark, staging_dir)
    if not all_moved:
        # A concurrent job created one of the partitions, so fall back to the regular overwrite.
        write(rows, root)
    elif new_count < total_count:
        write(
            join_by_group(
                rows, new_partitions_df.drop("path"), partition_cols, "left_anti"
            ),
            root,
        )


def _with_new_partition_path(partitions_df: DataFrame, root: str) -> DataFrame:
    """Add a ``path`` column, set only for partitions that do not yet exist under ``root``.

    Null and empty strings share a directory but do not match in a join, so partitions with such
    values are never treated as new.
    """
    uri = task_files.resolve_arrow_uri(partitions_df.sparkSession, root)
    partition_cols = partitions_df.columns

    @arrow_udf("string")
    def get_new_partition_path(keys: pa.Array) -> pa.Array:
        fs, base_path = FileSystem.from_uri(uri)
        paths = (_path(key) if all(key.values()) else None for key in keys.to_pylist())

        def is_new(path: str) -> bool:
            return fs.get_file_info(f"{base_path}/{path}").type == FileType.NotFound

        return pa.array(
            [path if path and is_new(path) else None for path in paths], pa.string()
        )

    string_cols = [col(name).cast("string").alias(name) for name in partition_cols]
    return partitions_df.withColumn(
        "path", get_new_partition_path(struct(*string_cols))
    )


def _move_if_absent(root: str, fs: FileSystem, source: str, name: str) -> None:
    fs.create_dir(f"{root}/{name}".rpartition("/")[0])
    try:
        os.rename(source, f"{root}/{name}")
    except OSError as error:
        # An earlier attempt of this task may have moved the directory already.
        already_moved = error.errno == errno.ENOENT and os.path.isdir(f"{root}/{name}")
        if not already_moved and error.errno not in (errno.EEXIST, errno.ENOTEMPTY):
            raise


def _write_staging_files(
    uri: str,
    folders: list[str],
    file_rows: int | None,
    metadata: dict[str, str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    partition_id = TaskContext.get().partitionId()
    staged_files = []
    for (folder, file_number), slices in groupby(
        _split_batches_by_file(batches, folders, file_rows), itemgetter(0)
    ):
        temp_name = f".{uuid.uuid4().hex}.open"
        fs.create_dir(f"{root}/{folder}")
        with fs.open_output_stream(f"{root}/{folder}/{temp_name}") as sink:
            _write_parquet(sink, map(itemgetter(1), slices), metadata)
        staged_files.append(
            {
                "path": folder,
                "hidden": temp_name,
                "name": f"part-{partition_id:05d}-{file_number:09d}",
            }
        )
    if staged_files:
        yield pa.RecordBatch.from_pylist(staged_files)


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch], folders: list[str], file_rows: int | None
) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """Yield batch slices in row order, keyed by their output file's partition path and number."""
    current_folder = None
    file_number = 0
    rows_in_file = 0
    for batch in filter(len, batches):
        keys = {name: batch[name].cast(pa.string()).fill_null("") for name in folders}
        data_batch = batch.drop_columns(folders)
        key_changed = np.any(
            [pc.not_equal(key[1:], key[:-1]) for key in keys.values()], axis=0
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
        ):
            folder = _path({name: keys[name][start].as_py() for name in folders})
            while start < end:
                if folder != current_folder or rows_in_file == file_rows:
                    current_folder = folder
                    file_number = file_number + 1
                    rows_in_file = 0
                slice_length = (
                    min(end - start, file_rows - rows_in_file)
                    if file_rows
                    else end - start
                )
                yield (folder, file_number), data_batch.slice(start, slice_length)
                start, rows_in_file = start + slice_length, rows_in_file + slice_length


def _path(partition_spec: Mapping[str, str]) -> str:
    return "/".join(
        f"{name}={_escape_partition_value(value)}"
        for name, value in partition_spec.items()
    )


def _escape_partition_value(value: str) -> str:
    return (
        re.sub(PARTITION_ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", value)
        or DEFAULT_PARTITION_NAME
    )


def _write_parquet(
    sink: pa.NativeFile, batches: Iterator[pa.RecordBatch], metadata: dict[str, str]
) -> None:
    first_batch = next(batches)
    row_group = []
    buffered_bytes = 0
    with pq.ParquetWriter(
        sink, first_batch.schema, store_schema=False, write_page_checksum=True
    ) as writer:
        writer.add_key_value_metadata(metadata)
        for batch in chain([first_batch], batches):
            if buffered_bytes >= ROW_GROUP_BYTES:
                writer.write_table(pa.Table.from_batches(row_group))
                row_group, buffered_bytes = [], 0
            row_group.append(batch)
            buffered_bytes += batch.nbytes
        writer.write_table(pa.Table.from_batches(row_group))


def _commit_staged_file(
    write_id: uuid.UUID, fs: FileSystem, folder: str, hidden: str, name: str
) -> None:
    source = f"{folder}/{hidden}"
    target = f"{folder}/{name}-{write_id}.snappy.parquet"
    # An earlier attempt of this task may have moved the file already.
    if fs.get_file_info(source).is_file or not fs.get_file_info(target).is_file:
        fs.move(source, target)

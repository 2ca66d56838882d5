"""Write partitioned output in which each partition is globally sorted across files in name order.

Spark names a file by task number and its index within that task. A large partition is therefore
range-partitioned on the sort key across consecutive tasks. A small one is written by a single task
to avoid unnecessary files. Either way, rows are shuffled once.

Range partitioning needs a sampling pass, and its tasks are large enough to fill several files.
Large partitions are therefore split off first, so that the small ones incur neither cost.
"""

from collections.abc import Sequence
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64

from tracegap.functions.windows import asc_nulls_last_order
from tracegap.operators.sizing import repartition_by_size
from tracegap.session import temporary_setting
from tracegap.sources import files
from tracegap.sources.new_folders import fill_folders, write_new_partitions_separately
from tracegap.sources.scratch import materialize, temporary_steps

MAX_ROWS_PER_FILE = 1_000_000

# File names use five digits for the task and three for the file index, and sort incorrectly
# beyond those widths.
MAX_TASKS = 100_000
MAX_FILES_PER_TASK = 250
# Each task leaves one partially filled file. This minimum keeps those well below half of all files.
MIN_FILES_PER_TASK = 4

# With any lower limit, Spark recomputes the size of every column of an Arrow batch after each row.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_UNLIMITED_BATCH_BYTES = str(2**31 - 1)


def write_sorted_folders(
    rows: DataFrame,
    root: str,
    folders: Sequence[str],
    order: Sequence[str],
    file_rows: int = MAX_ROWS_PER_FILE,
    sizes: DataFrame | None = None,
) -> None:
    """Overwrite the partitions in ``rows``, sorting each by ``order`` (nulls last) across files.

    ``folders`` names the partition columns, and each file holds at most ``file_rows`` rows. The
    input is counted first, so materialize it if it is expensive to compute. To skip that pass,
    provide ``sizes`` with exactly one row per input partition and its ``count``.
    """
    if file_rows < 1:
        raise ValueError("a file must be allowed at least one row")
    sizes = (
        rows.groupBy(*folders).count()
        if sizes is None
        else sizes.select(*folders, "count")
    )
    if files.exists(rows.sparkSession, root):
        sizes = materialize(sizes)
    write_fn = partial(
        _write_sorted, sizes=sizes, folders=folders, order=order, file_rows=file_rows
    )
    write_new_partitions_separately(rows, sizes.select(*folders), root, write_fn)


def _write_sorted(
    rows: DataFrame,
    root: str,
    sizes: DataFrame,
    folders: Sequence[str],
    order: Sequence[str],
    file_rows: int,
) -> None:
    """Sort and write ``rows``, which may cover only some of the partitions listed in ``sizes``."""
    total_rows, max_partition_rows = (
        sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    avg_task_rows = total_rows // int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_task = max(
        min(avg_task_rows, MAX_ROWS_PER_FILE), MIN_FILES_PER_TASK * file_rows
    )
    rows_per_task = min(rows_per_task, MAX_FILES_PER_TASK * file_rows)

    with temporary_steps(rows.sparkSession):
        if max_partition_rows <= rows_per_task:
            repartitioned_df = _repartition_by_folder(rows, folders, total_rows)
        else:
            if total_rows > MAX_TASKS * MAX_FILES_PER_TASK * file_rows:
                raise ValueError(
                    "too many files for one write; allow more rows or take fewer folders"
                )
            oversized_partitions = sizes.where(col("count") > rows_per_task)
            small_df, large_df, large_row_count = _split_oversized_folders(
                rows, folders, oversized_partitions
            )
            num_tasks = min(max(ceil(large_row_count / rows_per_task), 1), MAX_TASKS)
            # Put the range partitions first, since only their file order depends on the task
            # number fitting in five digits.
            repartitioned_df = _repartition_by_key_range(
                large_df, [*folders, *order], num_tasks
            ).unionByName(
                _repartition_by_folder(small_df, folders, total_rows - large_row_count)
            )
        repartitioned_df = files.prevent_partition_constant_folding(
            repartitioned_df, folders
        )
        sorted_df = repartitioned_df.sortWithinPartitions(
            *folders, *asc_nulls_last_order(order)
        )
        write_fn = partial(
            _write_folders_in_row_batches, folders=folders, file_rows=file_rows
        )
        files.overwrite_partitions(
            sorted_df, root, folders, write_fn, maxRecordsPerFile=file_rows
        )


def _write_folders_in_row_batches(
    rows: DataFrame, root: str, folders: Sequence[str], file_rows: int
) -> None:
    """Run ``fill_folders`` with Arrow batches limited only by row count, as in a Parquet scan."""
    with temporary_setting(
        rows.sparkSession, _ARROW_BATCH_BYTES_KEY, _UNLIMITED_BATCH_BYTES
    ):
        fill_folders(rows, root, folders, file_rows)


def _split_oversized_folders(
    rows: DataFrame, folders: Sequence[str], oversized_partitions: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Return the rows of small partitions, the rows of oversized ones, and the latter's row count.

    The oversized rows are materialized with an added ``_source`` column. Each oversized partition
    fills at least one task, so there are few enough to broadcast. A hash collision only causes a
    small partition to be range-partitioned too.
    """
    partition_hash = xxhash64(*folders)
    oversized_hashes = broadcast(
        materialize(oversized_partitions.select(partition_hash.alias("_folder")))
    )
    small_df, large_df = (
        rows.join(oversized_hashes, partition_hash == oversized_hashes["_folder"], how)
        for how in ("left_anti", "left_semi")
    )
    # Use the source partition ID as a tiebreaker, so even heavily duplicated keys can be split.
    large_df = materialize(large_df.withColumn("_source", spark_partition_id()))
    return small_df, large_df, large_df.count()


def _repartition_by_folder(
    rows: DataFrame, folders: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition about ``row_count`` rows, keeping each output partition in a single task."""
    return repartition_by_size(rows.repartition(*folders), folders, row_count)


def _repartition_by_key_range(
    rows: DataFrame, keys: Sequence[str], num_tasks: int
) -> DataFrame:
    """Range-partition the oversized rows by ``keys``, using ``_source`` as a tiebreaker."""
    return rows.repartitionByRange(
        num_tasks, *asc_nulls_last_order([*keys, "_source"])
    ).drop("_source")

"""Parquet tables stored by session, in folders ``season=2024/round=01/session=Q``."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    format_string,
    isnotnull,
    lit,
    regexp_extract,
    split,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from tracegap.functions.text import zero_padded
from tracegap.keys import DEFAULT_SESSION_NAME, SESSION_KEY
from tracegap.operators.columns import within_bounds_of
from tracegap.operators.skew import join_by_group
from tracegap.sources import files, task_files
from tracegap.sources.new_folders import (
    DEFAULT_PARTITION_NAME,
    PARTITION_ESCAPE_PATTERN,
    fill_folders,
    write_new_partitions_separately,
)
from tracegap.sources.schemas import INT, STRING, fields
from tracegap.sources.scratch import materialize
from tracegap.sources.sorted_folders import MAX_ROWS_PER_FILE, write_sorted_folders
from tracegap.sources.tables import extend_schema
from tracegap.sources.task_files import entries, write_file

PARTITION_COLUMNS = ["season", "round", "session"]
PARTITION_PATTERNS = [f"{name}=*" for name in PARTITION_COLUMNS]
# Declare the round as a string, since partition type inference would read "01" as the integer 1.
PARTITION_FIELDS = fields(season=INT, round=STRING, session=STRING)

# Up to this many sessions are read by explicit path; above it, Spark lists the table and prunes.
MAX_EXPLICIT_PARTITIONS = 1000


def to_partition_columns(rows: DataFrame) -> DataFrame:
    """Replace the session key with the partition columns."""
    return rows.withColumns(
        {"round": zero_padded("round_number"), "session": col("session_name")}
    ).drop("round_number", "session_name")


def with_session_key(rows: DataFrame) -> DataFrame:
    """Derive the session key from the partition columns. Spark reads an empty name as null."""
    return rows.withColumns(
        {
            "round_number": col("round").cast("long"),
            "session_name": coalesce("session", lit("")),
        }
    )


def session_path_column() -> Column:
    """Build the partition path of a row's session, relative to the table root."""

    def escape_char(char: Column) -> Column:
        escape_sequence = concat(lit("%"), F.hex(char))
        return when(char.rlike(PARTITION_ESCAPE_PATTERN), escape_sequence).otherwise(
            char
        )

    escaped_name = array_join(transform(split("session_name", ""), escape_char), "")
    season_and_round = col("season"), zero_padded("round_number")
    session_value = when(col("session_name") != "", escaped_name).otherwise(
        DEFAULT_PARTITION_NAME
    )
    return format_string(
        "season=%s/round=%s/session=%s", *season_and_round, session_value
    ).alias("path")


def parse_session_key(path_col: str) -> list[Column]:
    """Parse the session key from a column of paths relative to the table root."""
    season, round_number, escaped_name = (
        regexp_extract(path_col, f"{name}=([^/]*)", 1) for name in PARTITION_COLUMNS
    )
    decoded_name = url_decode(F.replace(escaped_name, lit("+"), lit("%2B")))
    session_name = when(escaped_name == DEFAULT_PARTITION_NAME, "").otherwise(
        decoded_name
    )
    values = season.cast("int"), round_number.cast("long"), session_name
    return [value.alias(key) for value, key in zip(values, SESSION_KEY)]


class SessionTable:
    """A Parquet table that is partitioned and overwritten by session.

    ``schema`` includes the session key, which is stored only in the partition path. Each file is
    sorted by ``order``. Data is only overwritten, never deleted: a session that loses all its rows
    keeps zero-row files. Any Parquet reader therefore sees exactly the table's contents.
    Concurrent writes are safe as long as they target different sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.order = list(order)

    def exists(self) -> bool:
        """Return whether any session has ever been written."""
        return files.exists(self.spark, f"{self.root}/season=*")

    def sessions(self) -> DataFrame:
        """List the sessions that have a partition, even an empty one. Runs on the executors."""
        return self._folders().select(*parse_session_key("path"))

    def files(self, sessions_df: DataFrame | None = None) -> DataFrame:
        """List each file's ``path`` and ``size`` for the given sessions, or all. Runs on the executors."""
        partitions_df = (
            self._folders()
            if sessions_df is None
            else _distinct_session_paths(sessions_df)
        )
        return task_files.list_folders(partitions_df, self.root, "*").where(
            isnotnull("size")
        )

    def copy_to(self, root: str, sessions_df: DataFrame) -> None:
        """Copy the given sessions' files unchanged to a new table on the same file system."""
        task_files.copy_files(self.files(sessions_df), self.root, root)

    def scan(self) -> DataFrame:
        """Read all rows, with the ``round`` and ``session`` partition columns and the session key."""
        return self._scan(self._paths_of(None), self.schema)

    def read(
        self, sessions_df: DataFrame | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the given sessions, or all. Columns missing from a file are read as null."""
        schema, paths = schema or self.schema, self._paths_of(sessions_df)
        df = self._scan(paths, schema)
        if sessions_df is not None and paths == [self.root]:
            # Dynamic partition pruning needs the other join side to be filtered and known to be small.
            keys_df = materialize(sessions_df.select(*SESSION_KEY).distinct())
            in_bounds = within_bounds_of(keys_df, ["season", "round_number"])
            df = join_by_group(
                df.where(in_bounds), keys_df.where(in_bounds), SESSION_KEY, "left_semi"
            )
        return df.select(*[f"`{name}`" for name in schema.names])

    def stored_schema(self, sessions_df: DataFrame | None = None) -> StructType:
        """Return the declared schema, followed by any extra columns in the given sessions' files."""
        paths = self._paths_of(sessions_df)
        if not paths:
            return self.schema
        with files.limit_listing_parallelism(self.spark):
            merged_df = self.spark.read.options(
                basePath=self.root, mergeSchema=True
            ).parquet(*paths)
        return extend_schema(self.schema, merged_df.drop(*PARTITION_COLUMNS).schema)

    def read_session(
        self, season: int, round_number: int, session_name: str = DEFAULT_SESSION_NAME
    ) -> DataFrame:
        """Read one session, scanning only its partition."""
        return self.read(
            create_single_session_df(self.spark, season, round_number, session_name)
        )

    def write(self, rows: DataFrame) -> None:
        """Overwrite the partitions of the sessions present in ``rows``."""
        rows = to_partition_columns(rows)
        arrow_writer = partial(fill_folders, folders=PARTITION_COLUMNS)
        write = partial(
            files.write_folders,
            folders=PARTITION_COLUMNS,
            order=self.order,
            fill=arrow_writer,
        )
        write_new_partitions_separately(
            rows, rows.select(*PARTITION_COLUMNS).distinct(), self.root, write
        )

    def replace(self, sessions_df: DataFrame, rows: DataFrame) -> None:
        """Write ``rows`` and truncate any of the given sessions that are absent from them.

        ``rows`` must already be materialized.
        """
        if self.exists():
            self._empty(
                _distinct_session_paths(sessions_df).subtract(
                    _distinct_session_paths(rows)
                )
            )
        self.write(rows)

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``, which must already be materialized."""
        if self.exists():
            self._empty(self._folders().subtract(_distinct_session_paths(rows)))
        self.write(rows)

    def _folders(self) -> DataFrame:
        return task_files.list_tree(self.spark, self.root, PARTITION_PATTERNS).select(
            "path"
        )

    def _empty(self, folders: DataFrame) -> None:
        """Truncate partitions in one distributed pass, since a partitioned write skips empty ones."""
        task_files.for_each_path(folders, self.root, _truncate_parquet_files)

    def _paths_of(self, sessions_df: DataFrame | None) -> list[str]:
        """Return the sessions' existing partition paths, or the root for all or too many sessions."""
        if sessions_df is not None:
            path_rows = _distinct_session_paths(sessions_df).take(
                MAX_EXPLICIT_PARTITIONS + 1
            )
            if len(path_rows) <= MAX_EXPLICIT_PARTITIONS:
                return files.list_existing_paths(
                    self.spark, self.root, [row.path for row in path_rows]
                )
        return [self.root] if self.exists() else []

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        data_fields = [field for field in schema if field.name not in SESSION_KEY]
        read_schema = StructType([*data_fields, *PARTITION_FIELDS])
        if paths:
            with files.limit_listing_parallelism(self.spark):
                df = (
                    self.spark.read.schema(read_schema)
                    .option("basePath", self.root)
                    .parquet(*paths)
                )
        else:
            df = files.create_empty_df(self.spark, read_schema)
        return with_session_key(df)


class SortedSessionTable(SessionTable):
    """A session table whose rows are sorted across each partition's files, in file name order."""

    def write(
        self,
        rows: DataFrame,
        file_rows: int = MAX_ROWS_PER_FILE,
        sizes: DataFrame | None = None,
    ) -> None:
        """Overwrite the sessions present in ``rows``, with at most ``file_rows`` rows per file.

        Provide ``sizes``, the row ``count`` of exactly these sessions, to save a pass over the data.
        """
        rows = to_partition_columns(rows)
        sizes = None if sizes is None else to_partition_columns(sizes)
        write_sorted_folders(
            rows, self.root, PARTITION_COLUMNS, self.order, file_rows, sizes
        )


def create_single_session_df(
    spark: SparkSession,
    season: int,
    round_number: int,
    session_name: str = DEFAULT_SESSION_NAME,
) -> DataFrame:
    """Create a one-row DataFrame with the given session key."""
    key_cols = (
        lit(season).cast("int"),
        lit(round_number).cast("long"),
        lit(session_name),
    )
    return spark.range(1, numPartitions=1).select(*key_cols).toDF(*SESSION_KEY)


def _distinct_session_paths(rows: DataFrame) -> DataFrame:
    return rows.select(*SESSION_KEY).distinct().select(session_path_column())


def _truncate_parquet_files(fs: FileSystem, folder: str) -> None:
    for entry in entries(fs, folder, "*.parquet"):
        buffer = pa.BufferOutputStream()
        pq.write_table(pq.read_schema(entry.path, filesystem=fs).empty_table(), buffer)
        write_file(fs, entry.path, buffer.getvalue().to_pybytes())

"""Tables stored as immutable, numbered versions."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, suppress
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tracegap.operators.ranking import first_per_group
from tracegap.sources import files
from tracegap.sources.scratch import Step

# Every Nth changelog version is a full snapshot, so reads can skip all older versions.
SNAPSHOT_INTERVAL = 16
# Marker file for full snapshots written outside that schedule.
_WHOLE = "_WHOLE"


class VersionStore:
    """Directories ``version=1``, ``version=2``, ... under one root, safe for concurrent writers.

    A version is written to a temporary directory and committed by a rename, which fails if another
    writer has taken the number. Readers therefore never see partial writes, and version numbers are
    unique. The ``_latest`` file stores a hint of the highest version to avoid listing the history.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def exists(self) -> bool:
        """Return whether any committed version exists."""
        return any(self._newest_first(self.latest()))

    def current(self) -> str:
        """Return the path of the latest committed version."""
        for version in self._newest_first(self.latest()):
            return self.path(version)
        raise FileNotFoundError(f"no complete version under {self.root}")

    def latest(self) -> int:
        """Return the highest version number in use, or 0 if there is none."""
        version = self._hint()
        while files.exists(self.spark, self.path(version + 1)):
            version += 1
        return version

    def path(self, version: int) -> str:
        """Return the directory path of a version."""
        return f"{self.root}/version={version}"

    def add(self, write_fn: Callable[[str], None]) -> int:
        """Commit the output of ``write_fn`` as the next version and return its number.

        ``write_fn`` receives the directory to write to and is retried on conflict.
        """
        while not self.add_after(latest := self.latest(), write_fn):
            continue
        return latest + 1

    def add_after(self, latest: int, write_fn: Callable[[str], None]) -> bool:
        """Try to commit version ``latest + 1``. Return False if another writer has taken it."""

        def write_with_success_marker(folder: str) -> None:
            write_fn(folder)
            files.create_marker(self.spark, f"{folder}/_SUCCESS")

        if not files.create_folder_atomically(
            self.spark, self.path(latest + 1), write_with_success_marker
        ):
            return False
        fs, hint_path = files.resolve_path(self.spark, f"{self.root}/_latest")
        # Best effort: another writer may be updating the hint, and it may be stale or unreadable.
        with suppress(Py4JJavaError), closing(fs.create(hint_path, True)) as stream:
            stream.writeLong(latest + 1)
        return True

    def _newest_first(self, latest: int) -> Iterator[int]:
        for version in range(latest, 0, -1):
            if files.exists(self.spark, f"{self.path(version)}/_SUCCESS"):
                yield version

    def _hint(self) -> int:
        fs, hint_path = files.resolve_path(self.spark, f"{self.root}/_latest")
        if fs.exists(hint_path):
            # A writer may be overwriting the hint, or may have crashed while doing so.
            with suppress(Py4JJavaError), closing(fs.open(hint_path)) as stream:
                return stream.readLong()
        version_dirs = files.matching(self.spark, f"{self.root}/version=*")
        return max(
            (int(folder.rpartition("=")[2]) for folder in version_dirs), default=0
        )


class VersionedTable(VersionStore):
    """A Parquet table in which every version is a full snapshot."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType | None = None
    ):
        super().__init__(spark, root)
        self.schema = schema

    def write(self, rows: DataFrame, folders: Sequence[str] = ()) -> None:
        """Write ``rows`` as the next version, partitioned by the ``folders`` columns."""
        self.add(rows.write.partitionBy(*folders).parquet)

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self._reader().parquet(self.current())

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )


class KeyedChangelog(VersionStore):
    """A table with one row per key, stored as deltas with periodic full snapshots.

    With ``in_key_order``, every version is sorted by key, so a filter on the first key column can
    skip most of its data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str],
        *,
        in_key_order: bool = False,
    ):
        super().__init__(spark, root)
        self.schema = schema
        self.key = list(key)
        self._in_key_order = in_key_order

    def put(self, rows: DataFrame) -> None:
        """Atomically upsert ``rows`` by key."""
        self.update(lambda _: rows)

    def update(self, transform: Step) -> int:
        """Upsert the rows that ``transform`` derives from the table, and return the new version.

        Uses optimistic concurrency: if another writer commits first, ``transform`` is retried on
        the updated table. Concurrent updates are therefore serializable.
        """
        while True:
            current_df = self.read(latest := self.latest())
            rows = transform(current_df).select(*self.schema.names)
            if (latest + 1) % SNAPSHOT_INTERVAL == 0:
                rows = rows.unionByName(current_df.join(rows, self.key, "left_anti"))
            if self.add_after(latest, partial(self._write, rows)):
                return latest + 1

    def replace_all(self, rows: DataFrame) -> None:
        """Replace the table's contents by committing ``rows`` as a full snapshot."""

        def write_snapshot(folder: str) -> None:
            self._write(rows.select(*self.schema.names), folder)
            files.create_marker(self.spark, f"{folder}/{_WHOLE}")

        self.add(write_snapshot)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the latest row for each key, optionally as of a given version."""
        paths = []
        for version in self._newest_first(self.latest() if as_of is None else as_of):
            paths.append(path := self.path(version))
            if version % SNAPSHOT_INTERVAL == 0 or files.exists(
                self.spark, f"{path}/{_WHOLE}"
            ):
                break
        if not paths:
            return files.create_empty_df(self.spark, self.schema)
        changelog_df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.root)
            .parquet(*paths)
        )
        if len(paths) > 1:
            changelog_df = first_per_group(
                changelog_df, self.key, [col("version").cast("long").desc()]
            )
        return changelog_df.drop("version")

    def _write(self, rows: DataFrame, folder: str) -> None:
        (rows.orderBy(*self.key) if self._in_key_order else rows).write.parquet(folder)

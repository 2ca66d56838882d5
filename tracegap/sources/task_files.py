"""Distributed file listing and I/O on executors, using Arrow file systems.

Spark's built-in readers list all files on the driver, and its writers choose the file names. These
helpers offer more control by processing individual directories or files in parallel on executors.
"""

import hashlib
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from fnmatch import fnmatchcase
from functools import cache, partial

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from tracegap.sources import files

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Format of Hadoop's checksum sidecar files on local file systems: the magic bytes, and the size
# of the chunk that each CRC-32 covers.
CHECKSUM_MAGIC = b"crc\0"
CHECKSUM_CHUNK_BYTES = 512

_ENTRY_SCHEMA = pa.schema({"path": pa.string(), "size": pa.int64()})
_DIGEST_SCHEMA = pa.schema({"path": pa.string(), "digest": pa.string()})


def resolve_arrow_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that Arrow on any node resolves to the same location as Spark."""
    fs, hadoop_path = files.resolve_path(spark, path)
    scheme, _, rest = (
        fs.makeQualified(hadoop_path).toUri().toASCIIString().partition(":")
    )
    return f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def repartition_by_path(work: DataFrame) -> DataFrame:
    """Repartition by ``path`` to the default parallelism.

    Each row represents a file operation, so data size is not a useful measure of the workload.
    """
    return work.repartition(work.sparkSession.sparkContext.defaultParallelism, "path")


def list_tree(spark: SparkSession, root: str, patterns: Sequence[str]) -> DataFrame:
    """List the entries under ``root`` that match one glob pattern per directory level.

    Returns each entry's relative ``path`` and ``size`` (null for directories). Each level is listed
    on executors and repartitioned before the next, so a directory with many subdirectories does
    not cause skew. Hidden entries are skipped, as in Spark.
    """
    entries_df = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    uri = resolve_arrow_uri(spark, root)
    for depth, pattern in enumerate(patterns):
        dirs_df = (
            repartition_by_path(entries_df.where(isnull("size")))
            if depth
            else entries_df
        )
        entries_df = dirs_df.mapInArrow(
            partial(_list_level, uri, pattern), "path string, size long"
        )
    return entries_df


def list_folders(folders: DataFrame, root: str, pattern: str) -> DataFrame:
    """Like ``list_tree``, but list only the direct children of each ``path`` in ``folders``."""
    list_fn = partial(
        _list_level, resolve_arrow_uri(folders.sparkSession, root), pattern
    )
    return repartition_by_path(folders.select("path")).mapInArrow(
        list_fn, "path string, size long"
    )


def copy_files(paths_df: DataFrame, root: str, target: str) -> None:
    """Eagerly copy files from ``root`` to the same relative ``path`` under ``target``, on executors.

    Both locations must be on the same file system, which lets object stores copy server-side.
    """
    copy_fn = partial(_copy_file, resolve_arrow_uri(paths_df.sparkSession, target))
    for_each_path(paths_df.select("path", col("path").alias("name")), root, copy_fn)


def read_file_contents(paths_df: DataFrame, root: str) -> DataFrame:
    """Return the ``path`` and ``content`` of files under ``root``. Tasks load one file at a time."""
    read_fn = partial(
        _read_file_batches, resolve_arrow_uri(paths_df.sparkSession, root)
    )
    return repartition_by_path(paths_df.select("path")).mapInArrow(
        read_fn, "path string, content binary"
    )


def compute_file_digests(paths_df: DataFrame, root: str) -> DataFrame:
    """Return the ``path`` and SHA-256 ``digest`` (null if missing) of files under ``root``."""
    digest_fn = partial(
        _digest_file_batches, resolve_arrow_uri(paths_df.sparkSession, root)
    )
    return repartition_by_path(paths_df.select("path")).mapInArrow(
        digest_fn, "path string, digest string"
    )


def for_each_path(work: DataFrame, root: str, action: Callable[..., None]) -> None:
    """Eagerly call ``action`` for every row, on executors. The action must be idempotent.

    The first column is a ``path`` relative to ``root``. The action receives the file system, the
    full path and the values of any remaining columns.
    """
    apply_fn = partial(
        _apply_file_action, resolve_arrow_uri(work.sparkSession, root), action
    )
    repartition_by_path(work).mapInArrow(apply_fn, "done long").write.format(
        "noop"
    ).mode("append").save()


def entries(fs: FileSystem, folder: str, pattern: str = "*") -> list[FileInfo]:
    """List non-hidden entries in ``folder`` matching ``pattern``; empty if it does not exist."""
    all_entries = fs.get_file_info(FileSelector(folder, allow_not_found=True))
    visible = (
        entry for entry in all_entries if not entry.base_name.startswith(("_", "."))
    )
    return [entry for entry in visible if fnmatchcase(entry.base_name, pattern)]


@contextmanager
def replacing(fs: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Yield a temporary file and move it to ``path`` on success.

    A failed or retried task therefore never leaves a partial file at ``path``.
    """
    temp_path = _make_temp_path(path.rpartition("/")[0])
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, path)


def write_file(fs: FileSystem, path: str, content: bytes) -> None:
    """Write ``content`` to ``path`` and update its Hadoop checksum file if one exists."""
    with replacing(fs, path) as file:
        file.write(content)
    folder, _, name = path.rpartition("/")
    if fs.type_name == "local" and fs.get_file_info(f"{folder}/.{name}.crc").is_file:
        offsets = range(0, len(content), CHECKSUM_CHUNK_BYTES)
        crc_fields = [
            CHECKSUM_CHUNK_BYTES,
            *[
                zlib.crc32(content[offset : offset + CHECKSUM_CHUNK_BYTES])
                for offset in offsets
            ],
        ]
        with replacing(fs, f"{folder}/.{name}.crc") as file:
            file.write(
                CHECKSUM_MAGIC + struct.pack(f">{len(crc_fields)}I", *crc_fields)
            )


@cache
def _uri_to_path(uri: str) -> str:
    return FileSystem.from_uri(uri)[1]


def _copy_file(target_uri: str, fs: FileSystem, source: str, name: str) -> None:
    folder, _, base_name = f"{_uri_to_path(target_uri)}/{name}".rpartition("/")
    fs.create_dir(folder)
    fs.copy_file(source, temp_path := _make_temp_path(folder))
    fs.move(temp_path, f"{folder}/{base_name}")


def _make_temp_path(folder: str) -> str:
    return f"{folder}/.{uuid.uuid4().hex}.open"


def _list_level(
    uri: str, pattern: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        for folder in batch["path"].to_pylist():
            matches = entries(fs, f"{root}/{folder}", pattern)
            paths = [f"{folder}/{entry.base_name}".lstrip("/") for entry in matches]
            yield pa.record_batch(
                [paths, [entry.size for entry in matches]], _ENTRY_SCHEMA
            )


def _read_file_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        for path in batch["path"].to_pylist():
            with fs.open_input_file(f"{root}/{path}") as file:
                yield pa.record_batch({"path": [path], "content": [file.read()]})


def _digest_file_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)

    def compute_digest(path: str) -> str | None:
        try:
            with fs.open_input_file(f"{root}/{path}") as file:
                return hashlib.sha256(file.read()).hexdigest()
        except FileNotFoundError:
            return None

    for batch in batches:
        paths = batch["path"].to_pylist()
        yield pa.record_batch(
            [paths, [compute_digest(path) for path in paths]], _DIGEST_SCHEMA
        )


def _apply_file_action(
    uri: str, action: Callable[..., None], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        for path, *values in zip(*batch.to_pydict().values()):
            action(fs, f"{root}/{path}", *values)
        yield pa.record_batch({"done": [len(batch)]})

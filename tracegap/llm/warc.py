"""Write web pages to indexed WARC archives and read selected records back.

An archive is a folder with ``records/*.warc.gz`` in the WARC 1.1 format, one gzip member per
record, and a Parquet table ``index`` with the file, offset, length, URL and digest of each record.
Readers filter the index first, with any Spark condition or join. The selected byte ranges are then
sorted, and nearby ranges are coalesced into one read. Only files written by other tools need a full
scan, once, to build their index.

Writing the index commits the archive. Each file is renamed to its final, content-addressed name
only when complete, so a retried task overwrites its own output and a failed task leaves nothing in
the index.
"""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    isnotnull,
    length,
    lit,
    md5,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracegap.llm.expressions import utf8
from tracegap.llm.frames import sparse_lookup_join, store
from tracegap.operators.skew import join_by_group
from tracegap.sources import files
from tracegap.sources.task_files import resolve_arrow_uri

MEGABYTE = 1 << 20

# WARC 1.1 format constants, and the HTTP header that precedes each payload.
CRLF = "\r\n"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)

_BATCH_ROWS = 256
_SCAN_BYTES = MEGABYTE // 16
# WARC tools encode SHA-1 digests as either hex or base32.
_DIGEST_PATTERN = re.compile("(?i)sha1:(?:([0-9a-f]{40})|([a-z2-7]{32}))")


def write_archive(
    pages: DataFrame,
    root: str,
    *,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 256 * MEGABYTE,
    file_records: int = 100_000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    stored as a response and its duplicates as revisits. Files roll over at ``file_bytes`` or
    ``file_records``; the latter bounds the index entries a task buffers when records are tiny.
    ``root`` must be a new path on a file system that executors can access through PyArrow.

    Null html is written as an empty payload and a null URL as ``about:blank``. Spaces, tabs and
    line breaks in a URL are percent-encoded; the index keeps the original URL. Null ids sort first.
    Rows that tie for the largest id are all responses, and duplicate rows share a record id. Other
    columns are not stored.
    """
    spark = pages.sparkSession
    date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    records = _serialize_records(
        _deduplicate_payloads(pages, min_revisit_bytes), f"{date:%Y-%m-%dT%H:%M:%SZ}"
    )
    location_schema = StructType.fromDDL("file string, offset long, length long")
    index_schema = StructType([*records.drop("record").schema, *location_schema])
    write_partition = partial(
        _write_files,
        folder=_records_folder(spark, root),
        file_bytes=file_bytes,
        file_records=file_records,
        schema=to_arrow_schema(index_schema),
    )
    records.mapInArrow(write_partition, index_schema).write.parquet(f"{root}/index")
    return read_index(spark, root)


def index_files(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the index for ``root/records/*.warc.gz`` files produced by another tool.

    Each file is streamed by one task, a record at a time. All record types are indexed, with a null
    ``page_id``. A revisit has null ``payload_bytes``, and a digest only if it declares a SHA-1.
    Fails if a file is corrupt, truncated or not compressed per record, or if a record has no type
    or id. Header field names are case-insensitive, and record types are lowercased.
    """
    index_schema = StructType.fromDDL(
        "page_id long, url string, record_id string, record_type string, refers_to_record string,"
        " payload_digest string, payload_bytes long, file string, offset long, length long"
    )
    scan_partition = partial(
        _scan_files,
        folder=_records_folder(spark, root),
        schema=to_arrow_schema(index_schema),
    )
    index_df = (
        files.read_files(spark, f"{root}/records", [], "*.warc.gz")
        .select(substring_index("path", "/", -1).alias("file"))
        .mapInArrow(scan_partition, index_schema)
    )
    index_df.write.parquet(f"{root}/index")
    return read_index(spark, root)


def read_index(spark: SparkSession, root: str) -> DataFrame:
    """Read the index: each record's page, URL, ids, digest, ``file``, ``offset`` and ``length``."""
    return spark.read.parquet(f"{root}/index")


def read_records(
    selection: DataFrame,
    root: str,
    *,
    max_gap: int = MEGABYTE // 16,
    max_read: int = 4 * MEGABYTE,
) -> DataFrame:
    """Fetch the records referenced by the index rows in ``selection``.

    Returns ``page_id`` and ``url`` from the index, and from the record ``record_id``,
    ``record_type``, ``refers_to_record``, ``payload_digest``, the full ``header`` and the
    ``payload``, which is empty for revisits. Records at most ``max_gap`` bytes apart share a read
    of up to ``max_read`` bytes. Fails if a record is corrupt or does not match its index entry.
    """
    entries_df = selection.select(
        "page_id", "url", "record_id", "file", "offset", "length"
    )
    content_schema = StructType.fromDDL(
        "header string, payload binary, record_type string, refers_to_record string,"
        " payload_digest string"
    )
    output_schema = StructType(
        [*entries_df.select("page_id", "url", "record_id").schema, *content_schema]
    )
    read_partition = partial(
        _read_ranges,
        folder=_records_folder(selection.sparkSession, root),
        max_gap=max_gap,
        max_read=max_read,
        schema=to_arrow_schema(output_schema),
    )
    # Index rows are far smaller than their records, so AQE must not coalesce these partitions.
    num_partitions = int(
        selection.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        entries_df.repartition(num_partitions, "file", floor(col("offset") / max_read))
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, output_schema)
    )


def read_pages(selection: DataFrame, root: str) -> DataFrame:
    """Fetch records like ``read_records``, resolving each revisit to its response's payload.

    Returns ``page_id``, ``url``, ``record_type``, ``payload`` and ``refers_to``, the page id of the
    response. The response need not be in ``selection`` and is fetched once for all its revisits.
    A revisit that references no response in this archive has a null payload.
    """
    is_revisit = col("record_type") == "revisit"
    referenced_ids = selection.where(is_revisit).select(
        col("refers_to_record").alias("record_id")
    )
    referenced_entries = (
        read_index(selection.sparkSession, root)
        .join(referenced_ids.distinct(), "record_id", "left_semi")
        .dropDuplicates(["record_id"])
    )
    originals = read_records(referenced_entries, root).select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        "payload",
    )
    revisits = read_records(selection.where(is_revisit), root).drop("payload")
    return (
        read_records(selection.where(~is_revisit), root)
        .unionByName(
            join_by_group(revisits, originals, ["refers_to_record"], "left"),
            allowMissingColumns=True,
        )
        .select("page_id", "url", "record_type", "refers_to", "payload")
    )


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[list[dict]]:
    """Group one file's index entries, sorted by offset, so that each group takes a single read."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["offset"] - _end_offset(group[-1]) > max_gap
            or _end_offset(entry) - group[0]["offset"] > max_read
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload`` and, for revisits, the ``original`` page id and URL."""
    payloads = pages.select("page_id", "url", utf8("html").alias("payload"))
    # The WARC digest is SHA-1, which is vulnerable to collisions, so deduplicate on SHA-256.
    content_hash = unhex(sha2("payload", 256))
    originals = store(
        payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy(content_hash.alias("content"))
        .agg(F.max(struct("page_id", "url")).alias("page"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .select("content", "page")
    )
    is_other_page = ~col("found.page.page_id").eqNullSafe(col("page_id"))
    return sparse_lookup_join(
        payloads, originals, {"content": content_hash}, "found"
    ).select(
        *payloads.columns, when(is_other_page, col("found.page")).alias("original")
    )


def _serialize_records(pages: DataFrame, date: str) -> DataFrame:
    """Return the index columns and the serialized WARC ``record`` for each page."""
    is_revisit = isnotnull("original")
    http_header = concat(
        lit(HTTP_HEADER_PREFIX), length("payload"), lit(2 * CRLF)
    ).cast("binary")
    records = pages.withColumn("payload_digest", sha1("payload")).withColumns(
        {
            "record_id": _record_id(col("page_id"), col("url")),
            "record_type": when(is_revisit, "revisit").otherwise("response"),
            "refers_to_record": when(
                is_revisit, _record_id(col("original.page_id"), col("original.url"))
            ),
            "block": when(is_revisit, http_header).otherwise(
                concat(http_header, "payload")
            ),
        }
    )
    fields = {
        "WARC-Type": col("record_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": _target_uri(col("url")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": col("refers_to_record"),
        "WARC-Refers-To-Target-URI": when(is_revisit, _target_uri(col("original.url"))),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "WARC-Payload-Digest": concat(lit("sha1:"), "payload_digest"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length("block"),
    }
    # Fields with a null value are omitted from the header.
    lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    header = concat_ws(CRLF, lit("WARC/1.1"), *lines).cast("binary")
    return records.select(
        "page_id",
        "url",
        "record_id",
        "record_type",
        "refers_to_record",
        "payload_digest",
        length("payload").cast("long").alias("payload_bytes"),
        concat(header, lit(BLANK_LINE), "block", lit(BLANK_LINE)).alias("record"),
    )


def _record_id(page_id: Column, url: Column) -> Column:
    """Build a name-based UUID, so that a revisit can derive its response's id without a lookup."""
    name = concat_ws(
        " ", col("payload_digest"), _target_uri(url), page_id.cast("string")
    )
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    target = coalesce(url, lit("about:blank"))
    for character in " \t\r\n":
        target = replace(target, lit(character), lit(f"%{ord(character):02X}"))
    return target


def _records_folder(spark: SparkSession, root: str) -> str:
    return resolve_arrow_uri(spark, f"{root}/records")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    file_bytes: int,
    file_records: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    rows = _iter_rows(batches)
    partition_id = TaskContext.get().partitionId()
    for file_number, first_row in enumerate(rows):
        fs.create_dir(path)
        temp_path = f"{path}/.{uuid.uuid4().hex}.open"
        entries, content_hash = [], hashlib.sha256()
        with fs.open_output_stream(temp_path) as file:
            for row in chain([first_row], rows):
                member = gzip.compress(row.pop("record"), compresslevel=6, mtime=0)
                entries.append({**row, "offset": file.tell(), "length": len(member)})
                file.write(member)
                content_hash.update(member)
                if file.tell() >= file_bytes or len(entries) >= file_records:
                    break
        name = f"{partition_id:06d}-{file_number:03d}-{content_hash.hexdigest()[:16]}.warc.gz"
        fs.move(temp_path, f"{path}/{name}")
        yield pa.RecordBatch.from_pylist(
            [{**entry, "file": name} for entry in entries], schema
        )


def _read_ranges(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    max_gap: int,
    max_read: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    for name, entries in groupby(_iter_rows(batches), itemgetter("file")):
        with fs.open_input_file(f"{path}/{name}") as file:
            for group in coalesce_ranges(entries, max_gap, max_read):
                start = group[0]["offset"]
                data = file.read_at(_end_offset(group[-1]) - start, start)
                records = [
                    _parse_member(data[e["offset"] - start : _end_offset(e) - start], e)
                    for e in group
                ]
                yield pa.RecordBatch.from_pylist(records, schema)


def _scan_files(
    batches: Iterator[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    for name in map(itemgetter("file"), _iter_rows(batches)):
        with fs.open_input_file(f"{path}/{name}") as file:
            entries = _iter_index_entries(file, name)
            while batch := list(islice(entries, _BATCH_ROWS)):
                yield pa.RecordBatch.from_pylist(batch, schema)


def _iter_index_entries(file: pa.NativeFile, name: str) -> Iterator[dict]:
    """Yield the location, header and digest of each gzip member in a file."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(wbits=31)
        parts = []
        try:
            while not decompressor.eof:
                if not (chunk := buffer or file.read(_SCAN_BYTES)):
                    raise ValueError("the file is cut off")
                parts.append(decompressor.decompress(chunk))
                buffer = decompressor.unused_data
            entry = _build_index_entry(b"".join(parts))
        except (zlib.error, ValueError) as error:
            raise ValueError(
                f"damaged record in {name} at byte {offset}: {error}"
            ) from error
        end = file.tell() - len(buffer)
        yield {**entry, "file": name, "offset": offset, "length": end - offset}
        offset = end


def _build_index_entry(record: bytes) -> dict:
    """Build the index entry for a record, excluding its file, offset and length."""
    entry = _parse_record_content(record)
    payload = entry.pop("payload")
    if entry["record_type"] == "revisit":
        return entry
    digest = hashlib.sha1(payload).hexdigest()
    return {**entry, "payload_digest": digest, "payload_bytes": len(payload)}


def _parse_record_content(record: bytes) -> dict:
    """Parse a record's header fields and payload (the content block without any HTTP header)."""
    raw_header, _, rest = record.partition(BLANK_LINE)
    header = raw_header.decode(errors="replace")
    block = rest.removesuffix(BLANK_LINE)
    # Unfold headers: a line that starts with a space or tab continues the previous line.
    lines = [
        line.partition(":")
        for line in re.sub(r"\r\n[ \t]+", " ", header).split(CRLF)[1:]
    ]
    fields = {name.strip().lower(): value.strip(" \t") for name, _, value in lines}
    if int(fields.get("content-length", -1)) != len(block):
        raise ValueError("the gzip member is not exactly one record")
    if not (fields.get("warc-type") and fields.get("warc-record-id")):
        raise ValueError("the record has no type or no id")
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    return {
        "url": (
            fields["warc-target-uri"].strip("<>")
            if "warc-target-uri" in fields
            else None
        ),
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"].lower(),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": _parse_sha1(fields.get("warc-payload-digest", "")),
        "header": header,
        "payload": block.partition(BLANK_LINE)[2] if is_http else block,
    }


def _parse_sha1(field: str) -> str | None:
    if not (match := _DIGEST_PATTERN.fullmatch(field)):
        return None
    decode = base64.b16decode if match[1] else base64.b32decode
    return decode(match[1] or match[2], casefold=True).hex()


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _parse_member(member: bytes, entry: dict) -> dict:
    location = f"{entry['file']} at byte {entry['offset']}"
    try:
        content = _parse_record_content(zlib.decompress(member, wbits=31))
    except (zlib.error, ValueError) as error:
        raise ValueError(f"damaged record in {location}") from error
    if content["record_id"] != entry["record_id"]:
        raise ValueError(f"the index does not match the record in {location}")
    return {**content, **entry}

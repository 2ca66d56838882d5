"""Deduplicate long byte substrings across a corpus using suffix arrays.

A *window* is a fixed number of consecutive bytes in one text. In a suffix array, the occurrences of
a window are adjacent entries with a common prefix at least that long. Only the earliest is kept.

A single suffix array over the whole corpus is infeasible and unnecessary. Texts are split into
overlapping pieces so that identical windows fall in pieces with the same anchor (see ``anchors``).
Spark partitions the pieces by anchor, and each task indexes collections of them column by column
(see ``bwt``). Three optimizations reduce work and skew without missing any repeat:

* identical pieces are deduplicated before the shuffle, keeping the earliest;
* pieces with a unique anchor skip indexing, as there is nothing to compare them with;
* pieces with a hot anchor are split into shorter pieces, which have longer anchors.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    greatest,
    least,
    length,
    lit,
    octet_length,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tracegap.llm.expressions import utf8
from tracegap.llm.frames import (
    lookup_join,
    unique_column_name,
    sparse_lookup_join,
    store,
)
from tracegap.llm.kernels import (
    span_coverage_mask,
    apply_per_document,
    rebatch_by_group,
)
from tracegap.llm.suffixes.anchors import count_anchor_positions, split_into_pieces
from tracegap.llm.suffixes.bwt import CollectionIndex, index_collection
from tracegap.operators.columns import union_all
from tracegap.operators.sieve import bloom_prefilter_single_pass
from tracegap.sources.scratch import apply_steps_with_checkpoints, new_scratch_path
from tracegap.sources.task_files import resolve_arrow_uri

# Start a new collection once the current one has this many pieces.
COLLECTION_PIECES = 8192
# An anchor with more distinct pieces than this is treated as a hot key.
HOT_ANCHOR_THRESHOLD = 512
# Maximum windows per piece after the first and second split of a hot anchor's pieces.
DEDUP_PIECE_WINDOWS = (8, 1)

_DOCUMENT_KEY = ["doc_id", "version"]
_ORIGIN_KEY = [*_DOCUMENT_KEY, "start"]
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeats(
    documents: DataFrame, window: int = 100, *, crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove each byte covered by a ``window``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Substrings are compared on the original input and never span documents. Adds ``n_bytes``,
    ``n_removed``, the ``removed`` spans as end-exclusive byte offsets, and the remaining
    ``kept_bytes``. ``text`` is replaced by the decoded ``kept_bytes``, dropping partial characters.

    Null, empty and short texts are unchanged. Null ids sort first. Rows with the same id and text
    count as one document and all get the same result; different texts with the same id are ordered
    by hash. Long texts are scanned for anchors in blocks, using a few times their size in memory.
    The portion that may contain repeats needs about fifteen times its own size.
    """
    lookup_col = unique_column_name(documents, "found")
    repeats = find_repeats(documents, window, crowd=crowd)
    joined = sparse_lookup_join(documents, repeats, _document_key_columns(), lookup_col)
    spans = col(lookup_col)["removed"]
    content = utf8("text")
    udf_args = when(spans.isNotNull(), content), spans["start"], spans["end"]
    removed = coalesce(spans, array().cast(_SPANS_TYPE))
    return joined.withColumns(
        {
            "n_bytes": length(content).cast("long"),
            "n_removed": aggregate(
                removed,
                lit(0).cast("long"),
                lambda acc, span: acc + span["end"] - span["start"],
            ),
            "removed": removed,
            "kept_bytes": coalesce(
                apply_per_document(_remove_byte_spans, "binary", *udf_args), content
            ),
            "text": coalesce(
                apply_per_document(_remove_spans_and_decode, "string", *udf_args),
                "text",
            ),
        }
    ).drop(lookup_col)


def find_repeats(
    documents: DataFrame, window: int = 100, *, crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Return the ``removed`` spans for each ``doc_id`` and ``version`` (text hash) with repeats."""
    if not 1 <= window < 1 << 16:
        raise ValueError("window must be between 1 and 65,535 bytes")
    texts = documents.where(octet_length("text") >= window).select(
        *[value.alias(name) for name, value in _document_key_columns().items()],
        utf8("text").alias("content"),
    )
    steps = [
        partial(_find_candidates, window=window),
        partial(_verify_candidates, texts=texts, window=window, crowd=crowd),
    ]
    return apply_steps_with_checkpoints(texts, steps, store).where(
        F.size("removed") > 0
    )


def _document_key_columns() -> dict[str, Column]:
    return {"doc_id": col("doc_id"), "version": xxhash64("text")}


def _find_candidates(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's piece locations (``places``) whose anchor occurs more than once."""
    # Storing a document's values as packed binary is many times faster than one row per piece.
    packed_schema = _schema_with_document_key(texts, "anchor binary, place binary")
    packed_pieces = store(
        texts.mapInArrow(partial(_compute_piece_batches, window), packed_schema)
    )
    anchors = packed_pieces.select("anchor").mapInArrow(_explode_anchors, "anchor long")
    pieces = packed_pieces.mapInArrow(
        _explode_pieces, _schema_with_document_key(texts, "anchor long, place long")
    )
    shared_anchors = store(
        anchors.groupBy("anchor").count().where(col("count") > 1).select("anchor")
    )
    return (
        _filter_by_anchors(pieces, shared_anchors)
        .groupBy(*_DOCUMENT_KEY)
        .agg(sort_array(collect_set("place")).alias("places"))
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, window: int, crowd: int
) -> DataFrame:
    """Return the byte spans covered by candidate windows that are not first occurrences."""
    join_keys = {name: col(name) for name in _DOCUMENT_KEY}
    pieces = (
        sparse_lookup_join(texts, candidates, join_keys, "suspect", "inner")
        .select(*_DOCUMENT_KEY, "content", "suspect.places")
        .mapInArrow(
            partial(_extract_piece_bytes, window),
            _schema_with_document_key(texts, "start int, lead int, piece binary"),
        )
    )
    location = shiftleft(col("start").cast("long"), 32) + shiftleft("windows", 16)
    first_occurrences = (
        _find_first_occurrences(pieces, window, crowd)
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_list(location).alias("places"))
    )
    return (
        lookup_join(candidates, first_occurrences, join_keys, "first")
        .withColumn("places", concat("places", coalesce("first.places", array())))
        .drop("first")
        .mapInArrow(
            partial(_compute_removed_spans, window),
            _schema_with_document_key(texts, f"removed {_SPANS_TYPE}"),
        )
    )


def _find_first_occurrences(pieces: DataFrame, window: int, crowd: int) -> DataFrame:
    """Return runs of windows with no earlier occurrence, as a ``start`` and a ``windows`` count."""
    spark = pieces.sparkSession
    num_positions = count_anchor_positions(window)
    results = []
    index_partition = partial(
        _index_collections,
        window,
        resolve_arrow_uri(spark, new_scratch_path(spark, "suffixes")),
    )
    for max_windows in (
        num_positions,
        *[size for size in DEDUP_PIECE_WINDOWS if size < num_positions],
    ):
        distinct_pieces = store(_split_and_deduplicate(pieces, window, max_windows))
        shared_anchors = store(
            distinct_pieces.groupBy("anchor").count().where(col("count") > 1)
        )
        is_hot = (col("count") > crowd) & lit(max_windows > 1)
        singletons = distinct_pieces.join(shared_anchors, "anchor", "left_anti").select(
            *_ORIGIN_KEY, "windows"
        )
        indexed = (
            _filter_by_anchors(distinct_pieces, shared_anchors.where(~is_hot))
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(index_partition, singletons.schema)
        )
        results.append(store(singletons.union(indexed)))
        if shared_anchors.where(is_hot).isEmpty():
            break
        pieces = _filter_by_anchors(distinct_pieces, shared_anchors.where(is_hot))
    return union_all(results)


def _split_and_deduplicate(
    pieces: DataFrame, window: int, max_windows: int
) -> DataFrame:
    """Split pieces to at most ``max_windows`` windows and deduplicate, keeping the earliest.

    Windows are bucketed by how far they start before their original anchor. All windows in a
    bucket share a substring around that anchor, and its hash becomes the new ``anchor``.
    """
    lead = col("lead")
    bucket_start = col("nearest")
    last_lead = lead - (length("piece") - window)
    buckets = sequence(last_lead - last_lead % max_windows, lead, lit(max_windows))
    new_lead = least(lead, bucket_start + max_windows - 1)
    num_windows = new_lead - greatest(last_lead, bucket_start) + 1
    anchor_bytes = substring("piece", lead - bucket_start + 1, window - max_windows + 1)
    return (
        pieces.withColumn("nearest", explode(buckets))
        .groupBy(
            xxhash64(anchor_bytes, bucket_start).alias("anchor"),
            substring("piece", lead - new_lead + 1, num_windows + window - 1).alias(
                "piece"
            ),
            new_lead.alias("lead"),
            num_windows.alias("windows"),
        )
        .agg(
            F.min(
                struct(*_DOCUMENT_KEY, (col("start") + lead - new_lead).alias("start"))
            ).alias("origin")
        )
        .select("anchor", "piece", "lead", "windows", "origin.*")
    )


def _filter_by_anchors(pieces: DataFrame, anchor_groups: DataFrame) -> DataFrame:
    anchors = anchor_groups.select("anchor")
    return bloom_prefilter_single_pass(pieces, anchors).join(
        anchors, "anchor", "left_semi"
    )


def _schema_with_document_key(texts: DataFrame, columns_ddl: str) -> StructType:
    return StructType(
        [*texts.select(*_DOCUMENT_KEY).schema, *StructType.fromDDL(columns_ddl)]
    )


def _unpack_locations(
    locations: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack int64 piece locations into start, window count and anchor offset (``lead``)."""
    return locations >> 32, locations >> 16 & 0xFFFF, locations & 0xFFFF


def _batch_with_document_key(
    batch: pa.RecordBatch, counts: ArrayLike, **columns: pa.Array
) -> pa.RecordBatch:
    """Build a batch of ``columns``, prepending each document's key repeated ``counts`` times."""
    doc_keys = batch.select(_DOCUMENT_KEY).take(
        np.repeat(np.arange(len(batch)), counts)
    )
    return pa.record_batch(
        [*doc_keys.columns, *columns.values()], [*_DOCUMENT_KEY, *columns]
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).to_batches(max_chunksize=256)


def _compute_piece_batches(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        doc_pieces = [
            split_into_pieces(content.as_py(), window) for content in batch["content"]
        ]
        anchors = pa.array([pieces.anchor.tobytes() for pieces in doc_pieces])
        locations = pa.array(
            [(p.start << 32 | p.windows << 16 | p.lead).tobytes() for p in doc_pieces]
        )
        doc_keys = batch.select(_DOCUMENT_KEY)
        yield doc_keys.append_column("anchor", anchors).append_column(
            "place", locations
        )


def _unpack_int64(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.int64)


def _explode_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        yield pa.record_batch({"anchor": _unpack_int64(batch["anchor"])})


def _explode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        counts = pc.binary_length(batch["place"]).to_numpy() // 8
        anchors = _unpack_int64(batch["anchor"])
        locations = _unpack_int64(batch["place"])
        yield _batch_with_document_key(batch, counts, anchor=anchors, place=locations)


def _extract_piece_bytes(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes at each document's ``places``, keeping the first of any duplicate pieces."""
    for batch in _split_batches(batches):
        counts, pieces, origins = [], [], []
        for content, locations in zip(batch["content"].to_pylist(), batch["places"]):
            first_seen: dict[bytes, tuple[int, int]] = {}
            fields = _unpack_locations(locations.values.to_numpy())
            for start, num_windows, lead in zip(*[field.tolist() for field in fields]):
                first_seen.setdefault(
                    content[start : start + num_windows + window - 1], (start, lead)
                )
            counts.append(len(first_seen))
            pieces += first_seen
            origins += first_seen.values()
        start, lead = np.array(origins, np.int32).T
        yield _batch_with_document_key(
            batch, counts, start=start, lead=lead, piece=pa.array(pieces, pa.binary())
        )


def _index_collections(
    window: int, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each collection of pieces and yield its runs of first occurrences.

    Pieces are concatenated in corpus order, so the smallest offset is the earliest occurrence.
    """
    filesystem, path = FileSystem.from_uri(folder)
    for pieces in rebatch_by_group(batches, "anchor", COLLECTION_PIECES):
        sort_order = pc.sort_indices(
            pieces,
            [(name, "ascending") for name in _ORIGIN_KEY],
            null_placement="at_start",
        )
        pieces = pieces.take(sort_order)
        strings = pieces["piece"].to_pylist()
        offsets = np.cumsum([0, *map(len, strings)])
        keep_mask = span_coverage_mask(
            offsets[-1], offsets[:-1], offsets[1:] - window + 1
        )
        with index_collection(strings, filesystem, path) as index:
            keep_mask[_find_later_occurrences(index, window)] = False

        first_offsets = np.flatnonzero(keep_mask)
        piece_indices = offsets.searchsorted(first_offsets, "right") - 1
        run_starts = np.flatnonzero(
            np.diff(first_offsets + piece_indices, prepend=-2) != 1
        )
        doc_offsets = (
            first_offsets[run_starts]
            + (pieces["start"].to_numpy() - offsets[:-1])[piece_indices[run_starts]]
        )
        yield from (
            pieces.select(_DOCUMENT_KEY)
            .take(piece_indices[run_starts])
            .append_column("start", pa.array(doc_offsets, pa.int32()))
            .append_column(
                "windows",
                pa.array(np.diff(run_starts, append=len(first_offsets)), pa.int32()),
            )
            .to_batches()
        )


def _find_later_occurrences(index: CollectionIndex, window: int) -> np.ndarray:
    """Return all but the smallest start in each run of suffixes sharing ``window`` symbols."""
    matches_previous = np.concatenate(
        [entries.shared >= window for entries in index.entries()]
    )
    ranks = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
    starts = index.starts(ranks)
    is_run_start = ~matches_previous[ranks]
    min_starts = np.minimum.reduceat(starts, np.flatnonzero(is_run_start))
    return starts[starts > min_starts[is_run_start.cumsum() - 1]]


def _compute_removed_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        spans = [_find_repeat_spans(locations, window) for locations in batch["places"]]
        offsets = np.cumsum([0, *[len(starts) for starts, _ in spans]])
        flat_spans = pa.StructArray.from_arrays(
            map(np.concatenate, zip(*spans)), ["start", "end"]
        )
        removed = pa.ListArray.from_arrays(offsets, flat_spans)
        yield batch.select(_DOCUMENT_KEY).append_column("removed", removed)


def _find_repeat_spans(
    locations: pa.ListScalar, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte spans to remove, given the locations of candidates and first occurrences.

    First occurrences are a subset of the candidates, so a window is a repeat if it is covered by an
    odd number of locations.
    """
    start, num_windows, _ = _unpack_locations(locations.values.to_numpy())
    starts, ends = (
        np.sort(np.concatenate((start, start + num_windows))).reshape(-1, 2).T
    )
    starts, ends = starts[starts < ends], ends[starts < ends] + window - 1
    is_span_start = starts > np.concatenate(([-1], ends))[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _remove_byte_spans(
    content: bytes | None, starts: list[int], ends: list[int]
) -> bytes | None:
    if content is None:
        return None
    return b"".join(content[a:b] for a, b in zip([0, *ends], [*starts, len(content)]))


def _remove_spans_and_decode(
    content: bytes | None, starts: list[int], ends: list[int]
) -> str | None:
    return (
        None
        if content is None
        else _remove_byte_spans(content, starts, ends).decode(errors="ignore")
    )

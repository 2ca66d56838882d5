"""Deduplicate long repeated passages by compacting the corpus's De Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1 words. A repeated
passage is a path of repeated edges, and is processed as one unit until it branches:

1. *Candidate segments.* A window can repeat only if its minimizer, the smallest hash among its
   short shingles, also repeats (Roberts et al., 2004). Counting minimizers, about one per 18
   windows, selects the text segments that may contain a repeat, with no false negatives. Identical
   segments are deduplicated.
2. *Edges.* The windows of each segment are counted, along with their successor edges.
3. *Compaction.* A join links each repeated edge to its successor if the two always occur together.
   Edges without an incoming or outgoing link are the heads and tails of nonbranching paths, and a
   join with their positions gives every occurrence of every path (Minkin et al., 2017).
4. *Verification.* The words at those positions are read again. An occurrence is a repeat only if
   its SHA-256 matches that of a source in an earlier document, so 64-bit hash collisions never
   cause text to be removed.

Frequent shingles, edges and paths are only aggregated and joined. Every collected list is bounded
by a single document.
"""

from functools import partial
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    first,
    flatten,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tracegap.llm.expressions import utf8
from tracegap.llm.frames import (
    unique_column_name,
    sparse_lookup_join,
    store,
    flatten_struct,
)
from tracegap.llm.kernels import (
    span_coverage_mask,
    apply_per_document,
    find_true_runs,
    shingle_hashes,
    word_offsets,
)
from tracegap.operators.sieve import Sieve
from tracegap.operators.skew import join_by_group, with_group_totals

DIGEST_BYTES = 16

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def remove_repeats(documents: DataFrame, *, window: int = 50) -> DataFrame:
    """Remove from ``text`` each word in a window that also occurs in a document with a smaller id.

    A window is ``window`` consecutive words, compared without normalization on the original input.
    Each word is removed with its trailing whitespace; the rest of the text is unchanged.
    ``n_removed`` counts the removed words. ``repeats`` lists the spans as end-exclusive word
    offsets, with the ``source_id`` and ``source_word`` of their first occurrence. Spans may overlap.

    Null texts stay null. Repeats within a document, or among rows that share the smallest id, are
    kept. Rows with a null id are neither modified nor used as a source.
    """
    if window < 1:
        raise ValueError("window must be positive")
    lookup_col = unique_column_name(documents, "found")
    result_col = unique_column_name(documents, "cut")
    join_keys = {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}
    joined = sparse_lookup_join(
        documents, find_repeats(documents, window), join_keys, lookup_col
    )
    repeats = coalesce(col(lookup_col)["repeats"], array())
    deduplicated = apply_per_document(
        _remove_word_spans,
        "struct<text: binary, n_removed: long>",
        col("text").cast("binary"),
        repeats["first_word"],
        repeats["end_word"],
    )
    result = flatten_struct(
        joined.withColumns({result_col: deduplicated, "repeats": repeats}).drop(
            lookup_col
        ),
        result_col,
    )
    return result.withColumn("text", col("text").cast("string"))


def find_repeats(documents: DataFrame, window: int) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``repeats`` for documents that repeat earlier ones."""
    texts = documents.select("doc_id", "text").where(
        isnotnull("doc_id") & isnotnull("text")
    )
    candidates = store(_find_candidate_segments(texts, window))
    segments = store(
        candidates.groupBy("content")
        .agg(
            first("words").alias("words"),
            count("*").alias("copies"),
            F.min(struct("doc_id", "offset")).alias("earliest"),
        )
        .withColumn("stretch", monotonically_increasing_id())
    )
    edge_occurrences = _explode_windows(segments, window)
    paths = _find_path_occurrences(
        segments, edge_occurrences, store(find_path_endpoints(edge_occurrences)), window
    )

    def to_document_span(span: Column) -> Column:
        return struct(
            (span["first"] + col("offset")).alias("first_word"),
            (span["end"] + col("offset")).alias("end_word"),
            span["source"]["doc_id"].alias("source_id"),
            span["source"]["word"].alias("source_word"),
        )

    repeated_spans = F.filter(
        "spans", lambda span: span["source"]["doc_id"] < col("doc_id")
    )
    return store(
        join_by_group(candidates, _attach_span_sources(store(paths)), ["content"])
        .select(
            "doc_id",
            "text_hash",
            transform(repeated_spans, to_document_span).alias("repeats"),
        )
        .where(size("repeats") > 0)
        .groupBy("doc_id", "text_hash")
        .agg(sort_array(flatten(collect_set("repeats"))).alias("repeats"))
    )


def find_path_endpoints(edge_occurrences: DataFrame) -> DataFrame:
    """Return the repeated edges that start (``is_head``) or end (``is_tail``) a nonbranching path.

    ``edge_occurrences`` has one row per occurrence of an ``edge``, with its ``successor`` and the
    weight ``copies``. If an edge has a single successor with the same total count, the two always
    occur together and belong to the same path.
    """
    unique_successor = when(
        F.min("successor") == F.max("successor"), F.min("successor")
    )
    edges = store(
        edge_occurrences.groupBy("edge")
        .agg(
            F.sum("copies").alias("coverage"),
            unique_successor.otherwise(_sentinel_successor(col("edge"))).alias(
                "successor"
            ),
        )
        .where(col("coverage") > 1)
    )
    outgoing = edges.select(
        col("edge").alias("before"), col("successor").alias("at"), "coverage"
    )
    incoming = edges.select(
        col("edge").alias("after"), col("edge").alias("at"), "coverage"
    )
    return (
        outgoing.join(incoming, ["at", "coverage"], "full")
        .where(isnull("before") | isnull("after"))
        .groupBy(coalesce("before", "after").alias("edge"))
        .agg(
            bool_or(isnull("before")).alias("is_head"),
            bool_or(isnull("after")).alias("is_tail"),
        )
    )


def _sentinel_successor(edge: Column) -> Column:
    """Return a successor that matches no edge, avoiding the skew that null join keys cause."""
    return bitwise_not(edge)


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the offset and words of each run of windows with minimizers in another document."""
    minimizers = apply_per_document(
        partial(_compute_minimizers, window=window),
        "struct<seed: array<long>, first: array<int>, end: array<int>>",
        utf8("text"),
    )
    seeds = store(
        flatten_struct(
            texts.select("doc_id", minimizers.alias("found")), "found"
        ).select("doc_id", inline(arrays_zip("seed", "first", "end")))
    )
    shared_seeds = store(
        seeds.groupBy("seed")
        .agg((F.min("doc_id") < F.max("doc_id")).alias("is_shared"))
        .where("is_shared")
        .select("seed")
    )
    candidates = store(
        join_by_group(
            Sieve(shared_seeds).possible(seeds, ["seed"]),
            shared_seeds,
            ["seed"],
            "left_semi",
        )
        .groupBy("doc_id")
        .agg(collect_set(struct("first", "end")).alias("windows"))
    )
    segments = apply_per_document(
        partial(_extract_segments, window=window),
        "array<struct<offset: long, content: binary, words: binary>>",
        utf8("text"),
        "suspect.windows.first",
        "suspect.windows.end",
    )
    return (
        sparse_lookup_join(
            texts, candidates, {"doc_id": col("doc_id")}, "suspect", "inner"
        )
        .select(
            "doc_id", xxhash64("text").alias("text_hash"), segments.alias("stretches")
        )
        .select("doc_id", "text_hash", inline_outer("stretches"))
        .where(isnotnull("content"))
    )


def _explode_windows(segments: DataFrame, window: int) -> DataFrame:
    """Return one row per window of each segment."""
    edges = apply_per_document(
        partial(shingle_hashes, length=window), "array<long>", "words"
    )
    successors = F.slice("edge", 2, size("edge")).alias("successor")
    return (
        segments.select("stretch", "copies", edges.alias("edge"))
        .select(
            "stretch",
            "copies",
            posexplode(arrays_zip("edge", successors)).alias("at", "step"),
        )
        .select(
            "stretch",
            "copies",
            "at",
            "step.edge",
            coalesce("step.successor", _sentinel_successor(col("step.edge"))).alias(
                "successor"
            ),
        )
    )


def _find_path_occurrences(
    segments: DataFrame, edge_occurrences: DataFrame, ends: DataFrame, window: int
) -> DataFrame:
    """Return the span, digest and earliest position of each path in each segment."""
    endpoint_candidates = Sieve(ends.select("edge")).possible(
        edge_occurrences.select("stretch", "at", "edge"), ["edge"]
    )
    # A segment only contains complete paths, so its n-th head pairs with its n-th tail.
    bounds = (
        join_by_group(endpoint_candidates, ends, ["edge"])
        .groupBy("stretch")
        .agg(
            sort_array(collect_list(when(col("is_head"), col("at")))).alias("first"),
            sort_array(collect_list(when(col("is_tail"), col("at") + window))).alias(
                "end"
            ),
        )
    )
    origin = struct(
        "earliest.doc_id", (col("earliest.offset") + col("first")).alias("word")
    )
    return (
        segments.join(bounds, "stretch")
        .withColumn(
            "digest",
            apply_per_document(_hash_spans, "array<binary>", "words", "first", "end"),
        )
        .select("content", "earliest", inline(arrays_zip("first", "end", "digest")))
        .select("content", "first", "end", "digest", origin.alias("origin"))
    )


def _attach_span_sources(paths: DataFrame) -> DataFrame:
    """Collect each segment's spans, each with the earliest position that has the same digest."""
    return (
        with_group_totals(paths, ["digest"], source=F.min("origin"))
        .groupBy("content")
        .agg(collect_list(struct("first", "end", "source")).alias("spans"))
    )


def _compute_minimizers(
    text: bytes, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, start and exclusive end of each run of windows that share a minimizer."""
    covered_words = max(window // 3, 1)
    min_hashes = shingle_hashes(b" ".join(text.split()), covered_words)
    shingle_count = 1
    while covered_words < window:
        step = min(shingle_count, window - covered_words)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_words = covered_words + step
        shingle_count = shingle_count + step
    starts = np.flatnonzero(np.diff(min_hashes, prepend=~min_hashes[:1])).astype(
        np.int32
    )
    return (
        min_hashes[starts],
        starts,
        np.append(starts, len(min_hashes))[1:].astype(np.int32),
    )


def _extract_segments(
    text: bytes, starts: list[int], ends: list[int], window: int
) -> list[tuple]:
    words = text.split()
    is_candidate = span_coverage_mask(max(len(words) - window + 1, 0), starts, ends)
    segments = [
        (start, b" ".join(words[start : end + window - 1]))
        for start, end in zip(*find_true_runs(is_candidate))
    ]
    return [(int(start), _digest(segment), segment) for start, segment in segments]


def _digest(data: bytes) -> bytes:
    return sha256(data).digest()[:DIGEST_BYTES]


def _hash_spans(segment: bytes, starts: list[int], ends: list[int]) -> list[bytes]:
    offsets = word_offsets(segment).tolist()
    spans = zip(starts, ends, strict=True)
    return [_digest(segment[offsets[start] : offsets[end] - 1]) for start, end in spans]


def _remove_word_spans(
    text: bytes | None, starts: list[int], ends: list[int]
) -> tuple[bytes | None, int]:
    if not starts:
        return text, 0
    data = np.frombuffer(text, np.uint8)
    word_starts, _ = find_true_runs(_IS_WORD_BYTE[data])
    is_removed = span_coverage_mask(len(word_starts), starts, ends)
    lengths = np.diff(word_starts, prepend=0, append=len(data))
    return data[np.repeat(np.append(True, ~is_removed), lengths)].tobytes(), int(
        is_removed.sum()
    )

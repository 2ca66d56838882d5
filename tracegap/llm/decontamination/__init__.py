"""Detect benchmark questions and answers in a corpus with a single Aho-Corasick automaton.

Texts are normalised by lower-casing A-Z and splitting on non-alphanumeric ASCII characters. Each
benchmark word is encoded as one symbol, and the automaton contains every word n-gram of every item.
One task builds the automaton and writes it to the shared scratch directory, and each worker loads
it once. Each document is encoded and scanned in one pass; word positions then map the matches back
to offsets in the original text. The corpus is neither shuffled nor copied.
"""

import string
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    greatest,
    length,
    lit,
    sort_array,
    struct,
)

from tracegap.llm.decontamination.automaton import (
    Automaton,
    build_automaton,
    find_matches,
    load,
    save,
)
from tracegap.llm.expressions import utf8
from tracegap.llm.frames import unique_column_name, flatten_struct
from tracegap.llm.kernels import code_point_offsets, apply_per_document, find_true_runs
from tracegap.sources.scratch import new_scratch_path
from tracegap.sources.task_files import replacing, resolve_arrow_uri

# Maximum total size of the benchmark text. With 13-word windows the automaton is about 25 times
# as large, and building it takes twice that much memory.
MAX_BENCHMARK_BYTES = 64 << 20

_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)}
# Maps byte to byte, so offsets into the normalised text are also valid for the original.
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()

# Short texts are scanned together in chunks of roughly this many bytes.
_CHUNK_BYTES = 2 << 20
_MATCH_FIELDS = ["first_word", "end_word", "start", "end", "item_id"]
_SCAN_SCHEMA = """struct<n_words: long, matches: array<
    struct<first_word: long, end_word: long, start: long, end: long, item_id: string>>>"""


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    min_percent: float = 5,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``matches``, ``n_hit``, ``item_ids`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and the text columns ``fields``, such as a question and an
    answer. Every n-gram of ``window`` words in a field is searched for; a shorter field is matched
    whole. ``matches`` lists each contiguous span covered by an item's n-grams, as half-open word
    and code point offsets into the original text. ``n_hit`` counts the words in any match, and
    ``item_ids`` lists the matching item ids as sorted strings. A document is contaminated if it
    has a match and at least ``min_percent`` of its words are matched.

    Null and empty texts have no words in either input. Items that share an n-gram all match,
    duplicate items count once, and an item with a null id counts towards ``n_hit`` but is omitted
    from ``item_ids``. A long document takes about 15 times its size in memory. Every worker loads
    the automaton, so a benchmark larger than ``max_benchmark_bytes`` is rejected up front.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = explode(array(*map(utf8, fields))).alias("text")
    items = benchmark.select(col("item_id").cast("string"), texts)
    if (
        total_bytes := items.agg(F.sum(length("text"))).first()[0] or 0
    ) > max_benchmark_bytes:
        raise ValueError(
            f"the benchmark has {total_bytes} bytes; give workers the memory and allow more"
        )
    uri = resolve_arrow_uri(
        items.sparkSession,
        f"{new_scratch_path(items.sparkSession, 'benchmark')}/automaton",
    )
    collected_items = items.agg(collect_list(struct("*")).alias("items"))
    collected_items.select(
        apply_per_document(
            partial(_build_and_save_automaton, uri, window), "long", "items"
        )
    ).collect()

    # Broadcast values persist across tasks, so this dict acts as a per-worker automaton cache.
    automaton_cache = items.sparkSession.sparkContext.broadcast({})

    def scan_batch(batch: pa.Array) -> pa.Array:
        if uri not in automaton_cache.value:
            automaton_cache.value[uri] = _load_automaton(uri)
        return pa.concat_arrays(
            [_scan(automaton_cache.value[uri], chunk) for chunk in _iter_chunks(batch)]
        )

    scan_col = unique_column_name(documents, "scan")
    item_ids = sort_array(array_distinct(array_compact(col("matches")["item_id"])))
    meets_threshold = 100 * col("n_hit") >= min_percent * col("n_words")
    return (
        flatten_struct(
            documents.withColumn(
                scan_col, arrow_udf(scan_batch, _SCAN_SCHEMA)(utf8("text"))
            ),
            scan_col,
        )
        .withColumn("matches", sort_array("matches"))
        .withColumns(
            {"n_hit": _count_covered_words(col("matches")), "item_ids": item_ids}
        )
        .withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)
    )


class _TokenizedTexts(NamedTuple):
    """Normalised words, word and text byte offsets in the joined texts, and per-text word counts."""

    spellings: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    counts: np.ndarray


def _words(texts: list[bytes]) -> _TokenizedTexts:
    data = np.frombuffer(b" ".join(texts).translate(_NORMALISATION_TABLE), np.uint8)
    starts, ends = find_true_runs(is_word_byte := data != ord(" "))
    offsets = np.append(0, (ends - starts).cumsum())
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[is_word_byte])]
    tokens = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    text_starts = np.cumsum([0, *[len(text) + 1 for text in texts]])
    return _TokenizedTexts(
        tokens, starts, ends, text_starts, np.diff(starts.searchsorted(text_starts))
    )


def _build_and_save_automaton(uri: str, window: int, items: list[dict]) -> int:
    """Build the automaton, write it to ``uri`` and return its number of states."""
    words = _words([item["text"] for item in items])
    item_ids = pa.array([item["item_id"] for item in items], pa.string())
    automaton = build_automaton(words.spellings, words.counts, item_ids, window)
    filesystem, path = FileSystem.from_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with replacing(filesystem, path) as file:
        save(automaton, file)
    return len(automaton.fails)


def _load_automaton(uri: str) -> Automaton:
    filesystem, path = FileSystem.from_uri(uri)
    open_file = (
        pa.memory_map if filesystem.type_name == "local" else filesystem.open_input_file
    )
    with open_file(path) as file:
        return load(file)


def _iter_chunks(batch: pa.Array) -> Iterator[list[bytes]]:
    chunk_ids = pc.binary_length(batch).to_numpy().cumsum() // _CHUNK_BYTES
    boundaries = (np.flatnonzero(np.diff(chunk_ids)) + 1).tolist()
    return (
        batch[start:end].to_pylist()
        for start, end in zip([0, *boundaries], [*boundaries, len(batch)])
    )


def _scan(automaton: Automaton, texts: list[bytes]) -> pa.StructArray:
    words = _words(texts)
    word_starts, word_ends, item_indices = find_matches(
        automaton, words.spellings, words.counts
    )
    order = word_starts.argsort()
    word_starts = word_starts[order]
    word_ends = word_ends[order]
    item_indices = item_indices[order]
    words_before = np.append(0, words.counts.cumsum())
    text_idx = words_before.searchsorted(word_starts, "right") - 1
    byte_offsets = np.array(
        [
            words.text_starts[text_idx],
            words.starts[word_starts],
            words.ends[word_ends - 1],
        ]
    )
    text_start, start, end = code_point_offsets(b" ".join(texts), byte_offsets)
    spans = (
        word_starts - words_before[text_idx],
        word_ends - words_before[text_idx],
        start - text_start,
        end - text_start,
    )
    matches = pa.StructArray.from_arrays(
        [*spans, automaton.item_ids.take(item_indices)], _MATCH_FIELDS
    )
    matches_by_text = pa.ListArray.from_arrays(
        word_starts.searchsorted(words_before), matches
    )
    return pa.StructArray.from_arrays(
        [words.counts, matches_by_text], ["n_words", "matches"]
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words in the union of the match spans, which must be sorted by first word."""

    def make_state(max_end: Column, total: Column) -> Column:
        return struct(
            max_end.cast("long").alias("reach"), total.cast("long").alias("total")
        )

    def merge_span(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reach"], match["end_word"])
        new_words = max_end - greatest(acc["reach"], match["first_word"])
        return make_state(max_end, acc["total"] + new_words)

    return aggregate(matches, make_state(lit(0), lit(0)), merge_span)["total"]

"""Map rare spelling variants to a frequent word at edit distance one.

Near pairs (words at edit distance one) are found by composing the vocabulary's minimal acceptor
with a one-edit transducer and with the same acceptor again (see ``automata``).

No task holds the whole vocabulary. An edit falls in one half of a word, so the other half is
identical in both words. The vocabulary is therefore partitioned by length and by each half. Each
partition gets its own initial state, and Spark distributes the partitions across tasks. Oversized
partitions are split recursively. Each pair is emitted only by the partition that covers its edit.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
)

from tracegap.llm.frames import unique_column_name, sparse_lookup_join, store
from tracegap.llm.kernels import apply_per_document, rebatch_by_group
from tracegap.llm.spelling.automata import Acceptor, OneEditComposition
from tracegap.operators.columns import union_all
from tracegap.operators.sieve import bloom_prefilter_single_pass
from tracegap.operators.skew import join_by_group

# ASCII letters and the upper quarter of Latin-1.
LETTER_RUN = r"[A-Za-z\xC0-\xFF]+"

# Maximum words per initial state, and approximate number of words per acceptor.
PARTITION_WORDS = 2000
ACCEPTOR_WORDS = 20_000

_INITIAL_STATE_COLUMNS = ["initial", "before", "open", "after"]
_PAIRS_SCHEMA = "word string, n long, other string, other_n long"


def tokenize_words(documents: DataFrame) -> DataFrame:
    """Return one ``doc_id``, ``word`` row per run of letters, with A-Z lowercased.

    Null and empty texts produce no rows. Duplicate input rows are not deduplicated.
    """
    tokens = explode(regexp_extract_all("text", lit(LETTER_RUN), 0)).alias("run")
    return documents.select("doc_id", tokens).select(
        "doc_id", _lower_ascii(col("run")).alias("word")
    )


def count_words(
    words: DataFrame, *, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return each ``word`` that meets the length and count thresholds, with its count ``n``."""
    long_words = words.where(length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(col("n") >= min_count)
    )


def group_variants(
    vocabulary: DataFrame,
    *,
    dominance: float = 5,
    partition_words: int = PARTITION_WORDS,
) -> DataFrame:
    """Return one row per ``word``, with ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``form`` is the most frequent of the word's ``n_near`` neighbours at edit distance one, provided
    it is at least ``dominance`` times as frequent as the word. Ties are broken by code point order.
    ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Null words are dropped, null counts are treated as 0, and counts of duplicate words are summed.
    Other columns are ignored. Word length is not limited, but time and memory grow with it.
    """
    if dominance <= 1:
        raise ValueError("dominance must exceed 1, or forms could run in a circle")
    word_counts = _aggregate_word_counts(vocabulary)
    pairs = _compute_near_pairs(word_counts, partition_words)
    columns = pairs.columns
    reversed_pair = struct(
        *[col(a).alias(b) for a, b in zip(columns[2:] + columns[:2], columns)]
    )
    best_count = -col("best.rarity")
    is_dominant = (best_count >= dominance * col("n")) & (best_count > col("n"))
    neighbours = store(
        pairs.select(inline(array(struct(*columns), reversed_pair)))
        .groupBy("word", "n")
        .agg(
            F.count("*").alias("n_near"),
            F.min(struct((-col("other_n")).alias("rarity"), "other")).alias("best"),
        )
        .select(
            "word",
            "n_near",
            when(is_dominant, col("best.other")).alias("form"),
            when(is_dominant, best_count).alias("form_n"),
        )
    )
    return (
        word_counts.join(neighbours, "word", "left")
        .join(_resolve_roots(neighbours.where(isnotnull("form"))), "word", "left")
        .withColumns(
            {"root": coalesce("root", "word"), "n_near": coalesce("n_near", lit(0))}
        )
        .select("word", "form", "root", "n", "n_near", "form_n")
    )


def normalize_spelling(documents: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace each ``word`` of ``variants`` with its ``root`` in ``text``, and add ``n_respelled``.

    Uppercase and capitalized words keep their case, and the rest of the text is unchanged. Null and
    empty texts, duplicate rows and other columns are preserved. A word with multiple roots uses the
    smallest. Only texts that change are shuffled or sent to Python, where each needs a few times
    its size in memory.
    """
    misspelled = variants.where(col("word") != col("root"))
    roots = store(misspelled.groupBy("word").agg(F.min("root").alias("root")))
    join_keys = {"doc_id": col("doc_id"), "version": xxhash64("text")}
    tokens = array_distinct(regexp_extract_all("text", lit(LETTER_RUN), 0))
    words = (
        documents.select(
            *[value.alias(name) for name, value in join_keys.items()], "text"
        )
        .select(*join_keys, explode(tokens).alias("run"))
        .withColumn("word", _lower_ascii(col("run")))
    )
    doc_replacements = store(
        join_by_group(
            bloom_prefilter_single_pass(words, roots.select("word")), roots, ["word"]
        )
        .groupBy(*join_keys)
        .agg(collect_set(struct("run", "root")).alias("swaps"))
    )
    lookup_col = unique_column_name(documents, "found")
    result_col = unique_column_name(documents, "done")
    replacements = col(lookup_col)["swaps"]
    udf_args = (
        when(replacements.isNotNull(), col("text")),
        replacements["run"],
        replacements["root"],
    )
    output_columns = {
        "text": coalesce(col(result_col)["text"], "text"),
        "n_respelled": col(result_col)["n"],
    }
    return (
        sparse_lookup_join(documents, doc_replacements, join_keys, lookup_col)
        .withColumn(
            result_col,
            apply_per_document(
                _replace_variants, "struct<text: string, n: long>", *udf_args
            ),
        )
        .withColumns(output_columns)
        .drop(lookup_col, result_col)
    )


def find_near_pairs(
    vocabulary: DataFrame, *, partition_words: int = PARTITION_WORDS
) -> DataFrame:
    """Return each pair of words that differ by one inserted, deleted or substituted code point.

    Each pair appears once, as ``word``, ``n``, ``other`` and ``other_n``. Nulls and duplicates are
    handled as in ``group_variants``.
    """
    return _compute_near_pairs(_aggregate_word_counts(vocabulary), partition_words)


def _lower_ascii(word: Column) -> Column:
    """Lowercase A-Z only. Spark's ``lower`` is Unicode-aware, so use it only for ASCII words."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, uppercase, uppercase.lower())
    )


def _replace_variants(
    text: str | None, tokens: list[str], roots: list[str]
) -> tuple[str | None, int]:
    if text is None:
        return None, 0
    replacements, count = dict(zip(tokens, map(_match_case, tokens, roots))), 0

    def replace_match(match: re.Match) -> str:
        nonlocal count
        count += match[0] in replacements
        return replacements.get(match[0], match[0])

    normalized = re.sub(LETTER_RUN, replace_match, text)
    return normalized, count


def _match_case(run: str, root: str) -> str:
    if run.isupper():
        return root.upper()
    return root[:1].upper() + root[1:] if run[0].isupper() else root


def _aggregate_word_counts(vocabulary: DataFrame) -> DataFrame:
    total = coalesce(F.sum("n"), lit(0)).cast("long").alias("n")
    return store(vocabulary.where(isnotnull("word")).groupBy("word").agg(total))


def _compute_near_pairs(words: DataFrame, partition_words: int) -> DataFrame:
    # Emit each word under its own length and that length plus one, so words whose lengths differ
    # by at most one share a partition. The edit must fall in the ``open`` letters of the longer
    # word, between a fixed prefix of ``before`` letters and a fixed suffix of ``after`` letters.
    lengths = explode(array(length("word"), length("word") + 1)).alias("open")
    to_split = words.select(
        "word", "n", lit(0).alias("before"), lengths, lit(0).alias("after")
    )
    finalized = []
    while True:
        partitioned = store(_split_by_halves(to_split))
        partition_sizes = partitioned.where(col("open") > 1).groupBy("initial").count()
        oversized = store(partition_sizes.where(col("count") > partition_words))
        if oversized.isEmpty():
            break
        finalized.append(
            join_by_group(partitioned, oversized, ["initial"], "left_anti")
        )
        to_split = join_by_group(partitioned, oversized, ["initial"], "left_semi")
    return (
        union_all([*finalized, partitioned])
        .repartition("initial")
        .sortWithinPartitions(*_INITIAL_STATE_COLUMNS, "word")
        .mapInArrow(_emit_accepted_pairs, _PAIRS_SCHEMA)
    )


def _split_by_halves(words: DataFrame) -> DataFrame:
    """Emit each word once per half of its ``open`` range, with the partition key ``initial``."""
    prefix_len = col("before")
    size = col("open")
    suffix_len = col("after")
    half = shiftright(size, 1)
    halves = [
        (prefix_len, half, suffix_len + size - half),
        (prefix_len + half, size - half, suffix_len),
    ]
    ranges = [
        struct(a.alias("before"), b.alias("open"), c.alias("after"))
        for a, b, c in halves
    ]
    affixes = F.left("word", prefix_len), F.right("word", suffix_len)
    return (
        words.select("word", "n", inline(array(*ranges)))
        .where(size > 0)
        .withColumn("initial", xxhash64(*affixes, prefix_len, size, suffix_len))
    )


def _emit_accepted_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "initial", ACCEPTOR_WORDS):
        words = batch["word"].to_pylist()
        keys = np.stack([batch[name].to_numpy() for name in _INITIAL_STATE_COLUMNS])
        group_starts = [0, *(np.flatnonzero(np.diff(keys).any(axis=0)) + 1).tolist()]
        acceptor = Acceptor()
        initial_states = [
            acceptor.add(words[a:b]) for a, b in pairwise([*group_starts, len(words)])
        ]
        composition, index_pairs = OneEditComposition(acceptor), []
        edit_ranges = keys[1:, group_starts].T.tolist()
        for initial_state, offset, (prefix_len, size, suffix_len) in zip(
            initial_states, group_starts, edit_ranges
        ):
            index_pairs += [
                (offset + left, offset + right)
                for left, right, edit_pos in composition.pairs(initial_state)
                if prefix_len <= edit_pos < prefix_len + size
                and len(word := words[offset + left]) == prefix_len + size + suffix_len
                and _is_canonical_deletion(word, words[offset + right], edit_pos)
            ]
        indices_by_side = np.array(index_pairs, np.int64).reshape(-1, 2).T
        columns = [
            batch[name].take(indices)
            for indices in indices_by_side
            for name in ("word", "n")
        ]
        yield from pa.table(columns, ["word", "n", "other", "other_n"]).to_batches()


def _is_canonical_deletion(word: str, other: str, edit_pos: int) -> bool:
    """Return whether the edit is a substitution or deletes the first of a run of equal letters.

    Deleting any letter of such a run gives the same pair, so this avoids duplicates.
    """
    return (
        len(word) == len(other) or edit_pos == 0 or word[edit_pos - 1] != word[edit_pos]
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each word's root by pointer jumping, doubling the distance covered per iteration."""
    links = forms.select("word", col("form").alias("root"))
    while True:
        joined = store(links.join(links.toDF("root", "further"), "root", "left"))
        links = joined.select("word", coalesce("further", "root").alias("root"))
        if joined.where(isnotnull("further")).isEmpty():
            return links

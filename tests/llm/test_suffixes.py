import hashlib
import tracemalloc
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_extra_columns,
)
from tracegap.llm import queries, suffixes
from tracegap.llm.suffixes.anchors import count_anchor_positions, split_into_pieces
from tracegap.llm.suffixes.bwt import index_collection


def reference_deduplicate(rows, window):
    """Return the removed spans and the remaining bytes for each document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        content, spans = (text or "").encode(), []
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + window))
            seen.add(content[start : start + window])
        removed = {pos for span in spans for pos in range(*span)}
        results[doc_id] = spans, bytes(
            byte for pos, byte in enumerate(content) if pos not in removed
        )
    return results


def cut(spark, rows, window, **options):
    results = suffixes.remove_repeats(
        documents(spark, rows), window, **options
    ).collect()
    return {
        row.doc_id: (list(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in results
    }


@settings(max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0ab\xff"), max_size=12).map(bytes), min_size=1
    ),
    st.sampled_from([1, 3, 16, 1000]),
)
def test_index_matches_naive_suffix_sort(tmp_path, strings, block_size):
    joined = b"".join(strings)
    offsets = np.cumsum([0, *map(len, strings)])
    with index_collection(
        strings, LocalFileSystem(), str(tmp_path / "work"), block_size
    ) as index:
        symbols, lcp = (np.concatenate(part).tolist() for part in zip(*index.entries()))
        starts = index.starts(np.arange(len(lcp))).tolist()
        assert index.starts(np.arange(0, len(lcp), 3)).tolist() == starts[::3]
    expected = sorted(text[pos:] for text in strings for pos in range(len(text) + 1))
    assert lcp == [
        0,
        *[len(commonprefix(pair)) for pair in zip(expected, expected[1:])],
    ]

    symbols, starts, expected = (
        part[len(strings) :] for part in (symbols, starts, expected)
    )
    assert sorted(starts) == list(range(len(joined)))
    assert [joined[pos : offsets[offsets > pos][0]] for pos in starts] == expected
    assert symbols == [0 if pos in offsets else joined[pos - 1] for pos in starts]
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize("window", [1, 7, 8, 9, 20, 100, 101])
def test_pieces_cover_each_window_once_and_equal_windows_share_anchor(window):
    text = (
        generate_text(1, 60)
        + "=" * 150
        + generate_text(2, 9)
        + generate_text(1, 60)
        + "ab" * 90
    ).encode()
    pieces = split_into_pieces(text, window)
    anchors = {}
    starts = [
        start + step for _, start, count, _ in zip(*pieces) for step in range(count)
    ]
    assert starts == list(range(len(text) - window + 1))
    for anchor, start, count, anchor_offset in zip(*pieces):
        assert count - 1 <= anchor_offset < count_anchor_positions(window)
        for step in range(count):
            window_anchor = anchor, anchor_offset - step
            assert (
                anchors.setdefault(
                    text[start + step : start + step + window], window_anchor
                )
                == window_anchor
            )


@pytest.mark.parametrize(
    "window, block", [(1, 1), (5, 3), (20, 7), (100, 1), (100, 64)]
)
def test_pieces_are_independent_of_block_size(window, block):
    text = (
        generate_text(1, 60) + "=" * 150 + generate_text(1, 60) + "ab" * 90
    ).encode()
    assert np.array_equal(
        split_into_pieces(text, window, block), split_into_pieces(text, window)
    )


def test_splitting_long_text_has_bounded_peak_memory():
    text = Random(1).randbytes(8_000_000)
    tracemalloc.start()
    try:
        split_into_pieces(text, 100)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 4 * len(text)


@pytest.mark.parametrize(
    "window, crowd", [(1, 512), (12, 512), (40, 2), (100, 512), (300, 3)]
)
def test_documents_with_shared_passages_match_brute_force(cramped_spark, window, crowd):
    random = Random(window)
    passages = [generate_text(seed, 70) for seed in range(5)] + [
        "-" * 400,
        "abc" * 140,
        "é\0" * 150,
    ]
    rows = [
        (
            doc_id,
            "".join(
                text[random.randrange(60) : random.randrange(len(text)) + 60]
                for text in random.choices(passages, k=3)
            ),
        )
        for doc_id in random.sample(range(-50, 50), 40)
    ]
    assert cut(cramped_spark, rows, window, crowd=crowd) == reference_deduplicate(
        rows, window
    )


def test_removes_window_length_repeat_but_keeps_shorter_repeat(spark):
    passage = generate_text(1, 40).replace("é", "e")[:100]
    rows = [
        (1, f"{generate_text(2, 30)}1{passage}1{generate_text(3, 30)}"),
        (2, f"{generate_text(4, 30)}2{passage}2{generate_text(5, 30)}"),
        (3, f"{generate_text(6, 30)}3{passage[:99]}3{generate_text(7, 30)}"),
    ]
    actual = suffixes.remove_repeats(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.n_removed for row in actual] == [0, 100, 0]
    assert actual[1].text == f"{generate_text(4, 30)}22{generate_text(5, 30)}"


def test_remove_repeats_handles_edge_cases(spark):
    long_text = generate_text(1, 40_000)
    prefix = "x" + generate_text(2, 30)
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, long_text),
        (4, long_text),
        (5, long_text + "!"),
    ]
    rows += [
        (None, prefix + "é"),
        (6, prefix + "è."),
        (7, "1" + generate_text(3, 30)),
        (7, "2" + generate_text(3, 30)),
    ]
    extra_columns = ["version", "content", "places", "_found"]
    df = with_extra_columns(documents(spark, rows), *extra_columns, "n_removed")
    actual = suffixes.remove_repeats(df).orderBy("doc_id", "n_removed").collect()
    assert [row.text for row in actual[:8]] == [
        prefix + "é",
        None,
        "",
        "short",
        long_text,
        long_text,
        "!",
        ".",
    ]
    assert bytes(actual[7].kept_bytes) == "è.".encode()[1:]
    assert [row.n_removed for row in actual[8:]] == [
        0,
        len(generate_text(3, 30).encode()),
    ]
    assert (actual[1].n_bytes, actual[1].removed, bytes(actual[1].kept_bytes)) == (
        0,
        [],
        b"",
    )
    assert_columns_preserved(actual, *extra_columns)


def test_accepts_empty_table_and_rejects_invalid_window(spark):
    assert cut(spark, [], 100) == {}
    with pytest.raises(ValueError):
        suffixes.remove_repeats(documents(spark, []), 0)


def test_query_matches_brute_force(spark, odd_dir, odd_rows):
    rows = odd_rows("documents", "doc_id", "text")
    sizes = {doc_id: len((text or "").encode()) for doc_id, text in rows}
    expected = [
        (
            key,
            sizes[key],
            sizes[key] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for key, (spans, kept_bytes) in reference_deduplicate(rows, 100).items()
    ]
    assert (
        sorted(map(tuple, queries.suffix_array_dedup(spark, odd_dir).collect()))
        == expected
    )

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from tests.compare import get_executed_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    sorted_reprs,
    generate_text,
    table,
    with_extra_columns,
)
from tracegap.llm import queries
from tracegap.llm.decontamination import mark_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def normalise_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_contamination(rows, items, window):
    ids_by_ngram = {}
    for item_id, text in items:
        words = normalise_words(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            ids_by_ngram.setdefault(words[start : start + window], set()).add(item_id)
    results = []
    for doc_id, text in rows:
        words, hit_positions, matched_ids = normalise_words(text), set(), set()
        for length in {len(ngram) for ngram in ids_by_ngram}:
            for start in range(len(words) - length + 1):
                if ids := ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        ids = sorted(str(item) for item in matched_ids - {None})
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results


def verdicts(rows):
    return [(r.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in rows]


def test_match_offsets_refer_to_original_text(spark):
    text = "Héllo 😀! WHAT is--the capital\nof Perú? Lima, they say; not limas."
    benchmark = table(
        spark,
        "item_id string, question string, answer string",
        [("q1", "What is the capital of Perú", "they SAY"), ("q2", None, "lima")],
    )
    marked_df = mark_contamination(
        documents(spark, [(1, text)]), benchmark, fields=["question", "answer"]
    )
    assert [(m.item_id, text[m.start : m.end]) for m in marked_df.first().matches] == [
        ("q1", "WHAT is--the capital\nof Perú"),
        ("q2", "Lima"),
        ("q1", "they say"),
    ]
    plan = get_executed_plan(marked_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_five_percent_threshold_is_inclusive(spark):
    rows = [(1, "needle " + "hay " * 19), (2, "needle " + "hay " * 20)]
    marked_df = mark_contamination(
        documents(spark, rows), table(spark, BENCHMARK_SCHEMA, [(1, "Needle")])
    )
    assert collect_sorted_rows(marked_df, "doc_id", "n_hit", "contaminated") == [
        (1, 1, True),
        (2, 1, False),
    ]


@pytest.mark.parametrize("window", [1, 4, 13])
def test_overlapping_windows_and_edge_cases_match_reference(spark, window):
    rng = Random(1)

    def random_text(length):
        return "".join(
            rng.choice("abÉéA7") + rng.choice(" ,\n\0_") for _ in range(length)
        )

    items = [
        (n, random_text(length)) for n, length in zip(range(8, 13), [2, 3, 4, 6, 20])
    ]
    items += [items[1], (2, items[1][1]), (None, "lonely"), (3, None), (4, "?!")]
    rows = [(n, random_text(rng.randint(0, 60))) for n in range(40)]
    rows += [
        rows[3],
        (None, "so lonely"),
        (50, None),
        (51, ""),
        (52, generate_text(1, 100_000) + " lonely"),
    ]
    df = with_extra_columns(
        documents(spark, rows), "matches", "n_hit", "_scan", "item_id"
    )
    marked_rows = mark_contamination(
        df, table(spark, BENCHMARK_SCHEMA, items), window=window
    ).collect()
    assert sorted_reprs(verdicts(marked_rows)) == sorted_reprs(
        reference_contamination(rows, items, window)
    )
    assert_columns_preserved(marked_rows, "_scan", "item_id")


def test_large_benchmark_uses_single_scan_without_checkpointing(spark, stored_plans):
    token_ids = np.random.default_rng(1).zipf(1.2, (20_000, 100)) % 50_000
    items = [(n, " ".join(map(str, row))) for n, row in enumerate(token_ids.tolist())]
    rows = [
        (n, f"{generate_text(n, 200)} {items[-n][1][n:]} {items[n][1][:70]}")
        for n in range(100)
    ]
    marked_df = mark_contamination(
        documents(spark, rows), table(spark, BENCHMARK_SCHEMA, items)
    )
    assert sorted_reprs(verdicts(marked_df.collect())) == sorted_reprs(
        reference_contamination(rows, items, 13)
    )
    assert (
        get_executed_plan(marked_df).count("ArrowEvalPython") == 1 and not stored_plans
    )


def test_rejects_benchmark_over_size_limit(spark):
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, "eleven byte")])
    with pytest.raises(ValueError, match="11 bytes"):
        mark_contamination(documents(spark, []), benchmark, max_benchmark_bytes=10)


def test_empty_tables_produce_no_matches(spark):
    marked_df = mark_contamination(
        documents(spark, [(1, "a b")]), table(spark, BENCHMARK_SCHEMA, [])
    )
    assert verdicts(marked_df.collect()) == [(1, 2, 0, [], False)]
    assert mark_contamination(
        documents(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, "a")])
    ).isEmpty()


def test_query_matches_reference(spark, realistic_dir, given_rows):
    rows = given_rows("documents", "doc_id", "text")
    items = given_rows("benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, ids, contaminated in reference_contamination(
            rows, items, 13
        )
    ]
    result = queries.benchmark_contamination(spark, realistic_dir)
    assert collect_sorted_rows(result.drop("spans")) == sorted(expected)
    assert any(row[-1] for row in expected)

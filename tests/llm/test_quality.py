import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import avg, col

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    sorted_reprs,
    generate_text,
    table,
    with_extra_columns,
    split_words,
)
from tracegap.llm import quality, queries

LABELS_SCHEMA = "doc_id long, quality int"
CUTOFFS_SCHEMA = "stratum string, rule string, cutoff double"


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(line in lines[:n] for n, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def make_text_with_symbols(seed, n_symbols):
    return generate_text(seed, 100) + "#" * n_symbols


@pytest.mark.parametrize("failures, trials", [(0, 1), (0, 200), (3, 50), (400, 1000)])
def test_binomial_tail_at_upper_bound_equals_significance_level(failures, trials):
    rate = quality.upper_bound(failures, trials, 0.001)
    tail = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(failures + 1)
    )
    assert tail == pytest.approx(0.001)
    assert quality.upper_bound(trials, trials, 0.001) == 1


def test_metrics_match_reference_on_edge_case_rows(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        None,
        "",
        " \n \n",
        "a a a a",
        "é😀\xa0x\x1c <#>\x0b|",
        "x\nx\r\nx\n\n x",
        half_repeated,
    ]
    texts += [generate_text(3, 49), generate_text(3, 50), generate_text(4, 100_000)]
    rows = [*enumerate(texts), (None, "a"), (None, "a")]
    df = with_extra_columns(
        documents(spark, rows), "n_words", "kept", "_counts", "stratum"
    )
    result = quality.apply_rules(df, table(spark, CUTOFFS_SCHEMA, [])).collect()
    columns = ["doc_id", *quality.BASE_METRICS, "base_failed"]
    assert sorted_reprs(
        tuple(row[name] for name in columns) for row in result
    ) == sorted_reprs((doc_id, *reference_metrics(text)) for doc_id, text in rows)
    assert sorted(row.doc_id for row in result if row.kept) == [6, 8, 9]
    assert_columns_preserved(result, "_counts", "stratum")


def test_cutoff_is_inclusive_and_applies_only_to_its_stratum(spark):
    rows = [
        (1, make_text_with_symbols(1, 10)),
        (2, make_text_with_symbols(2, 11)),
        (3, make_text_with_symbols(3, 90), "en"),
    ]
    cutoffs = table(spark, CUTOFFS_SCHEMA, [(None, "symbols", 0.1)])
    result = quality.apply_rules(documents(spark, rows), cutoffs)
    assert collect_sorted_rows(result, "doc_id", "kept", "failed_rules") == [
        (1, True, []),
        (2, False, ["symbols"]),
        (3, True, []),
    ]


def test_only_strata_with_enough_distinct_good_texts_get_cutoffs(cramped_spark):
    strata = {None: range(300), "few": range(40), "copies": [1] * 300}
    cases = [
        (make_text_with_symbols(n, 0), lang, 1)
        for lang, seeds in strata.items()
        for n in seeds
    ]
    cases += [
        (make_text_with_symbols(n, 80), lang, label)
        for lang in strata
        for n, label in enumerate([0, None])
    ]
    df = documents(
        cramped_spark, [(n, text, lang) for n, (text, lang, _) in enumerate(cases)]
    )
    labels = [(n, label) for n, (*_, label) in enumerate(cases)] + [
        (0, 0),
        (None, 0),
        (-1, 0),
    ]
    cutoffs = quality.calibrate_cutoffs(df, table(cramped_spark, LABELS_SCHEMA, labels))
    assert collect_sorted_rows(
        cutoffs, "stratum", "rule", "good", "good_rejected", "bad_rejected"
    ) == [(None, "symbols", 300, 0, 1)]


def test_false_rejection_rate_stays_within_risk_bound_per_stratum(spark):
    # Symbol counts of good texts are uniform over 0-99, and those of bad texts overlap that range.
    rng = Random(3)
    cases = [(lang, 1, rng.randrange(100)) for lang in "abcdefgh" for _ in range(400)]
    cases += [
        (lang, 0, rng.randrange(60, 100)) for lang in "abcdefgh" for _ in range(400)
    ]
    rows = [
        (n, make_text_with_symbols(n, n_symbols), lang)
        for n, (lang, _, n_symbols) in enumerate(cases)
    ]
    labels = table(
        spark, LABELS_SCHEMA, [(n, label) for n, (_, label, _) in enumerate(cases)]
    )
    rules = [
        quality.Rule(name, lambda: col("n_symbols"), range(60, 100, 2)) for name in "xy"
    ]
    cutoffs = quality.calibrate_cutoffs(
        documents(spark, rows), labels, rules=rules, risk=0.2
    ).collect()
    assert sorted((row.stratum, row.rule) for row in cutoffs) == [
        (lang, "x") for lang in "abcdefgh"
    ]
    assert all(
        0.05 < (99 - row.cutoff) / 100 <= row.risk_bound <= 0.2 for row in cutoffs
    )


def test_empty_input_returns_no_cutoffs(spark):
    empty_df = documents(spark, [])
    cutoffs = quality.calibrate_cutoffs(empty_df, table(spark, LABELS_SCHEMA, []))
    assert cutoffs.collect() == quality.apply_rules(empty_df, cutoffs).collect() == []


def test_cutoffs_separate_held_out_documents(spark, data_root):
    corpus, labels = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    cutoffs = quality.calibrate_cutoffs(corpus, labels.where("doc_id % 4 > 0"))
    held_out_df = quality.apply_rules(
        corpus.join(labels.where("doc_id % 4 = 0"), "doc_id"), cutoffs
    )
    pass_rates_df = (
        held_out_df.where("not base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_query_metrics_match_reference(spark, realistic_dir, given_rows):
    result = queries.quality_rules(spark, realistic_dir)
    assert collect_sorted_rows(result.drop("kept", "failed_rules")) == sorted(
        (doc_id, *reference_metrics(text))
        for doc_id, text in given_rows("documents", "doc_id", "text")
    )
    assert result.where("base_failed and kept").isEmpty()


def test_query_applies_per_language_cutoffs_like_python_reference(spark, tmp_path):
    def compute_scores(text):
        n_words, n_chars, n_symbols, n_duplicate_lines, n_repeated_words, _ = (
            reference_metrics(text)
        )
        n_lines = sum(bool(split_words(line)) for line in text.split("\n"))
        return {
            "symbols": n_symbols / n_words,
            "duplicate_lines": n_duplicate_lines / n_lines,
            "repeated_words": n_repeated_words / n_words,
            "capitals": sum("A" <= char <= "Z" for char in text) / n_chars,
            "long_words": n_chars / n_words,
            "short_words": n_words / n_chars,
        }

    def passes_rules(text, lang):
        lang_cutoffs = [row for row in cutoffs if row.stratum == lang]
        return not reference_metrics(text)[-1] and all(
            compute_scores(text)[r.rule] <= r.cutoff for r in lang_cutoffs
        )

    rows = [
        (n, make_text_with_symbols(n, 3 * (n % 2) if n < 400 else 60), "en")
        for n in range(440)
    ]
    rows += [
        (500 + n, make_text_with_symbols(n, n), ("en", "de", None)[n % 3])
        for n in range(70)
    ]
    rows += [(600, None, "en"), (601, "", None)]
    labels = table(spark, LABELS_SCHEMA, [(n, int(n < 400)) for n in range(440)])
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    cutoffs = quality.calibrate_cutoffs(documents(spark, rows), labels).collect()
    expected = [(doc_id, passes_rules(text, lang)) for doc_id, text, lang in rows]
    assert (
        collect_sorted_rows(
            queries.quality_rules(spark, str(tmp_path)), "doc_id", "kept"
        )
        == expected
    )
    assert [kept for _, kept in expected[:440]] == [True] * 400 + [False] * 40

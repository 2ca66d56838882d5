import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    table,
    with_extra_columns,
    split_words,
)
from tracegap.llm import mixing, queries

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights, total, max_rate):
    targets, uncapped_sources = {}, set(sizes)
    while uncapped_sources:
        words_per_weight = (total - sum(targets.values())) / sum(
            weights[s] for s in uncapped_sources
        )
        capped_sources = {
            s
            for s in uncapped_sources
            if words_per_weight * weights[s] > max_rate * sizes[s]
        }
        if not capped_sources:
            return targets | {
                s: words_per_weight * weights[s] for s in uncapped_sources
            }
        targets |= {s: max_rate * sizes[s] for s in capped_sources}
        uncapped_sources -= capped_sources
    return targets


def test_weights_are_assigned_round_robin_in_code_point_order_with_nulls_last(
    any_spark,
):
    names = ["b", None, "B", "\U0001f600", "～", "", "b"]
    df = documents(any_spark, [(1, "x", "en", name) for name in names])
    assert collect_sorted_rows(mixing.assign_round_robin_weights(df, [3, 1, 2])) == [
        ("", 3),
        ("B", 1),
        ("b", 2),
        ("～", 3),
        ("\U0001f600", 1),
        (None, 2),
    ]


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 40, "c": 150}
    df = documents(
        spark, [(1, "w " * size, "en", name) for name, size in sizes.items()]
    )
    weights = table(spark, WEIGHTS_SCHEMA, [("a", 3.0), ("b", 1.0), ("c", 2.0)])
    plan = mixing.plan_mix(df, weights, budget=1.5, max_rate=2)
    # Of 300 words, a is first allocated 150 and b 50. Capping a at 20 raises b to 93, above its cap.
    assert collect_sorted_rows(plan, "source", "target") == [
        ("a", 20),
        ("b", 80),
        ("c", 200),
    ]


def test_copies_match_sampling_rate_regardless_of_partitioning(spark):
    df = spark.range(20_000).select(
        col("id").alias("doc_id"), lit("hot").alias("source")
    )
    weights = table(spark, WEIGHTS_SCHEMA, [("hot", 1.0)])

    def collect_mix(docs, seed=0):
        plan = mixing.plan_mix(docs, weights, budget=1.3, size=lit(5), seed=seed)
        return collect_sorted_rows(mixing.explode_copies(plan), "doc_id", "copy")

    copy_counts = Counter(copy for _, copy in collect_mix(df))
    assert set(copy_counts) == {0, 1} and copy_counts[0] == 20_000
    assert abs(copy_counts[1] - 6000) < 4 * math.sqrt(20_000 * 0.3 * 0.7)
    assert collect_mix(df) == collect_mix(df.repartition(3)) != collect_mix(df, seed=1)


def test_copy_counts_for_edge_cases(any_spark):
    rows = [(1, "a b", None, None)] * 2 + [
        (None, None, None, None),
        (2, "", "en", "wordless"),
        (3, "a", "en", "unweighted"),
        (4, "a", "en", "negative"),
        (5, "w " * 200_000, "en", "long"),
    ]
    weights = [
        (None, 1.0),
        (None, 1.0),
        ("wordless", 1.0),
        ("negative", -1.0),
        ("long", 1.0),
    ]
    df = with_extra_columns(
        documents(any_spark, rows), "size", "copies", "weight", "_source"
    )
    weights_df = table(
        any_spark, WEIGHTS_SCHEMA, [*weights, ("absent", 9.0), ("unweighted", None)]
    )
    plan = mixing.plan_mix(df, weights_df, budget=5, max_rate=2).collect()
    assert Counter((row.doc_id, row.size, row.copies) for row in plan) == Counter(
        [
            (1, 2, 2),
            (1, 2, 2),
            (None, 0, 2),
            (2, 0, 0),
            (3, 1, 0),
            (4, 1, 0),
            (5, 200_000, 2),
        ]
    )
    assert_columns_preserved(plan, "weight", "_source")


def test_empty_corpus_produces_empty_mix(spark):
    empty_df = documents(spark, [])
    assert mixing.explode_copies(
        mixing.plan_mix(empty_df, mixing.assign_round_robin_weights(empty_df, [1]))
    ).isEmpty()


def test_query_meets_per_source_targets(spark, realistic_dir, given_rows):
    sizes = Counter()
    for source, text in given_rows("documents", "source", "text"):
        sizes[source] += len(split_words(text))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    targets = reference_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    mix = queries.source_mix(spark, realistic_dir).toPandas()
    assert (mix["taken"] <= 2 * mix["size"]).all()
    for source, rows in mix.groupby("source"):
        assert set(rows["source_size"]) == {sizes[source]} == {rows["size"].sum()}
        assert rows["target"].to_numpy() == pytest.approx(targets[source])
        max_stddev = math.sqrt((rows["size"] ** 2).sum()) / 2
        assert abs(rows["taken"].sum() - targets[source]) <= 4 * max_stddev

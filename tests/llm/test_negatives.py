from itertools import combinations
from math import floor, inf, nan

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.llm.corpus import table, with_extra_columns
from tracegap.llm.negatives import cover_tree, mine_hard_negatives, build_cover_trees
from tracegap.llm.negatives.cover_tree import (
    TopKCandidates,
    BestFirstSearch,
    SearchWindows,
    build_tree,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_triples(rows, every):
    vectors = {vec_id: [floor(256 * x) for x in vector] for vec_id, vector, _ in rows}
    labels = {vec_id: label for vec_id, _, label in rows}
    triples = []
    for anchor in (vec_id for vec_id in vectors if vec_id % every == 0):
        scores = {
            key: sum(a * b for a, b in zip(vectors[anchor], vectors[key]))
            for key in vectors
        }
        ranked = sorted(set(vectors) - {anchor}, key=lambda key: (-scores[key], key))
        negatives = [key for key in ranked if labels[key] != labels[anchor]]
        for positive in [key for key in ranked if labels[key] == labels[anchor]][:5]:
            pos_score = scores[positive]
            hard_negatives = [
                key
                for key in negatives
                if 80 * pos_score <= 100 * scores[key] <= 100 * pos_score
            ][:5]
            for rank, key in enumerate(hard_negatives, 1):
                triples.append((anchor, positive, rank, key, pos_score, scores[key]))
    return sorted(triples)


def collect_mined_triples(df, every, **options):
    triples_df = mine_hard_negatives(df, col("vec_id") % every == 0, **options)
    return sorted(map(tuple, triples_df.collect()))


def make_clustered_vectors(count, seed=1):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(0, 300, (40, 16)) * rng.uniform(0.3, 1, (40, 1))
    return (
        centroids[rng.integers(40, size=count)] + rng.normal(0, 9, (count, 16))
    ).astype(int)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = np.vstack(
        [make_clustered_vectors(600), np.tile(make_clustered_vectors(1), (200, 1))]
    )
    tree = build_tree(points, leaf_points=4)
    projected = cover_tree._project_to_unit_sphere(points)
    assert np.allclose(np.linalg.norm(projected, axis=1), 1)
    assert sorted(tree.order) == list(range(800))
    for first, end, radius, first_child, end_child in zip(*tree[1:]):
        subtree_points = projected[tree.order[first:end]]
        assert np.linalg.norm(
            subtree_points - subtree_points[0], axis=1
        ).max() == pytest.approx(radius)
        children = slice(first_child, end_child)
        if first_child == end_child:
            assert end - first <= 4 or radius == 0
            continue
        assert [first, *tree.end[children]] == [*tree.first[children], end]
        for a, b in combinations(projected[tree.order[tree.first[children]]], 2):
            assert np.linalg.norm(a - b) > max(
                *tree.radius[children], radius / cover_tree.EXPANSION_BASE
            )


@pytest.mark.parametrize("factor", [1, 1_000_003])
def test_best_first_search_is_exact_and_prunes_most_clustered_points(factor):
    points = make_clustered_vectors(4000) * factor
    queries, labels = points[:50], np.arange(4000) % 3
    scores = queries @ points.T
    high = np.sort(scores, axis=1)[:, -300]
    query_ids = np.arange(50)
    windows = SearchWindows(
        query_ids, high // 2, high, labels[:50], np.zeros(50, bool), query_ids
    )
    search = BestFirstSearch(
        build_tree(points, 16), points, labels, queries, windows, 5
    )
    window, point, score = search.run()
    for query, row in enumerate(scores):
        in_window = np.flatnonzero((row >= high[query] // 2) & (row <= high[query]))
        ranked = sorted(
            (-row[idx], idx) for idx in in_window if labels[idx] != labels[query]
        )
        assert list(zip(-score[window == query], point[window == query])) == ranked[:5]
    assert search.verified < 0.15 * scores.size


@pytest.mark.parametrize("options", [{}, {"tree_rows": 150, "block_anchors": 8}])
def test_mining_matches_brute_force_with_ties_and_duplicate_vectors(any_spark, options):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (600, 4)) / 256 + 0.001
    vectors[::3] = vectors[0]
    rows = [
        (n - 100, vector.tolist(), int(rng.integers(4)))
        for n, vector in enumerate(vectors)
    ]
    expected = reference_triples(rows, 20)
    assert len(expected) > 500
    assert (
        collect_mined_triples(table(any_spark, EMBEDDINGS_SCHEMA, rows), 20, **options)
        == expected
    )


def test_top_k_breaks_ties_by_smallest_id():
    top_k = TopKCandidates(windows=2, count=2)
    for points in ([4, 7], [9, -3]):
        top_k.offer(np.array([0, 0]), np.array(points), np.array([-5, -5]))
    assert [array.tolist() for array in top_k.results()] == [[0, 0], [-3, 4], [-5, -5]]


def test_single_task_searches_multiple_trees_without_shuffle(spark, stored_plans):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    rng = np.random.default_rng(3)
    vectors = rng.integers(-2, 3, (400, 3)) / 256
    rows = [(n - 200, vector.tolist(), n % 3) for n, vector in enumerate(vectors)]
    actual = collect_mined_triples(
        table(session, EMBEDDINGS_SCHEMA, rows), 25, tree_rows=20, block_anchors=8
    )
    assert actual == reference_triples(rows, 25) != []
    search_plans = [plan for plan in stored_plans if "positive_score" in plan]
    input_plans = [
        subplan for plan in search_plans if (subplan := plan.partition("MapInArrow")[2])
    ]
    assert len(input_plans) == 4 and not any("Exchange" in plan for plan in input_plans)


def test_partitioning_colocates_similar_vectors_and_splits_skewed_duplicates(spark):
    rng = np.random.default_rng(4)
    cluster_ids = np.arange(4000) % 100
    points = rng.normal(0, 300, (100, 16))[cluster_ids] + rng.normal(0, 9, (4000, 16))
    rows = [
        (n, str(cluster_ids[n]), point.tolist())
        for n, point in enumerate(points.astype(int))
    ]
    rows += [(-n, "copy", [5] * 16) for n in range(1, 2001)]
    df = table(spark, "vec_id long, label string, vector array<int>", rows)
    trees = build_cover_trees(df, tree_rows=200).select("ids", "labels").collect()
    assert sorted(vec_id for tree in trees for vec_id in tree.ids) == list(
        range(-2000, 4000)
    )
    assert max(len(tree.ids) for tree in trees) == 200
    # Random partitioning would spread each cluster across more than 20 trees.
    assert sum(len(set(tree.labels) - {"copy"}) for tree in trees) < 2 * 100


def test_handles_edge_case_rows_and_skips_invalid_rows(spark):
    valid_rows = [
        (0, [1.0, 1.0], 1),
        (1, [1.0, 0.9], 1),
        (2, [1.0, 0.8], 2),
        (3, [1.7], 2),
    ]
    valid_rows += [
        (4, [], 1),
        (5, [0.0, 0.0], 2),
        (6, [-1.0, -1.0, 5.0], 1),
        (7, [1e6, 0.0], 3),
    ]
    invalid_rows = [
        (8, None, 1),
        (9, [1.0, None], 2),
        (10, [nan, 1.0], 2),
        (11, [-inf, 1.0], 2),
    ]
    invalid_rows += [(12, [1.0, 0.9], None), (None, [1.0, 0.9], 2), (2, [1.0, 0.85], 3)]
    df = table(spark, EMBEDDINGS_SCHEMA, valid_rows * 2 + invalid_rows)
    df = with_extra_columns(df, "vector", "is_anchor", "tree", "rank")
    assert (
        collect_mined_triples(df, 1, tree_rows=1)
        == reference_triples(valid_rows, 1)
        != []
    )


def test_returns_empty_without_rows_or_anchors_and_raises_on_overflow(spark):
    assert collect_mined_triples(table(spark, EMBEDDINGS_SCHEMA, []), 1) == []
    assert (
        collect_mined_triples(table(spark, EMBEDDINGS_SCHEMA, [(1, [1.0], 1)]), 2) == []
    )
    with pytest.raises(PySparkException, match="overflow for vec_id 1"):
        collect_mined_triples(table(spark, EMBEDDINGS_SCHEMA, [(1, [1e30], 1)]), 1)

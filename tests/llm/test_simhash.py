import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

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
from tracegap.llm import queries, simhash

UINT64_MASK = (1 << 64) - 1
LONG_TEXT = generate_text(1, 70_000)
EDGE_CASE_ROWS = [
    (9, None),
    (8, ""),
    (10, " \n"),
    (1, "Two WORDS"),
    (1, "Two WORDS"),
    (2, "two\twords"),
    (3, "É"),
    (3, "é"),
    (None, "nameless"),
    (None, "nameless"),
    (None, LONG_TEXT),
    (5, LONG_TEXT + " and a little more"),
]


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[n : n + 4])
        for n in range(max(len(words) - 3, 1) if words else 0)
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(fingerprints, edges):
    components = {value: frozenset([value]) for value in fingerprints}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_pairs(fingerprints, radius=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= radius
    ]


def reference_near_duplicates(rows):
    hashed_docs = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in hashed_docs}
    components = find_connected_components(fingerprints, find_near_pairs(fingerprints))

    def min_doc_id(value):
        return min(
            (n for n, v in hashed_docs if v in components[value] and n is not None),
            default=None,
        )

    return [(doc_id, value, min_doc_id(value)) for doc_id, value in hashed_docs]


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = np.array(simhash.covering_masks(radius)).view(np.uint64)
    bits = [1 << bit for bit in range(64)]
    differences = np.array(
        [sum(chosen) for chosen in combinations(bits, radius)], np.uint64
    )
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()
    assert np.bitwise_count(masks).min() >= 32


@pytest.mark.parametrize("block_size", [512, 8])
def test_components_match_brute_force_with_skewed_buckets(spark, block_size):
    random = Random(2)
    dense_cluster = {-(1 << 62) ^ random.getrandbits(24) for _ in range(400)}
    chain = [random.getrandbits(63)]
    for step in [4, 4, 4, 5, 4, 1, 5] * 5:
        chain.append(
            chain[-1] ^ sum(1 << bit for bit in random.sample(range(63), step))
        )
    fingerprints = dense_cluster | set(chain)
    df = table(spark, "fingerprint long", [(value,) for value in fingerprints])
    actual = find_connected_components(
        fingerprints, simhash.find_near_duplicate_edges(df, 4, block_size).collect()
    )
    assert actual == find_connected_components(
        fingerprints, find_near_pairs(fingerprints)
    )
    assert 1 < len(set(actual.values())) < len(fingerprints) - 50


@pytest.mark.parametrize("width", [12, 16, 33])
def test_masks_cover_bit_subset_and_each_keeps_at_least_a_quarter(width):
    bits = [1 << bit for bit in (63, *Random(width).sample(range(63), width - 1))]
    masks = np.array(simhash.masks_over(sum(bits) - (1 << 64), 4)).view(np.uint64)
    differences = np.array([sum(chosen) for chosen in combinations(bits, 4)], np.uint64)
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()
    assert np.bitwise_or.reduce(masks) == sum(bits)
    assert np.bitwise_count(masks).min() >= width // 4


def test_oversized_bucket_is_rehashed_and_preserves_components(cramped_spark):
    random = Random(3)
    unmasked = [
        1 << bit for bit in range(63) if not simhash.covering_masks(2)[0] >> bit & 1
    ]
    seeds = [sum(bit for bit in unmasked if random.random() < 0.5) for _ in range(500)]
    fingerprints = {
        seed ^ sum(random.sample(unmasked, flips))
        for seed in seeds
        for flips in (0, 2, 3)
    }
    df = table(cramped_spark, "fingerprint long", [(value,) for value in fingerprints])
    # All fingerprints collide in the first hash table; tiling alone would replicate each 375 times.
    buckets = simhash.hash_into_buckets(df, 2, block_size=4)
    assert buckets.groupBy().sum("blocks").first()[0] < 20 * len(fingerprints)
    actual = find_connected_components(
        fingerprints, simhash.find_near_duplicate_edges(df, 2, block_size=4).collect()
    )
    assert actual == find_connected_components(
        fingerprints, find_near_pairs(fingerprints, radius=2)
    )


def test_dense_component_yields_fewer_edges_than_pairs(spark):
    fingerprints = [1 << a | 1 << b for a, b in combinations(range(30), 2)]
    df = table(spark, "fingerprint long", [(value,) for value in fingerprints])
    assert (
        simhash.find_near_duplicate_edges(df, 4).count()
        < 31 * len(fingerprints)
        < len(find_near_pairs(fingerprints))
    )


def test_edge_case_rows_match_brute_force(cramped_spark):
    df = with_extra_columns(
        documents(cramped_spark, EDGE_CASE_ROWS), "fingerprint", "root"
    )
    grouped = simhash.group_near_duplicates(df).collect()
    actual = [
        (row.doc_id, row.fingerprint & UINT64_MASK, row.component_id) for row in grouped
    ]
    assert sorted_reprs(actual) == sorted_reprs(
        reference_near_duplicates(EDGE_CASE_ROWS)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    df = with_extra_columns(
        documents(spark, EDGE_CASE_ROWS), "count", "stays", "_variant"
    )
    deduplicated = simhash.drop_near_duplicates(df).collect()
    assert sorted_reprs((row.doc_id, row.text) for row in deduplicated) == sorted_reprs(
        [
            (8, ""),
            (1, "Two WORDS"),
            (3, "É"),
            (3, "é"),
            (None, "nameless"),
            EDGE_CASE_ROWS[-1],
        ]
    )
    assert_columns_preserved(deduplicated, "count", "stays", "_variant")


def test_empty_corpus_has_no_groups(spark):
    assert simhash.group_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, realistic_dir, given_rows):
    expected = reference_near_duplicates(given_rows("documents", "doc_id", "text"))
    assert collect_sorted_rows(queries.simhash_groups(spark, realistic_dir)) == sorted(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    )

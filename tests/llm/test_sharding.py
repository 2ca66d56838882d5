import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import get_executed_plan, list_data_files, collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    sorted_reprs,
    table,
    with_extra_columns,
)
from tracegap.llm import queries, sharding


def assert_balanced_and_contiguous(rows, num_shards):
    quotas = sharding.even_quotas(len(rows), num_shards)
    assert max(quotas) - min(quotas) <= 1
    expected = [
        (shard, slot) for shard, quota in enumerate(quotas) for slot in range(quota)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def assert_chi_square_plausible(observed, expected, dof):
    """Assert that Pearson's chi-square statistic is within four standard deviations of its mean."""
    statistic = ((np.asarray(observed) - expected) ** 2 / expected).sum()
    assert abs(statistic - dof) <= 4 * math.sqrt(2 * dof) + 1e-9


@pytest.mark.parametrize(
    "urn", [(10, 4, 5), (10, 9, 8), (9000, 4000, 3000), (5, 5, 2), (0, 0, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, urn):
    population, successes, draws = urn
    sample_col = sharding.sample_hypergeometric(
        *[lit(n).cast("long") for n in urn], col("id")
    )
    observed = Counter(dict(spark.range(4000).groupBy(sample_col).count().collect()))
    n_combinations = math.comb(population, draws)
    mean = draws * successes // max(population, 1)
    expected = {
        k: 4000
        * math.comb(successes, k)
        * math.comb(population - successes, draws - k)
        / n_combinations
        for k in range(max(mean - 150, 0), min(mean + 150, draws) + 1)
    }
    assert all(expected[k] > 0 for k in observed)
    bins = [k for k in expected if expected[k] >= 5]
    assert_chi_square_plausible(
        [observed[k] for k in bins], [expected[k] for k in bins], len(bins) - 1
    )


def test_communication_matrix_has_exact_marginals_and_expected_variance(spark):
    sizes = {
        partition: 100 + partition * 7 % 90
        for partition in range(2, 150)
        if partition % 11
    }
    quotas = sharding.even_quotas(sum(sizes.values()), 7)
    sizes_df = table(spark, "partition long, rows long", sizes.items())
    matrix = np.array(
        [
            row
            for _, row in collect_sorted_rows(
                sharding.communication_matrix(sizes_df, quotas, 1)
            )
        ]
    )
    assert matrix.sum(axis=1).tolist() == list(sizes.values())
    assert matrix.sum(axis=0).tolist() == quotas
    expected = np.outer(list(sizes.values()), quotas) / sum(quotas)
    assert_chi_square_plausible(matrix, expected, (len(sizes) - 1) * 6)


def test_shuffle_is_uniform_and_deterministic_per_seed(spark):
    ordered_df = spark.range(6000, numPartitions=5)
    baseline, same_seed, other_seed = (
        collect_sorted_rows(sharding.assign_shards(ordered_df, 6, seed=n))
        for n in (0, 0, 1)
    )
    assert baseline == same_seed != other_seed
    ids, shards, slots = np.array(baseline).T
    assert_chi_square_plausible(
        np.histogram2d(ids, shards * 1000 + slots, bins=24)[0], 6000 / 24**2, 23**2
    )


@pytest.mark.parametrize("shards", [1, 4, 60])
def test_sharding_handles_edge_case_rows(cramped_spark, shards):
    rows = [(1, "copy")] * 30 + [(None, None), (2, ""), (3, "long " * 300_000)]
    df = with_extra_columns(
        documents(cramped_spark, rows), "shard", "slot", "_place", "count"
    )
    result = sharding.assign_shards(df, shards).collect()
    assert_balanced_and_contiguous(result, shards)
    assert sorted_reprs((row.doc_id, row.text) for row in result) == sorted_reprs(rows)
    assert_columns_preserved(result, "_place", "count")


def test_empty_input_returns_no_rows(spark):
    assert sharding.assign_shards(documents(spark, []), 3).collect() == []


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    sharding.write_shards(
        sharding.assign_shards(spark.range(100), 3), f"{tmp_path}/shards"
    )
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist() for path in list_data_files(tmp_path)
    ]
    assert sum(map(len, slots_per_file)) == 100 and all(
        slots == sorted(slots) for slots in slots_per_file
    )


def test_query_assigns_every_document_to_a_shard_without_python_udfs(
    spark, realistic_dir, given_rows, stored_plans
):
    result = queries.uniform_shards(spark, realistic_dir)
    assert_balanced_and_contiguous(result.collect(), 40)
    assert collect_sorted_rows(
        result, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in sorted(given_rows("documents", "doc_id", "text"))
    ]
    assert not any(
        "Python" in plan for plan in [*stored_plans, get_executed_plan(result)]
    )

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import test_decontamination, test_simhash
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_text,
    table,
    with_extra_columns,
)
from tests.llm.test_sharding import assert_balanced_and_contiguous
from tracegap.llm import frames, sharding
from tracegap.llm.frames import store
from tracegap.sources import files

CONFLICTING_COLUMNS = (
    "kept",
    "n_words",
    "contaminated",
    "size",
    "copy",
    "rate",
    "original",
    "fingerprint",
)
BENCHMARK_QUESTION = generate_text(0, 20)


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(spark, []),
        "labels": table(spark, "doc_id long, quality int", [(1, 1), (None, None)]),
        "benchmark": table(
            spark, "item_id long, text string", [(1, BENCHMARK_QUESTION), (None, None)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, realistic_dir, given_rows):
    stage_dfs = [spark.read.parquet(f"{realistic_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], realistic_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(map(tuple, df.select("doc_id", "text").collect())) for df in stage_dfs
    )
    assert decontaminated < deduplicated < filtered < raw
    canonical_ids = {
        min_id for *_, min_id in test_simhash.reference_near_duplicates(filtered)
    }
    assert {doc_id for doc_id, _ in deduplicated} == canonical_ids
    contamination_rows = test_decontamination.reference_contamination(
        deduplicated, given_rows("benchmark", "item_id", "text"), 13
    )
    assert {doc_id for doc_id, _ in decontaminated} == {
        row[0] for row in contamination_rows if not row[-1]
    }
    assert set(mixed) <= set(decontaminated) and set(mixed.values()) == {1, 2}
    assert mixed.total() == pytest.approx(1.5 * decontaminated.total(), rel=0.1)
    assert sharded == mixed
    assert_balanced_and_contiguous(stage_dfs[-1].collect(), 40)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("quality_rules", {1: 2, 4: 1, None: 1}),
        ("simhash_near_dedup", {1: 1, 2: 1, 4: 1, None: 1}),
        ("benchmark_decontamination", {1: 2, 2: 1, 3: 1, None: 1}),
        ("source_mixing", {1: 4, 2: 2, 4: 2, None: 1}),
        ("sharding", {1: 2, 2: 1, 3: 1, 4: 1, None: 1}),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, side_tables, name, expected):
    rows = [(1, generate_text(1, 10_000), None, None)] * 2 + [
        (2, None, None, None),
        (3, "", "en", "a"),
        (4, f"{generate_text(4, 80)} {BENCHMARK_QUESTION}", "en", None),
        (None, generate_text(5, 20_100), "en", "b"),
    ]
    df = with_extra_columns(documents(spark, rows), *CONFLICTING_COLUMNS)
    result = dict(corpus_pipeline.STAGES)[name](spark, df, side_tables).collect()
    assert Counter(row.doc_id for row in result) == expected
    assert_columns_preserved(result, *CONFLICTING_COLUMNS)


def test_empty_corpus_passes_through_all_stages(spark, side_tables):
    result = corpus_pipeline.run(spark, side_tables)
    assert result.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
    assert result.collect() == []


def test_sharding_renames_conflicting_input_columns(spark, side_tables):
    df = with_extra_columns(documents(spark, [(1, "a")]), "shard", "slot", "_slot")
    (row,) = corpus_pipeline.shard(spark, df, side_tables).collect()
    assert (row.shard, row.slot) == (0, 0)
    assert [row[name] for name in ("_shard", "_slot", "__slot")] == [
        "shard",
        "_slot",
        "slot",
    ]


def test_minimal_schema_yields_sorted_shards_with_at_most_three_copies_on_disk(
    spark, side_tables, tmp_path, monkeypatch
):
    def materialize_spy(df, materialize=frames.materialize):
        materialized_df = materialize(df)
        if ("text", "string") in df.dtypes:
            materialized_paths.append(materialized_df.inputFiles()[0])
            assert sum(files.exists(spark, path) for path in materialized_paths) <= 3
        return materialized_df

    materialized_paths = []
    rows = [(n, generate_text(n + 1, 60)) for n in range(400)]
    table(spark, "doc_id long, text string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(f"{side_tables}/{name}")
    monkeypatch.setattr(frames, "materialize", materialize_spy)
    sharding.write_shards(
        corpus_pipeline.run(spark, str(tmp_path)), f"{tmp_path}/shards"
    )
    assert len(materialized_paths) == 5
    for shard_id in range(40):
        part_files = sorted(tmp_path.glob(f"shards/shard={shard_id}/part-*"))
        assert [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ] == [*range(sum(pq.read_metadata(path).num_rows for path in part_files) or 1)]

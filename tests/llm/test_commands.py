from pathlib import Path

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, generate_text, table
from tracegap.llm.__main__ import main
from tracegap.sources.scratch import shared_folder


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command on a DataFrame, assert that no checkpoints leak, and read its output."""

    def list_checkpoint_files():
        return set(Path(shared_folder(spark)).rglob("part-*"))

    def run_command(df, command, *options):
        input_path = str(tmp_path / "input")
        output_path = str(tmp_path / "output")
        files_before = list_checkpoint_files()
        df.write.parquet(input_path)
        main([command, input_path, output_path, *options])
        assert list_checkpoint_files() == files_before
        return spark.read.parquet(output_path)

    return run_command


def test_unrepeat_removes_duplicate_substrings(spark, run):
    passage = generate_text(1, 12)
    rows = [(1, passage, "en"), (2, f"<{passage}>", "fr"), (3, None, "de")]
    deduplicated_df = run(documents(spark, rows), "unrepeat", "--window", "30")
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "lang", "n_removed"
    ) == [
        (1, passage, "en", 0),
        (2, "<>", "fr", len(passage.encode())),
        (3, None, "de", 0),
    ]


def test_variants_writes_vocabulary_with_canonical_forms(spark, run):
    docs = documents(spark, [(1, "Brake brake brake"), (2, "a brak")])
    vocabulary_df = run(
        docs, "variants", "--min-length", "4", "--min-count", "1", "--dominance", "3"
    )
    assert collect_sorted_rows(vocabulary_df, "word", "form", "n") == [
        ("brak", "brake", 1),
        ("brake", None, 3),
    ]


def test_respell_normalises_spelling(spark, tmp_path):
    docs_path, vocabulary_path, output_path = (
        str(tmp_path / name) for name in ("texts", "words", "output")
    )
    documents(spark, [(1, "Brak late", "en")]).write.parquet(docs_path)
    table(spark, "word string, root string", [("brak", "brake")]).write.parquet(
        vocabulary_path
    )
    main(["respell", docs_path, vocabulary_path, output_path])
    assert collect_sorted_rows(spark.read.parquet(output_path), "text", "lang") == [
        ("Brake late", "en")
    ]


def test_negatives_writes_triplets_for_selected_anchors(spark, run):
    rows = [
        (0, [1.0], "a"),
        (1, [1.0], "a"),
        (2, [0.6], "b"),
        (3, [0.4], "b"),
        (4, [1.5], "b"),
    ]
    vectors = table(spark, "vec_id long, embedding array<double>, label string", rows)
    triplets_df = run(
        vectors, "negatives", "--anchors", "vec_id = 0", "--percent", "50", "100"
    )
    assert collect_sorted_rows(
        triplets_df, "anchor_id", "positive_id", "negative_id"
    ) == [(0, 1, 2)]

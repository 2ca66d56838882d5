"""Orphan rows are counted by aggregating on the foreign key."""

from tests.compare import collect_sorted_rows, get_shuffle_row_counts
from tracegap.operators.checks import count_orphans


def test_count_orphans_aggregates_before_shuffle(cramped_spark):
    child_df = cramped_spark.range(4000, numPartitions=2).selectExpr(
        "nullif(id % 4, 0) AS code"
    )
    parent_df = cramped_spark.range(2).selectExpr("1 + id DIV 2 AS code")
    counts_df = count_orphans(child_df, parent_df, ["code"])
    assert collect_sorted_rows(counts_df) == [("relationship", "code", 2000)]
    assert max(get_shuffle_row_counts(counts_df)) <= 8
    assert collect_sorted_rows(count_orphans(child_df, child_df, ["code"])) == [
        ("relationship", "code", 0)
    ]

"""Violation counts are the same with and without the numbered-key optimization."""

from tests.compare import collect_sorted_rows
from tracegap.operators.checks import count_column_violations


def test_numbered_keys_in_the_same_bucket_are_counted_individually(spark):
    unique_rows = [(1, stem, number, 0.5) for stem in "ab" for number in range(-20, 40)]
    duplicate_rows = [
        (1, "a", number, None) for number in (-17, -1, 0, 15, 15, 15, 16, 17)
    ]
    null_key_rows = 2 * [(1, None, 3, 0.5), (1, "a", None, 0.5)]
    df = spark.createDataFrame(
        [*unique_rows, *duplicate_rows, *null_key_rows, (2, "a", 1, 0.5)],
        "part int, stem string, n int, x double",
    ).selectExpr("*", "concat(stem, '-', n) AS key")
    args = df, "key", ["x"], ["stem"], ["part"]
    expected = [
        (1, "not_null", "key", 4),
        (1, "not_null", "x", 8),
        (1, "unique", "key", 6),
        (2, "not_null", "key", 0),
        (2, "not_null", "x", 0),
        (2, "unique", "key", 0),
    ]
    assert (
        collect_sorted_rows(count_column_violations(*args, numbered_by="n")) == expected
    )
    assert collect_sorted_rows(count_column_violations(*args)) == expected

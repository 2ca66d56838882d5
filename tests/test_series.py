import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.compare import collect_sorted_rows
from tracegap.operators import running
from tracegap.operators.ranking import exact_median
from tracegap.operators.series import Series

GROUP_SIZES = {"long": 61, None: 23, "short": 3, "single": 1}


@pytest.fixture(scope="module")
def values():
    """Return a list of numbers for each key, including runs of nulls longer than a block."""
    rng = random.Random(3)

    def random_value(n):
        return None if 20 < n < 33 or rng.random() < 0.3 else rng.randrange(9)

    return {
        key: [random_value(n) for n in range(size)] for key, size in GROUP_SIZES.items()
    }


def make_shuffled_df(spark, values):
    rows = [(key, n, x) for key, series in values.items() for n, x in enumerate(series)]
    return spark.createDataFrame(
        random.Random(4).sample(rows, len(rows)), "k string, n int, x int"
    )


def drop_nulls(series):
    return [x for x in series if x is not None]


REFERENCE_IMPLEMENTATIONS = {
    "number": lambda xs, n: n + 1,
    "size": lambda xs, n: len(xs),
    "total": lambda xs, n: ([None, *accumulate(drop_nulls(xs[: n + 1]))])[-1],
    "odd": lambda xs, n: sum(x % 2 for x in drop_nulls(xs[: n + 1])),
    "least": lambda xs, n: min(drop_nulls(xs[:n]), default=None),
    "greatest": lambda xs, n: max(drop_nulls(xs[:n]), default=None),
    "top": lambda xs, n: max(drop_nulls(xs), default=None),
    "first": lambda xs, n: xs[0],
    "previous": lambda xs, n: [None, *xs][n],
    "following": lambda xs, n: [*xs, None][n + 1],
    "last_before": lambda xs, n: [None, *drop_nulls(xs[:n])][-1],
    "first_after": lambda xs, n: [*drop_nulls(xs[n + 1 :]), None][0],
    "trailing": lambda xs, n: list(range(max(n - 5, 0), n + 1)),
}


def test_running_functions_match_reference_implementations(any_spark, values):
    series = Series.of(make_shuffled_df(any_spark, values), ["k"], ["n"]).running(
        number=running.row_number(),
        size=running.series_size(),
        total=running.running_sum("x"),
        odd=running.running_count_if(col("x") % 2 == 1),
        least=running.preceding_min("x"),
        greatest=running.preceding_max("x"),
        top=running.series_aggregate(F.max, "x"),
        first=running.first("x"),
        previous=running.lag("x"),
        following=running.lead("x"),
        last_before=running.last_before("x"),
        first_after=running.first_after("x"),
        trailing=running.trailing_values("n", 6),
    )
    rows = series.rows().collect()
    assert len(rows) == sum(GROUP_SIZES.values())
    for name, reference_fn in REFERENCE_IMPLEMENTATIONS.items():
        assert [row[name] for row in rows] == [
            reference_fn(values[row.k], row.n) for row in rows
        ], name


def test_only_oversized_series_are_split_into_blocks(spark, cramped_spark, values):
    assert Series.of(make_shuffled_df(spark, values), ["k"], ["n"]).long is None
    series = Series.of(make_shuffled_df(cramped_spark, values), ["k"], ["n"])
    assert collect_sorted_rows(series.long.select("k").distinct()) == [
        ("long",),
        (None,),
    ]


def test_duplicate_rows_are_split_across_blocks(cramped_spark):
    duplicates_df = cramped_spark.range(50).select(
        lit("a").alias("k"), lit(1).alias("n")
    )
    series = Series.of(duplicates_df, ["k"], ["n"])
    assert series.long.groupBy("_block").count().agg(F.max("count")).first()[0] <= 4
    numbered_df = series.running(number=running.row_number()).rows()
    assert collect_sorted_rows(numbered_df, "number") == [
        (number,) for number in range(1, 51)
    ]


def test_duplicates_are_dropped_when_not_required(cramped_spark):
    duplicates_df = cramped_spark.range(50).select(
        lit("a").alias("k"), (col("id") % 2).alias("n")
    )
    series = Series.of(duplicates_df, ["k"], ["n"], copies_matter=False)
    assert collect_sorted_rows(series.rows()) == [("a", 0), ("a", 1)]


def test_exact_median(any_spark, values):
    medians_df = exact_median(make_shuffled_df(any_spark, values), ["k"], "x", "median")
    expected = {
        key: statistics.median(drop_nulls(xs))
        for key, xs in values.items()
        if drop_nulls(xs)
    }
    assert dict(collect_sorted_rows(medians_df)) == expected

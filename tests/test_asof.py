import random

import pytest

from tests.compare import collect_sorted_rows
from tracegap.operators.asof import asof_join, nearest_join

RNG = random.Random(8)
LEFT_ROWS = [
    (n, RNG.choice(["a", "b", "c", None]), RNG.choice([*range(12), None]))
    for n in range(80)
]
RIGHT_ROWS = [
    (
        RNG.choice(["a", "b", None]),
        RNG.choice([2, 3, 5, 9, None]),
        n,
        RNG.choice([*"xy", None]),
    )
    for n in range(40)
]


def make_join_inputs(spark):
    return (
        spark.createDataFrame(LEFT_ROWS, "id int, k string, wanted int"),
        spark.createDataFrame(
            RIGHT_ROWS, "k string, offered int, serial int, payload string"
        ),
    )


def reference_asof_join(select_match):
    def find_candidates(key, target):
        return [
            row[1:]
            for row in RIGHT_ROWS
            if row[0] == key and None not in (key, target, row[1])
        ]

    return [
        (*row, *(select_match(find_candidates(*row[1:]), row[2]) or (None,) * 3))
        for row in LEFT_ROWS
    ]


@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_brute_force(any_spark, strict):
    def select_latest(candidates, target):
        return max(
            (row for row in candidates if row[0] + strict <= target), default=None
        )

    left, right = make_join_inputs(any_spark)
    joined = asof_join(
        left, right, ["k"], "wanted", "offered", ties=["serial"], strict=strict
    )
    assert collect_sorted_rows(joined) == reference_asof_join(select_latest)


def test_nearest_join_matches_brute_force(any_spark):
    def select_nearest(candidates, target):
        within_tolerance = [row for row in candidates if abs(row[0] - target) <= 1]
        return min(
            within_tolerance,
            key=lambda row: (abs(row[0] - target), row[1]),
            default=None,
        )

    joined = nearest_join(
        *make_join_inputs(any_spark),
        ["k"],
        "wanted",
        "offered",
        within=1,
        ties=["serial"]
    )
    assert collect_sorted_rows(joined) == reference_asof_join(select_nearest)

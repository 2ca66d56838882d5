import pytest
from pyspark.sql.functions import avg, col, lit

from tracegap.functions import aggregates, numeric, text


def evaluate(spark, function, values, data_type="double"):
    df = spark.range(1).select(
        *[function(lit(value).cast(data_type)) for value in values]
    )
    return list(df.first())


def test_composite_key_is_null_if_any_part_is_null(spark):
    keys = evaluate(
        spark, lambda x: text.composite_key(lit(7), x), ["A", "", None], "string"
    )
    assert keys == ["7-A", "7-", None]


def test_zero_padding_does_not_truncate(spark):
    assert evaluate(spark, text.zero_padded, [0, 7, 12, 345], "long") == [
        "00",
        "07",
        "12",
        "345",
    ]


def test_fixed_decimals_have_no_exponent_or_thousands_separator(spark):
    values = [1e-7, 12345678.9, -0.00126, None]
    labels = evaluate(spark, lambda x: text.fixed_decimals(x, 4), values)
    assert labels == ["0.0000", "12345678.9000", "-0.0013", None]


def test_signed_decimals_use_sign_of_unrounded_value(spark):
    labels = evaluate(
        spark, lambda x: text.signed_decimals(x, 3), [0.25, 0.0, -0.0, -0.0001, None]
    )
    assert labels == ["+0.250", "+0.000", "+0.000", "-0.000", None]


def test_buckets_round_down(spark):
    starts = evaluate(
        spark, lambda x: numeric.bucket_start(x, 100), [99.999, 100.0, -0.1]
    )
    assert starts == [0, 100, -100]


def test_interpolation_is_null_without_two_distinct_positions(spark):
    def interpolate(x1):
        return numeric.interpolate_linear(lit(1.0), lit(0.0), lit(10.0), x1, lit(20.0))

    assert evaluate(spark, interpolate, [2.0, 0.0, None]) == [15.0, None, None]


def test_difference_equal_to_tolerance_does_not_exceed_it(spark):
    exceeds = evaluate(
        spark, lambda x: numeric.exceeds_tolerance(x, lit(1.0), 0.5), [1.5, 0.25]
    )
    assert exceeds == [False, True]


def test_aggregates_skip_nulls_and_handle_constant_columns(spark):
    rows = [(1, 5.0, 3.0, 1.0), (2, 7.0, 3.0, 3.0), (3, None, 3.0, 9.0)]
    result = spark.createDataFrame(
        rows, "n int, x double, constant double, weight double"
    ).agg(
        aggregates.value_at_last("x", "n"),
        aggregates.value_at_first("n", ["x"], col("n") > 1),
        aggregates.weighted_mean(col("x"), col("weight")),
        aggregates.correlation("weight", "constant"),
        aggregates.correlation("weight", "weight"),
    )
    assert list(result.first()) == [7.0, 2, 6.5, None, pytest.approx(1.0)]


def test_deterministic_mean_is_independent_of_row_order(spark):
    def compute_means(values):
        df = spark.createDataFrame([(value,) for value in values], "x double").coalesce(
            1
        )
        return df.agg(aggregates.deterministic_mean("x"), avg("x")).first()

    ascending = compute_means([0.1, 0.2, 0.3])
    descending = compute_means([0.3, 0.2, 0.1])
    assert ascending[0] == descending[0]
    assert ascending[1] != descending[1]

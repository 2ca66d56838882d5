import re

import pytest
from pyspark.sql.functions import col, lit, nullif

from tests.builders import (
    make_download,
    feed,
    make_feed_lap,
    make_feed_trace,
    lap,
    make_constant_speed_trace,
    write_tables,
)
from tests.compare import (
    get_executed_plan,
    collect_sorted_rows,
    get_shuffle_row_counts,
    collect_sorted_values,
)
from tracegap.operators import sieve
from tracegap.operators.sieve import (
    FILTER_BLOCKS,
    MAX_FILTER_KEYS_SETTING,
    Sieve,
    join_with_prefilter,
    bloom_prefilter,
)
from tracegap.plans import landing, traces
from tracegap.queries import inputs
from tracegap.sources.scratch import materialize

DRIVERS_AND_LAPS = [
    (f"D{driver}", lap_number) for driver in range(40) for lap_number in range(1, 21)
]


@pytest.mark.parametrize("blocks, most_strangers", [(FILTER_BLOCKS, 2), (1, 10_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    cramped_spark, blocks, most_strangers
):
    df = cramped_spark.range(10_000).selectExpr(
        "int(nullif(id, 1)) AS id", "0 AS _sieve_block", "0 AS _digest"
    )
    keys_df = cramped_spark.range(0, 10_000, 50).selectExpr("nullif(id, 0) AS key")
    bloom = Sieve(keys_df, blocks)
    passed_ids, rejected_ids = (
        collect_sorted_values(filter_fn(df, ["id"]), "id")
        for filter_fn in (bloom.possible, bloom.impossible)
    )
    assert (
        set(collect_sorted_values(keys_df, "key")) <= set(passed_ids)
        and len(passed_ids) <= 200 + most_strangers
    )
    assert (
        len({*passed_ids, *rejected_ids})
        == len(passed_ids) + len(rejected_ids)
        == 10_000
    )
    assert bloom.possible(df, ["id"]).columns == df.columns
    assert "BroadcastHashJoin" in get_executed_plan(bloom.possible(df, ["id"]))


@pytest.mark.parametrize("count", [0, 1000, 300_000])
def test_false_positive_rate_stays_low_for_any_key_count(cramped_spark, count):
    filtered_df = bloom_prefilter(
        cramped_spark.range(-200_000, count), cramped_spark.range(count)
    )
    assert filtered_df.where("id >= 0").count() == count
    assert filtered_df.where("id < 0").count() <= 0.004 * 200_000


def test_oversized_key_set_is_split_into_ranges_with_predicate_pushdown(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MAX_FILTER_KEYS_SETTING, "400")
    ids_df = session.range(40_000)
    key_exprs = [
        "nullif(id div 30000, 1) AS a",
        "string(nullif(id % 7, 0)) AS b",
        "id div 7 AS c",
    ]
    df = materialize(ids_df.selectExpr(*key_exprs, "id"))
    keys_df = materialize(df.where("id % 20 = 0").drop("id"))
    plans = []

    def record_plan_and_materialize(batch_df):
        plans.append(get_executed_plan(batch_df))
        return materialize(batch_df)

    monkeypatch.setattr(sieve, "materialize", record_plan_and_materialize)
    passed_ids = collect_sorted_values(bloom_prefilter(df, keys_df), "id")
    assert len(set(passed_ids)) == len(passed_ids) <= 2000 + 0.01 * 40_000
    assert set(range(0, 40_000, 20)) <= set(passed_ids)
    assert len(plans) == 5
    assert not any(re.search(r"PushedFilters: \[\]", plan) for plan in plans)


def test_prefiltered_join_is_exact_and_does_not_match_null_keys(any_spark):
    df = any_spark.range(200).select(nullif(col("id") % 100, lit(0)).alias("key"))
    lookup_df = any_spark.sql("VALUES (3L, 'x'), (3L, 'y'), (NULL, 'z')").toDF(
        "key", "label"
    )
    assert collect_sorted_rows(join_with_prefilter(df, lookup_df, ["key"])) == [
        (3, "x"),
        (3, "x"),
        (3, "y"),
        (3, "y"),
    ]


def test_only_best_lap_samples_are_shuffled_when_broadcast_is_disabled(
    cramped_spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        laps=[
            lap(driver_code, lap_number, 60.0 + lap_number)
            for driver_code, lap_number in DRIVERS_AND_LAPS
        ],
        telemetry=[
            row
            for key in DRIVERS_AND_LAPS
            for row in make_constant_speed_trace(*key, 60.0)
        ],
    )
    best_samples_df = traces.best_lap_samples(
        inputs.laps(cramped_spark, data_dir), inputs.samples(cramped_spark, data_dir)
    )
    assert (
        best_samples_df.count()
        == 200
        <= max(get_shuffle_row_counts(best_samples_df))
        <= 220
    )


def test_ingest_shuffles_only_retained_samples(cramped_spark):
    laps = [
        make_feed_lap(1, driver_code, lap_number, 60.0 + lap_number)
        for driver_code, lap_number in DRIVERS_AND_LAPS
    ]
    samples = [
        row for key in DRIVERS_AND_LAPS for row in make_feed_trace(1, *key, 60.0)
    ]
    source_feed = feed(cramped_spark, [make_download(1, 0)], laps, samples)
    telemetry_df = landing.extract_raw_telemetry(source_feed, source_feed.downloads)
    assert (
        telemetry_df.count() == 200 <= max(get_shuffle_row_counts(telemetry_df)) <= 220
    )


# Each case gives the filter's key limit and the expected range of the false positive count.
@pytest.mark.parametrize("most, strangers", [(2000, (0, 100)), (500, (100, 7000))])
def test_single_pass_prefilter_has_no_false_negatives_at_or_over_capacity(
    spark, most, strangers
):
    session = spark.newSession()
    session.conf.set(sieve.MAX_FILTER_KEYS_SETTING, str(most))
    filtered_df = sieve.bloom_prefilter_single_pass(
        session.range(20_000), session.range(2000)
    )
    assert filtered_df.where("id < 2000").count() == 2000
    assert filtered_df.where("id >= 2000").count() in range(*strangers)


def test_single_pass_prefilter_is_skipped_when_selectivity_would_be_poor(spark):
    session = spark.newSession()
    session.conf.set(sieve.MAX_FILTER_KEYS_SETTING, "499")
    df = session.range(20_000)
    assert sieve.bloom_prefilter_single_pass(df, session.range(2000)) is df

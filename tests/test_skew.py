import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from tests.compare import get_executed_plan, collect_sorted_rows
from tracegap.operators.skew import (
    SHARD_COLUMN,
    attach_baseline,
    join_by_group,
    with_group_totals,
)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return 30,000 rows, a third in group 0, with AQE thresholds low enough to detect the skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    group_key = when(col("id") % 3 == 0, 0).otherwise(floor(col("id") / 30) + 1)
    return session.range(30_000, numPartitions=8).withColumn("g", group_key)


def test_group_totals_join_splits_skewed_partition(lopsided):
    def get_aggregation_plan(joined_df):
        return get_executed_plan(joined_df.groupBy("g", "id").agg(F.max("size")))

    assert "skew=true" in get_aggregation_plan(
        with_group_totals(lopsided, ["g"], size=count("*"))
    )
    naive_join_df = lopsided.join(
        lopsided.groupBy("g").agg(count("*").alias("size")), "g"
    )
    assert "skew=true" not in get_aggregation_plan(naive_join_df)


def test_baseline_is_replicated_to_every_shard_of_skewed_group(lopsided):
    with_baseline_df = attach_baseline(
        with_group_totals(lopsided, ["g"], size=count("*"), least=F.min("id")),
        ["g"],
        member=["id"],
        is_baseline=(col("id") == col("least")) & (col("g") != 7),
        columns=["id"],
        group_size=col("size"),
    )
    assert with_baseline_df.count() == 30_000
    missing_baseline_df = with_baseline_df.where(
        ~col("baseline_id").eqNullSafe(col("least"))
    )
    assert collect_sorted_rows(
        missing_baseline_df.select("g", "baseline_id").distinct()
    ) == [(7, None)]
    shard_counts_df = with_baseline_df.groupBy("g", SHARD_COLUMN).count()
    assert shard_counts_df.agg(F.max("count")).first()[0] < 700
    assert shard_counts_df.where("g > 0").count() == 1000


def test_join_keys_of_different_types_match(spark):
    df = spark.sql("SELECT 7 AS k")
    groups_df = spark.sql("SELECT 7.0D AS k, 'found' AS label")
    assert collect_sorted_rows(join_by_group(df, groups_df, ["k"])) == [(7, "found")]

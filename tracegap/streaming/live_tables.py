"""Tables maintained incrementally from the lap, sample and ruling streams."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    flatten,
    lit,
    size,
    timestamp_diff,
    when,
    window,
)
from pyspark.sql.types import StructType

from tracegap.functions.aggregates import value_at_first
from tracegap.functions.numeric import interval_seconds
from tracegap.keys import ENTRANT_KEY, LAP_KEY
from tracegap.operators import running
from tracegap.operators.columns import all_not_null, drop_null_rows, conform_columns
from tracegap.operators.series import Series
from tracegap.operators.skew import join_by_group
from tracegap.plans import staging, timing
from tracegap.sources import schemas
from tracegap.streaming.incremental import LiveTable, download_shelf, session_shelf

# A longer gap between consecutive lap starts indicates a garage stop and begins a new run.
MAX_RUN_GAP = timedelta(seconds=300)
# A ruling is prompt if it is issued within this many seconds of the start of its lap.
PROMPT_RULING_MAX_SECONDS = 1800

CAR_MINUTE_KEY = ["download_id", "driver_code", "window_start"]

LAP_OR_RULING_SCHEMA = StructType(
    [
        *schemas.LAP_RULINGS,
        schemas.LAPS["lap_start_date"],
        schemas.LAPS["lap_time_seconds"],
    ]
)


def _eligible_lap_times(raw_laps: DataFrame) -> DataFrame:
    return timing.get_lap_times(
        timing.filter_eligible_laps(staging.stage_laps(raw_laps))
    )


def _rank_drivers(lap_times: DataFrame) -> DataFrame:
    best_laps = lap_times.groupBy(*ENTRANT_KEY).agg(
        F.min("lap_time_seconds").alias("lap_time_seconds"),
        value_at_first("lap_number", timing.BEST_LAP_ORDER, lit(True)).alias(
            "best_lap_number"
        ),
        count_distinct("lap_number").alias("timed_laps"),
    )
    return timing.rank_best_times(best_laps).select(
        *ENTRANT_KEY,
        col("lap_time_seconds").alias("best_seconds"),
        "best_lap_number",
        "timed_laps",
        col("total_gap_seconds").alias("gap_seconds"),
        "place",
    )


def _count_samples_per_minute(feed_samples: DataFrame) -> DataFrame:
    """Aggregate samples per car and minute.

    Distinct timestamps are kept as microsecond offsets to detect duplicates in later batches.
    """
    valid_samples = drop_null_rows(feed_samples, ["driver_code", "sampled_at"])
    offset_us = timestamp_diff("microsecond", "window_start", "sampled_at").cast("int")
    return (
        valid_samples.withColumn(
            "window_start", window("sampled_at", "1 minute")["start"]
        )
        .groupBy(*CAR_MINUTE_KEY)
        .agg(
            count("*").alias("sample_rows"),
            collect_set(offset_us).alias("instants"),
            count_if(~all_not_null(["distance", "time_us", "speed"])).alias(
                "incomplete_rows"
            ),
            F.max("speed").alias("max_speed_kph"),
        )
    )


def _merge_minute_counts(minute_counts: DataFrame) -> DataFrame:
    return minute_counts.groupBy(*CAR_MINUTE_KEY).agg(
        F.sum("sample_rows").alias("sample_rows"),
        array_distinct(flatten(collect_list("instants"))).alias("instants"),
        F.sum("incomplete_rows").alias("incomplete_rows"),
        F.max("max_speed_kph").alias("max_speed_kph"),
    )


def _count_distinct_instants(minute_counts: DataFrame) -> DataFrame:
    counts_df = minute_counts.withColumn("instants", size("instants").cast("long"))
    return counts_df.withColumnRenamed("instants", "distinct_instants")


def _merge_runs(partial_runs: DataFrame) -> DataFrame:
    """Merge each driver's partial runs that overlap or are at most ``MAX_RUN_GAP`` apart."""
    gap = col("first_lap_at") - col("last_seen_at")
    return (
        Series.of(partial_runs, ENTRANT_KEY, ["first_lap_at"])
        .running(last_seen_at=running.preceding_max("last_lap_at"))
        .running(run=running.running_count_if(gap > lit(MAX_RUN_GAP)))
        .aggregate(
            "run",
            first_lap_at=F.min("first_lap_at"),
            last_lap_at=F.max("last_lap_at"),
            lap_rows=F.sum("lap_rows"),
            best_seconds=F.min("best_seconds"),
        )
        .drop("run")
    )


def _laps_to_runs(raw_laps: DataFrame) -> DataFrame:
    lap_start = col("lap_start_date")
    return (
        drop_null_rows(raw_laps, ["driver_code", "lap_start_date"])
        .groupBy(
            *ENTRANT_KEY,
            lap_start.alias("first_lap_at"),
            lap_start.alias("last_lap_at"),
        )
        .agg(
            count("*").alias("lap_rows"),
            F.min("lap_time_seconds").alias("best_seconds"),
        )
    )


def union_laps_and_rulings(raw_laps: DataFrame, rulings: DataFrame) -> DataFrame:
    """Union both streams into the source for ``RULED_LAPS``, so that they share one checkpoint."""
    valid_laps = drop_null_rows(raw_laps, [*LAP_KEY, "lap_start_date"])
    return conform_columns(valid_laps, LAP_OR_RULING_SCHEMA).union(
        conform_columns(rulings, LAP_OR_RULING_SCHEMA)
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    return events.groupBy(*LAP_KEY, "ruling_id", "issued_at", "verdict").agg(
        F.min("lap_start_date").alias("lap_start_date"),
        F.min("lap_time_seconds").alias("lap_time_seconds"),
    )


def _join_rulings_to_laps(events: DataFrame) -> DataFrame:
    is_ruling = col("ruling_id").isNotNull()
    lap_columns = ["lap_start_date", "lap_time_seconds"]
    rulings = events.where(is_ruling).drop(*lap_columns).distinct()
    laps = _deduplicate_events(events.where(~is_ruling)).select(*LAP_KEY, *lap_columns)
    delay = interval_seconds(col("issued_at") - col("lap_start_date"))
    status = (
        when(delay.isNull(), "unmatched")
        .when(delay <= PROMPT_RULING_MAX_SECONDS, "prompt")
        .otherwise("late")
    )
    return join_by_group(rulings, laps, LAP_KEY, "left").select(
        "ruling_id",
        *ENTRANT_KEY,
        col("lap_number").cast("int"),
        "verdict",
        "lap_time_seconds",
        delay.alias("delay_seconds"),
        status.alias("status"),
    )


# Each driver's best eligible lap, gap and position per session.
LEADERBOARD = LiveTable(
    schemas.LAPS,
    session_shelf,
    _eligible_lap_times,
    lambda laps: laps.distinct(),
    _rank_drivers,
)
# Duplicates, missing values and top speed in the sample feed, per car and minute.
FEED_HEALTH = LiveTable(
    schemas.FEED_SAMPLES,
    download_shelf,
    _count_samples_per_minute,
    _merge_minute_counts,
    _count_distinct_instants,
)
# Each driver's runs on track. A late-arriving lap can merge two runs into one.
TRACK_RUNS = LiveTable(
    schemas.LAPS, session_shelf, _laps_to_runs, _merge_runs, lambda runs: runs
)
# Deduplicated rulings with their lap time and status: prompt, late or unmatched.
RULED_LAPS = LiveTable(
    LAP_OR_RULING_SCHEMA,
    session_shelf,
    _deduplicate_events,
    _deduplicate_events,
    _join_rulings_to_laps,
)

"""Queries that ingest provider downloads and maintain the raw archive."""

from dataclasses import replace
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tracegap.jobs import ingest, rulings, takeover
from tracegap.jobs.lap_cutting import LapAssignmentStore
from tracegap.keys import ENTRANT_KEY, SESSION_KEY
from tracegap.plans import landing, staging
from tracegap.plans.rulings import find_pole_changes
from tracegap.queries import inputs
from tracegap.session import run_concurrently
from tracegap.sources.provider_folders import read_files_from_table
from tracegap.sources.scratch import materialize, new_scratch_path
from tracegap.sources.tables import Feed, read_table


def ingest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each session's current download and report the stored data and excluded drivers."""
    archive = inputs.create_empty_archive(spark)
    ingest.ingest(Feed.read(spark, data_dir), archive)
    return ingest.landing_report(archive)


def ingest_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the current downloads and return each driver without telemetry, with the reason."""
    archive = inputs.create_empty_archive(spark)
    ingest.ingest(Feed.read(spark, data_dir), archive)
    return archive.exclusions.read()


def land_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all laps from the current downloads, with durations converted to seconds."""
    feed = Feed.read(spark, data_dir)
    table = inputs.create_empty_archive(spark).laps
    laps = landing.extract_raw_laps(feed, landing.get_current_downloads(feed))
    table.write(laps)
    return table.read(schema=laps.schema)


def land_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight selected channels of each driver's fastest lap in the current downloads."""
    feed = Feed.read(spark, data_dir)
    table = inputs.create_empty_archive(spark).telemetry
    table.write(
        materialize(
            landing.extract_raw_telemetry(feed, landing.get_current_downloads(feed))
        )
    )
    return table.read()


def replace_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the downloads into a copy of the raw tables and report each session's outcome."""
    archive = inputs.create_populated_archive(spark, data_dir)
    existing_sessions = materialize(archive.sessions()).withColumn(
        "was_stored", lit(True)
    )
    ingested_sessions = ingest.ingest(Feed.read(spark, data_dir), archive)
    outcome = (
        when(col("download_id").isNull(), "kept")
        .when(col("was_stored"), "replaced")
        .otherwise("added")
    )
    total_cols = ["lap_rows", "sample_rows", "deleted_rows", "total_lap_seconds"]
    return (
        ingest.get_archive_totals(archive)
        .join(existing_sessions, SESSION_KEY, "left")
        .join(ingested_sessions, SESSION_KEY, "left")
        .select(*SESSION_KEY, outcome.alias("outcome"), *total_cols)
    )


def import_provider_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import provider folders into a copy of the raw tables and report each session's outcome."""
    archive = inputs.create_populated_archive(spark, data_dir)
    provider_files = read_files_from_table(
        read_table(spark, data_dir, "provider_folders")
    )
    outcomes = takeover.import_files(provider_files, archive)
    count_cols = ["lap_rows", "sample_rows", "deleted_rows"]
    channel_cols = ["braking_rows", "drs_rows"]
    return (
        ingest.get_archive_totals(archive)
        .join(outcomes, SESSION_KEY, "full")
        .fillna({"outcome": "kept", **dict.fromkeys(count_cols + channel_cols, 0)})
        .select(
            *SESSION_KEY,
            "outcome",
            *count_cols,
            "total_lap_seconds",
            "last_lap_start",
            *channel_cols,
        )
    )


def resume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an ingest interrupted before the latest season's telemetry, then resume it."""
    feed = Feed.read(spark, data_dir)
    archive = inputs.create_empty_archive(spark)
    downloads = materialize(landing.get_current_downloads(feed))
    latest_season = lit(downloads.agg(F.max("season")).first()[0])
    ingest.begin_landing(feed, downloads, archive)
    ingest.finish_landing(feed, downloads.where(col("season") < latest_season), archive)

    resumed_sessions = ingest.ingest(feed, archive, resume=True).select(
        *SESSION_KEY, lit(True).alias("redone")
    )
    return (
        archive.landings()
        .join(ingest.get_archive_totals(archive), SESSION_KEY)
        .join(resumed_sessions, SESSION_KEY, "left")
        .fillna({"redone": False})
        .select(*SESSION_KEY, "download_id", "redone", "lap_rows", "sample_rows")
    )


def cut_feed_into_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feed sample to timed laps by wall-clock timestamp and store the result."""
    store = LapAssignmentStore(spark, new_scratch_path(spark, "cut-feed"))
    store.cut(Feed.read(spark, data_dir))
    return store.samples()


def content_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an order-independent fingerprint per download to detect changes after a refetch."""
    return landing.compute_download_fingerprints(
        Feed.read(spark, data_dir, all_channels=True)
    )


def download_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the laps that a re-ingest would add, remove or change."""
    return landing.download_changes(
        read_table(spark, data_dir, "laps"), Feed.read(spark, data_dir)
    )


def apply_lap_rulings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stewards' rulings into a stored copy of the laps."""
    archive = inputs.create_empty_archive(spark)
    archive.laps.write(read_table(spark, data_dir, "laps"))
    rulings.merge_rulings(read_table(spark, data_dir, "lap_rulings"), archive)
    return archive.laps.read().select(
        *ENTRANT_KEY,
        col("lap_number").cast("int"),
        "lap_time_seconds",
        staging.is_deleted().alias("is_deleted"),
        "deleted_reason",
        "ruling_id",
    )


def pole_changes_after_rulings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions whose pole lap (the baseline) the stewards' rulings would change."""
    laps = read_table(spark, data_dir, "laps")
    return find_pole_changes(laps, read_table(spark, data_dir, "lap_rulings"))

"""Ingest job: load provider downloads into the raw laps and fastest-lap telemetry tables."""

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    sort_array,
)

from tracegap.keys import DEFAULT_SESSION_NAME, SESSION_KEY
from tracegap.plans import landing, staging
from tracegap.session import run_concurrently
from tracegap.sources.archive import RawArchive
from tracegap.sources.scratch import materialize
from tracegap.sources.tables import Feed

log = logging.getLogger(__name__)


def filter_feed_to_session(
    feed: Feed, season: int, round_number: int, session_name: str = DEFAULT_SESSION_NAME
) -> Feed:
    """Return the feed with its downloads filtered to one session."""
    session_filter = (
        (col("season") == season)
        & (col("round_number") == round_number)
        & (col("session_name") == session_name)
    )
    return replace(
        feed,
        downloads=landing.fill_default_session_name(feed.downloads).where(
            session_filter
        ),
    )


def ingest(
    feed: Feed,
    archive: RawArchive,
    *,
    resume: bool = False,
    exclude_deleted: bool = False,
    halfway: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Ingest each session's current download, overwriting that session in the archive.

    ``resume`` skips sessions already fully ingested from the same download.
    ``exclude_deleted`` ignores deleted laps when selecting each driver's fastest lap.
    ``halfway`` is a callback invoked after the laps are written. Drivers without telemetry are
    recorded in ``archive.exclusions``. Returns the ingested downloads.

    Other sessions can be ingested concurrently, in this process or another.
    """
    downloads = landing.get_current_downloads(feed)
    if resume:
        downloads = find_pending_downloads(downloads, archive)
    downloads = materialize(downloads)
    land_downloads(
        feed, downloads, archive, exclude_deleted=exclude_deleted, halfway=halfway
    )
    return downloads


def find_pending_downloads(downloads: DataFrame, archive: RawArchive) -> DataFrame:
    """Return the downloads that have no finished session in the archive."""
    return downloads.join(
        archive.landings().where("finished"), "download_id", "left_anti"
    )


def land_downloads(
    feed: Feed,
    downloads: DataFrame,
    archive: RawArchive,
    *,
    exclude_deleted: bool = False,
    halfway: Callable[[], None] = lambda: None,
) -> None:
    """Write the given downloads to the archive. Expects at most one download per session."""
    if downloads.isEmpty():
        return
    feed = landing.filter_feed(feed, downloads)
    begin_landing(feed, downloads, archive)
    halfway()
    finish_landing(feed, downloads, archive, exclude_deleted=exclude_deleted)


def begin_landing(feed: Feed, downloads: DataFrame, archive: RawArchive) -> None:
    """Run the first ingest phase: mark the sessions as unfinished and write their laps."""
    write_laps(archive, downloads, landing.extract_raw_laps(feed, downloads))


def finish_landing(
    feed: Feed,
    downloads: DataFrame,
    archive: RawArchive,
    *,
    exclude_deleted: bool = False,
) -> None:
    """Run the second ingest phase: write the telemetry and mark the sessions as finished."""
    samples = landing.extract_raw_telemetry(
        feed, downloads, exclude_deleted=exclude_deleted
    )
    write_telemetry(archive, downloads, samples)


def write_laps(archive: RawArchive, sessions: DataFrame, laps: DataFrame) -> None:
    """Mark the sessions as unfinished, then overwrite their laps."""
    archive.begin(sessions)
    archive.laps.write(laps)


def write_telemetry(
    archive: RawArchive,
    sessions: DataFrame,
    samples: DataFrame,
    laps: DataFrame | None = None,
) -> None:
    """Overwrite the sessions' telemetry and exclusions, even with empty data, and mark them finished.

    Pass the ``laps`` that were just written to avoid re-reading one file per session.
    """
    samples = materialize(samples)
    laps = archive.laps.read(sessions) if laps is None else laps
    excluded_drivers = materialize(
        landing.find_excluded_drivers(laps, samples, sessions)
    )
    writes = (archive.telemetry, samples), (archive.exclusions, excluded_drivers)
    run_concurrently(
        archive.spark, [partial(table.replace, sessions, df) for table, df in writes]
    )
    archive.finish(sessions)
    if untimed_count := excluded_drivers.where(
        col("reason") == landing.NO_TIMED_LAP
    ).count():
        log.warning(
            "%d drivers have no timed lap, and so no telemetry; all are listed in %s",
            untimed_count,
            archive.exclusions.root,
        )


def get_archive_totals(archive: RawArchive) -> DataFrame:
    """Return per-session aggregates of the archive's laps and telemetry tables."""
    lap_totals = (
        archive.laps.read()
        .groupBy(*SESSION_KEY)
        .agg(
            count("*").alias("lap_rows"),
            count_if(staging.is_deleted()).alias("deleted_rows"),
            F.sum("lap_time_seconds").alias("total_lap_seconds"),
            F.min("lap_time_seconds").alias("best_lap_seconds"),
            F.max("lap_start_date").alias("last_lap_start"),
        )
    )
    sample_totals = (
        archive.telemetry.read()
        .groupBy(*SESSION_KEY)
        .agg(
            count("*").alias("sample_rows"),
            count_if("brake").alias("braking_rows"),
            count("drs").alias("drs_rows"),
            count_distinct("driver_code").alias("traced_drivers"),
        )
    )
    count_cols = ["lap_rows", "deleted_rows", *sample_totals.drop(*SESSION_KEY).columns]
    return lap_totals.join(sample_totals, SESSION_KEY, "full").fillna(0, count_cols)


def landing_report(archive: RawArchive) -> DataFrame:
    """Return each ingested session's download ID, row counts and comma-separated untimed drivers.

    For sessions with very many untimed drivers, read them as rows from ``archive.exclusions``.
    """
    driver_codes = array_join(sort_array(collect_list("driver_code")), ", ")
    untimed_drivers = (
        archive.exclusions.read()
        .where(col("reason") == landing.NO_TIMED_LAP)
        .groupBy(*SESSION_KEY)
        .agg(driver_codes.alias("excluded_drivers"))
    )
    summary_cols = ["lap_rows", "sample_rows", "traced_drivers", "excluded_drivers"]
    return (
        archive.landings()
        .join(get_archive_totals(archive), SESSION_KEY)
        .join(untimed_drivers, SESSION_KEY, "left")
        .fillna({"excluded_drivers": ""})
        .select(*SESSION_KEY, "download_id", *summary_cols)
    )


def folder_inventory(archive: RawArchive) -> DataFrame:
    """Count rows, distinct drivers and DRS readings per table and session partition."""

    def summarize_partitions(kind: str, df: DataFrame, drs_count: Column) -> DataFrame:
        group_cols = [
            lit(kind).alias("kind"),
            *SESSION_KEY,
            col("round").alias("round_text"),
        ]
        return df.groupBy(*group_cols).agg(
            count("*").alias("row_count"),
            count_distinct("driver_code").alias("drivers"),
            drs_count.alias("drs_rows"),
        )

    lap_counts = summarize_partitions(
        "laps", archive.laps.scan(), lit(None).cast("long")
    )
    return lap_counts.unionByName(
        summarize_partitions("telemetry", archive.telemetry.scan(), count("drs"))
    )

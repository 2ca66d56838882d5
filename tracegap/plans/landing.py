"""Raw-layer ingestion: select provider downloads, extract their rows and detect changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    desc,
    isnull,
    sha2,
    when,
)

from tracegap.functions.numeric import MICROSECONDS_PER_SECOND, exceeds_tolerance
from tracegap.keys import DEFAULT_SESSION_NAME, ENTRANT_KEY, LAP_KEY, SESSION_KEY
from tracegap.operators.columns import (
    drop_null_rows,
    conform_columns,
    durations_to_seconds,
    within_bounds_of,
)
from tracegap.operators.fingerprint import fingerprint_groups
from tracegap.operators.ranking import first_per_group
from tracegap.operators.sieve import join_with_prefilter
from tracegap.operators.skew import join_by_group, with_group_totals
from tracegap.plans import staging
from tracegap.plans.sessions import filter_to_sessions
from tracegap.sources import schemas
from tracegap.sources.tables import Feed

DOWNLOAD_KEY = ["download_id"]

NO_TIMED_LAP = "no_timed_lap"
NO_SAMPLES = "no_samples"


def fill_default_session_name(downloads: DataFrame) -> DataFrame:
    """Default null session names to qualifying."""
    return downloads.fillna({"session_name": DEFAULT_SESSION_NAME})


def get_latest_downloads(downloads: DataFrame) -> DataFrame:
    """Return the most recently fetched download for each session."""
    return first_per_group(
        downloads, SESSION_KEY, [desc("fetched_at"), desc("download_id")]
    )


def get_current_downloads(feed: Feed) -> DataFrame:
    """Return each session's latest download, skipping those with no laps as failed fetches."""
    ids_with_laps = feed.laps.select(*DOWNLOAD_KEY).distinct()
    return get_latest_downloads(
        fill_default_session_name(feed.downloads).join(
            ids_with_laps, DOWNLOAD_KEY, "left_semi"
        )
    )


def filter_feed(feed: Feed, downloads: DataFrame) -> Feed:
    """Filter the feed to the ID range of ``downloads`` so that scans can skip files outside it."""
    in_id_range = within_bounds_of(downloads, DOWNLOAD_KEY)
    return Feed(
        downloads, feed.laps.where(in_id_range), feed.samples.where(in_id_range)
    )


def _join_laps_to_downloads(feed: Feed, downloads: DataFrame) -> DataFrame:
    return join_by_group(
        feed.laps.drop(*SESSION_KEY),
        downloads.select(*DOWNLOAD_KEY, *SESSION_KEY),
        DOWNLOAD_KEY,
    )


def extract_raw_laps(feed: Feed, downloads: DataFrame) -> DataFrame:
    """Extract every lap in the given downloads, keeping all provider columns."""
    payload_columns = [
        f"`{name}`"
        for name in feed.laps.columns
        if name not in (*DOWNLOAD_KEY, *SESSION_KEY)
    ]
    return durations_to_seconds(
        _join_laps_to_downloads(feed, downloads).select(*SESSION_KEY, *payload_columns)
    )


def extract_raw_telemetry(
    feed: Feed, downloads: DataFrame, *, exclude_deleted: bool = False
) -> DataFrame:
    """Extract the samples of each driver's fastest lap, conformed to the telemetry schema.

    With ``exclude_deleted``, the fastest non-deleted lap is used. Laps are selected up front so
    that samples from all other laps can be filtered out at scan time.
    """
    driver_key = [*DOWNLOAD_KEY, "driver_code"]
    timed_laps = drop_null_rows(
        _join_laps_to_downloads(feed, downloads), ["driver_code", "lap_time_us"]
    )
    if exclude_deleted:
        timed_laps = timed_laps.where(~staging.is_deleted())
    fastest_laps = first_per_group(
        timed_laps, driver_key, ["lap_time_us", "lap_number"]
    )
    join_key = [*driver_key, "lap_number"]
    samples = join_with_prefilter(
        feed.samples.drop(*SESSION_KEY),
        fastest_laps.select(*join_key, *SESSION_KEY),
        join_key,
    )
    return conform_columns(durations_to_seconds(samples), schemas.TELEMETRY)


def find_excluded_drivers(
    laps: DataFrame, telemetry: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Find drivers with raw laps but no raw telemetry, along with the exclusion reason."""
    excluded = (
        drop_null_rows(laps, ["driver_code"])
        .groupBy(*ENTRANT_KEY)
        .agg(
            count("*").alias("lap_rows"),
            F.min("lap_time_seconds").alias("best_lap_seconds"),
        )
        .join(telemetry.select(*ENTRANT_KEY).distinct(), ENTRANT_KEY, "left_anti")
    )
    reason = when(isnull("best_lap_seconds"), NO_TIMED_LAP).otherwise(NO_SAMPLES)
    with_download_id = join_by_group(
        excluded, downloads.select(*SESSION_KEY, *DOWNLOAD_KEY), SESSION_KEY
    )
    return with_download_id.withColumn("reason", reason).select(
        *schemas.EXCLUSIONS.names
    )


def compute_download_fingerprints(feed: Feed) -> DataFrame:
    """Fingerprint each download's content and find the session's first identical download."""
    lap_fingerprints = fingerprint_groups(feed.laps, DOWNLOAD_KEY).toDF(
        *DOWNLOAD_KEY, "lap_rows", "laps"
    )
    sample_fingerprints = fingerprint_groups(feed.samples, DOWNLOAD_KEY).toDF(
        *DOWNLOAD_KEY, "sample_rows", "samples"
    )
    downloads = (
        fill_default_session_name(feed.downloads)
        .join(lap_fingerprints, DOWNLOAD_KEY, "left")
        .join(sample_fingerprints, DOWNLOAD_KEY, "left")
        .fillna({"lap_rows": 0, "sample_rows": 0, "laps": "", "samples": ""})
        .withColumn("fingerprint", sha2(concat_ws("/", "laps", "samples"), 256))
    )
    return with_group_totals(
        downloads,
        [*SESSION_KEY, "fingerprint"],
        first_equal_download_id=F.min("download_id"),
    ).select(
        *DOWNLOAD_KEY,
        "lap_rows",
        "sample_rows",
        "fingerprint",
        "first_equal_download_id",
    )


def download_changes(stored_laps: DataFrame, feed: Feed) -> DataFrame:
    """Return the raw laps that ingesting the current downloads would add, remove or change."""
    downloads = get_current_downloads(feed)

    def aggregate_by_lap(raw_laps: DataFrame, prefix: str) -> DataFrame:
        return (
            drop_null_rows(staging.stage_laps(raw_laps), LAP_KEY)
            .groupBy(*LAP_KEY)
            .agg(
                F.min("lap_time_seconds").alias(f"{prefix}_seconds"),
                bool_or("is_deleted").alias(f"{prefix}_deleted"),
            )
        )

    existing_laps = filter_to_sessions(stored_laps, downloads)
    old_time = col("old_seconds")
    new_time = col("new_seconds")
    was_deleted = col("old_deleted")
    is_deleted = col("new_deleted")
    time_changed = exceeds_tolerance(old_time, new_time, 0.5 / MICROSECONDS_PER_SECOND)
    change_kind = (
        when(was_deleted.isNull(), "added")
        .when(is_deleted.isNull(), "removed")
        .when(
            (was_deleted != is_deleted)
            | (old_time.isNull() != new_time.isNull())
            | time_changed,
            "changed",
        )
    )
    return (
        aggregate_by_lap(existing_laps, "old")
        .join(
            aggregate_by_lap(extract_raw_laps(feed, downloads), "new"), LAP_KEY, "full"
        )
        .select(
            *LAP_KEY,
            change_kind.alias("change_kind"),
            old_time,
            new_time,
            was_deleted,
            is_deleted,
        )
        .where(col("change_kind").isNotNull())
    )

"""Transform job: build and publish the marts from raw laps and telemetry.

In every function, ``exclude_deleted`` excludes deleted laps from the comparison entirely. Each
build or refresh is one atomic commit across all tables, so readers never see a partial update.

The commit also records the revision of each raw session it was computed from. Comparing these
with the archive's ledger identifies stale sessions without scanning their data.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tracegap.jobs.gates import CheckedSessions, run_quality_gates
from tracegap.keys import ENTRANT_KEY, SESSION_KEY
from tracegap.operators.skew import join_by_group
from tracegap.plans import gaps, quality, staging, suite
from tracegap.plans.comparison import select_pairs
from tracegap.plans.sessions import filter_to_sessions, exclude_sessions
from tracegap.session import SPARK_ERRORS
from tracegap.sources import files
from tracegap.sources.archive import RawArchive
from tracegap.sources.commits import Proposal
from tracegap.sources.marts import Marts
from tracegap.sources.scratch import materialize

log = logging.getLogger(__name__)


def build_marts(
    raw_laps: DataFrame,
    raw_telemetry: DataFrame,
    marts: Marts,
    *,
    exclude_deleted: bool = False,
    revisions: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the marts from the sessions that pass all tests, and return every session's status.

    Failing sessions are quarantined in ``marts.held_back`` with the tests they failed. If the input
    comes from an archive, pass a snapshot of its ``revisions`` taken before the input was read.
    """
    laps = staging.stage_laps(raw_laps)
    samples = staging.stage_samples(raw_telemetry)
    checked = run_quality_gates(laps, samples, exclude_deleted=exclude_deleted)
    _publish(checked, suite.aggregate_results(checked.test_results), marts, revisions)
    _register_temp_views(laps, checked)
    return checked.statuses


def build_marts_ungated(
    raw_laps: DataFrame,
    raw_telemetry: DataFrame,
    marts: Marts,
    *,
    exclude_deleted: bool = False,
    revisions: DataFrame | None = None,
) -> None:
    """Rebuild the marts from all sessions, and store each test's violation count."""
    laps = staging.stage_laps(raw_laps)
    samples = staging.stage_samples(raw_telemetry)
    checked = run_quality_gates(
        laps, samples, gated=False, exclude_deleted=exclude_deleted
    )
    report = suite.quality_report(
        laps, checked.comparison.census, checked.profiles, checked.fact
    )
    _publish(checked, report, marts, revisions)


def refresh_marts(
    archive: RawArchive,
    sessions: DataFrame,
    marts: Marts,
    *,
    exclude_deleted: bool = False,
) -> DataFrame:
    """Reprocess the given sessions through the quality gates, leaving other files untouched.

    Partially ingested sessions keep their previously published data and are returned.

    Refreshes can run concurrently. A session re-ingested during a refresh is either reread or left
    stale, so published data never mixes two ingestions or overwrites a newer one with an older
    one. A session that is compacted or receives a ruling during a refresh is reread.
    """
    return _refresh_with_retry(
        archive, sessions, marts, gated=True, exclude_deleted=exclude_deleted
    )


def refresh_marts_ungated(
    archive: RawArchive,
    sessions: DataFrame,
    marts: Marts,
    *,
    exclude_deleted: bool = False,
) -> DataFrame:
    """Like ``refresh_marts``, but without quarantining sessions that fail tests."""
    return _refresh_with_retry(
        archive, sessions, marts, gated=False, exclude_deleted=exclude_deleted
    )


def find_stale_sessions(archive: RawArchive, marts: Marts) -> DataFrame:
    """Return fully ingested sessions with new data or rulings since the marts last built them."""
    stale = archive.revisions().join(
        marts.built_from.read(), [*SESSION_KEY, "revision"], "left_anti"
    )
    return stale.select(*SESSION_KEY)


def find_orphaned_facts(marts: Marts) -> DataFrame:
    """Return stored fact rows whose driver is missing from the stored dimension table.

    Builds and refreshes commit both tables together, but a job that updates only the fact table
    can leave orphans. Driver keys are compared eagerly, and full rows are read only for sessions
    with an unmatched driver.
    """
    drivers = marts.gaps.read().select(*ENTRANT_KEY).distinct()
    unmatched = materialize(quality.check_fact_drivers(drivers, marts.drivers.read()))
    fact = marts.gaps.read(unmatched)
    return join_by_group(fact, unmatched, ENTRANT_KEY, "left_semi").select(
        *fact.columns
    )


def get_mart_totals(marts: Marts) -> DataFrame:
    """Return the dimension and fact row counts and the total delta change for each session."""
    driver_totals = (
        marts.drivers.read()
        .groupBy(*SESSION_KEY)
        .agg(count("*").alias("dimension_rows"))
    )
    fact_totals = (
        marts.gaps.read()
        .groupBy(*SESSION_KEY)
        .agg(
            count("*").alias("fact_rows"),
            F.sum("delta_change_seconds").alias("total_change_seconds"),
        )
    )
    return driver_totals.join(fact_totals, SESSION_KEY, "full")


def _publish(
    checked: CheckedSessions,
    report: DataFrame,
    marts: Marts,
    revisions: DataFrame | None,
) -> None:
    tables = {**_get_mart_tables(checked), "quality_report": report}
    if revisions is not None:
        tables["built_from"] = revisions
    elif marts.built_from.exists():
        tables["built_from"] = files.create_empty_df(
            marts.spark, marts.built_from.schema
        )
    marts.commit(**tables)


def _get_mart_tables(checked: CheckedSessions) -> dict[str, DataFrame]:
    return {
        "gaps": checked.fact,
        "drivers": checked.dimension,
        "test_results": checked.test_results,
        "held_back": checked.held_back,
    }


class _ConcurrentRewriteError(RuntimeError):
    """A concurrent rewrite may have briefly removed a session partition during a refresh's read."""


def _refresh_with_retry(
    archive: RawArchive, sessions: DataFrame, marts: Marts, **options: bool
) -> DataFrame:
    while True:
        rewrite_version = archive.rewrites()
        archive.recover()
        version = archive.version()
        try:
            return _refresh_as_of(
                version, rewrite_version, archive, sessions, marts, **options
            )
        except (*SPARK_ERRORS, _ConcurrentRewriteError):
            # Ingestion and rewrites can replace a session's files while a job is reading them.
            changed_sessions = filter_to_sessions(
                archive.changed_since(version), sessions
            )
            if changed_sessions.isEmpty() and not archive.was_rewritten(
                sessions, rewrite_version
            ):
                raise
            log.warning(
                "sessions were written during their refresh, which starts again"
            )


def _refresh_as_of(
    version: int,
    rewrite_version: int,
    archive: RawArchive,
    sessions: DataFrame,
    marts: Marts,
    **options: bool,
) -> DataFrame:
    revisions = archive.revisions()
    unfinished = materialize(filter_to_sessions(archive.unfinished(), sessions))
    if skipped_count := unfinished.count():
        log.warning(
            "%d sessions are only half landed and were not refreshed", skipped_count
        )
    sessions = materialize(
        exclude_sessions(sessions.select(*SESSION_KEY).distinct(), unfinished)
    )
    # The quality gates scan the laps many times, and each archive scan opens a file per session.
    laps = materialize(archive.laps.read(sessions).hint("rebalance", *SESSION_KEY))
    telemetry = archive.telemetry.read(sessions)
    checked = run_quality_gates(
        staging.stage_laps(laps), staging.stage_samples(telemetry), **options
    )
    computed = {
        **_get_mart_tables(checked),
        "built_from": filter_to_sessions(revisions, sessions),
    }

    def build_proposal() -> Proposal:
        if archive.was_rewritten(sessions, rewrite_version):
            raise _ConcurrentRewriteError
        superseded = archive.changed_since(version)
        current_sessions = exclude_sessions(sessions, superseded)
        tables = {
            name: exclude_sessions(df, superseded) for name, df in computed.items()
        }
        if marts.held_back.exists():
            other_held_back = exclude_sessions(marts.held_back.read(), current_sessions)
            tables["held_back"] = other_held_back.unionByName(tables["held_back"])
        return current_sessions, tables

    marts.update(build_proposal)
    return unfinished


def _register_temp_views(laps: DataFrame, checked: CheckedSessions) -> None:
    """Register the intermediate stages as temp views for the rest of the Spark session."""
    comparison = checked.comparison
    views = {
        "staged_laps": laps,
        "staged_telemetry": staging.assign_sample_ids(
            comparison.samples, comparison.census
        ),
        "telemetry_grid": gaps.build_grid_table(checked.profiles),
        "delta_to_pole": gaps.build_delta_table(select_pairs(checked.profiles)),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)

"""Command-line interface with one subcommand per job. Paths may use any Spark-supported file system."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tracegap.jobs import (
    chain,
    compaction,
    ingest,
    report,
    rulings,
    takeover,
    transform,
)
from tracegap.jobs.lap_cutting import LapAssignmentStore
from tracegap.keys import DEFAULT_SESSION_NAME, SESSION_KEY
from tracegap.plans import landing, reports, staging
from tracegap.plans.sessions import filter_to_sessions
from tracegap.queries import inputs
from tracegap.queries.catalog import get_all_queries
from tracegap.session import session_builder
from tracegap.sources.archive import LandingConflictError, RawArchive
from tracegap.sources.bucketed import write_bucketed_by_lap
from tracegap.sources.commits import CommitConflictError
from tracegap.sources.gap_csv import GapCsvFolder
from tracegap.sources.leases import LeaseLostError
from tracegap.sources.marts import Marts
from tracegap.sources.provider_folders import read_files_from_folders
from tracegap.sources.schemas import INPUT_TABLES
from tracegap.sources.scratch import materialize, temporary_steps
from tracegap.sources.session_table import create_single_session_df
from tracegap.sources.sorted_folders import MAX_ROWS_PER_FILE
from tracegap.sources.tables import Feed, read_table
from tracegap.streaming import live_tables
from tracegap.streaming.downloads import start_download_ingestion
from tracegap.streaming.gaps import follow_telemetry
from tracegap.streaming.inbox import read_inbox

PATH_ARG_HELP = {
    "data": "the folder of input tables, each as NAME.parquet",
    "folders": "the root of the downloader's laps/ and telemetry/ folders",
    "raw": "the root of the raw archive",
    "marts": "the root of the marts",
    "reports": "the root of the CSV files",
    "inbox": "the folder with one subfolder of arriving Parquet files per table",
    "into": "the root of the archive, marts or table to write",
}
SINGLE_SOURCE_TABLES = {
    "leaderboard": (live_tables.LEADERBOARD, "laps"),
    "track-runs": (live_tables.TRACK_RUNS, "laps"),
    "feed-health": (live_tables.FEED_HEALTH, "feed_samples"),
}
STREAMS_WITH_DATA = ["archive", "gaps"]
MAX_DISPLAY_ROWS = 100


class NoDataFoundError(LookupError):
    """The arguments match no data, which usually indicates a user error."""


class InconsistentMartsError(RuntimeError):
    """The stored marts are inconsistent with each other, the archive or the reports."""


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    """Write all rows as Parquet if a path is given; otherwise show up to ``MAX_DISPLAY_ROWS``."""
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _print_outcome_counts(df: DataFrame, label: str) -> None:
    for outcome, count in sorted(df.groupBy("outcome").count().collect()):
        print(f"{label} {outcome}: {count}")


def _get_selected_session(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | None:
    if args.season is None:
        return None
    return create_single_session_df(spark, args.season, args.round, args.session)


def _find_stale_sessions(archive: RawArchive, marts_root: str) -> DataFrame:
    marts = Marts(archive.spark, marts_root)
    return marts.consistently(
        lambda: materialize(transform.find_stale_sessions(archive, marts))
    )


def _refresh_if_requested(
    archive: RawArchive, sessions: DataFrame, args: argparse.Namespace
) -> None:
    if args.refresh:
        refresh_fn = (
            transform.refresh_marts_ungated if args.ungated else transform.refresh_marts
        )
        marts = Marts(archive.spark, args.refresh)
        refresh_fn(archive, sessions, marts, exclude_deleted=args.exclude_deleted)
        if args.reports:
            folder = GapCsvFolder(archive.spark, args.reports)
            _print_outcome_counts(
                report.export_reports(marts, folder, sessions), "reports"
            )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the current download of one session or of all sessions."""
    feed = Feed.read(spark, args.data)
    archive = RawArchive(spark, args.raw, args.writer)
    if args.season is not None:
        feed = ingest.filter_feed_to_session(
            feed, args.season, args.round, args.session
        )
        if landing.get_current_downloads(feed).isEmpty():
            session_label = (
                f"season {args.season}, round {args.round}, session {args.session}"
            )
            raise NoDataFoundError(f"no download has laps of {session_label}")
    ingested = ingest.ingest(
        feed, archive, resume=args.resume, exclude_deleted=args.exclude_deleted
    )
    sessions_to_refresh = ingested
    if args.resume and args.refresh:
        # The interrupted run may have ingested sessions without refreshing them.
        stale_sessions = _find_stale_sessions(archive, args.refresh)
        sessions_to_refresh = materialize(
            filter_to_sessions(stale_sessions, landing.get_current_downloads(feed))
        )
    _refresh_if_requested(archive, sessions_to_refresh, args)
    print(f"sessions landed: {ingested.count()}")


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import session folders that still use the provider's column names."""
    outcomes = takeover.import_files(
        read_files_from_folders(spark, args.folders), RawArchive(spark, args.raw)
    )
    if outcomes.isEmpty():
        raise NoDataFoundError(f"no session files under {args.folders}")
    _print_outcome_counts(outcomes, "sessions")


def _cut(spark: SparkSession, args: argparse.Namespace) -> None:
    """Assign feed samples to timed laps by timestamp, and store unmatched samples separately."""
    store = LapAssignmentStore(spark, args.into)
    store.cut(Feed.read(spark, args.data))
    print(
        f"samples in laps: {store.samples().count()}, set aside: {store.set_aside().count()}"
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact one session or all sessions into sorted files of bounded size."""
    archive = RawArchive(spark, args.raw)
    sessions = _get_selected_session(spark, args)
    archive.recover()
    if not archive.laps.exists():
        raise NoDataFoundError(f"no laps under {args.raw}")
    if args.untidy:
        sessions = compaction.untidy_sessions(archive, args.file_rows, sessions)
    print(
        f"sessions compacted: {compaction.compact(archive, args.file_rows, sessions).count()}"
    )


def _layout(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show each session's file count, size and sort order, listing those that need compaction first."""
    archive = RawArchive(spark, args.raw)
    sessions = _get_selected_session(spark, args)
    layout_df = compaction.layout(archive, args.file_rows, sessions)
    _write_or_show(layout_df.orderBy("is_tidy", *SESSION_KEY, "kind"), args.output)


def _bucket(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the archive's samples to a catalog table bucketed by lap, so queries can avoid a shuffle."""
    samples = staging.stage_samples(RawArchive(spark, args.raw).finished_telemetry())
    print(
        f"samples stored: {write_bucketed_by_lap(samples, args.table, args.into, args.buckets).count()}"
    )


def _inventory(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show statistics for the archive's latest session partitions, or write them for all partitions."""
    inventory_df = ingest.folder_inventory(RawArchive(spark, args.raw))
    _write_or_show(inventory_df.orderBy(*map(desc, SESSION_KEY), "kind"), args.output)


def _rulings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the stewards' rulings into the archive's laps."""
    archive = RawArchive(spark, args.raw)
    updated_sessions = rulings.merge_rulings(
        read_table(spark, args.data, "lap_rulings"), archive
    )
    _refresh_if_requested(archive, updated_sessions, args)
    print(f"sessions ruled on: {updated_sessions.count()}")


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the marts from the archive, excluding sessions that fail a data quality test."""
    archive = RawArchive(spark, args.raw)
    marts = Marts(spark, args.marts)
    archive.recover()
    if not archive.laps.exists():
        raise NoDataFoundError(
            f"no laps under {args.raw}; the marts are left as they are"
        )
    # Hold the rewrite lock so compaction and ruling merges cannot replace files during the build.
    with archive.turn_to_rewrite():
        options = {
            "exclude_deleted": args.exclude_deleted,
            "revisions": archive.revisions(),
        }
        raw_dfs = archive.finished_laps(), archive.finished_telemetry()
        if args.ungated:
            transform.build_marts_ungated(*raw_dfs, marts, **options)
            marts.quality_report.read().where(~col("passed")).show(
                MAX_DISPLAY_ROWS, truncate=False
            )
        else:
            statuses = transform.build_marts(*raw_dfs, marts, **options)
            statuses.groupBy("status", "failed_tests").count().show(
                MAX_DISPLAY_ROWS, truncate=False
            )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute only the sessions ingested or changed by rulings since their last refresh."""
    archive = RawArchive(spark, args.raw)
    if not archive.version():
        raise NoDataFoundError(
            f"no ledger under {args.raw}; the marts are left as they are"
        )
    stale_sessions = _find_stale_sessions(archive, args.refresh)
    if stale_count := stale_sessions.count():
        _refresh_if_requested(archive, stale_sessions, args)
    print(f"stale sessions: {stale_count}")


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fail and list violations if the marts are inconsistent internally or with a given archive or reports."""

    def require_empty(violations: DataFrame, message: str) -> None:
        if not violations.isEmpty():
            _write_or_show(violations, args.output)
            raise InconsistentMartsError(message)

    marts = Marts(spark, args.marts)
    if not marts.is_settled():
        raise InconsistentMartsError(
            "a commit is not yet in the tables' folders; wait, or run recover"
        )
    orphaned_facts = marts.consistently(
        lambda: materialize(transform.find_orphaned_facts(marts))
    )
    require_empty(
        orphaned_facts,
        "the gap fact names drivers that the dimension lacks; build again",
    )
    if args.raw:
        stale_sessions = _find_stale_sessions(RawArchive(spark, args.raw), args.marts)
        require_empty(
            stale_sessions, "these sessions are newer in the archive; run refresh"
        )
    if args.reports:
        mismatches = report.audit_reports(marts, GapCsvFolder(spark, args.reports))
        require_empty(
            mismatches, "these reports differ from the gap fact; run report --repair"
        )


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Complete a build or refresh interrupted after its commit, or roll back an interrupted rewrite."""
    if args.raw:
        print(
            "archive made whole"
            if RawArchive(spark, args.raw).recover()
            else "nothing to undo"
        )
    if args.marts:
        print(
            "commit finished"
            if Marts(spark, args.marts).recover()
            else "nothing to finish"
        )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the CSV reports for one or all sessions, or write one driver's reports and show a summary."""
    marts = Marts(spark, args.marts)
    folder = GapCsvFolder(spark, args.reports)
    if args.driver is None:
        if not marts.gaps.exists():
            raise NoDataFoundError(
                f"no gaps under {args.marts}; the reports are left as they are"
            )
        update_fn = report.repair_reports if args.repair else report.export_reports
        _print_outcome_counts(
            update_fn(marts, folder, _get_selected_session(spark, args)), "reports"
        )
        return
    report_df = report.driver_report(marts, args.driver)
    folder.write(report_df)
    summaries = {
        "headlines": report.driver_headlines(marts, args.driver),
        "extreme_segments": reports.extreme_segments(report_df),
    }
    for name, summary in summaries.items():
        _write_or_show(
            summary.orderBy(*summary.columns), args.output and f"{args.output}/{name}"
        )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full pipeline: ingest, build without quality gates, and export reports."""
    archive = RawArchive(spark, args.raw)
    marts = Marts(spark, args.marts)
    chain.run_pipeline(
        Feed.read(spark, args.data), archive, marts, GapCsvFolder(spark, args.reports)
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a table by streaming new files from INBOX/TABLE, such as INBOX/laps."""

    def read_stream(table: str) -> DataFrame:
        return read_inbox(
            spark, f"{args.inbox}/{table}", INPUT_TABLES[table], args.files_per_batch
        )

    state_dir = f"{args.into}/stream"
    trigger_interval = args.every
    if args.job == "archive":
        read_feed = partial(Feed.read, spark, args.data)
        archive = RawArchive(spark, args.into)
        query = start_download_ingestion(
            read_stream("downloads"), read_feed, archive, state_dir, trigger_interval
        )
    elif args.job == "gaps":
        laps = inputs.laps(spark, args.data)
        marts = Marts(spark, args.into)
        query = follow_telemetry(
            read_stream("telemetry"), laps, marts, state_dir, trigger_interval
        )
    elif args.job == "ruled-laps":
        events = live_tables.union_laps_and_rulings(
            read_stream("laps"), read_stream("lap_rulings")
        )
        query = live_tables.RULED_LAPS.follow(events, args.into, trigger_interval)
    else:
        table, source = SINGLE_SOURCE_TABLES[args.job]
        query = table.follow(read_stream(source), args.into, trigger_interval)
    query.awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query, and show its first rows or write the full result."""
    _write_or_show(get_all_queries()[args.name](spark, args.data), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tracegap", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=PATH_ARG_HELP[path_arg]
            )
        return subparser

    ingest_cmd = add_command("ingest", _ingest, "data", "raw")
    ingest_cmd.add_argument("--writer", help="this job's name in the ledger")
    ingest_cmd.add_argument(
        "--resume", action="store_true", help="skip sessions that are finished"
    )
    rulings_cmd = add_command("rulings", _rulings, "data", "raw")
    for subparser in (ingest_cmd, rulings_cmd):
        subparser.add_argument(
            "--refresh", metavar="MARTS", help="recompute these sessions there"
        )
        subparser.add_argument(
            "--reports", help="with --refresh, update their CSV files there"
        )
    refresh_cmd = add_command("refresh", _refresh, "raw")
    refresh_cmd.add_argument(
        "--marts",
        dest="refresh",
        metavar="MARTS",
        required=True,
        help=PATH_ARG_HELP["marts"],
    )
    refresh_cmd.add_argument("--reports", help="update those sessions' CSV files there")
    for subparser in (
        ingest_cmd,
        rulings_cmd,
        refresh_cmd,
        add_command("build", _build, "raw", "marts"),
    ):
        subparser.add_argument(
            "--ungated", action="store_true", help="hold no session back"
        )
        subparser.add_argument(
            "--exclude-deleted",
            action="store_true",
            help="never take a deleted lap as fastest",
        )

    add_command("import", _import, "folders", "raw")
    inventory_cmd = add_command("inventory", _inventory, "raw")
    check_cmd = add_command("check", _check, "marts")
    check_cmd.add_argument(
        "--raw", help="also look for sessions that are newer in this archive"
    )
    check_cmd.add_argument(
        "--reports", help="also compare the CSV files there with the gap fact"
    )
    report_cmd = add_command("report", _report, "marts", "reports")
    report_mode = report_cmd.add_mutually_exclusive_group()
    report_mode.add_argument("--driver", help="a driver code, in any case")
    report_mode.add_argument(
        "--repair", action="store_true", help="rewrite only the files that differ"
    )
    compact_cmd = add_command("compact", _compact, "raw")
    layout_cmd = add_command("layout", _layout, "raw")
    compact_cmd.add_argument(
        "--untidy", action="store_true", help="only the sessions that need it"
    )
    for subparser in (compact_cmd, layout_cmd):
        subparser.add_argument(
            "--file-rows",
            type=int,
            default=MAX_ROWS_PER_FILE,
            help="the most in a file",
        )
    for subparser in (ingest_cmd, report_cmd, compact_cmd, layout_cmd):
        subparser.add_argument("--season", type=int)
        subparser.add_argument("--round", type=int)
        subparser.add_argument("--session", default=DEFAULT_SESSION_NAME)
    bucket_cmd = add_command("bucket", _bucket, "raw", "into")
    bucket_cmd.add_argument(
        "--table", required=True, help="the new table's name in the catalog"
    )
    bucket_cmd.add_argument(
        "--buckets", type=int, required=True, help="one per two million samples"
    )
    add_command("cut", _cut, "data", "into")
    recover_cmd = add_command("recover", _recover)
    for path_arg in ("raw", "marts"):
        recover_cmd.add_argument(f"--{path_arg}", help=PATH_ARG_HELP[path_arg])
    add_command("run", _run, "data", "raw", "marts", "reports")
    follow_cmd = add_command("follow", _follow, "inbox", "into")
    follow_cmd.add_argument(
        "job", choices=[*STREAMS_WITH_DATA, "ruled-laps", *SINGLE_SOURCE_TABLES]
    )
    follow_cmd.add_argument("--data", help="the tables at rest, for archive and gaps")
    follow_cmd.add_argument(
        "--every", help="keep running at this interval, such as '10 seconds'"
    )
    follow_cmd.add_argument("--files-per-batch", type=int)
    query_cmd = add_command("query", _query, "data")
    query_cmd.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="one of %(choices)s"
    )
    for subparser in (inventory_cmd, layout_cmd, check_cmd, report_cmd, query_cmd):
        subparser.add_argument(
            "--output", help="a new folder for all rows of the result, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "season" in args and (args.season is None) != (args.round is None):
        parser.error("--season and --round go together")
    if args.command == "report" and args.driver is not None and args.season is not None:
        parser.error("choose a driver or a session, not both")
    if args.command == "recover" and not (args.raw or args.marts):
        parser.error("name --raw, --marts or both")
    if "refresh" in args and args.reports and not args.refresh:
        parser.error("--reports needs --refresh")
    if args.command == "follow" and args.job in STREAMS_WITH_DATA and args.data is None:
        parser.error(f"following {args.job} needs --data")
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = session_builder(f"tracegap {args.command}").getOrCreate()
    try:
        with temporary_steps(spark):
            args.run(spark, args)
    except (
        CommitConflictError,
        LandingConflictError,
        LeaseLostError,
        InconsistentMartsError,
        NoDataFoundError,
        report.UnknownDriverError,
    ) as error:
        print(f"tracegap: {error}", file=sys.stderr)
        return 1
    return 0

"""End-to-end pipeline: ingest, transform and report."""

from tracegap.jobs import ingest, report, transform
from tracegap.sources.archive import RawArchive
from tracegap.sources.gap_csv import GapCsvFolder
from tracegap.sources.marts import Marts
from tracegap.sources.tables import Feed


def run_pipeline(
    feed: Feed, archive: RawArchive, marts: Marts, folder: GapCsvFolder
) -> None:
    """Ingest the downloads, build and test the marts, and export every driver's CSV report.

    Test failures are recorded but do not block publishing. Stages exchange data only through
    storage, so each can also run independently.
    """
    ingest.ingest(feed, archive)
    with archive.turn_to_rewrite():
        revisions = archive.revisions()
        raw_dfs = archive.finished_laps(), archive.finished_telemetry()
        transform.build_marts_ungated(*raw_dfs, marts, revisions=revisions)
    report.export_reports(marts, folder)

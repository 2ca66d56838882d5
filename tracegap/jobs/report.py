"""Report job: build human-readable reports from the gap fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tracegap.keys import ENTRANT_KEY
from tracegap.plans import reports
from tracegap.sources.gap_csv import GapCsvFolder
from tracegap.sources.marts import Marts


class UnknownDriverError(LookupError):
    """The gap fact table has no rows for the requested driver."""


def driver_report(marts: Marts, driver_code: str) -> DataFrame:
    """Return a driver's time gains and losses along the lap per session. The code is case-insensitive."""
    driver_gaps = reports.filter_by_driver(
        marts.gaps_in_sessions_of(driver_code.upper()), driver_code
    )
    if driver_gaps.isEmpty():
        raise UnknownDriverError(f"the gap fact has no driver {driver_code.upper()!r}")
    return reports.build_gap_profile(driver_gaps)


def driver_headlines(marts: Marts, driver_code: str) -> DataFrame:
    """Return the driver's team, their gap and the pole sitter for each session."""
    is_driver_or_pole = (col("driver_code") == driver_code.upper()) | col(
        "is_pole_sitter"
    )
    fact = marts.gaps_in_sessions_of(driver_code.upper()).where(is_driver_or_pole)
    return reports.filter_by_driver(reports.driver_summary(fact), driver_code)


def export_reports(
    marts: Marts, folder: GapCsvFolder, sessions: DataFrame | None = None
) -> DataFrame:
    """Sync the reports for the given sessions (all by default) with the gap fact table.

    Files of other sessions are neither read nor written. Returns the ``path`` of each affected
    report and its ``outcome``: added, replaced or withdrawn.

    Exports read the fact table while holding a lock, so the last export writes the latest gaps.
    """
    with folder.turn():
        return folder.publish(_build_report_drafts(marts, folder, sessions))


def audit_reports(
    marts: Marts, folder: GapCsvFolder, sessions: DataFrame | None = None
) -> DataFrame:
    """Return the ``path`` and ``fault`` of each report that does not match the gap fact table."""
    return folder.faulty(_build_report_drafts(marts, folder, sessions)).select(
        *ENTRANT_KEY, "path", "fault"
    )


def repair_reports(
    marts: Marts, folder: GapCsvFolder, sessions: DataFrame | None = None
) -> DataFrame:
    """Like ``export_reports``, but rewrite only the files that ``audit_reports`` would list."""
    with folder.turn():
        return folder.publish(
            folder.faulty(_build_report_drafts(marts, folder, sessions))
        )


def _build_report_drafts(
    marts: Marts, folder: GapCsvFolder, sessions: DataFrame | None
) -> DataFrame:
    return marts.consistently(lambda: folder.draft(marts.gaps.read(sessions), sessions))

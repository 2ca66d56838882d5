"""Import job: load session files from a single-machine downloader into the raw archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, concat, isnull, lit, when

from tracegap.jobs.ingest import write_laps, write_telemetry
from tracegap.keys import SESSION_KEY
from tracegap.plans.sessions import filter_to_sessions
from tracegap.sources.archive import RawArchive
from tracegap.sources.provider_folders import decode_files, inspect_files
from tracegap.sources.scratch import materialize

IMPORTED, REJECTED = "imported", "rejected"


def import_files(source_files: DataFrame, archive: RawArchive) -> DataFrame:
    """Import session files and return each session's ``outcome`` and ``reason``.

    ``source_files`` must match ``provider_folders.FILES_SCHEMA``.

    A session with an unreadable file or no laps is rejected: it is recorded in the archive's
    ``rejected_imports`` and nothing else changes. Every other session is overwritten in both the
    laps and telemetry tables, even if it has no samples. The ledger marks it as unfinished until
    both writes complete, and rerunning the import finishes it.
    """
    read_error = F.min(concat(lit("unreadable "), "kind", lit(" file: "), "error"))
    has_laps = bool_or((col("kind") == "laps") & (col("rows") > 0))
    outcomes = materialize(
        inspect_files(source_files)
        .groupBy(*SESSION_KEY)
        .agg(coalesce(read_error, when(~has_laps, "no laps")).alias("reason"))
        .withColumn("outcome", when(isnull("reason"), IMPORTED).otherwise(REJECTED))
    )
    rejected = outcomes.where(col("outcome") == REJECTED).drop("outcome")
    archive.rejected_imports.replace(outcomes, rejected)

    sessions = outcomes.where(col("outcome") == IMPORTED).select(*SESSION_KEY)
    if not sessions.isEmpty():
        valid_files = filter_to_sessions(source_files, sessions)
        sessions = sessions.withColumn("download_id", lit(None).cast("long"))
        laps = materialize(decode_files(valid_files, "laps"))
        write_laps(archive, sessions, laps)
        write_telemetry(archive, sessions, decode_files(valid_files, "telemetry"), laps)
    return outcomes

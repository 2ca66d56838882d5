"""Merge the stewards' rulings into the stored laps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tracegap.keys import LAP_KEY, SESSION_KEY
from tracegap.operators.skew import join_by_group
from tracegap.plans.rulings import apply_rulings, get_effective_rulings
from tracegap.plans.sessions import filter_to_sessions
from tracegap.sources.archive import RawArchive
from tracegap.sources.scratch import materialize


def merge_rulings(rulings: DataFrame, archive: RawArchive) -> DataFrame:
    """Apply a batch of rulings, rewriting and returning only the sessions with an effective ruling.

    Rulings that match no lap in a finished session are saved to ``archive.unmatched_rulings``
    and retried with every later batch, since their session may be ingested later.

    A lock serializes batches with each other and with compaction. Rerun a batch if it is interrupted.
    """
    with archive.turn_to_rewrite() as version:
        if archive.unmatched_rulings.exists():
            rulings = rulings.unionByName(archive.unmatched_rulings.read())
        candidate_sessions = materialize(
            archive.finished(rulings.select(*SESSION_KEY).distinct())
        )
        stored_laps = archive.laps.read(
            candidate_sessions, archive.laps.stored_schema(candidate_sessions)
        )
        lap_keys = (
            stored_laps.select(*LAP_KEY).distinct().withColumn("matched", lit(True))
        )
        flagged_rulings = materialize(
            join_by_group(rulings.distinct(), lap_keys, LAP_KEY, "left")
        )

        effective_rulings = get_effective_rulings(flagged_rulings.where("matched"))
        affected_sessions = effective_rulings.select(*SESSION_KEY).distinct()
        updated_laps = materialize(
            apply_rulings(
                filter_to_sessions(stored_laps, affected_sessions), effective_rulings
            )
        )
        with archive.rewriting(
            ["laps"], affected_sessions, since=version, revises=True
        ):
            archive.laps.write(updated_laps)
        archive.unmatched_rulings.write(
            flagged_rulings.where(col("matched").isNull()).drop("matched")
        )
    return affected_sessions

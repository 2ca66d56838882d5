"""Session filters and calendar lookups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tracegap.keys import SESSION_KEY
from tracegap.operators.ranking import first_per_group
from tracegap.operators.skew import join_by_group


def filter_to_sessions(rows: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the rows that belong to the given sessions."""
    return join_by_group(rows, sessions.select(*SESSION_KEY), SESSION_KEY, "left_semi")


def exclude_sessions(rows: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the rows that do not belong to the given sessions."""
    return join_by_group(rows, sessions.select(*SESSION_KEY), SESSION_KEY, "left_anti")


def get_session_venues(calendar: DataFrame) -> DataFrame:
    """Deduplicate calendar rows with a known circuit by session, keeping the lowest ``session_id``."""
    return first_per_group(
        calendar.where(col("circuit_id").isNotNull()), SESSION_KEY, ["session_id"]
    )


def with_circuit(rows: DataFrame, calendar: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``circuit_id``. Rows with an unknown circuit are kept only if ``how`` is ``"left"``."""
    venues = get_session_venues(calendar).select(*SESSION_KEY, "circuit_id")
    return join_by_group(rows, venues, SESSION_KEY, how)

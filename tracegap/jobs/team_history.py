"""Incrementally maintain each driver's team history from sessions arriving in any order."""

from pyspark.sql import DataFrame, SparkSession

from tracegap.operators.skew import join_by_group
from tracegap.plans.sessions import filter_to_sessions, exclude_sessions
from tracegap.plans.teams import build_team_history
from tracegap.sources.scratch import materialize
from tracegap.sources.versioned import VersionedTable

DRIVER_KEY = ["driver_code"]


class TeamHistory:
    """Store team membership intervals (``spells``) and the per-session teams they derive from.

    A late-arriving session can split an interval or merge two, which cannot be determined from
    the intervals alone.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spells = VersionedTable(spark, f"{root}/spells")
        self._sessions = VersionedTable(spark, f"{root}/session_teams")

    def merge(self, updates: DataFrame) -> None:
        """Upsert ``resolve_session_teams`` output by session and rebuild affected drivers' spells.

        The sessions table is written last, so an interrupted merge is safe to retry.
        """
        sessions = updates
        if self._sessions.exists():
            existing = self._sessions.read()
            sessions = exclude_sessions(existing, updates).unionByName(updates)
            changed = filter_to_sessions(existing, updates).unionByName(updates)
            drivers = materialize(changed.select(*DRIVER_KEY).distinct())
            driver_sessions = materialize(
                join_by_group(sessions, drivers, DRIVER_KEY, "left_semi")
            )
            unchanged = join_by_group(
                self.spells.read(), drivers, DRIVER_KEY, "left_anti"
            )
            self.spells.write(
                unchanged.unionByName(build_team_history(driver_sessions))
            )
        else:
            self.spells.write(build_team_history(updates))
        self._sessions.write(sessions)

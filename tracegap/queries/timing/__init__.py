"""Queries that depend only on the laps table: results, season form and teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tracegap.jobs.team_history import TeamHistory
from tracegap.keys import LAP_KEY
from tracegap.plans import form, teams, timing
from tracegap.queries import inputs
from tracegap.sources.scratch import materialize, new_scratch_path

_TIME_COLUMNS = ["lap_time_seconds", "lap_start_time_seconds"]


def timed_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged laps that have a driver and a lap time."""
    return timing.timed_laps(inputs.laps(spark, data_dir))


def eligible_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-deleted timed laps, which are eligible for pole."""
    return timing.filter_eligible_laps(inputs.laps(spark, data_dir))


def best_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's team, best lap number and best lap time per session."""
    return timing.best_times(inputs.laps(spark, data_dir))


def pole_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's fastest time (including deleted laps) and its pole sitter."""
    return timing.get_session_poles(inputs.laps(spark, data_dir))


def fastest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's fastest timed lap per session, including deleted laps."""
    fastest = timing.get_fastest_laps(inputs.laps(spark, data_dir))
    return fastest.select(
        *LAP_KEY, *_TIME_COLUMNS, "is_deleted", *timing.SECTOR_COLUMNS, "compound"
    )


def pole_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's fastest non-deleted lap."""
    return timing.get_pole_laps(inputs.laps(spark, data_dir)).select(
        *LAP_KEY, *_TIME_COLUMNS, *timing.SECTOR_COLUMNS
    )


def official_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's best time, position and gap to the fastest time."""
    return timing.official_gaps(inputs.laps(spark, data_dir))


def drivers_without_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drivers who took part in a session but set no time."""
    return timing.find_drivers_without_time(inputs.laps(spark, data_dir))


def deleted_best_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drivers whose comparison lap was deleted, with their best legal time."""
    return timing.deleted_best_laps(inputs.laps(spark, data_dir))


def sector_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's per-sector gap to the pole lap and their theoretical best lap."""
    return timing.sector_gaps(inputs.laps(spark, data_dir))


def provisional_poles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lap that took provisional pole, with its margin and how long it held the lead."""
    return timing.provisional_poles(inputs.laps(spark, data_dir))


def season_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's percentage gap to pole over the course of a season."""
    return form.season_form(inputs.laps(spark, data_dir))


def team_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each team name variant to its canonical spelling."""
    return teams.map_team_spellings(inputs.laps(spark, data_dir))


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group drivers who can be compared in equal cars through transitive teammate links."""
    return teams.find_teammate_groups(inputs.laps(spark, data_dir))


def driver_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the driver team history from earlier seasons, then merge in the latest season."""
    session_teams = materialize(
        teams.resolve_session_teams(inputs.laps(spark, data_dir))
    )
    is_latest_season = col("season") == lit(
        session_teams.agg(F.max("season")).first()[0]
    )
    history = TeamHistory(spark, new_scratch_path(spark, "team-history"))
    history.merge(session_teams.where(~is_latest_season))
    history.merge(session_teams.where(is_latest_season))
    return history.spells.read()

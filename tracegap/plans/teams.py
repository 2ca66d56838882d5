"""Driver dimension, canonical team names, team history and teammate groups."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    pandas_udf,
    regexp_replace,
    struct,
    trim,
)
from pyspark.sql.types import StringType

from tracegap.keys import ENTRANT_KEY, SESSION_KEY
from tracegap.operators import running
from tracegap.operators.columns import drop_null_rows
from tracegap.operators.components import connected_components
from tracegap.operators.ranking import first_per_group
from tracegap.operators.series import Series
from tracegap.operators.skew import join_by_group, with_group_totals
from tracegap.sources.scratch import materialize

SPELL_START_COLUMNS = ["from_season", "from_round", "from_session"]
SPELL_END_COLUMNS = ["to_season", "to_round", "to_session"]


def build_driver_dimension(laps: DataFrame, *, by_session: bool = True) -> DataFrame:
    """Return distinct combinations of driver, car number and team, per session or overall.

    Conflicting spellings remain separate rows so that the quality checks can report them.
    """
    scope_cols = SESSION_KEY if by_session else []
    return laps.select(*scope_cols, "driver_code", "driver_number", "team").distinct()


@pandas_udf(StringType())
def _normalize_and_lowercase(names: pd.Series) -> pd.Series:
    """Apply NFC normalization, which Spark lacks, and lowercase. Runs only on distinct names."""
    return names.str.normalize("NFC").str.lower()


def map_team_spellings(laps: DataFrame) -> DataFrame:
    """Map each team spelling to its most frequent variant, ignoring case and spacing."""
    team_key = regexp_replace(trim(_normalize_and_lowercase("team")), " +", " ")
    spellings = materialize(
        laps.where(col("team").isNotNull())
        .groupBy("team")
        .agg(count("*").alias("lap_rows"))
        .withColumn("team_key", team_key)
    )
    canonical = first_per_group(
        spellings, ["team_key"], [desc("lap_rows"), "team"]
    ).select("team_key", col("team").alias("canonical_team"))
    return join_by_group(spellings, canonical, ["team_key"]).select(
        "team", "team_key", "canonical_team", "lap_rows"
    )


def resolve_session_teams(laps: DataFrame) -> DataFrame:
    """Return one canonical team name per session and driver."""
    driver_teams = (
        drop_null_rows(laps, ["driver_code", "team"])
        .select(*ENTRANT_KEY, "team")
        .distinct()
    )
    return (
        join_by_group(driver_teams, map_team_spellings(laps), ["team"])
        .groupBy(*ENTRANT_KEY)
        .agg(F.min("canonical_team").alias("team"))
    )


def build_team_history(session_teams: DataFrame) -> DataFrame:
    """Collapse each driver's consecutive same-team ``resolve_session_teams`` rows into spells."""

    def build_session_struct(field_names: list[str]) -> Column:
        return struct(
            *[col(key).alias(name) for key, name in zip(SESSION_KEY, field_names)]
        )

    is_team_change = ~col("team").eqNullSafe(col("previous_team"))
    return (
        Series.of(session_teams, ["driver_code"], SESSION_KEY)
        .running(previous_team=running.lag("team"), next_team=running.lead("team"))
        .running(spell=running.running_count_if(is_team_change))
        .aggregate(
            col("spell").cast("int").alias("spell_number"),
            "team",
            start=F.min(build_session_struct(SPELL_START_COLUMNS)),
            end=F.max(build_session_struct(SPELL_END_COLUMNS)),
            sessions=count("*"),
            is_current=bool_or(col("next_team").isNull()),
        )
        .select(
            "driver_code",
            "spell_number",
            "team",
            "start.*",
            "end.*",
            "sessions",
            "is_current",
        )
    )


def find_teammate_groups(laps: DataFrame) -> DataFrame:
    """Group drivers by the connected components of the teammate graph.

    Each driver is linked only to the minimum driver code in their team, so a team of any size
    needs one edge per member instead of one per pair.
    """
    session_team_key = [*SESSION_KEY, "team"]
    members = (
        drop_null_rows(laps, ["driver_code", "team"])
        .select(*session_team_key, "driver_code")
        .distinct()
    )
    edges = with_group_totals(
        members, session_team_key, first_code=F.min("driver_code")
    )
    components = connected_components(edges, "driver_code", "first_code")
    driver_groups = (
        drop_null_rows(laps.select("driver_code"), ["driver_code"])
        .distinct()
        .join(
            components.withColumnRenamed("node", "driver_code"), "driver_code", "left"
        )
        .select("driver_code", coalesce("root", "driver_code").alias("group_code"))
    )
    return with_group_totals(
        driver_groups, ["group_code"], group_size=count("*")
    ).select("driver_code", "group_code", "group_size")

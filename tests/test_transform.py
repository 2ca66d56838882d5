import pytest
from pyspark.sql.functions import col
from tests.builders import (
    SESSION,
    feed,
    lap,
    make_staged_laps,
    table,
    trace,
)
from tests.compare import collect_sorted_rows, collect_sorted_values
from tracegap.jobs import ingest, transform
from tracegap.jobs.team_history import TeamHistory
from tracegap.plans import gaps, teams
from tracegap.plans.archive import compute_speed_envelope
from tracegap.sources.scratch import materialize


def collect_round_numbers(df):
    return sorted(set(collect_sorted_values(df, "round_number")))


@pytest.mark.parametrize("seasons", [(2021, 2022, 2022, 2023), (2023, 2021, 2022)])
def test_team_history_merge_is_idempotent_and_matches_full_load_in_any_order(
    spark, tmp_path, seasons
):
    laps = [
        lap("A", 1, None, season=2021, round_number=1, team="Red"),
        lap("A", 1, None, season=2021, round_number=2, team="Blue"),
        lap("A", 1, None, season=2022, round_number=1, team=" BLUE"),
        lap("A", 1, None, season=2022, round_number=2, team="Blue"),
        lap("A", 1, None, season=2023, round_number=7, team="Red"),
        lap("B", 1, None, season=2021),
        lap("C", 1, None, season=2022),
        lap("D", 1, None, team=None),
    ]
    session_teams_df = materialize(
        teams.resolve_session_teams(make_staged_laps(spark, laps))
    )

    team_history = TeamHistory(spark, str(tmp_path))
    for season in seasons:
        team_history.merge(session_teams_df.where(col("season") == season))
    history_df = team_history.spells.read()
    assert collect_sorted_rows(history_df) == collect_sorted_rows(
        teams.build_team_history(session_teams_df)
    )
    driver_history_df = history_df.where("driver_code = 'A'")
    assert collect_sorted_rows(
        driver_history_df, "spell_number", "team", "sessions", "is_current"
    ) == [
        (1, "Red", 1, False),
        (2, "Blue", 3, False),
        (3, "Red", 1, True),
    ]

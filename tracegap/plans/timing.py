"""Best laps, poles and gaps from official lap times. Every function takes staged laps.

Deleted laps are not eligible for pole, but they do count toward a driver's best time and the
session's fastest time. Use ``nullify_deleted_times`` to exclude them from both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from tracegap.functions.aggregates import value_at_first
from tracegap.keys import ENTRANT_KEY, LAP_KEY, SESSION_KEY
from tracegap.operators import running
from tracegap.operators.columns import all_not_null
from tracegap.operators.ranking import first_per_group
from tracegap.operators.series import Series
from tracegap.operators.skew import join_by_group
from tracegap.sources.scratch import materialize

SECTOR_COLUMNS = ["sector1_seconds", "sector2_seconds", "sector3_seconds"]

# Ties on lap time go to the earlier lap, for both a driver's best lap and the pole lap.
BEST_LAP_ORDER = ["lap_time_seconds", "lap_number"]
POLE_ORDER = ["lap_time_seconds", "lap_start_time_seconds", "driver_code"]


def _is_timed() -> Column:
    return all_not_null(["driver_code", "lap_time_seconds"])


def _null_if_deleted(column: str) -> Column:
    return when(~col("is_deleted"), col(column))


def timed_laps(laps: DataFrame) -> DataFrame:
    """Return laps with a non-null driver and lap time."""
    return laps.where(_is_timed())


def filter_eligible_laps(laps: DataFrame) -> DataFrame:
    """Return timed laps that the stewards did not delete."""
    return laps.where(_is_timed() & ~col("is_deleted"))


def nullify_deleted_times(laps: DataFrame) -> DataFrame:
    """Set deleted laps' times to null. The rows are kept because they still map drivers to teams."""
    return laps.withColumn("lap_time_seconds", _null_if_deleted("lap_time_seconds"))


def get_fastest_laps(laps: DataFrame) -> DataFrame:
    """Return the full row of each driver's fastest timed lap per session."""
    tie_breakers = ["lap_start_time_seconds", "is_deleted", *SECTOR_COLUMNS, "compound"]
    return first_per_group(
        timed_laps(laps), ENTRANT_KEY, [*BEST_LAP_ORDER, *tie_breakers]
    )


def get_pole_laps(laps: DataFrame) -> DataFrame:
    """Return the full row of each session's fastest eligible lap."""
    return first_per_group(
        filter_eligible_laps(laps),
        SESSION_KEY,
        [*POLE_ORDER, "lap_number", *SECTOR_COLUMNS],
    )


def get_entrants(laps: DataFrame) -> DataFrame:
    """Return the team, row count, and best lap number and time per session and driver.

    A driver listed under several teams gets the minimum team name, so joins never fan out.
    """
    return (
        laps.where(col("driver_code").isNotNull())
        .groupBy(*ENTRANT_KEY)
        .agg(
            F.min("team").alias("team"),
            count("*").alias("lap_rows"),
            value_at_first("lap_number", BEST_LAP_ORDER, _is_timed()).alias(
                "lap_number"
            ),
            F.min("lap_time_seconds").alias("lap_time_seconds"),
        )
    )


def best_times(laps: DataFrame) -> DataFrame:
    """Return the best lap number and time of each entrant who set a time."""
    return (
        get_entrants(laps).where(col("lap_time_seconds").isNotNull()).drop("lap_rows")
    )


def find_drivers_without_time(laps: DataFrame) -> DataFrame:
    """Return entrants who set no time and are therefore excluded from all comparisons."""
    return (
        get_entrants(laps)
        .where(col("lap_time_seconds").isNull())
        .select(*ENTRANT_KEY, "lap_rows")
    )


def get_lap_times(laps: DataFrame) -> DataFrame:
    """Return one row per timed lap, using the minimum time when duplicate rows conflict."""
    return (
        timed_laps(laps)
        .groupBy(*LAP_KEY)
        .agg(F.min("lap_time_seconds").alias("lap_time_seconds"))
    )


def get_session_poles(laps: DataFrame) -> DataFrame:
    """Return each session's fastest time and its pole sitter, if any, as ``pole_code``."""
    return (
        timed_laps(laps)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("lap_time_seconds").alias("pole_lap_time_seconds"),
            value_at_first("driver_code", POLE_ORDER, ~col("is_deleted")).alias(
                "pole_code"
            ),
        )
    )


def official_gap_columns() -> dict[str, Column]:
    """Return expressions for the gap to the session's fastest time and whether that gap is zero."""
    lap_time = col("lap_time_seconds")
    fastest_time = col("pole_lap_time_seconds")
    return {
        "total_gap_seconds": lap_time - fastest_time,
        "is_pole_sitter": lap_time == fastest_time,
    }


def rank_best_times(best_laps: DataFrame) -> DataFrame:
    """Add ``place``, the session's fastest time and the gap to it, given one best time per driver.

    Tied times share the same place, as with SQL ``RANK``.
    """
    time_col = "lap_time_seconds"
    new_rank = when(~col(time_col).eqNullSafe(col("time_ahead")), col("row"))
    gap_columns = official_gap_columns()
    return (
        Series.of(materialize(best_laps), SESSION_KEY, [time_col])
        .running(
            row=running.row_number(),
            time_ahead=running.lag(time_col),
            pole_lap_time_seconds=running.first(time_col),
        )
        .running(place_ahead=running.last_before(new_rank))
        .with_columns(
            **gap_columns, place=coalesce(new_rank, "place_ahead").cast("int")
        )
        .rows()
        .select(*best_laps.columns, "pole_lap_time_seconds", *gap_columns, "place")
    )


def official_gaps(laps: DataFrame) -> DataFrame:
    """Rank the drivers in each session by best time and compute their gaps to the fastest."""
    return rank_best_times(best_times(laps).drop("lap_number"))


def deleted_best_laps(laps: DataFrame) -> DataFrame:
    """Return drivers' fastest laps that were deleted, along with their best remaining time."""
    best_legal_times = (
        filter_eligible_laps(laps)
        .groupBy(*ENTRANT_KEY)
        .agg(F.min("lap_time_seconds").alias("best_legal_seconds"))
    )
    deleted_laps = (
        get_fastest_laps(laps)
        .where("is_deleted")
        .join(best_legal_times, ENTRANT_KEY, "left")
    )
    return join_by_group(deleted_laps, get_session_poles(laps), SESSION_KEY).select(
        *LAP_KEY,
        "lap_time_seconds",
        "best_legal_seconds",
        (col("best_legal_seconds") - col("lap_time_seconds")).alias(
            "time_lost_seconds"
        ),
        official_gap_columns()["is_pole_sitter"].alias("was_session_fastest"),
    )


def sector_gaps(laps: DataFrame) -> DataFrame:
    """Compute each best lap's sector gaps to pole and the sum of the driver's best sector times."""
    pole_sectors = get_pole_laps(laps).select(
        *SESSION_KEY, struct(*SECTOR_COLUMNS).alias("pole")
    )
    best_s1, best_s2, best_s3 = (
        F.min(_null_if_deleted(sector)) for sector in SECTOR_COLUMNS
    )
    theoretical_bests = laps.groupBy(*ENTRANT_KEY).agg(
        (best_s1 + best_s2 + best_s3).alias("theoretical_best_seconds")
    )
    best_laps = get_fastest_laps(laps).join(theoretical_bests, ENTRANT_KEY)
    return join_by_group(best_laps, pole_sectors, SESSION_KEY, "left").select(
        *ENTRANT_KEY,
        "lap_time_seconds",
        *[
            (col(sector) - col("pole")[sector]).alias(f"sector{number}_gap_seconds")
            for number, sector in enumerate(SECTOR_COLUMNS, start=1)
        ],
        "theoretical_best_seconds",
        (col("lap_time_seconds") - col("theoretical_best_seconds")).alias(
            "unused_seconds"
        ),
    )


def provisional_poles(laps: DataFrame) -> DataFrame:
    """Return each eligible lap that beat all eligible laps completed earlier in its session."""
    lap_time = col("lap_time_seconds")
    set_at = col("set_at_seconds")
    completed_laps = (
        filter_eligible_laps(laps)
        .where(col("lap_start_time_seconds").isNotNull())
        .select(
            *LAP_KEY,
            lap_time,
            (col("lap_start_time_seconds") + lap_time).alias("set_at_seconds"),
        )
    )
    sort_cols = ["set_at_seconds", "lap_time_seconds", "driver_code", "lap_number"]
    return (
        Series.of(completed_laps, SESSION_KEY, sort_cols, copies_matter=False)
        .running(to_beat=running.preceding_min(lap_time))
        .where(col("to_beat").isNull() | (lap_time < col("to_beat")))
        .running(lead_number=running.row_number(), beaten_at=running.lead(set_at))
        .rows()
        .select(
            *SESSION_KEY,
            col("lead_number").cast("int"),
            "driver_code",
            "lap_number",
            lap_time,
            set_at,
            (col("to_beat") - lap_time).alias("improvement_seconds"),
            (col("beaten_at") - set_at).alias("held_seconds"),
        )
    )

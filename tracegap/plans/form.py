"""Driver form over a season, measured as a percentage gap that is comparable across circuits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, lit, size

from tracegap.keys import ENTRANT_KEY, SESSION_KEY
from tracegap.operators import running
from tracegap.operators.ranking import exact_median
from tracegap.operators.series import Series
from tracegap.operators.skew import join_by_group
from tracegap.plans import timing
from tracegap.sources.scratch import materialize

DRIVER_SEASON_KEY = ["season", "driver_code"]


def season_form(laps: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute the gap, rolling mean gap, running pole count and season median per appearance.

    The rolling mean covers the driver's last ``window_size`` appearances in the season.
    """
    pole_time = col("pole_lap_time_seconds")
    gaps = materialize(
        join_by_group(
            timing.best_times(laps), timing.get_session_poles(laps), SESSION_KEY
        )
        .where(pole_time > 0)
        .withColumns(timing.official_gap_columns())
        .withColumn("gap_pct", 100 * col("total_gap_seconds") / pole_time)
        .select(*ENTRANT_KEY, "is_pole_sitter", "gap_pct")
    )
    appearances = Series.of(
        gaps, DRIVER_SEASON_KEY, ["round_number", "session_name"]
    ).running(
        appearance=running.row_number(),
        latest=running.trailing_values("gap_pct", window_size),
        poles_so_far=running.running_count_if(col("is_pole_sitter")),
    )
    medians = exact_median(gaps, DRIVER_SEASON_KEY, "gap_pct", "season_median_gap_pct")
    rolling_sum = aggregate("latest", lit(0.0), lambda acc, gap: acc + gap)
    return join_by_group(appearances.rows(), medians, DRIVER_SEASON_KEY).select(
        *ENTRANT_KEY,
        col("appearance").cast("int"),
        "gap_pct",
        (rolling_sum / size("latest")).alias("recent_gap_pct"),
        "poles_so_far",
        "season_median_gap_pct",
    )

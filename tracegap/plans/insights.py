"""Analyses of the gap fact table: turning points, gains followed by losses, and largest losses."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lag,
    least,
    lit,
    max_by,
    when,
)

from tracegap.functions.numeric import FLOAT_TOLERANCE
from tracegap.functions.windows import lead_columns, ordered_window, run_number
from tracegap.keys import ENTRANT_KEY
from tracegap.operators.ranking import place_by_score

# Exclusive upper bounds on the pole lap's mean speed, in km/h, for slow and medium segments.
SLOW_BELOW_KPH = 120
MEDIUM_BELOW_KPH = 200

_SEGMENT_COLUMNS = ["segment_start_m", "delta_change_seconds", "min_speed_kph"]


def _segment_window() -> WindowSpec:
    return ordered_window(ENTRANT_KEY, ["segment_start_m"])


def lap_turning_point(fact: DataFrame) -> DataFrame:
    """Count each driver's segments ahead of the pole and find where the lead was finally lost."""
    lap_window = _segment_window()
    delta = col("cumulative_delta_seconds")
    is_ahead = delta < -FLOAT_TOLERANCE
    turning_start, turning_change, turning_speed = (
        max_by(f"next_{name}", when(is_ahead, col("segment_start_m")))
        for name in _SEGMENT_COLUMNS
    )
    return (
        fact.withColumns(
            {
                "was_ahead": lag(is_ahead).over(lap_window),
                **lead_columns(_SEGMENT_COLUMNS, lap_window),
            }
        )
        .groupBy(*ENTRANT_KEY)
        .agg(
            count_if(is_ahead).alias("segments_ahead"),
            F.max(when(is_ahead, -delta)).alias("best_lead_seconds"),
            count_if(is_ahead != col("was_ahead")).alias("lead_changes"),
            turning_start.alias("turning_segment_start_m"),
            turning_change.alias("turning_change_seconds"),
            turning_speed.alias("turning_min_speed_kph"),
        )
    )


def gain_then_payback(fact: DataFrame, threshold_seconds: float = 0.02) -> DataFrame:
    """Find segments where a driver gains time and then loses time in the next adjacent segment."""
    gain = -col("delta_change_seconds")
    next_loss = col("next_delta_change_seconds")
    is_adjacent = col("next_segment_start_m") == col("segment_end_m")
    return (
        fact.withColumns(lead_columns(_SEGMENT_COLUMNS, _segment_window()))
        .where(
            is_adjacent & (gain >= threshold_seconds) & (next_loss >= threshold_seconds)
        )
        .select(
            *ENTRANT_KEY,
            "segment_start_m",
            gain.alias("gain_seconds"),
            next_loss.alias("payback_seconds"),
            (next_loss - gain).alias("net_seconds"),
            least("min_speed_kph", "next_min_speed_kph").alias("min_speed_kph"),
        )
    )


def loss_stretches(fact: DataFrame) -> DataFrame:
    """Find runs of consecutive losing segments and rank them within each lap by time lost."""
    lap_window = _segment_window()
    is_run_start = (
        ~lag("segment_end_m").over(lap_window).eqNullSafe(col("segment_start_m"))
    )
    stretches = (
        fact.where(col("delta_change_seconds") > FLOAT_TOLERANCE)
        .withColumn("stretch", run_number(is_run_start, lap_window))
        .groupBy(*ENTRANT_KEY, "stretch")
        .agg(
            F.min("segment_start_m").alias("start_m"),
            F.max("segment_end_m").alias("end_m"),
            count("*").alias("segments"),
            F.sum("delta_change_seconds").alias("loss_seconds"),
            F.min("min_speed_kph").alias("min_speed_kph"),
        )
        .drop("stretch")
    )
    return place_by_score(stretches, ENTRANT_KEY, col("loss_seconds"), ["start_m"])


def team_loss_by_speed_class(fact: DataFrame) -> DataFrame:
    """Aggregate time loss by season, team and speed class, with an ``all`` row for the total."""
    speed = col("pole_avg_speed_kph")
    speed_class = (
        when(speed.isNull(), "unknown")
        .when(speed < SLOW_BELOW_KPH, "slow")
        .when(speed < MEDIUM_BELOW_KPH, "medium")
        .otherwise("fast")
    )
    return (
        fact.where(col("team").isNotNull())
        .withColumn("speed_class", explode(array(speed_class, lit("all"))))
        .groupBy(*ENTRANT_KEY, "team", "speed_class")
        .agg(
            count("*").alias("segments"),
            F.sum("delta_change_seconds").alias("loss_seconds"),
        )
        .groupBy("season", "team", "speed_class")
        .agg(
            F.sum("segments").alias("segments"),
            count("*").alias("driver_sessions"),
            F.sum("loss_seconds").alias("loss_seconds"),
        )
        .withColumn("mean_loss_seconds", col("loss_seconds") / col("segments"))
    )

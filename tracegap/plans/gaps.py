"""Time gained and lost between paired laps, per grid point and per track segment.

A positive delta means the lap is behind the baseline, and a positive change means time lost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
)

from tracegap.functions.aggregates import value_at_last
from tracegap.functions.numeric import bucket_start, has_bucket
from tracegap.functions.text import composite_key
from tracegap.keys import ENTRANT_KEY, LAP_KEY, SESSION_KEY
from tracegap.operators.skew import SHARD_COLUMN
from tracegap.plans import timing
from tracegap.plans.comparison import GRID_STEPS, LapComparison
from tracegap.sources.schemas import GAP_FACT

SEGMENT_WIDTH_M = 100

_ARRAY_COLUMNS = [
    "elapsed_seconds",
    "speed_kph",
    "baseline_elapsed_seconds",
    "baseline_speed_kph",
]


def last_index() -> Column:
    """Return the last grid index of a lap pair, which is the finish line."""
    return size("elapsed_seconds") - 1


def delta_at(index: Column) -> Column:
    """Return the time delta to the baseline at a grid index, or null if either lap lacks it."""
    return get("elapsed_seconds", index) - get("baseline_elapsed_seconds", index)


def explode_delta_points(
    pairs: DataFrame,
    stride: Column | None = None,
    between: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Explode lap pairs into one row per grid point in both laps, keeping the scalar columns.

    ``stride`` selects every nth point, which gives the deltas of a coarser grid.
    ``between`` sets inclusive bounds on the grid index; a null bound is ignored. Pairs that were
    resampled without speed get null speeds.
    """
    stride = lit(1) if stride is None else stride
    missing_columns = [name for name in _ARRAY_COLUMNS if name not in pairs.columns]
    pairs = pairs.withColumns(
        {name: lit(None).cast("array<double>") for name in missing_columns}
    )
    index = col("grid_index")
    first, last = col("first_index"), last_index()
    if between is not None:
        first = greatest(first, between[0])
        last = least(last, between[1])
    first = first + pmod(-first, stride)
    position = index / last_index()
    speed = get("speed_kph", index)
    pole_speed = get("baseline_speed_kph", index)
    shared_indexes = when(first <= last, sequence(first, last, stride))
    return pairs.withColumn("grid_index", explode(shared_indexes)).select(
        *[name for name in pairs.columns if name not in _ARRAY_COLUMNS],
        index,
        position.alias("grid_relative_position"),
        (position * col("nominal_length_m")).alias("nominal_distance_m"),
        get("elapsed_seconds", index).alias("elapsed_seconds_at_grid"),
        get("baseline_elapsed_seconds", index).alias("pole_elapsed_seconds"),
        speed.alias("speed_kph"),
        pole_speed.alias("pole_speed_kph"),
        delta_at(index).alias("delta_to_pole_seconds"),
        (speed - pole_speed).alias("speed_delta_kph"),
        (delta_at(index) - delta_at(index - stride)).alias("delta_change_seconds"),
    )


def build_grid_table(
    profiles: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build the ``LapComparison.grid`` rows from existing profiles, keeping ``extra_columns``."""
    index = col("grid_index")
    position = index / last_index()
    points = profiles.withColumn(
        "grid_index", explode(sequence("first_index", last_index()))
    )
    return points.select(
        composite_key(*ENTRANT_KEY, index).alias("grid_point_id"),
        "driver_code",
        *SESSION_KEY,
        index,
        position.alias("grid_relative_position"),
        (position * col("nominal_length_m")).alias("nominal_distance_m"),
        get("speed_kph", index).alias("speed_kph"),
        get("elapsed_seconds", index).alias("elapsed_seconds_at_grid"),
        *extra_columns,
    )


def build_delta_table(pairs: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return the ``explode_delta_points`` rows with a human-readable composite key.

    Non-key roster columns are dropped unless listed in ``extra_columns``.
    """
    points = explode_delta_points(
        pairs.select(
            *ENTRANT_KEY,
            *extra_columns,
            "first_index",
            "nominal_length_m",
            *_ARRAY_COLUMNS,
        )
    )
    key = composite_key(*ENTRANT_KEY, "grid_index").alias("grid_point_id")
    return points.select(key, "*").drop("first_index", "nominal_length_m")


def baseline_trace(comparison: LapComparison) -> DataFrame:
    """Return each session's baseline lap, with one row per grid point."""
    points = posexplode("elapsed_seconds").alias("grid_index", "pole_elapsed_seconds")
    return (
        comparison.pole_profiles()
        .select(*ENTRANT_KEY, points, "speed_kph")
        .where(col("pole_elapsed_seconds").isNotNull())
        .withColumn("pole_speed_kph", get("speed_kph", "grid_index"))
        .drop("speed_kph")
    )


def total_delta_change() -> Column:
    """Sum the time lost over a group of grid points. A lap's first point counts as zero."""
    return F.sum(coalesce("delta_change_seconds", lit(0.0))).alias(
        "delta_change_seconds"
    )


def aggregate_segments(
    points: DataFrame, extra_columns: Sequence[str] = (), width: int = SEGMENT_WIDTH_M
) -> DataFrame:
    """Aggregate delta points into segments of nominal distance, keeping per-lap ``extra_columns``.

    The cumulative delta is taken from the segment's last point. A running sum of the changes
    would miss any delta already present at the first point. Grouping by the shard column reuses
    the pairs' partitioning and avoids a shuffle. Sessions reported by
    ``find_segment_overflow_sessions`` produce no segments.
    """
    segment_start = bucket_start(col("nominal_distance_m"), width).alias(
        "segment_start_m"
    )
    return (
        points.where(has_bucket(col("nominal_length_m"), width))
        .groupBy(*LAP_KEY, SHARD_COLUMN, *extra_columns, segment_start)
        .agg(
            total_delta_change(),
            value_at_last("delta_to_pole_seconds", "grid_index").alias(
                "cumulative_delta_seconds"
            ),
            avg("speed_kph").alias("avg_speed_kph"),
            avg("pole_speed_kph").alias("pole_avg_speed_kph"),
            F.min("speed_kph").alias("min_speed_kph"),
            count("*").alias("grid_points"),
        )
        .withColumns(
            {
                "segment_end_m": col("segment_start_m") + width,
                "speed_delta_kph": col("avg_speed_kph") - col("pole_avg_speed_kph"),
            }
        )
    )


def find_segment_overflow_sessions(
    roster: DataFrame, width: int = SEGMENT_WIDTH_M
) -> DataFrame:
    """Find sessions where an outlier distance makes the nominal lap too long to bucket."""
    return (
        roster.where(~has_bucket(col("nominal_length_m"), width))
        .select(*SESSION_KEY)
        .distinct()
    )


def gap_fact(pairs: DataFrame, width: int = SEGMENT_WIDTH_M) -> DataFrame:
    """Build the gap fact table from laps paired with the pole, with team and official times."""
    lap_columns = ["team", "lap_time_seconds", "pole_lap_time_seconds"]
    return (
        aggregate_segments(explode_delta_points(pairs), lap_columns, width)
        .withColumn("gap_id", composite_key(*ENTRANT_KEY, "segment_start_m"))
        .withColumns(timing.official_gap_columns())
        .select(*GAP_FACT.names)
    )


def compute_segment_gaps(
    laps: DataFrame,
    samples: DataFrame,
    steps: int = GRID_STEPS,
    width: int = SEGMENT_WIDTH_M,
    *,
    exclude_deleted: bool = False,
) -> DataFrame:
    """Compute the per-segment gain or loss of each driver's fastest lap against the pole lap.

    With ``exclude_deleted``, laps deleted by the stewards supply neither traces nor lap times.
    """
    comparison = LapComparison(laps, samples, exclude_deleted=exclude_deleted)
    return gap_fact(comparison.against_pole(steps), width)


def teammate_segment_gaps(comparison: LapComparison) -> DataFrame:
    """Compute segment gaps to each team's fastest driver, which controls for car performance."""
    points = explode_delta_points(comparison.against_team_leader())
    return aggregate_segments(points, ["team", "leader_code"]).select(
        *ENTRANT_KEY,
        "team",
        "leader_code",
        "segment_start_m",
        "delta_change_seconds",
        "cumulative_delta_seconds",
        "speed_delta_kph",
        "grid_points",
    )


def all_lap_segment_gaps(comparison: LapComparison) -> DataFrame:
    """Compute segment gaps to the pole lap for every lap with a trace, including untimed laps."""
    points = explode_delta_points(comparison.all_laps_against_pole())
    return aggregate_segments(points, ["is_best_trace"]).select(
        *LAP_KEY,
        "is_best_trace",
        "segment_start_m",
        "delta_change_seconds",
        "cumulative_delta_seconds",
        "min_speed_kph",
        "grid_points",
    )

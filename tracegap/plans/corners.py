"""Per-corner gaps, apex telemetry and braking point comparisons."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    inline_outer,
    rint,
    stddev_samp,
    struct,
    when,
)

from tracegap.functions.aggregates import value_at_last
from tracegap.functions.numeric import FLOAT_TOLERANCE, clip, relative_to
from tracegap.keys import ENTRANT_KEY, LAP_KEY, SESSION_KEY
from tracegap.operators.asof import asof_join, nearest_join
from tracegap.operators.ranking import place_by_score
from tracegap.operators.sizing import repartition_by_size
from tracegap.operators.skew import SHARD_COLUMN, join_by_group
from tracegap.plans import gaps, traces
from tracegap.plans.comparison import LapComparison, is_pole_driver
from tracegap.plans.sessions import with_circuit
from tracegap.sources.scratch import materialize

CORNER_COLUMNS = ["corner_id", "circuit_id", "corner_number", "corner_name"]

# Approximate number of corners per circuit. Only used to choose the partition count.
CORNERS_PER_LAP = 20


def _group_points_by_corner(
    comparison: LapComparison, calendar: DataFrame, corners: DataFrame
) -> GroupedData:
    """Group the deltas to the pole lap by driver and corner. Corners may share grid points.

    Each lap pair is joined to a small array of its circuit's corners, and only the points around
    each corner are exploded, so point-level rows are never joined or shuffled.
    """
    circuit_corners = corners.groupBy("circuit_id").agg(
        collect_list(struct(*CORNER_COLUMNS, "entry_m", "apex_m", "exit_m")).alias(
            "track"
        )
    )
    circuit_roster = with_circuit(comparison.roster, calendar)
    pairs = comparison.against_pole(
        roster=join_by_group(
            circuit_roster, circuit_corners, ["circuit_id"], "left_semi"
        )
    )
    corner_pairs = (
        join_by_group(pairs, circuit_corners, ["circuit_id"], "left")
        .drop("circuit_id")
        .select("*", inline_outer("track"))
    )

    def to_grid_index(distance_column: str, padding: int) -> Column:
        position = clip(
            relative_to(col(distance_column), col("nominal_length_m")), 0, 1
        )
        return rint(position * gaps.last_index()).cast("int") + padding

    index_bounds = to_grid_index("entry_m", -1), to_grid_index("exit_m", 1)
    distance = col("nominal_distance_m")
    return (
        gaps.explode_delta_points(corner_pairs.drop("track"), between=index_bounds)
        .where((col("entry_m") <= distance) & (distance < col("exit_m")))
        .groupBy(*ENTRANT_KEY, SHARD_COLUMN, *CORNER_COLUMNS)
    )


def corner_gaps(
    comparison: LapComparison, calendar: DataFrame, corners: DataFrame
) -> DataFrame:
    """Compute each driver's time loss and minimum speed against the pole lap for every corner."""
    return (
        _group_points_by_corner(comparison, calendar, corners)
        .agg(
            count("*").alias("grid_points"),
            gaps.total_delta_change(),
            value_at_last("delta_to_pole_seconds", "grid_index").alias(
                "exit_delta_seconds"
            ),
            F.min("speed_kph").alias("min_speed_kph"),
            F.min("pole_speed_kph").alias("pole_min_speed_kph"),
        )
        .drop(SHARD_COLUMN)
    )


def corner_phase_gaps(
    comparison: LapComparison, calendar: DataFrame, corners: DataFrame
) -> DataFrame:
    """Split each corner's time loss at the apex to distinguish late braking from a good exit."""
    change = col("delta_change_seconds")
    before_apex = col("nominal_distance_m") < col("apex_m")
    phases = {"entry_change_seconds": before_apex, "exit_change_seconds": ~before_apex}
    return (
        _group_points_by_corner(
            comparison, calendar, corners.where(col("apex_m").isNotNull())
        )
        .agg(
            *[F.sum(when(phase, change)).alias(name) for name, phase in phases.items()]
        )
        .fillna(0.0, list(phases))
        .drop(SHARD_COLUMN)
    )


def recurring_corner_losses(
    corner_gaps: DataFrame, top: int = 3, *, laps: int = 0
) -> DataFrame:
    """Return the ``top`` corners by mean time loss for each driver and circuit.

    Takes the output of ``corner_gaps``. ``laps`` is the approximate number of laps
    compared, and sizes the single shuffle shared by the aggregation and the ranking.
    """
    change = col("delta_change_seconds")
    measures = {
        "sessions": count("*"),
        "losing_sessions": count_if(change > FLOAT_TOLERANCE),
        "mean_loss_seconds": avg(change),
        "stddev_loss_seconds": stddev_samp(change),
    }
    partition_key = ["driver_code", "circuit_id"]
    tiebreakers = ["corner_number", "corner_id"]
    partitioned = repartition_by_size(
        corner_gaps, partition_key, laps * CORNERS_PER_LAP
    )
    corner_stats = partitioned.groupBy("driver_code", *CORNER_COLUMNS).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    return (
        place_by_score(
            corner_stats, partition_key, col("mean_loss_seconds"), tiebreakers
        )
        .where(col("place") <= top)
        .select(
            *partition_key,
            "place",
            "corner_id",
            "corner_number",
            "corner_name",
            *measures,
        )
    )


def get_apex_samples(
    samples: DataFrame, calendar: DataFrame, corners: DataFrame
) -> DataFrame:
    """Return the last telemetry sample at or before each apex, for every trace."""
    state_columns = [
        "distance_m",
        "elapsed_seconds",
        "speed_kph",
        "throttle_pct",
        "gear",
    ]
    sort_columns = traces.get_trace_sort_columns("gear")
    lap_stats = materialize(traces.compute_lap_stats(traces.trace_samples(samples)))
    apexes = join_by_group(
        with_circuit(lap_stats, calendar), corners, ["circuit_id"]
    ).select(*LAP_KEY, "corner_id", "apex_m")
    trace_samples = traces.trace_samples(samples).select(*LAP_KEY, *sort_columns)
    matched = asof_join(
        apexes,
        trace_samples,
        LAP_KEY,
        "apex_m",
        "distance_m",
        ties=sort_columns,
        sizes=lap_stats,
    )
    return matched.select(*apexes.columns, *state_columns)


def braking_points_to_pole(
    comparison: LapComparison, tolerance: float = 0.02
) -> DataFrame:
    """Compute how much later each driver brakes than the pole sitter in each braking zone.

    Each zone is matched to the nearest pole lap zone within ``tolerance``, a fraction of the lap.
    """
    roster = comparison.roster.select(
        *LAP_KEY, "lap_distance_m", is_pole_driver().alias("is_pole")
    )
    zones = materialize(
        traces.braking_zones(comparison.best_series("is_braking"))
        .join(roster, LAP_KEY)
        .withColumn("relative_position", col("start_m") / col("lap_distance_m"))
    )
    measures = ["relative_position", "zone_number", "entry_speed_kph", "lap_distance_m"]
    pole_zones = zones.where("is_pole").select(
        *SESSION_KEY, *[col(name).alias(f"pole_{name}") for name in measures]
    )
    matched = nearest_join(
        zones.where(~col("is_pole")),
        pole_zones,
        SESSION_KEY,
        "relative_position",
        "pole_relative_position",
        within=tolerance,
        ties=["pole_zone_number"],
    )
    offset = col("relative_position") - col("pole_relative_position")
    return matched.select(
        *ENTRANT_KEY,
        "zone_number",
        "relative_position",
        "pole_zone_number",
        (offset * col("pole_lap_distance_m")).alias("later_by_m"),
        (col("entry_speed_kph") - col("pole_entry_speed_kph")).alias(
            "entry_speed_delta_kph"
        ),
    )

"""Nearest-neighbour search for laps at the same circuit with similar time profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, get, struct, to_json, transform

from tracegap.keys import ENTRANT_KEY
from tracegap.operators.neighbours import MAX_CELL_ROWS, nearest_neighbours
from tracegap.plans.comparison import TIME_RESAMPLER, LapComparison
from tracegap.plans.sessions import with_circuit
from tracegap.sources.scratch import materialize

NUM_CHECKPOINTS = 50


def similar_laps(
    comparison: LapComparison,
    calendar: DataFrame,
    k: int = 5,
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each best-lap trace across all sessions at its circuit.

    A lap's feature vector is the fraction of its time elapsed at evenly spaced checkpoints, so a
    slow lap can match a fast one. For circuits with more than ``max_cell_rows`` laps, the search
    is approximate and runs until its measured recall is high enough; distances are always exact.
    """
    lap_seconds = get("elapsed_seconds", NUM_CHECKPOINTS)
    time_fractions = transform(
        F.slice("elapsed_seconds", 2, NUM_CHECKPOINTS - 1), lambda t: t / lap_seconds
    )
    laps = (
        comparison.profiles(
            NUM_CHECKPOINTS, TIME_RESAMPLER, with_circuit(comparison.roster, calendar)
        )
        .where((col("first_index") <= 1) & (lap_seconds > 0))
        .select(
            "circuit_id",
            struct(*ENTRANT_KEY, "circuit_id").alias("lap"),
            time_fractions.alias("vector"),
        )
    )
    items = materialize(laps.withColumn("item", to_json("lap")).drop("lap"))
    lap_schema = laps.schema["lap"].dataType
    return (
        nearest_neighbours(items, "circuit_id", k, max_cell_rows)
        .withColumns({side: from_json(side, lap_schema) for side in ("item", "match")})
        .select(
            *[f"item.{key}" for key in ENTRANT_KEY],
            "place",
            "item.circuit_id",
            *[col(f"match.{key}").alias(f"match_{key}") for key in ENTRANT_KEY],
            col("distance").alias("profile_distance"),
        )
    )

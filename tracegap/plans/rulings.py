"""Apply stewards' lap rulings, which can arrive late, duplicated and out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lower, struct, trim, when

from tracegap.keys import LAP_KEY, SESSION_KEY
from tracegap.operators.columns import conform_columns
from tracegap.operators.ranking import first_per_group
from tracegap.operators.skew import join_by_group
from tracegap.plans import staging, timing
from tracegap.sources.schemas import STORED_LAPS

DELETED, REINSTATED = "deleted", "reinstated"


def get_effective_rulings(rulings: DataFrame) -> DataFrame:
    """Return the latest deletion or reinstatement ruling per lap, with a normalized verdict."""
    valid_rulings = rulings.withColumn("verdict", lower(trim("verdict"))).where(
        col("verdict").isin(DELETED, REINSTATED)
    )
    return first_per_group(
        valid_rulings, LAP_KEY, [desc("issued_at"), desc("ruling_id")]
    )


def apply_rulings(laps: DataFrame, rulings: DataFrame) -> DataFrame:
    """Update ``deleted`` and ``deleted_reason`` on raw laps from their effective rulings.

    Each lap stores its applied ruling in ``ruling_id`` and ``ruled_at`` and is only updated by a
    newer one, so the operation is idempotent and rulings can be applied in any order.
    """
    ruling = col("ruling")
    effective_rulings = get_effective_rulings(rulings).select(
        *LAP_KEY, struct("issued_at", "ruling_id", "verdict", "reason").alias("ruling")
    )
    is_newer = (ruling["issued_at"] > col("ruled_at")) | (
        (ruling["issued_at"] == col("ruled_at"))
        & (ruling["ruling_id"] > col("ruling_id"))
    )
    should_update = ruling.isNotNull() & (col("ruled_at").isNull() | is_newer)
    is_deletion = ruling["verdict"] == DELETED
    updates = {
        "deleted": is_deletion.cast("int"),
        "deleted_reason": when(is_deletion, ruling["reason"]),
        "ruling_id": ruling["ruling_id"],
        "ruled_at": ruling["issued_at"],
    }
    return (
        join_by_group(laps, effective_rulings, LAP_KEY, "left")
        .withColumns(
            {
                name: when(should_update, value).otherwise(col(name))
                for name, value in updates.items()
            }
        )
        .select(*[f"`{name}`" for name in laps.columns])
    )


def find_pole_changes(raw_laps: DataFrame, rulings: DataFrame) -> DataFrame:
    """Return sessions where the rulings change the pole sitter or leave no pole sitter.

    Every published gap in these sessions has the wrong baseline.
    """

    def select_poles(laps: DataFrame, prefix: str) -> DataFrame:
        return timing.get_pole_laps(staging.stage_laps(laps)).select(
            *SESSION_KEY,
            col("driver_code").alias(f"{prefix}_driver_code"),
            col("lap_time_seconds").alias(f"{prefix}_lap_time_seconds"),
        )

    updated_laps = apply_rulings(conform_columns(raw_laps, STORED_LAPS), rulings)
    joined = select_poles(raw_laps, "old").join(
        select_poles(updated_laps, "new"), SESSION_KEY, "full"
    )
    return joined.where(~col("old_driver_code").eqNullSafe(col("new_driver_code")))

"""As-of joins: match each row to the latest preceding row, or the nearest in either direction.

Both sides are unioned and sorted into one ``Series`` per key, and each left row takes its match
from the neighbouring rows. No candidate pairs are generated, and a key may have any number of rows.

These are left joins: unmatched rows get nulls, and null keys and positions never match. All added
values come from a single matching row, so its nulls are not filled from other rows. The two sides
must not share column names other than those in ``by``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, when

from tracegap.operators import running
from tracegap.operators.columns import drop_null_rows
from tracegap.operators.ranking import first_per_group
from tracegap.operators.series import Series


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    *,
    ties: Sequence[str] = (),
    strict: bool = False,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join each left row to the right row with the greatest position at or before its own.

    Ties on position are broken by taking the last right row ordered by ``ties`` (ascending, nulls
    last). ``strict`` excludes equal positions. ``sizes`` is forwarded to ``Series.of``.
    """
    merged = _interleave(left, right, by, left_on, right_on, ties, strict, sizes)
    return _select_matches(
        merged.running(_below=running.last_before("_offer")), col("_below"), left
    )


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    *,
    within: float,
    ties: Sequence[str],
) -> DataFrame:
    """Join each left row to the nearest right row, up to a maximum distance of ``within``.

    Ties on distance are broken by the smallest values of the ``ties`` columns, which must not be
    null.
    """

    def build_candidate(name: str) -> Column:
        right_row = col(name)
        distance = F.abs(col("_position") - right_row[right_on])
        candidate = struct(
            distance, *[right_row[tie] for tie in ties], right_row.alias("offer")
        )
        return when(distance <= within, candidate)

    deduplicated_right = first_per_group(right, [*by, right_on], ties)
    merged = _interleave(left, deduplicated_right, by, left_on, right_on).running(
        _below=running.last_before("_offer"), _above=running.first_after("_offer")
    )
    return _select_matches(
        merged,
        least(build_candidate("_below"), build_candidate("_above"))["offer"],
        left,
    )


def _interleave(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    ties: Sequence[str] = (),
    strict: bool = False,
    sizes: DataFrame | None = None,
) -> Series:
    """Union both sides in position order, packing each right row into the ``_offer`` struct."""
    value_columns = [name for name in right.columns if name not in by]
    right_df = drop_null_rows(right, [*by, right_on]).select(
        *by,
        col(right_on).alias("_position"),
        lit(strict).alias("_goes_last"),
        struct(*value_columns).alias("_offer"),
    )
    left_df = left.withColumns(
        {"_position": col(left_on), "_goes_last": lit(not strict)}
    )
    order_by = ["_position", "_goes_last", *[f"_offer.{name}" for name in ties]]
    return Series.of(
        left_df.unionByName(right_df, allowMissingColumns=True), by, order_by, sizes
    )


def _select_matches(merged: Series, match: Column, left: DataFrame) -> DataFrame:
    return (
        merged.rows()
        .where(col("_offer").isNull())
        .withColumn("_match", when(col("_position").isNotNull(), match))
        .select(*left.columns, "_match.*")
    )

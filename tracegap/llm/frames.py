"""Join and DataFrame helpers that preserve pass-through columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from tracegap.operators.sieve import Sieve
from tracegap.session import temporary_setting
from tracegap.sources.scratch import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Mapping[str, Column],
    name: str,
    how: str = "left",
) -> DataFrame:
    """Join ``table`` null-safely on the keys in ``on``, adding the matched row as struct ``name``.

    Spark broadcasts ``table`` if it is small enough. Otherwise both sides are shuffled for this
    join alone, which allows adaptive query execution to split skewed partitions.
    """
    join_conditions = [
        value.eqNullSafe(col(name)[field]) for field, value in on.items()
    ]
    return rows.join(table.select(struct("*").alias(name)), join_conditions, how)


def sparse_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Mapping[str, Column],
    name: str,
    how: str = "left",
) -> DataFrame:
    """Run ``lookup_join`` on wide rows with few matches, shuffling only the candidate matches."""
    key_filter = Sieve(table.select(*on))
    join_keys = list(on.values())
    joined = lookup_join(key_filter.possible(rows, join_keys), table, on, name, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        key_filter.impossible(rows, join_keys), allowMissingColumns=True
    )


def flatten_struct(rows: DataFrame, name: str) -> DataFrame:
    """Replace a struct column with its fields."""
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: col(name)[field] for field in fields}).drop(name)


def store(rows: DataFrame) -> DataFrame:
    """Eagerly materialize rows to the shared scratch directory and clean up their shuffle files."""
    with temporary_setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize(rows)

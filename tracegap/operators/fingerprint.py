"""Fingerprints for multisets of rows, independent of row order and file layout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, sha2, xxhash64

# Each seed gives an independent 64-bit hash of a row.
_SEEDS = (1, 2)


def fingerprint_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group with ``row_count`` and a ``fingerprint`` of its non-key columns.

    Row hashes are summed, which allows map-side aggregation and, unlike XOR, keeps duplicate rows
    from cancelling out. Spark's hash skips nulls, so each column is preceded by a null flag;
    otherwise a value could move to an adjacent column without changing the hash. The fingerprint
    detects accidental changes and is not cryptographically secure.
    """
    value_cols = [col(f"`{name}`") for name in sorted(df.columns) if name not in keys]
    hash_inputs = [expr for column in value_cols for expr in (column.isNull(), column)]
    hash_sums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(28,0)"))
        for seed in _SEEDS
    ]
    return df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        sha2(concat_ws(":", count("*"), *hash_sums), 256).alias("fingerprint"),
    )

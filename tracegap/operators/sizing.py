"""Size shuffles by row count, so that memory per task stays bounded as the data grows.

Spark never creates more tasks than ``spark.sql.shuffle.partitions``, and coalesces partitions by
compressed size. That is a poor estimate for samples, which compress very well, and does not
account for laps that have yet to be exploded into grid points.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

# Spark config for the target number of rows that one task sorts or groups, and its default.
TASK_ROWS_SETTING = "spark.tracegap.taskRows"
DEFAULT_TASK_ROWS = 500_000


def estimate_task_count(spark: SparkSession, num_rows: int) -> int | None:
    """Return the number of tasks needed for ``num_rows``, or None if one per core is enough."""
    num_tasks = ceil(
        num_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None


def repartition_by_size(df: DataFrame, keys: Sequence[str], num_rows: int) -> DataFrame:
    """Repartition by ``keys`` ahead of a window or aggregation over about ``num_rows`` rows.

    That step then needs no further shuffle. Small inputs are left for Spark to partition.
    """
    num_tasks = estimate_task_count(df.sparkSession, num_rows)
    return df.repartition(num_tasks, *keys) if num_tasks else df


def is_bucketed(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether ``df`` is bucketed so that grouping by ``keys`` needs no shuffle."""
    grouped_df = df.groupBy(*keys).count()
    return (
        "Bucketed: true" in grouped_df._jdf.queryExecution().executedPlan().toString()
    )

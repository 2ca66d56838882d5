"""Assign samples from a continuous telemetry feed to timed laps by timestamp.

A sample's own lap number may be missing or wrong. The timing data gives each lap's start time and
duration, so every sample in that interval is assigned to the lap regardless of its stated lap number.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, try_add, when

from tracegap.functions.numeric import MICROSECONDS_PER_SECOND
from tracegap.operators.columns import drop_null_rows, conform_columns
from tracegap.operators.intervals import interval_join
from tracegap.sources import schemas
from tracegap.sources.tables import Feed
from tracegap.sources.versioned import VersionedTable

CUT, SET_ASIDE = "cut", "set_aside"

_DRIVER_KEY = ["download_id", "driver_code"]
_TYPICAL_LAP_MICROSECONDS = 120_000_000


class LapAssignmentStore:
    """Stores matched and unmatched samples in the ``table=cut`` and ``table=set_aside`` partitions.

    Both are written in one atomic commit, so every sample is always present in one of them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._versions = VersionedTable(spark, root, schemas.LAP_ASSIGNED_SAMPLES)

    def cut(self, feed: Feed) -> None:
        """Assign the samples of every download in the feed to laps, overwriting any previous result."""
        target_table = when(isnull("lap_number"), SET_ASIDE).otherwise(CUT)
        assigned_samples = samples_by_lap(feed.laps, feed.samples).withColumn(
            "table", target_table
        )
        self._versions.write(
            conform_columns(assigned_samples, schemas.LAP_ASSIGNED_SAMPLES),
            folders=["table"],
        )

    def samples(self) -> DataFrame:
        """Return one row per sample and matching lap, with ``time_seconds`` since the lap start."""
        return self._read(CUT).drop("stated_time_us")

    def set_aside(self) -> DataFrame:
        """Return samples that match no timed lap, including those with a null driver or timestamp."""
        return self._read(SET_ASIDE).drop("lap_number", "time_seconds")

    def _read(self, table: str) -> DataFrame:
        return self._versions.read().where(col("table") == table).drop("table")


def samples_by_lap(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Left join each sample to every lap whose time interval contains it, bounds inclusive.

    Duplicate laps are merged using the earliest start and the shortest lap time. The sample's
    original values are preserved as ``stated_lap_number`` and ``stated_time_us``.
    """
    start = _to_microseconds(F.min("lap_start_date"))
    duration = F.min("lap_time_us")
    end = coalesce(try_add(start, duration), when(duration > 0, lit(2**63 - 1)))
    lap_intervals = (
        drop_null_rows(laps, ["lap_number"])
        .groupBy(*_DRIVER_KEY, "lap_number")
        .agg(start.alias("began"), end.alias("ended"))
    )
    renames = {name: f"stated_{name}" for name in ("lap_number", "time_us")}
    sampled_at_us = _to_microseconds(col("sampled_at"))
    timed_samples = samples.withColumnsRenamed(renames).withColumn("at", sampled_at_us)
    interval_cols = {"at": "at", "start": "began", "end": "ended"}
    return (
        interval_join(
            timed_samples,
            lap_intervals,
            _DRIVER_KEY,
            **interval_cols,
            cell=_TYPICAL_LAP_MICROSECONDS,
            how="left",
        )
        .withColumn(
            "time_seconds", (col("at") - col("began")) / MICROSECONDS_PER_SECOND
        )
        .drop(*interval_cols.values())
    )


def _to_microseconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, independent of the Spark session time zone."""
    since_epoch = timestamp - lit("1970-01-01").cast("timestamp_ntz")
    return (since_epoch.cast("decimal(18,6)") * MICROSECONDS_PER_SECOND).cast("long")

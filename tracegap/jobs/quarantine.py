"""Split telemetry into laps that are valid for comparison and quarantined laps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from tracegap.keys import LAP_KEY
from tracegap.plans import validation
from tracegap.sources import schemas
from tracegap.sources.versioned import VersionedTable

CLEAN, QUARANTINE = "clean", "quarantine"


class TelemetryQuarantineStore:
    """Stores validated samples in the ``table=clean`` and ``table=quarantine`` partitions.

    Both are written in one atomic commit, so every sample is always in exactly one of them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._versions = VersionedTable(spark, root, schemas.VALIDATED_SAMPLES)

    def sort(self, laps: DataFrame, samples: DataFrame) -> None:
        """Validate staged samples and write each, with its verdict, to the clean or quarantine partition."""
        target_table = when(col("verdict") == validation.ACCEPTED, CLEAN).otherwise(
            QUARANTINE
        )
        validated_samples = validation.validate_samples(laps, samples).withColumn(
            "table", target_table
        )
        self._versions.write(validated_samples, folders=["table"])

    def clean(self) -> DataFrame:
        """Return the samples of accepted laps."""
        return self._read(CLEAN).drop("verdict")

    def quarantine(self) -> DataFrame:
        """Return the quarantined samples, with the rejection reason in ``verdict``."""
        return self._read(QUARANTINE)

    def verdicts(self) -> DataFrame:
        """Return one row per stored lap, with its sample count and verdict."""
        return (
            self._versions.read()
            .where(col("verdict") != validation.MISSING_KEY)
            .groupBy(*LAP_KEY, "verdict")
            .agg(count("*").alias("sample_rows"))
            .select(*LAP_KEY, "sample_rows", "verdict")
        )

    def _read(self, table: str) -> DataFrame:
        return self._versions.read().where(col("table") == table).drop("table")

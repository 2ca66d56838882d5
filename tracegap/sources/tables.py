"""Readers for input tables stored as ``<name>.parquet`` in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tracegap.sources import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from a file are read as null."""
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, appending any extra columns found in the files."""
    path = f"{data_dir}/{name}.parquet"
    inferred_schema = spark.read.option("mergeSchema", True).parquet(path).schema
    return spark.read.schema(
        extend_schema(schemas.INPUT_TABLES[name], inferred_schema)
    ).parquet(path)


def extend_schema(declared: StructType, inferred: StructType) -> StructType:
    """Return the declared fields followed by any fields that appear only in ``inferred``."""
    return StructType(
        [*declared, *[field for field in inferred if field.name not in declared.names]]
    )


@dataclass(frozen=True)
class Feed:
    """The timing provider's source tables: downloads and their laps and samples."""

    downloads: DataFrame
    laps: DataFrame
    samples: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, *, all_channels: bool = False
    ) -> "Feed":
        """Read the three provider tables, keeping lap columns that the provider has added.

        ``all_channels`` also keeps added sample columns, which requires reading the schema of
        every sample file.
        """
        read_samples = read_open_table if all_channels else read_table
        return cls(
            read_table(spark, data_dir, "downloads"),
            read_open_table(spark, data_dir, "feed_laps"),
            read_samples(spark, data_dir, "feed_samples"),
        )

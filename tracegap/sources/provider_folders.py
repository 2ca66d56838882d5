"""Read session folders written by a single-machine pandas downloader so they can be imported.

These files use the provider's column names (``LapTime_seconds``, ``nGear``), and their schemas vary
from file to file: nanosecond timestamps, missing channels stored as floats, and null-typed columns
for flags that were never set. Spark's Parquet reader requires one type per column, so each task
decodes its files with Arrow instead. Each file holds one session and originally fit in the memory
of a single machine.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnotnull, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from tracegap.keys import SESSION_KEY
from tracegap.operators.columns import union_all
from tracegap.sources import schemas, session_table, task_files
from tracegap.sources.scratch import materialize

SCHEMAS_BY_KIND = {"laps": schemas.LANDED_LAPS, "telemetry": schemas.TELEMETRY}
# One row per file. The content is null if the file is known to be missing.
FILES_SCHEMA = StructType(
    schemas.SESSION_FIELDS + schemas.fields(kind=schemas.STRING, content=schemas.BINARY)
)

# Maps our column names to the provider's where they differ by more than case and underscores.
COLUMN_ALIASES = {"driver_code": "driver", "track_position": "position"}


def read_files_from_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read the files under ``<root>/<kind>/season=/round=/session=`` as ``FILES_SCHEMA`` rows.

    Zero-byte files are included. Executors list the directories eagerly and read the files lazily.
    No paths are collected to the driver.
    """

    def read_files_of_kind(kind: str) -> DataFrame:
        kind_root = f"{root}/{kind}"
        patterns = [*session_table.PARTITION_PATTERNS, "*.parquet"]
        listing_df = materialize(task_files.list_tree(spark, kind_root, patterns))
        return task_files.read_file_contents(
            listing_df.where(isnotnull("size")), kind_root
        ).select(
            *session_table.parse_session_key("path"), lit(kind).alias("kind"), "content"
        )

    return union_all(map(read_files_of_kind, SCHEMAS_BY_KIND))


def read_files_from_table(folders: DataFrame) -> DataFrame:
    """Unpivot each session's latest ``PROVIDER_FOLDERS`` record into ``FILES_SCHEMA`` rows.

    Even tiny files have a fixed decoding cost, so the rows are repartitioned across all cores.
    """
    latest_ids_df = folders.groupBy(*SESSION_KEY).agg(
        F.max("folder_id").alias("folder_id")
    )
    content_cols = [col(f"{kind}_file").alias(kind) for kind in SCHEMAS_BY_KIND]
    return (
        folders.join(
            materialize(latest_ids_df.select("folder_id")), "folder_id", "left_semi"
        )
        .repartition(folders.sparkSession.sparkContext.defaultParallelism, *SESSION_KEY)
        .unpivot(SESSION_KEY, content_cols, "kind", "content")
    )


def inspect_files(files_df: DataFrame) -> DataFrame:
    """Return each file's session key and ``kind``, with its row count (``rows``) or read ``error``."""
    arrow_schemas = {
        kind: to_arrow_schema(schema) for kind, schema in SCHEMAS_BY_KIND.items()
    }
    result_type = StructType(schemas.fields(rows=schemas.LONG, error=schemas.STRING))
    arrow_result_type = to_arrow_type(result_type)

    def inspect_file(kind: pa.Scalar, content: pa.Scalar) -> tuple[int, str | None]:
        try:
            return _decode(content, {}, arrow_schemas[kind.as_py()]).num_rows, None
        except (pa.ArrowException, OSError) as error:
            return 0, str(error)

    @arrow_udf(result_type)
    def inspect_batch(kinds: pa.Array, contents: pa.Array) -> pa.Array:
        return pa.array(map(inspect_file, kinds, contents), arrow_result_type)

    inspected_df = files_df.withColumn("found", inspect_batch("kind", "content"))
    return inspected_df.select(*SESSION_KEY, "kind", "found.*")


def decode_files(files_df: DataFrame, kind: str) -> DataFrame:
    """Decode the files of one ``kind`` into the raw table's schema. The files must be readable."""
    target_schema = to_arrow_schema(SCHEMAS_BY_KIND[kind])

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for session_key, content in zip(
                batch.select(SESSION_KEY).to_pylist(), batch["content"]
            ):
                yield from _decode(content, session_key, target_schema).to_batches()

    return files_df.where(col("kind") == kind).mapInArrow(
        decode_batches, SCHEMAS_BY_KIND[kind]
    )


def _normalize_column_name(name: str) -> str:
    return name.replace("_", "").lower()


def _decode(
    content: pa.Scalar, session_key: dict, target_schema: pa.Schema
) -> pa.Table:
    if not content.is_valid:
        return target_schema.empty_table()
    table = pq.ParquetFile(pa.BufferReader(content.as_buffer())).read(use_threads=False)
    columns = dict(zip(map(_normalize_column_name, table.column_names), table.columns))
    columns |= {
        _normalize_column_name(key): pa.repeat(value, table.num_rows)
        for key, value in session_key.items()
    }

    def cast_column(field: pa.Field) -> pa.ChunkedArray:
        values = columns.get(
            COLUMN_ALIASES.get(field.name, _normalize_column_name(field.name)),
            pa.nulls(table.num_rows),
        )
        if pa.types.is_floating(values.type):
            values = pc.if_else(pc.is_nan(values), None, values)
        if values.null_count == len(values):
            return pa.nulls(len(values), field.type)
        if pa.types.is_timestamp(values.type):
            values = pc.floor_temporal(values, unit="microsecond")
        return values.cast(field.type)

    return pa.table(
        [cast_column(field) for field in target_schema], schema=target_schema
    )

"""Inspect a table's file layout and sort order without shuffling its rows.

Tasks list the files and read only the sort columns, one batch at a time. Each file produces one
summary row, and only these summaries are compared within a session.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, isnull, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tracegap.keys import SESSION_KEY
from tracegap.operators import running
from tracegap.operators.series import Series
from tracegap.sources.scratch import materialize
from tracegap.sources.session_table import SessionTable, parse_session_key
from tracegap.sources.task_files import repartition_by_path, resolve_arrow_uri


def inspect_session_layout(
    table: SessionTable, sessions: DataFrame | None = None
) -> DataFrame:
    """Return ``files``, ``rows`` and the ``largest_file`` row count for each session partition.

    ``in_order`` is true if the rows are sorted (nulls last) across all files, read in name order.
    Missing columns are treated as null, and empty files do not affect the ordering.
    """
    summaries = materialize(_read_file_summaries(table, sessions))
    with_previous_key = Series.of(summaries, SESSION_KEY, ["path"]).running(
        before=running.last_before("last")
    )
    follows_previous = isnull("before") | (
        _nulls_last_sort_key(table, "before") <= _nulls_last_sort_key(table, "first")
    )
    return (
        with_previous_key.rows()
        .groupBy(*SESSION_KEY)
        .agg(
            count("*").alias("files"),
            F.sum("rows").alias("rows"),
            F.max("rows").alias("largest_file"),
            bool_and(col("in_order") & follows_previous).alias("in_order"),
        )
    )


def _read_file_summaries(table: SessionTable, sessions: DataFrame | None) -> DataFrame:
    key_schema = StructType(
        [StructField(name, table.schema[name].dataType) for name in table.order]
    )
    schema = StructType.fromDDL("path string, rows long, in_order boolean")
    schema = schema.add("first", key_schema).add("last", key_schema)
    summarize = partial(
        _summarize_files,
        resolve_arrow_uri(table.spark, table.root),
        to_arrow_schema(schema),
    )
    summaries = repartition_by_path(table.files(sessions)).mapInArrow(summarize, schema)
    return summaries.select(*parse_session_key("path"), "*")


def _nulls_last_sort_key(table: SessionTable, key_col: str) -> Column:
    values = [col(key_col)[name] for name in table.order]
    parts = [part for value in values for part in (value.isNull(), value)]
    return struct(*[part.alias(f"part_{index}") for index, part in enumerate(parts)])


def _summarize_files(
    uri: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    key_schema = pa.schema(schema.field("first").type)
    for batch in batches:
        summaries = []
        for path in batch["path"].to_pylist():
            with pq.ParquetFile(f"{root}/{path}", filesystem=fs) as file:
                summaries.append({"path": path, **_summarize_file(file, key_schema)})
        yield pa.RecordBatch.from_pylist(summaries, schema)


def _summarize_file(file: pq.ParquetFile, key_schema: pa.Schema) -> dict:
    summary = {"rows": file.metadata.num_rows, "in_order": True}
    last_key = key_schema.empty_table()
    for keys in _iter_key_batches(file, key_schema):
        keys = pa.concat_tables([last_key, keys])
        # Arrow's sort is stable and puts nulls last, so sorted input gives the identity permutation.
        sort_indices = pc.sort_indices(
            keys, [(name, "ascending") for name in key_schema.names]
        )
        summary["in_order"] &= np.array_equal(sort_indices, np.arange(len(keys)))
        last_key = keys.slice(len(keys) - 1)
        summary.setdefault("first", keys.slice(0, 1).to_pylist()[0])
        summary["last"] = last_key.to_pylist()[0]
    return summary


def _iter_key_batches(
    file: pq.ParquetFile, key_schema: pa.Schema
) -> Iterator[pa.Table]:
    present_cols = [
        name for name in key_schema.names if name in file.schema_arrow.names
    ]
    for batch in filter(
        len, file.iter_batches(columns=present_cols, use_threads=False)
    ):
        columns = [
            batch[name] if name in present_cols else pa.nulls(len(batch))
            for name in key_schema.names
        ]
        yield pa.table(columns, key_schema.names).cast(key_schema)

"""Helpers for applying NumPy kernels to each document in an Arrow batch."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh64_intdigest

# Matches Spark's xxhash64 seed, so hashes computed here can be reproduced in SQL.
HASH_SEED = 42


def apply_per_document(
    kernel: Callable, result_type: str, *columns: Column | str
) -> Column:
    """Apply ``kernel`` to the given columns of each row using an Arrow UDF.

    Rows are converted to Python one at a time, so a task needs memory for one batch plus the
    intermediate arrays of its longest document.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*batch: pa.Array) -> pa.Array:
        results = [kernel(*[value.as_py() for value in row]) for row in zip(*batch)]
        return pa.array(results, arrow_type)

    return arrow_udf(process_batch, spark_type)(*columns)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by a numeric key into tables of ``batch_size`` rows.

    Each table is extended to the end of its last group, so groups are never split.
    """
    buffered = None
    for batch in batches:
        buffered = (
            pa.table(batch)
            if buffered is None
            else pa.concat_tables([buffered, pa.table(batch)])
        )
        keys = buffered[key].to_numpy()
        while len(keys) > batch_size and (
            end := keys.searchsorted(keys[batch_size - 1], "right")
        ) < len(keys):
            yield buffered.slice(0, end)
            buffered, keys = buffered.slice(end), keys[end:]
    if buffered:
        yield buffered


def word_offsets(text: bytes) -> np.ndarray:
    """Return the word start offsets of a single-spaced text, plus a ``len(text) + 1`` sentinel."""
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
    return np.concatenate(([0], spaces + 1, [len(text) + 1]))


def shingle_hashes(text: bytes, length: int) -> np.ndarray:
    """Return the XXH64 hash of each ``length``-word shingle of a single-spaced text, as int64."""
    offsets = word_offsets(text)
    bounds = zip(offsets.tolist(), (offsets[length:] - 1).tolist())
    hashes = [xxh64_intdigest(text[start:end], HASH_SEED) for start, end in bounds]
    return np.array(hashes, np.uint64).view(np.int64)


def code_point_offsets(text: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by any half-open span. Spans may exceed ``size``."""
    deltas = (
        np.bincount(starts, minlength=size)[:size]
        - np.bincount(ends, minlength=size)[:size]
    )
    return np.cumsum(deltas) > 0

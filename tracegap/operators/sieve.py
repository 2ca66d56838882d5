"""A Bloom filter built from plain joins, used to drop non-matching rows before a shuffle.

The filter is a table of *blocks* of eight 64-bit words. Each key sets one bit in each word of one
block, so building the filter is an aggregation and probing it is a broadcast join.

``join_with_prefilter`` is the usual entry point. It sizes the filter from the key count, so the
false positive rate is the same for a thousand keys as for a billion.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    expr,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from tracegap.operators.columns import union_all
from tracegap.operators.skew import fits_broadcast, join_by_group
from tracegap.sources.scratch import materialize

WORDS_PER_BLOCK = 8
# At this load the false positive rate is about 0.1%, and each key costs three bytes.
KEYS_PER_BLOCK = 32

# Default filter size when the key count is unknown. Suitable for up to eight million keys.
FILTER_BLOCKS = 1 << 18

# Spark config for the maximum keys per filter. The default caps the broadcast at 200 MB.
MAX_FILTER_KEYS_SETTING = "spark.tracegap.sieve.maxKeys"
DEFAULT_MAX_FILTER_KEYS = 1 << 26
# At this multiple of its capacity, a filter still rejects two thirds of non-matching rows.
MAX_OVERLOAD_FACTOR = 4


def join_with_prefilter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a selective inner or semi join, shuffling almost none of the unmatched ``rows``.

    ``lookup_df`` is materialized eagerly so that its size is known before the join is planned.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return join_by_group(rows, broadcast(lookup_df), keys, how)
    return join_by_group(
        bloom_prefilter(rows, lookup_df.select(*keys)), lookup_df, keys, how
    )


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter ``rows`` ahead of an exact join on all columns of ``keys_df``.

    ``keys_df`` should be materialized. If the keys exceed the capacity of one filter, they are
    split into ranges that are processed sequentially, each with its own filter and scan. The range
    predicate is pushed down, so a table stored roughly in key order is still read only about once.
    """
    count = keys_df.count()
    max_keys = _get_max_filter_keys(keys_df)
    if count <= max_keys:
        return Sieve.sized_for(keys_df, count).possible(rows, keys_df.columns)
    return union_all(
        materialize(
            Sieve.sized_for(keys_df.where(in_range), max_keys).possible(
                rows.where(in_range), keys_df.columns
            )
        )
        for in_range in _build_key_range_predicates(keys_df, ceil(count / max_keys))
    )


def bloom_prefilter_single_pass(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter ``rows`` like ``bloom_prefilter``, but with a single filter and a single scan.

    Use this for keys such as hashes, where every key range would need a full scan. If even the
    largest filter would reject too few rows to be worthwhile, ``rows`` is returned unfiltered.
    """
    count = keys_df.count()
    max_keys = _get_max_filter_keys(keys_df)
    if count > MAX_OVERLOAD_FACTOR * max_keys:
        return rows
    return Sieve.sized_for(keys_df, min(count, max_keys)).possible(
        rows, keys_df.columns
    )


class Sieve:
    """A blocked Bloom filter that tests rows for membership in ``keys_df`` without a shuffle.

    There are false positives but no false negatives, so an exact join must follow and gives the
    same result as without the filter. The broadcast has at most ``blocks`` rows, and exceeding its
    capacity only raises the false positive rate. Key matching is null-safe.
    """

    def __init__(self, keys_df: DataFrame, blocks: int = FILTER_BLOCKS) -> None:
        self._blocks = blocks
        self._types = [field.dataType for field in keys_df.schema]
        block, masks = self._place("digest")
        self._filter = (
            keys_df.select(self._digest(keys_df.columns).alias("digest"))
            .groupBy(block.alias("_sieve_block"))
            .agg(
                *[
                    bit_or(mask).alias(f"_sieve_word_{word}")
                    for word, mask in enumerate(masks)
                ]
            )
        )

    @classmethod
    def sized_for(cls, keys_df: DataFrame, count: int) -> "Sieve":
        """Build a filter with capacity for ``count`` keys."""
        return cls(keys_df, max(ceil(count / KEYS_PER_BLOCK), 1))

    def possible(self, rows: DataFrame, on: Sequence[Column | str]) -> DataFrame:
        """Return all rows whose ``on`` values match a key, plus any false positives."""
        return self._join(rows, on, "left_semi")

    def impossible(self, rows: DataFrame, on: Sequence[Column | str]) -> DataFrame:
        """Return the complement of ``possible``: rows that definitely match no key."""
        return self._join(rows, on, "left_anti")

    def _join(self, rows: DataFrame, on: Sequence[Column | str], how: str) -> DataFrame:
        digest = "_digest".ljust(max(map(len, rows.columns)) + 1, "_")
        block, masks = self._place(digest)
        filter_block, *words = (self._filter[name] for name in self._filter.columns)
        all_bits_set = reduce(
            and_, [word.bitwiseAND(mask) != 0 for word, mask in zip(words, masks)]
        )
        return (
            rows.withColumn(digest, self._digest(on))
            .join(broadcast(self._filter), (filter_block == block) & all_bits_set, how)
            .drop(digest)
        )

    def _digest(self, key: Sequence[Column | str]) -> Column:
        # Cast first: equal values only produce the same hash if they have the same type.
        key_cols = [F.col(col) if isinstance(col, str) else col for col in key]
        return xxhash64(
            *[col.try_cast(dtype) for col, dtype in zip(key_cols, self._types)]
        )

    def _place(self, digest: str) -> tuple[Column, list[Column]]:
        """Return a key's block index and one bit mask per word, each chosen by six digest bits."""
        offsets = [
            f"int(shiftright({digest}, {6 * word}) & 63)"
            for word in range(WORDS_PER_BLOCK)
        ]
        masks = [expr(f"shiftleft(1L, {offset})") for offset in offsets]
        return pmod(xxhash64(digest), lit(self._blocks)), masks


def _get_max_filter_keys(keys_df: DataFrame) -> int:
    return int(
        keys_df.sparkSession.conf.get(
            MAX_FILTER_KEYS_SETTING, str(DEFAULT_MAX_FILTER_KEYS)
        )
    )


def _build_key_range_predicates(keys_df: DataFrame, count: int) -> list[Column]:
    """Build range predicates that cover the whole key space and split ``keys_df`` about evenly."""
    key = struct(*keys_df.columns)
    lower_bounds_df = (
        keys_df.repartitionByRange(count, key)
        .groupBy(spark_partition_id())
        .agg(F.min(key).alias("first"))
        .orderBy("first")
        .select("first.*")
    )
    below_bounds = [
        _sorts_before(keys_df, bound) for bound in lower_bounds_df.collect()[1:]
    ]
    return [
        ~low & high for low, high in pairwise([lit(False), *below_bounds, lit(True)])
    ]


def _sorts_before(keys_df: DataFrame, boundary: Sequence) -> Column:
    """Build a pushdown-friendly predicate for keys that sort before ``boundary``, nulls first."""
    is_before = lit(False)
    for field, value in reversed(list(zip(keys_df.schema, boundary))):
        column = F.col(field.name)
        if value is None:
            is_before = column.isNull() & is_before
        else:
            bound = lit(value).cast(field.dataType)
            is_before = (
                column.isNull() | (column < bound) | ((column == bound) & is_before)
            )
    return is_before

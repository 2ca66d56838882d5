"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    try_element_at,
    when,
    xxhash64,
)

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column | str) -> Column:
    """Split a text into words. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def utf8(text: Column | str) -> Column:
    """Return the UTF-8 bytes of a text. Null text yields empty bytes."""
    return coalesce(text, lit("")).cast("binary")


def uniform(*seeds: Column | str) -> Column:
    """Hash the seeds to a pseudo-random number in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""

    def search_step(count: Column, exponent: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), exponent)
        return when(
            try_element_at(sorted_array, candidate) <= value, candidate
        ).otherwise(count)

    exponents = sequence(log2(size(sorted_array) + 1).cast("int"), lit(0))
    return aggregate(exponents, lit(0), search_step)

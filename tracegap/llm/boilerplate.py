"""Dropping the lines that a site repeats on many of its pages, with built-in functions only.

A line is judged against its own host, so a menu goes while a sentence that is common across the
web stays. Only hashes of lines are counted, and counts are combined before the shuffle. A host's
boilerplate then fits one row however many pages the host has: at most ``1 / ratio`` times the
lines of its average page can be that frequent. Each page is rewritten in place from that row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    get,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    split,
    transform,
    xxhash64,
)

from tracegap.llm.expressions import count_at_most
from tracegap.llm.frames import lookup_join, unique_column_name, store
from tracegap.operators.skew import join_by_group

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?+(\[[^\]/]+\]|[^:/?#\s]+)"
)


def extract_host(url: Column | str) -> Column:
    """The lower-case host of a URL, without user or port; null if it has none."""
    host = get(regexp_extract_all(url, lit(_HOST_PATTERN)), 0)
    return lower(btrim(host, lit("[]")))


def drop_boilerplate(
    pages: DataFrame, *, ratio: float = 0.1, min_pages: int = 3
) -> DataFrame:
    """Remove from ``text`` the lines on more than ``ratio`` of the pages of its ``url``'s host.

    A line must also be on ``min_pages`` pages, or a small site would lose everything. Lines end at
    a line feed and are compared without the blanks around them. Adds ``host``, ``n_lines`` and
    ``n_dropped``; the lines that stay keep their order and spelling.

    Every row counts as a page, and once for a line however often it has it. Blank lines always
    stay. Null texts stay null, have no lines and count towards their host's total. Pages without
    a host belong to no site and stay whole. A line at exactly ``ratio`` stays. A long page takes
    a few times its size in memory.
    """
    if not 0 < ratio <= 1:
        raise ValueError("ratio must be above 0 and at most 1")
    hosted = pages.withColumn("host", extract_host("url"))
    site, lines, kept = (
        unique_column_name(hosted, name) for name in ("site", "lines", "kept")
    )
    sites = store(_find_boilerplate_by_host(hosted, ratio, min_pages))
    boilerplate = col(site)["boilerplate"]

    def stays(line: Column) -> Column:
        return ~exists(
            array(_line_hash(line)),
            lambda key: _sorted_array_contains(boilerplate, key),
        )

    return (
        lookup_join(hosted, sites, {"host": col("host")}, site)
        .withColumn(lines, split("text", "\n"))
        .withColumn(kept, F.filter(lines, stays))
        .withColumns(
            {
                "text": array_join(kept, "\n"),
                "n_lines": _count(col(lines)),
                "n_dropped": _count(col(lines)) - _count(col(kept)),
            }
        )
        .drop(site, lines, kept)
    )


def _find_boilerplate_by_host(
    hosted: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    on_a_site = hosted.where(isnotnull("host"))
    distinct_lines = array_distinct(transform(split("text", "\n"), _line_hash))
    recurring = (
        on_a_site.select("host", explode(distinct_lines).alias("line"))
        .where(col("line") != _line_hash(lit("")))
        .groupBy("host", "line")
        .agg(count("*").alias("pages_with_line"))
        .where(col("pages_with_line") >= min_pages)
    )
    totals = on_a_site.groupBy("host").agg(count("*").alias("pages"))
    return (
        join_by_group(recurring, totals, ["host"])
        .where(col("pages_with_line") / col("pages") > ratio)
        .groupBy("host")
        .agg(sort_array(collect_list("line")).alias("boilerplate"))
    )


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(" \t\r")))


def _sorted_array_contains(ascending: Column, value: Column) -> Column:
    return get(ascending, count_at_most(ascending, value) - 1).eqNullSafe(value)


def _count(lines: Column) -> Column:
    return coalesce(array_size(lines), lit(0)).cast("long")

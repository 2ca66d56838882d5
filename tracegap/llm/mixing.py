"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are summed per source and a budget is allocated to the sources by weight. A source's sampling
rate is its target divided by its size. Each document is emitted ``floor(rate)`` times, plus once
more with probability equal to the fractional part. The random draw is a hash of the document id, so
results are deterministic across reruns, retries and partitionings. Documents are never grouped by
source or collected to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from tracegap.llm.expressions import uniform, words
from tracegap.llm.frames import lookup_join, unique_column_name, store
from tracegap.operators import running
from tracegap.operators.series import Series


def assign_round_robin_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``source`` and ``weight``, assigned round-robin in code point order, nulls last."""
    sources = store(documents.select("source", lit(0).alias("corpus")).distinct())
    numbered = (
        Series.of(sources, ["corpus"], ["source"])
        .running(place=running.row_number())
        .rows()
    )
    weight_index = ((col("place") - 1) % len(weight_cycle)).cast("int")
    return numbered.select(
        "source", get(lit(list(weight_cycle)), weight_index).alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_rate: int = 4,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add per-document ``size`` and ``copies``, and per-source ``source_size``, ``target``, ``rate``.

    ``weights`` has ``source`` and ``weight`` columns. The mix targets ``budget`` times the corpus
    size, measured in words unless ``size`` gives another measure, such as a token count column.
    Each source's rate is capped at ``max_rate``; its unused budget is redistributed to the others.

    A null source is treated as its own source, and a null text or size counts as 0. A source with
    zero size or no positive weight gets no copies; duplicate weights are summed. Rows with the same
    source and id share a random draw, and rows with a null id seed the draw with their size.
    """
    if budget < 0 or max_rate < 1:
        raise ValueError("budget must not be negative, and max_rate must be at least 1")
    size = coalesce(F.size(words("text")) if size is None else size, lit(0)).cast(
        "long"
    )
    sized_docs = documents.withColumn("size", size)
    source_stats_col = unique_column_name(sized_docs, "source")
    join_keys = {"source": col("source")}
    joined = lookup_join(
        sized_docs,
        _compute_targets(sized_docs, weights, budget, max_rate),
        join_keys,
        source_stats_col,
    )

    rate = col(source_stats_col)["rate"]
    random_draw = uniform(lit(seed), "source", "doc_id", when(isnull("doc_id"), size))
    copies = floor(rate) + (random_draw < rate - floor(rate)).cast("long")
    source_columns = {
        name: col(source_stats_col)[name] for name in ("source_size", "target", "rate")
    }
    return joined.withColumns({**source_columns, "copies": copies.cast("int")}).drop(
        source_stats_col
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each ``plan_mix`` row ``copies`` times, adding a zero-based ``copy`` index."""
    copy_indices = sequence(lit(0), col("copies") - 1)
    return plan.where(col("copies") > 0).withColumn("copy", explode(copy_indices))


def _compute_targets(
    sized_docs: DataFrame, weights: DataFrame, budget: float, max_rate: int
) -> DataFrame:
    clamped_weight = greatest(col("weight").cast("double"), lit(0.0))
    sources = store(
        sized_docs.select("source", "size", lit(0.0).alias("weight"))
        .unionByName(
            weights.select(
                "source", lit(0).alias("size"), clamped_weight.alias("weight")
            )
        )
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
    )
    size_cap = col("source_size").cast("double") * max_rate
    target = least(
        size_cap, col("weight") * _solve_water_filling_level(sources, size_cap, budget)
    )
    return sources.withColumn(
        "target", when(col("weight") > 0, target).otherwise(0.0)
    ).withColumn("rate", coalesce(try_divide("target", "source_size"), lit(0.0)))


def _solve_water_filling_level(
    sources: DataFrame, size_cap: Column, budget: float
) -> float:
    """Return the target size per unit of weight at which the capped sources fill the budget.

    Each iteration redistributes the budget left over by the sources that have reached their cap.
    The level never decreases, and it has converged once no additional source reaches its cap.
    """
    level, capped_count = 0.0, None
    while True:
        is_capped = size_cap <= col("weight") * level
        stats = sources.agg(
            count_if(is_capped).alias("full_sources"),
            (
                F.sum("source_size") * budget - F.sum(size_cap * is_capped.cast("int"))
            ).alias("left"),
            F.sum(when(~is_capped, col("weight"))).alias("open_weight"),
        ).first()
        if not stats.open_weight:
            return math.inf
        if stats.full_sources == capped_count:
            return level
        level = max(level, stats.left / stats.open_weight)
        capped_count = stats.full_sources

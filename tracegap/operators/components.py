"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
takes a logarithmic number of steps even on long chains and never increases the number of edges.
The neighbours of a high-degree node are only aggregated and joined, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from tracegap.operators.skew import with_group_totals
from tracegap.sources.scratch import materialize


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node in its component. Roots have no row."""
    current_edges = materialize(
        edges.where(col(src) != col(dst))
        .select(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
        .distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = array(
        struct(col("node").alias("centre"), col("root").alias("neighbour")),
        struct(col("root").alias("centre"), col("node").alias("neighbour")),
    )
    return edges.select(inline(both_directions))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(
            count("*").alias("degree"),
            bool_or(col("neighbour") < col("centre")).alias("has_smaller"),
        )
        .where(col("has_smaller") & (col("degree") > 1))
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        with_group_totals(
            _symmetrize_edges(edges), ["centre"], least=F.min("neighbour")
        )
        .where(col("neighbour") > col("centre"))
        .select(col("neighbour").alias("node"), least("least", "centre").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        with_group_totals(edges, ["node"], least=F.min("root"))
        .select(source_node.alias("node"), col("least").alias("root"))
        .distinct()
    )

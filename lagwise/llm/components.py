"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Each step is a pre-aggregated minimum followed by a join that adaptive query execution (AQE) can split, so no
single task collects all neighbours of a high-degree node. Edges are materialized after each pair of steps
to truncate the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, struct, when

from lagwise.llm.corpus import broadcast_if_small
from lagwise.sources.storage import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own.

    Each input edge must point from a ``node`` to a smaller ``root``.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = array(
        struct("node", "root"),
        struct(col("root").alias("node"), col("node").alias("root")),
    )
    return edges.select(inline(both_directions))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has exactly one neighbour."""
    neighbour_bounds = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("root").alias("least"), F.max("root").alias("most"))
    )
    return (
        neighbour_bounds.filter(
            (col("least") < col("node")) & (col("least") != col("most"))
        ).count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood.

    The minima are materialized because AQE cannot split a skewed join that reads directly from an aggregate.
    """
    min_neighbours = materialize(
        edges.groupBy(col("node").alias("root")).agg(F.min("root").alias("least"))
    )
    joined = edges.join(broadcast_if_small(min_neighbours, 64), "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = edges.join(edges.groupBy("node").agg(F.min("root").alias("least")), "node")
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("least").alias("root")).distinct()

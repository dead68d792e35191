"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., *Connected Components in MapReduce and Beyond*, 2014. The number of iterations grows with the
logarithm of the longest path. A node's neighbours are only ever aggregated to their minimum, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.operators.joins import join_null_safe
from aquifold.workspace import materialize_with_metric, materialize

# Edges only ever move to smaller nodes or merge, so an unchanged checksum means the algorithm has converged.
_CONVERGENCE_CHECKSUM_SQL = "array(count(*), sum(cast(node AS decimal(28, 0))), sum(cast(other AS decimal(28, 0))))"


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.expr("min(least(node, other)) AS smallest")
    )
    return join_null_safe(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    return (
        _with_min_neighbour(symmetric_edges)
        .where("other > node")
        .selectExpr("other AS node", "smallest AS other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        _with_min_neighbour(edges)
        .selectExpr("IF(other = smallest, node, other) AS node", "smallest AS other")
        .distinct()
    )


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Map each connected ``node`` to the smallest node in its ``component``. The smallest node itself gets no row."""
    oriented_edges = edges.selectExpr(
        f"greatest({left}, {right}) AS node", f"least({left}, {right}) AS other"
    )
    edges, checksum = materialize_with_metric(
        materialize,
        oriented_edges.where("node > other").distinct(),
        _CONVERGENCE_CHECKSUM_SQL,
    )
    previous_checksum = None
    while checksum != previous_checksum and checksum[0]:
        previous_checksum = checksum
        edges, checksum = materialize_with_metric(
            materialize, _small_star(_large_star(edges)), _CONVERGENCE_CHECKSUM_SQL
        )
    return edges.withColumnRenamed("other", "component")

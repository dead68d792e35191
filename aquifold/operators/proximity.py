"""Exact single-linkage clustering of points by distance, avoiding all-pairs comparisons in dense areas.

Grid cells are small enough that all points in a cell are linked, so each cell is a single graph node. Neighbouring
cells are compared by their bounding boxes, which are entirely within the radius, entirely outside it, or
undecided. Only undecided boxes are split and compared again, until a link is found or ruled out.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.operators.components import connected_components
from aquifold.operators.joins import join_null_safe, join_dimension, anti_join_null_safe
from aquifold.operators.sets import union_all
from aquifold.workspace import materialize_with_metric, materialize

# Boxes with at most this many positions are split into individual positions, larger ones into quadrants.
_MAX_LEAF_POSITIONS = 16
# Only half of the offsets within two cells, so that each pair of cells is compared once.
_NEIGHBOUR_OFFSETS = [
    (east, north)
    for east in range(3)
    for north in range(-2, 3)
    if (east, north) > (0, 0)
]
_BOUNDING_BOX_SQL = "struct(path, count(*) AS positions, min(x) AS x1, max(x) AS x2, min(y) AS y1, max(y) AS y2) AS box"
_MIN_DISTANCE_SQL = "hypot(greatest(a.x1 - b.x2, b.x1 - a.x2, 0), greatest(a.y1 - b.y2, b.y1 - a.y2, 0))"
_MAX_DISTANCE_SQL = (
    "hypot(greatest(a.x2 - b.x1, b.x2 - a.x1), greatest(a.y2 - b.y1, b.y2 - a.y1))"
)
_NODE_PAIR_COLUMNS = ("a_node", "b_node")


def cluster_by_distance(
    points: DataFrame,
    id_column: str,
    x: str,
    y: str,
    radius: float,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Cluster points by distance, adding ``group_id``, the smallest id in the cluster, and ``group_size``.

    Points with equal ``keys`` are linked when at most ``radius`` apart, and each connected component is a
    cluster. Points with missing coordinates are dropped.
    """
    cell_size = 0.999 * radius / math.sqrt(2)
    cell = F.struct(
        *keys,
        F.floor(F.col(x) / cell_size).alias("east"),
        F.floor(F.col(y) / cell_size).alias("north"),
    )
    gridded_points = points.dropna(subset=[x, y]).withColumn("cell", cell)
    positions = materialize(
        gridded_points.groupBy("cell", F.col(x).alias("x"), F.col(y).alias("y"))
        .agg(F.min(id_column).alias("position"), F.count("*").alias("points"))
        .withColumn("path", F.to_json("cell"))
    )
    cells = positions.groupBy("cell", "path").agg(
        F.min("position").alias("node"),
        F.sum("points").alias("points"),
        F.expr(_BOUNDING_BOX_SQL),
    )
    components = connected_components(
        _find_cell_links(cells, positions, radius), *_NODE_PAIR_COLUMNS
    )
    clustered_cells = materialize(
        cells.join(components, "node", "left").selectExpr(
            "cell", "points", "coalesce(component, node) AS group_id"
        )
    )
    cluster_sizes = clustered_cells.groupBy("group_id").agg(
        F.sum("points").alias("group_size")
    )
    cluster_lookup = join_null_safe(clustered_cells, cluster_sizes, ["group_id"])
    return gridded_points.join(cluster_lookup, "cell").select(
        *points.columns, "group_id", "group_size"
    )


def _find_cell_links(
    cells: DataFrame, positions: DataFrame, radius: float
) -> DataFrame:
    """Return the pairs of cells whose closest points are at most ``radius`` apart."""
    pairs = _join_neighbouring_cells(cells)
    links = []
    while True:
        candidates = pairs.where(f"{_MIN_DISTANCE_SQL} <= {radius}D").withColumn(
            "linked", F.expr(f"{_MAX_DISTANCE_SQL} <= {radius}D")
        )
        candidates, undecided_count = materialize_with_metric(
            materialize, candidates, "count_if(NOT linked)"
        )
        links.append(candidates.where("linked").select(*_NODE_PAIR_COLUMNS))
        if not undecided_count:
            return union_all(*links)
        pairs, positions = _split_boxes(
            anti_join_null_safe(
                candidates.where("NOT linked"), links[-1], _NODE_PAIR_COLUMNS
            ),
            positions,
        )


def _join_neighbouring_cells(cells: DataFrame) -> DataFrame:
    offsets_sql = ", ".join(f"{east}, {north}" for east, north in _NEIGHBOUR_OFFSETS)
    neighbour = F.col("cell")
    for axis in ("east", "north"):
        neighbour = neighbour.withField(axis, F.expr(f"cell.{axis} + {axis}"))
    probe_df = cells.selectExpr(
        "*", f"stack({len(_NEIGHBOUR_OFFSETS)}, {offsets_sql}) AS (east, north)"
    ).select(
        neighbour.alias("neighbour"),
        F.col("node").alias("a_node"),
        F.col("box").alias("a"),
    )
    return join_dimension(
        probe_df,
        cells,
        {"neighbour": "cell"},
        "node AS b_node",
        "box AS b",
        how="inner",
    ).drop("neighbour")


def _split_boxes(pairs: DataFrame, positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Expand each pair of boxes into all pairs of their child boxes, and reassign positions to the child boxes."""
    boxes = pairs.selectExpr("explode(array(a, b)) AS box").distinct().select("box.*")
    quadrant_sql = "int(x - x1 > x2 - x) + 2 * int(y - y1 > y2 - y)"
    child_path_sql = f"concat(path, '/', IF(positions <= {_MAX_LEAF_POSITIONS}, position, {quadrant_sql}))"
    positions = materialize(
        positions.join(boxes, "path").selectExpr(
            "path AS parent", f"{child_path_sql} AS path", "position", "x", "y"
        )
    )
    child_boxes = positions.groupBy("parent", "path").agg(F.expr(_BOUNDING_BOX_SQL))
    pairs = pairs.selectExpr(
        *_NODE_PAIR_COLUMNS, "a.path AS a_path", "b.path AS b_path"
    )
    for side in ("a", "b"):
        pairs = join_dimension(
            pairs,
            child_boxes,
            {f"{side}_path": "parent"},
            f"box AS {side}",
            how="inner",
        )
    return pairs.drop("a_path", "b_path"), positions

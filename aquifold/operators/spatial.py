"""Planar point-in-polygon joins.

Shapes are indexed on a square grid, where each cell stores only the few edges that intersect it. Locating a
point takes one equi-join on its cell and a ray-casting test against those edges, however detailed the shapes
are. Points are never exploded or re-aggregated, and are not shuffled if the index is small enough to broadcast.

Shapes have a unique ``feature_id`` and a ``polygons`` column. Each polygon is an array of rings of
``struct<x, y>``: the exterior ring first, then any holes. Points on a boundary count as inside. An optional
``buffer`` column expands a shape's boundary by that distance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.functions.arguments import ColumnOrName
from aquifold.operators.columns import with_column_evaluated_once
from aquifold.workspace import broadcast_if_small


@dataclass(frozen=True)
class GridConfig:
    """Grid index settings: the cell size in coordinate units, and the broadcast threshold as a number of edges."""

    cell_size: float = 2_500.0
    broadcast_edges: int = 1_000_000


@dataclass(frozen=True)
class IndexedRegion:
    """A prebuilt grid index, for jobs that filter several tables against the same shapes."""

    cells: DataFrame
    grid: GridConfig

    @staticmethod
    def of(shapes: DataFrame, grid: GridConfig = GridConfig()) -> IndexedRegion:
        geometries = shapes.select(
            *(
                name
                for name in shapes.columns
                if name in ("feature_id", "polygons", "buffer")
            )
        )
        return IndexedRegion(_build_grid_index(geometries, grid), grid)

    def keep(self, points: DataFrame, x: ColumnOrName, y: ColumnOrName) -> DataFrame:
        """Return the points inside at least one shape, without duplicating rows or computing a union of the shapes."""
        return (
            _probe_grid_index(points, x, y, self.cells, "_shapes", self.grid)
            .where("size(_shapes) > 0")
            .drop("_shapes")
        )


_RING_KEY = ("shape", "buffer", "part", "ring_no")

# Split a ring into edges, closing it if necessary. Each edge is oriented so that y1 <= y2.
_EDGES_SQL = """
    zip_with(ring, concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)), (a, b) -> IF(a.y <= b.y,
        named_struct('x1', a.x, 'y1', a.y, 'x2', b.x, 'y2', b.y),
        named_struct('x1', b.x, 'y1', b.y, 'x2', a.x, 'y2', a.y)))
"""

# Test point (_x, _y) against edge e of ring r. The cross product is positive west of the edge and zero if collinear.
_CROSS_PRODUCT_SQL = "(e.x2 - e.x1) * (_y - e.y1) - (_x - e.x1) * (e.y2 - e.y1)"
_PROJECTION_FRACTION_SQL = """least(1, greatest(0, try_divide(
    (_x - e.x1) * (e.x2 - e.x1) + (_y - e.y1) * (e.y2 - e.y1), pow(e.x2 - e.x1, 2) + pow(e.y2 - e.y1, 2))))"""
_EDGE_DISTANCE_SQL = f"hypot(_x - e.x1 - {_PROJECTION_FRACTION_SQL} * (e.x2 - e.x1), _y - e.y1 - {_PROJECTION_FRACTION_SQL} * (e.y2 - e.y1))"
_ON_EDGE_SQL = f"""_x >= least(e.x1, e.x2) - r.buffer AND _x <= greatest(e.x1, e.x2) + r.buffer
    AND IF(r.buffer = 0, {_CROSS_PRODUCT_SQL} = 0, {_EDGE_DISTANCE_SQL} <= r.buffer)"""

# The point-in-ring test returns 0 outside the ring, 1 strictly inside, and 2 or 3 on its boundary.
_CROSSING_PARITY_SQL = (
    "(r.crossings + size(filter(r.exits, height -> height <= _y))) & 1"
)
_POINT_IN_RING_SQL = f"""aggregate(r.edges, {_CROSSING_PARITY_SQL}, (place, e) -> CASE
    WHEN _y < e.y1 - r.buffer OR _y > e.y2 + r.buffer THEN place
    WHEN {_ON_EDGE_SQL} THEN place | 2
    WHEN _y >= e.y1 AND _y < e.y2 AND {_CROSS_PRODUCT_SQL} > 0 THEN place ^ 1
    ELSE place END)"""
_ENCLOSING_RINGS_SQL = f"filter(_rings, r -> IF(r.hole, {_POINT_IN_RING_SQL} = 1, {_POINT_IN_RING_SQL} > 0))"
_CONTAINING_SHAPES_SQL = """array_distinct(filter(_enclosing, outline -> NOT exists(_enclosing, other ->
    other.hole AND other.part = outline.part AND other.shape.feature_id = outline.shape.feature_id)).shape)"""


def _assign_edges_to_cells(shapes: DataFrame, cell_size: str) -> DataFrame:
    """Return one row per ring edge ``e`` and cell it intersects: columns ``west`` to ``east`` of each grid row."""
    attributes = ", ".join(
        name for name in shapes.columns if name not in ("polygons", "buffer")
    )
    buffer = (
        "double(buffer) AS buffer" if "buffer" in shapes.columns else "0D AS buffer"
    )

    def interpolate_x(y: str, default_fraction: int) -> str:
        fraction = f"coalesce(try_divide({y} - e.y1, e.y2 - e.y1), {default_fraction})"
        return f"e.x1 + (e.x2 - e.x1) * least(1, greatest(0, {fraction}))"

    x_bounds = f"{interpolate_x(f'_row * {cell_size} - buffer', 0)}, {interpolate_x(f'(_row + 1) * {cell_size} + buffer', 1)}"
    # Add a small tolerance to the buffer so that floating-point rounding cannot drop a cell.
    margin = f"(buffer + {cell_size} * 1e-6)"
    west = f"floor((least({x_bounds}) - {margin}) / {cell_size})"
    east = f"floor((greatest({x_bounds}) + {margin}) / {cell_size})"
    return (
        shapes.selectExpr(
            f"struct({attributes}) AS shape",
            buffer,
            "posexplode(polygons) AS (part, rings)",
        )
        .selectExpr("shape", "buffer", "part", "posexplode(rings) AS (ring_no, ring)")
        .selectExpr(*_RING_KEY, f"explode({_EDGES_SQL}) AS e")
        .selectExpr(
            "*",
            f"explode(sequence(floor((e.y1 - buffer) / {cell_size}), floor((e.y2 + buffer) / {cell_size}))) AS _row",
        )
        .selectExpr("*", f"{west} AS west", f"{east} AS east")
        .selectExpr("*", "explode(sequence(west, east)) AS touched")
    )


def _build_grid_index(shapes: DataFrame, grid: GridConfig) -> DataFrame:
    """Return one row per cell that overlaps a shape, with the per-ring data needed to test any point in the cell.

    The index precomputes the parity of an eastward ray's ring crossings outside the cell. That parity changes
    only at the ``exits``, the y coordinates at which the cell's edges end east of it. Its initial value,
    ``crossings``, is a cumulative sum along the grid row from the east. Cells with no edges and an odd sum are
    interior. An endpoint in another grid row is assigned to the nearest of its edge's cells in the current row.
    """
    cell_size = f"{grid.cell_size}D"
    endpoints = (
        "array(named_struct('x', e.x1, 'y', e.y1), named_struct('x', e.x2, 'y', e.y2))"
    )
    endpoint_column = f"least(east, greatest(west, floor(v.x / {cell_size})))"
    is_below_cell = f"{endpoint_column} = touched AND floor(v.y / {cell_size}) < _row"
    east_to_west_window = "OVER (PARTITION BY _row, shape.feature_id, part, ring_no ORDER BY touched DESC)"
    boundary_cells = (
        _assign_edges_to_cells(shapes, cell_size)
        .repartition(shapes.sparkSession.sparkContext.defaultParallelism, "_row")
        .groupBy("_row", "touched", *_RING_KEY)
        .agg(
            F.expr("collect_list(e) AS edges"),
            F.expr(
                f"flatten(collect_list(filter({endpoints}, v -> {endpoint_column} > touched).y)) AS exits"
            ),
            F.expr(f"sum(size(filter({endpoints}, v -> {is_below_cell}))) AS own"),
        )
        .selectExpr(
            "*",
            f"sum(own) {east_to_west_window} AS summed",
            f"lead(touched) {east_to_west_window} AS next_touched",
        )
    )
    ring_struct = """struct(shape, buffer, part, ring_no > 0 AS hole,
        int(IF(_column = touched, summed - own, summed)) AS crossings,
        IF(_column = touched, exits, array()) AS exits,
        IF(_column = touched, edges, array()) AS edges)"""
    cells = (
        boundary_cells.selectExpr(
            "*",
            "explode(sequence(touched, IF(summed & 1 = 1, next_touched + 1, touched))) AS _column",
        )
        .groupBy("_row", "_column")
        .agg(F.expr(f"collect_list({ring_struct}) AS _rings"))
    )
    return broadcast_if_small(
        cells, "sum(size(_rings) + size(flatten(_rings.edges)))", grid.broadcast_edges
    )


def with_containing_shapes(
    points: DataFrame,
    x: ColumnOrName,
    y: ColumnOrName,
    shapes: DataFrame,
    output_col: str,
    grid: GridConfig = GridConfig(),
) -> DataFrame:
    """Add ``output_col``, a possibly empty array with the attributes of each shape that contains the point."""
    return _probe_grid_index(
        points, x, y, _build_grid_index(shapes, grid), output_col, grid
    )


def _probe_grid_index(
    points: DataFrame,
    x: ColumnOrName,
    y: ColumnOrName,
    cells: DataFrame,
    output_col: str,
    grid: GridConfig,
) -> DataFrame:
    null_double = F.lit(None).cast("double")
    with_coords = points.withColumns(
        {"_x": F.nanvl(x, null_double), "_y": F.nanvl(y, null_double)}
    )
    join_condition = F.expr(
        f"floor(_y / {grid.cell_size}D) = _row AND floor(_x / {grid.cell_size}D) = _column"
    )
    joined = with_coords.join(cells, join_condition, "left")
    with_rings = joined.withColumn("_enclosing", F.expr(_ENCLOSING_RINGS_SQL))
    with_shapes = with_column_evaluated_once(
        with_rings, output_col, F.expr(f"coalesce({_CONTAINING_SHAPES_SQL}, array())")
    )
    return with_shapes.drop("_x", "_y", "_row", "_column", "_rings", "_enclosing")


def spatial_join(
    points: DataFrame,
    x: ColumnOrName,
    y: ColumnOrName,
    shapes: DataFrame,
    how: str = "inner",
    grid: GridConfig = GridConfig(),
) -> DataFrame:
    """Return one row per point and containing shape. A ``left`` join also keeps unmatched points."""
    inline_fn = {"inner": F.inline, "left": F.inline_outer}[how]
    return with_containing_shapes(points, x, y, shapes, "_shapes", grid).select(
        *points.columns, inline_fn("_shapes")
    )


def filter_within_region(
    points: DataFrame,
    x: ColumnOrName,
    y: ColumnOrName,
    shapes: DataFrame,
    grid: GridConfig = GridConfig(),
) -> DataFrame:
    """Return the points inside at least one shape. Use :meth:`IndexedRegion.keep` to reuse the index across tables."""
    return IndexedRegion.of(shapes, grid).keep(points, x, y)

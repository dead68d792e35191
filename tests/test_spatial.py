"""Test point-in-polygon joins, distance clustering and connected components against brute-force implementations."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from aquifold.operators.components import connected_components
from aquifold.operators.proximity import cluster_by_distance
from aquifold.operators.spatial import (
    GridConfig,
    IndexedRegion,
    spatial_join,
    filter_within_region,
)
from tests.comparison import assert_rows_equal

SHAPES_SCHEMA = (
    "feature_id int, polygons array<array<array<struct<x double, y double>>>>"
)


def _square(low, high):
    return [(low, low), (high, low), (high, high), (low, high), (low, low)]


def _locate_point_in_ring(x: int, y: int, ring) -> str:
    """Classify a point as inside, outside or on the border by casting a ray north, using exact arithmetic."""
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, [*ring[1:], ring[0]]):
        in_bbox = min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)
        if in_bbox and (x2 - x1) * (y - y1) == (x - x1) * (y2 - y1):
            return "border"
        if (x1 > x) != (x2 > x) and y < y1 + Fraction((x - x1) * (y2 - y1), x2 - x1):
            inside = not inside
    return "inside" if inside else "outside"


def _contains(polygons, x: int, y: int) -> bool:
    return any(
        _locate_point_in_ring(x, y, exterior) != "outside"
        and all(_locate_point_in_ring(x, y, hole) != "inside" for hole in holes)
        for exterior, *holes in polygons
    )


@pytest.fixture(scope="module")
def shapes() -> list:
    """Build multipolygons with integer coordinates so that many points fall on vertices, edges and grid lines."""
    rng = random.Random(2)

    def make_star(num_vertices: int):
        angles = [2 * math.pi * step / num_vertices for step in range(num_vertices)]
        return [
            (round((r := rng.uniform(4, 19)) * math.cos(a)), round(r * math.sin(a)))
            for a in angles
        ]

    lake_with_island = [[_square(-16, 16), _square(-12, 12)], [_square(-4, 4)]]
    overlapping_holes = [[_square(-8, 18), _square(0, 8), _square(4, 12)]]
    overlapping_parts = [[_square(-20, 0)], [_square(-10, 10)]]
    return [
        lake_with_island,
        overlapping_holes,
        overlapping_parts,
        *([[make_star(num_vertices)]] for num_vertices in (3, 7, 30, 90)),
    ]


@pytest.mark.parametrize(
    "grid",
    [GridConfig(4), GridConfig(2.7), GridConfig(100), GridConfig(1, broadcast_edges=0)],
    ids=str,
)
def test_spatial_join_is_exact_on_any_grid(frame, shapes, grid):
    lattice = list(itertools.product(range(-21, 22), repeat=2))
    joined_df = spatial_join(
        frame("x int, y int", lattice),
        "x",
        "y",
        frame(SHAPES_SCHEMA, list(enumerate(shapes))),
        grid=grid,
    )
    assert_rows_equal(
        joined_df,
        [
            (*point, feature_id)
            for point in lattice
            for feature_id, shape in enumerate(shapes)
            if _contains(shape, *point)
        ],
    )


def test_long_diagonal_is_indexed_only_in_nearby_cells(frame):
    sliver = [[[(0, 0), (3000, 3000), (3000, 3002), (0, 2)]]]
    region = IndexedRegion.of(frame(SHAPES_SCHEMA, [(1, sliver)]), GridConfig(1))
    assert region.cells.count() < 10 * 3000
    points = [
        (x, x + y_offset) for x in range(-1, 3002, 79) for y_offset in range(-3, 6)
    ]
    assert_rows_equal(
        region.keep(frame("x int, y int", points), "x", "y"),
        [point for point in points if _contains(sliver, *point)],
    )


def test_buffer_follows_diagonal_edge(frame):
    triangle_df = frame(
        f"{SHAPES_SCHEMA}, buffer double",
        [(1, [[[(-400, -300), (400, 300), (400, -300)]]], 2.5)],
    )
    lattice = list(itertools.product(range(-20, 21), repeat=2))
    filtered_df = filter_within_region(
        frame("x int, y int", lattice), "x", "y", triangle_df, GridConfig(3)
    )
    assert_rows_equal(
        filtered_df, [(x, y) for x, y in lattice if (4 * y - 3 * x) / 5 <= 2.5]
    )


def test_left_join_keeps_points_with_invalid_coordinates(frame):
    points_df = frame(
        "id int, x double, y double",
        [(1, 1, 1), (2, None, 1), (3, math.nan, 1), (4, math.inf, 1)],
    )
    joined_df = spatial_join(
        points_df, "x", "y", frame(SHAPES_SCHEMA, [(7, [[_square(-5, 5)]])]), "left"
    )
    assert_rows_equal(
        joined_df.select("id", "feature_id"), [(1, 7), (2, None), (3, None), (4, None)]
    )


def test_buffer_expands_exteriors_and_shrinks_holes(frame):
    square_with_hole = [[_square(0, 40), _square(10, 30)]]
    shapes_df = frame(
        f"{SHAPES_SCHEMA}, buffer double",
        [(1, square_with_hole, 0.5), (2, square_with_hole, 0.0)],
    )
    inside = [
        (5.0, 5.0),
        (40.5, 20.0),
        (20.0, -0.4),
        (-0.3, -0.3),
        (10.4, 20.0),
        (20.0, 29.6),
        (20.0, 40.3),
    ]
    outside = [
        (40.6, 20.0),
        (-0.4, -0.4),
        (10.6, 20.0),
        (20.0, 20.0),
        (20.0, 40.7),
        (-9.0, 40.2),
    ]
    assert_rows_equal(
        filter_within_region(
            frame("x double, y double", inside + outside),
            "x",
            "y",
            shapes_df,
            GridConfig(2),
        ),
        inside,
    )


def _connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for a, b in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        if min_label != max_label:
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return labels


def test_long_shuffled_chain_is_one_component(frame):
    nodes = random.Random(4).sample(range(-50, 1000), 150)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], node) for node in nodes[100:]),
    ]
    components_df = connected_components(frame("a bigint, b bigint", edges), "a", "b")
    assert_rows_equal(
        components_df,
        [
            (node, label)
            for node, label in _connected_components(nodes, edges).items()
            if node != label
        ],
    )


def test_distance_clusters_match_pairwise_comparison(frame):
    rng = random.Random(8)
    scattered = [(rng.uniform(-400, 400), rng.uniform(-400, 400)) for _ in range(200)]
    # Two dense diagonals whose bounding boxes are within the distance threshold, though their points are not.
    diagonals = [
        (2000 + step / 4 + shift, 2000 + step / 4 - shift)
        for step in range(100)
        for shift in (0, 35.4)
    ]
    edge_cases = [(5000, 0), (5030, 40), (5080.001, 40), (6000, 0), (6000, 0)]
    typed_points = [(rng.randint(1, 2), *point) for point in scattered] + [
        (1, *point) for point in diagonals + edge_cases
    ]
    sites = dict(zip(rng.sample(range(10_000), len(typed_points)), typed_points))
    edges = [
        (a, b)
        for a, b in itertools.combinations(sites, 2)
        if sites[a][0] == sites[b][0] and math.dist(sites[a][1:], sites[b][1:]) <= 50
    ]
    labels = _connected_components(sites, edges)
    sizes = Counter(labels.values())

    rows = [(site_id, *typed_point) for site_id, typed_point in sites.items()] + [
        (-1, 1, None, 0)
    ]
    clusters_df = cluster_by_distance(
        frame("id bigint, type int, x double, y double", rows),
        "id",
        "x",
        "y",
        50.0,
        ["type"],
    )
    assert_rows_equal(
        clusters_df.select("id", "group_id", "group_size"),
        [(site_id, label, sizes[label]) for site_id, label in labels.items()],
    )

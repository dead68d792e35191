"""Read territory layers and spatially join sites to the shapes that contain them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.functions.projection import LAMBERT_93, WGS84, reproject_polygons
from aquifold.operators.spatial import IndexedRegion, spatial_join
from aquifold.sources.shapes import read_polygons

# Values of the couche (layer) column.
PLANNING_AREAS = "SAGE"
DEPARTMENTS = "DEPARTEMENT"
ECOREGIONS = "HER2"


def layer(shapes: DataFrame, name: str) -> DataFrame:
    """Return the shapes of one layer in Lambert-93, with their ``code``."""
    return read_polygons(
        shapes.where(F.col("couche") == name).drop("couche", "libelle")
    )


def planning_areas(shapes: DataFrame) -> IndexedRegion:
    return IndexedRegion.of(layer(shapes, PLANNING_AREAS))


def read_all_layers(shapes: DataFrame) -> DataFrame:
    """Return the shapes of every layer in Lambert-93, with attributes aliased to their published names."""
    return read_polygons(shapes).selectExpr(
        "feature_id",
        "couche AS layer",
        "code AS territory_code",
        "libelle AS territory_label",
        "polygons",
    )


def with_both_crs(parsed_shapes: DataFrame) -> DataFrame:
    """Reproject each parsed multipolygon into the columns ``lambert93`` (metres) and ``wgs84`` (degrees)."""
    return parsed_shapes.select(
        "feature_id",
        F.col("couche").alias("layer"),
        "code",
        F.col("libelle").alias("label"),
        reproject_polygons("polygons", "epsg", LAMBERT_93).alias("lambert93"),
        reproject_polygons("polygons", "epsg", WGS84).alias("wgs84"),
    )


def describe_shapes(shapes: DataFrame) -> DataFrame:
    """Return each shape's polygon, hole and vertex counts, and its bounding box in both CRSs."""
    axes_by_crs = {"x": "metres.x", "y": "metres.y"}, {
        "lon": "degrees.x",
        "lat": "degrees.y",
    }
    bounds = [
        f"array_{agg}({values}) AS {agg}_{axis}"
        for axes in axes_by_crs
        for agg in ("min", "max")
        for axis, values in axes.items()
    ]
    vertices = shapes.selectExpr(
        "*",
        "flatten(flatten(lambert93)) AS metres",
        "flatten(flatten(wgs84)) AS degrees",
    )
    return vertices.selectExpr(
        "feature_id",
        "layer",
        "code",
        "label",
        "size(lambert93) AS polygons",
        "aggregate(lambert93, 0, (holes, rings) -> holes + greatest(size(rings) - 1, 0)) AS holes",
        "size(metres) AS vertices",
        *bounds,
    )


def build_territory_bridge(sites: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return one row per site and containing shape in any layer; an unmatched site gets one row with a null shape."""
    points = sites.selectExpr("site_id", "code AS site_code", "coord_x", "coord_y")
    return spatial_join(
        points, "coord_x", "coord_y", read_all_layers(shapes), "left"
    ).select(
        "site_id",
        "feature_id",
        "site_code",
        "layer",
        "territory_code",
        "territory_label",
    )

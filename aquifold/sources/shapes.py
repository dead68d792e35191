"""Read territory geometries from GeoJSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.functions.arguments import sql_literal
from aquifold.functions.projection import LAMBERT_93, WGS84, reproject_polygons
from aquifold.operators.columns import with_column_evaluated_once
from aquifold.workspace import repartition_for_parallelism

NOT_A_COLLECTION = "not a feature collection"

_GEOMETRY_SCHEMA = "type string, coordinates string"
_MULTIPOLYGON_TEXT = """CASE geometry.type
    WHEN 'MultiPolygon' THEN geometry.coordinates
    WHEN 'Polygon' THEN concat('[', geometry.coordinates, ']')
END"""
_AS_MULTIPOLYGON = (
    f"from_json({_MULTIPOLYGON_TEXT}, 'array<array<array<array<double>>>>')"
)
_COLLECTION_SCHEMA = """name string, crs struct<properties struct<name string>>, rejected string,
    features array<struct<properties map<string, string>, geometry string>>"""
_AS_POINTS = """transform(positions, rings -> transform(rings, ring ->
    transform(ring, p -> named_struct('x', p[0], 'y', p[1]))))"""
_HAS_COMPLETE_COORDINATES = "forall(flatten(flatten(positions)), p -> get(p, 0) IS NOT NULL AND get(p, 1) IS NOT NULL)"


def read_geojson(
    files: DataFrame, code: str = "code", label: str = "libelle"
) -> DataFrame:
    """Parse FeatureCollection files into the shapes table schema, plus ``file_path`` and ``problem`` columns.

    ``code`` and ``label`` are property names. The layer is the collection name, falling back to the file name; the CRS
    comes from ``crs`` and defaults to WGS84. Features without a ``feature_id`` property get a hash as their ID.
    Polygons become single-part multipolygons, and other geometries are flagged in ``problem``. A file that is not
    a FeatureCollection produces a single flagged row.
    """
    text = F.expr(
        r"regexp_replace(make_valid_utf8(cast(content AS string)), '\\A\\x{FEFF}', '')"
    )
    parsed = with_column_evaluated_once(
        files,
        "c",
        F.from_json(
            text, _COLLECTION_SCHEMA, {"columnNameOfCorruptRecord": "rejected"}
        ),
    )
    feature_collections = parsed.selectExpr(
        "file_path",
        r"coalesce(c.name, regexp_extract(file_path, '([^/.]*)[^/]*$')) AS couche",
        rf"coalesce(try_cast(regexp_extract(c.crs.properties.name, 'EPSG.*:(-?\\d+)$') AS int), {WGS84}) AS epsg",
        "c.rejected IS NULL AND c.features IS NOT NULL AS is_collection",
        "IF(c.rejected IS NULL, c.features, NULL) AS features",
    ).where("NOT is_collection OR size(features) > 0")
    shapes = feature_collections.selectExpr(
        "* EXCEPT (features)", "inline_outer(features) AS (properties, geometrie)"
    )
    fallback_id = f"xxhash64(couche, properties[{sql_literal(code)}], geometrie)"
    return shapes.withColumn(
        "geometry", F.from_json("geometrie", _GEOMETRY_SCHEMA)
    ).selectExpr(
        f"coalesce(try_cast(properties.feature_id AS bigint), {fallback_id}) AS feature_id",
        "couche",
        f"properties[{sql_literal(code)}] AS code",
        f"properties[{sql_literal(label)}] AS libelle",
        "epsg",
        f"""concat('{{"type":"MultiPolygon","coordinates":', {_MULTIPOLYGON_TEXT}, '}}') AS geometrie""",
        "file_path",
        f"""CASE
            WHEN NOT is_collection THEN '{NOT_A_COLLECTION}'
            WHEN {_AS_MULTIPOLYGON} IS NULL THEN 'not a readable polygon'
        END AS problem""",
    )


def explode_vertices(shapes: DataFrame) -> DataFrame:
    """Explode ``geometrie`` into one row per vertex, with 1-based polygon, ring and vertex indexes and the raw x and y."""
    attributes = [name for name in shapes.columns if name != "geometrie"]
    index_columns = (
        f"{name} + 1 AS {name}" for name in ("polygon_no", "ring_no", "vertex_no")
    )
    return (
        shapes.withColumn("geometry", F.from_json("geometrie", _GEOMETRY_SCHEMA))
        .selectExpr(
            *attributes, f"posexplode({_AS_MULTIPOLYGON}) AS (polygon_no, rings)"
        )
        .selectExpr("* EXCEPT (rings)", "posexplode(rings) AS (ring_no, ring)")
        .selectExpr("* EXCEPT (ring)", "posexplode(ring) AS (vertex_no, p)")
        .selectExpr(*attributes, *index_columns, "get(p, 0) AS x", "get(p, 1) AS y")
    )


def parse_polygons(shapes: DataFrame) -> DataFrame:
    """Replace ``geometrie`` with ``polygons``, a multipolygon in the source CRS, and a ``problem`` column.

    ``problem`` is null for a Polygon or MultiPolygon with complete coordinates in Lambert-93 or WGS84.
    """
    geometries = repartition_for_parallelism(shapes).withColumn(
        "geometry", F.from_json("geometrie", _GEOMETRY_SCHEMA)
    )
    positions = geometries.withColumn("positions", F.expr(_AS_MULTIPOLYGON))
    problem_sql = f"""CASE
        WHEN epsg NOT IN ({LAMBERT_93}, {WGS84}) THEN 'unsupported coordinate system'
        WHEN polygons IS NULL THEN 'not a readable polygon'
    END AS problem"""
    attributes = [name for name in shapes.columns if name != "geometrie"]
    parsed = with_column_evaluated_once(
        positions,
        "polygons",
        F.expr(f"IF({_HAS_COMPLETE_COORDINATES}, {_AS_POINTS}, NULL)"),
    )
    return parsed.selectExpr(*attributes, "polygons", problem_sql)


def read_polygons(shapes: DataFrame, to_epsg: int = LAMBERT_93) -> DataFrame:
    """Return the successfully parsed shapes and their attributes, as multipolygons reprojected to ``to_epsg``."""
    valid_shapes = parse_polygons(shapes).where("problem IS NULL")
    reprojected = with_column_evaluated_once(
        valid_shapes, "polygons", reproject_polygons("polygons", "epsg", to_epsg)
    )
    return reprojected.drop("problem", "epsg")

"""Regional fishing operations and their catches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.functions.measurements import abundance_class
from aquifold.functions.projection import LAMBERT_93, WGS84, reproject
from aquifold.functions.text import recode
from aquifold.operators.aggregates import collapse_duplicates, strict
from aquifold.operators.joins import get_code_list, left_join_skewed, join_dimension
from aquifold.operators.spatial import filter_within_region
from aquifold.plans.sites.register import join_site_attributes
from aquifold.plans.sites.territories import DEPARTMENTS, PLANNING_AREAS
from aquifold.sources.shapes import read_polygons

REGION_DEPARTMENTS = ("22", "29", "35", "56")
# Buffer in metres applied to department polygons, to close sliver gaps between their boundaries.
BORDER_BUFFER = 0.01

# Maps each output column name to its source field in the species code list.
_SPECIES_ATTRIBUTES = {
    "species_name": "libelle",
    "latin_name": "espece.nom_latin",
    "taxon_code": "espece.code_taxon",
    "taxon_link": "espece.lien",
    "red_list": "espece.liste_rouge",
}


def with_species(df: DataFrame, codes: DataFrame, *attributes: str) -> DataFrame:
    """Join species attributes on ``species_code``; unmatched codes get nulls."""
    columns = (
        f"{_SPECIES_ATTRIBUTES.get(name, name)} AS {name}" for name in attributes
    )
    return join_dimension(
        df, get_code_list(codes, "espece"), {"species_code": "code"}, *columns
    )


def _normalize_operations(raw: DataFrame) -> DataFrame:
    return raw.withColumn("year", F.year("ope_date")).withColumnsRenamed(
        {
            "sta_code_sandre": "station_code",
            "pop_libelle": "point_label",
            "pop_coordonnees_x": "given_x",
            "pop_coordonnees_y": "given_y",
            "typ_code_epsg": "source_epsg",
            "ope_date": "fished_at",
            "pro_libelle": "protocol",
            "mop_libelle": "means",
            "ope_surface_calculee": "area_m2",
        }
    )


def _normalize_lots(raw: DataFrame) -> DataFrame:
    return raw.withColumnsRenamed(
        {
            "pas_numero": "pass_number",
            "esp_code_alternatif": "species_code",
            "lop_effectif": "head_count",
        }
    )


def _reproject_position(epsg: int) -> tuple[Column, Column]:
    return reproject("given_x", "given_y", "source_epsg", epsg)


def _points(raw: DataFrame) -> DataFrame:
    status = f"""CASE
        WHEN given_x IS NULL OR given_y IS NULL THEN 'no_position'
        WHEN source_epsg IN ({LAMBERT_93}, {WGS84}) THEN 'ok'
        ELSE 'unsupported'
    END AS status"""
    return (
        _normalize_operations(raw)
        .selectExpr("pop_id", "source_epsg", status, "given_x", "given_y")
        .distinct()
    )


def find_unusable_points(raw: DataFrame) -> DataFrame:
    """Return sampling points with a missing coordinate or an unsupported coordinate reference system."""
    return _points(raw).where("status <> 'ok'")


def reproject_points(raw: DataFrame) -> DataFrame:
    """Return each distinct sampling point position in both Lambert-93 and WGS84, with its ``status``."""
    coordinates = zip(
        ("x", "y", "longitude", "latitude"),
        (*_reproject_position(LAMBERT_93), *_reproject_position(WGS84)),
    )
    return _points(raw).withColumns(dict(coordinates)).drop("given_x", "given_y")


def filter_operations_in_scope(
    raw: DataFrame, shapes: DataFrame, departments: Sequence[str] = REGION_DEPARTMENTS
) -> DataFrame:
    """Return the operations whose sampling point lies in one of the ``departments`` or in any planning area."""
    is_department = (F.col("couche") == DEPARTMENTS) & F.col("code").isin(
        *map(str, departments)
    )
    scope_shapes = shapes.where(is_department | (F.col("couche") == PLANNING_AREAS))
    buffered = scope_shapes.withColumn(
        "buffer", F.when(is_department, BORDER_BUFFER).otherwise(0.0)
    )
    return filter_within_region(
        _normalize_operations(raw),
        *_reproject_position(LAMBERT_93),
        read_polygons(buffered),
    )


def build_catches(
    operations: DataFrame, lots: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return one row per operation and lot; an operation with no catch gets one row with null lot columns."""
    catches = left_join_skewed(operations, _normalize_lots(lots), ["ope_id"]).select(
        "ope_id",
        "lop_id",
        "pop_id",
        "station_code",
        "year",
        "pass_number",
        "species_code",
        "head_count",
    )
    return with_species(catches, codes, "latin_name", "taxon_code")


def build_population(
    operations: DataFrame, lots: DataFrame, sites: DataFrame, codes: DataFrame
) -> DataFrame:
    """Compute the head count and the observed and expected abundance classes per operation and species.

    The expected class ``0,5`` means presence only and is published as ``P``.
    """
    species_lots = (
        _normalize_lots(lots)
        .where("species_code IS NOT NULL")
        .select("ope_id", "species_code", "head_count")
    )
    head_counts = collapse_duplicates(species_lots, "head_count", F.sum)
    with_river_type = join_site_attributes(
        operations.select("ope_id", "year", "station_code"),
        sites,
        "station_code",
        "river_type",
    )
    expected_class = F.expr(
        "array_min(filter(abondances, entry -> entry.typologie = river_type).classe)"
    )
    return with_species(
        head_counts.join(with_river_type, "ope_id"), codes, "espece", "abondances"
    ).select(
        "ope_id",
        "species_code",
        "year",
        "station_code",
        "head_count",
        abundance_class(
            "head_count", [f"espece.inf{class_number}" for class_number in range(1, 6)]
        ).alias("abundance_class"),
        recode(expected_class, {"0,5": "P"}).alias("expected_class"),
    )


def build_operation_details(
    operations: DataFrame, lots: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return one row per operation with its time, location, fishing method, pass count and river type."""
    pass_counts = (
        _normalize_lots(lots)
        .groupBy("ope_id")
        .agg(strict(F.max, "pass_number").alias("passes"))
    )
    longitude, latitude = _reproject_position(WGS84)
    return join_site_attributes(
        operations.join(pass_counts, "ope_id", "left"),
        sites,
        "station_code",
        "river_type",
    ).select(
        "ope_id",
        "year",
        F.date_format("fished_at", "dd/MM/yyyy HH:mm").alias("fished_at_text"),
        "station_code",
        "point_label",
        longitude.alias("longitude"),
        latitude.alias("latitude"),
        "protocol",
        "means",
        "passes",
        "area_m2",
        "river_type",
    )

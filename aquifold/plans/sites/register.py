"""Look up attributes and territories of registered sites, and register new sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.functions.projection import LAMBERT_93, WGS84, to_lambert93, to_wgs84
from aquifold.operators.aggregates import first_per_key
from aquifold.operators.columns import with_provenance
from aquifold.operators.joins import join_dimension
from aquifold.operators.ranking import with_row_number
from aquifold.operators.sets import union_all
from aquifold.operators.spatial import filter_within_region
from aquifold.sinks.store import Store, StoredTable
from aquifold.workspace import broadcast_dimension

# Values of the typesite column.
RIVER, BATHING, ALGAE, GROUNDWATER = 1, 2, 3, 4

# Register columns that are published under an alias.
_SOURCE_COLUMNS_BY_ALIAS = {
    "site_code": "code",
    "site_label": "libelle",
    "longitude": "longitude_wgs84",
    "latitude": "latitude_wgs84",
    "river_type": "typologie",
    "aquifer_type": "mode_gisement",
    "water_body": "masse_eau",
    "site_type": "nature",
    "in_plan": "site_plav",
}
_TERRITORY_FIELDS = {
    "territory_type": "typeega",
    "territory_code": "cdega",
    "territory_label": "lbega",
}
TERRITORY_KEY = ("territory_type", "territory_code")


def site_columns(*attributes: str) -> list[str]:
    """Return SQL expressions that alias register columns to their published names."""
    return [
        f"{_SOURCE_COLUMNS_BY_ALIAS.get(name, name)} AS {name}" for name in attributes
    ]


def join_site_attributes(
    df: DataFrame, sites: DataFrame, code_col: str, *attributes: str, how: str = "left"
) -> DataFrame:
    """Join site attributes on the site code in ``code_col``; an ``inner`` join drops rows of unregistered sites."""
    return join_dimension(
        df,
        broadcast_dimension(sites),
        {code_col: "code"},
        *site_columns(*attributes),
        how=how,
    )


def explode_territories(
    df: DataFrame, *, labels: bool = True, keep_unlinked: bool = True
) -> DataFrame:
    """Explode ``territoires``, which :func:`join_site_attributes` can add, into one row per distinct territory.

    The array is nested in the site row, so facts are joined once and only fan out afterwards. Without
    ``labels``, entries that differ only in their label are deduplicated.
    """
    names = list(_TERRITORY_FIELDS) if labels else TERRITORY_KEY
    fields = ", ".join(f"t.{_TERRITORY_FIELDS[name]} AS {name}" for name in names)
    territories = (
        f"array_distinct(transform(array_compact(territoires), t -> struct({fields})))"
    )
    return df.selectExpr(
        "* EXCEPT (territoires)",
        f"{'inline_outer' if keep_unlinked else 'inline'}({territories})",
    )


def get_or_create_register(store: Store, sites: DataFrame) -> StoredTable:
    """Return the store's copy of the register, creating it from ``sites`` on first use."""
    register = store.table("monitoring_sites", partition_by="typesite")
    if not register.exists():
        register.replace(
            sites.selectExpr("*", "string(NULL) AS source", "date(NULL) AS loaded_on")
        )
    return register


def build_new_sites(
    stations: DataFrame, epsg: int, site_type: int, areas: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return the stations inside ``areas`` missing from ``sites``, with sequential ids and coordinates in both CRSs.

    Stations have a ``code``, a ``libelle``, and ``x`` and ``y`` in the CRS ``epsg``. Records are deduplicated
    by code, keeping the first by label and coordinates.
    """
    coords = F.col("x"), F.col("y")
    lambert93, wgs84 = (
        (to_lambert93(*coords), coords)
        if epsg == WGS84
        else (coords, to_wgs84(*coords))
    )
    points = stations.where("code IS NOT NULL").withColumns(
        dict(zip(("coord_x", "coord_y"), lambert93))
    )
    in_region = first_per_key(
        filter_within_region(points, "coord_x", "coord_y", areas),
        ["code"],
        ["libelle", "x", "y"],
    )
    unregistered = join_site_attributes(in_region, sites, "code", how="left_anti")
    max_id = sites.selectExpr("coalesce(max(site_id), 0)").scalar()
    return with_row_number(unregistered, "code", "number").select(
        (F.col("number") + max_id).alias("site_id"),
        "code",
        "libelle",
        F.lit(site_type).alias("typesite"),
        "coord_x",
        "coord_y",
        wgs84[0].alias("longitude_wgs84"),
        wgs84[1].alias("latitude_wgs84"),
    )


def register_new_sites(
    stations: DataFrame,
    epsg: int,
    site_type: int,
    areas: DataFrame,
    register: StoredTable,
    source: str,
) -> DataFrame:
    """Append the output of :func:`build_new_sites` to the register, and return all sites added by ``source``."""
    sites = register.read()
    new_sites = with_provenance(
        build_new_sites(stations, epsg, site_type, areas, sites), source
    )
    register.append(union_all(sites.limit(0), new_sites))
    return (
        register.read()
        .where((F.col("typesite") == site_type) & (F.col("source") == source))
        .selectExpr(
            "code",
            "site_id",
            "libelle AS label",
            "typesite",
            "coord_x",
            "coord_y",
            f"{LAMBERT_93} AS projection",
            *site_columns("longitude", "latitude"),
        )
    )

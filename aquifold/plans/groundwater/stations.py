"""Station metadata from the groundwater level API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.operators.aggregates import first_per_key
from aquifold.operators.sets import union_all
from aquifold.plans.sites.register import join_site_attributes
from aquifold.sources.api import Endpoint

LEVEL_STATIONS = Endpoint(
    "niveaux_nappes/stations",
    {"code_bss": "string", "bss_id": "string", "x": "double", "y": "double"},
)
MOVE_TOLERANCE_DEGREES = 0.0001


def get_station_positions(api_records: DataFrame) -> DataFrame:
    """Deduplicate to one position per station, keeping the smallest longitude, then latitude."""
    positions = api_records.where("code_bss IS NOT NULL").selectExpr(
        "code_bss", "x AS longitude", "y AS latitude"
    )
    return first_per_key(positions, ["code_bss"], ["longitude", "latitude"])


def reconcile_stations(
    readings: DataFrame, api_records: DataFrame, sites: DataFrame
) -> DataFrame:
    """Flag which sources contain each station found in the readings or the API.

    ``moved`` is true when the API coordinates differ from the site register by more than the tolerance.
    """
    reading_stations = readings.select("code_bss", F.lit(False).alias("from_api"))
    api_stations = api_records.where("code_bss IS NOT NULL").withColumn(
        "from_api", F.lit(True)
    )
    stations = (
        union_all(reading_stations, api_stations)
        .groupBy("code_bss")
        .agg(
            F.expr("bool_or(NOT from_api) AS has_readings"),
            F.expr("bool_or(from_api) AS in_api"),
            F.expr("count(bss_id) > 0 AS has_api_id"),
            F.expr(
                "struct(min(x) AS west, max(x) AS east, min(y) AS south, max(y) AS north) AS box"
            ),
        )
    )
    max_offset_sql = "greatest(longitude - box.west, box.east - longitude, latitude - box.south, box.north - latitude)"
    return join_site_attributes(
        stations, sites, "code_bss", "site_id", "longitude", "latitude"
    ).selectExpr(
        "code_bss",
        "has_readings",
        "in_api",
        "has_api_id",
        "site_id IS NOT NULL AS in_register",
        f"({max_offset_sql} > {MOVE_TOLERANCE_DEGREES}D) IS TRUE AS moved",
    )

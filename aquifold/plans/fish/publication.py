"""Published fish tables, with each catch exploded by its station's territories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.functions.text import recode
from aquifold.operators.joins import join_salted
from aquifold.operators.sets import union_all
from aquifold.plans.fish.catches import with_species
from aquifold.plans.fish.score import classify_metrics
from aquifold.plans.sites.register import (
    TERRITORY_KEY,
    explode_territories,
    join_site_attributes,
)
from aquifold.workspace import materialize, repartition_for_parallelism

# Maps deprecated species codes to their published replacements.
SPECIES_SYNONYMS = {"VAN": "VAR"}
# Maps each published table to the column summed for its control total.
SUMMED_COLUMNS = {
    "atlas": "head_count",
    "community": "metric_value",
    "series": "value",
    "biennial": "result",
}


def _normalize_species_codes(population: DataFrame) -> DataFrame:
    return population.where("station_code IS NOT NULL").withColumn(
        "species_code", recode("species_code", SPECIES_SYNONYMS)
    )


def atlas(
    population: DataFrame, operations: DataFrame, sites: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return catches that have a station code, enriched with the area fished, species names and Red List status."""
    catches = (
        _normalize_species_codes(population)
        .join(operations.select("ope_id", "fished_at", "area_m2"), "ope_id")
        .select(
            "ope_id",
            "year",
            "fished_at",
            "station_code",
            "species_code",
            "head_count",
            "area_m2",
        )
    )
    with_species_attributes = with_species(
        catches,
        codes,
        "species_name",
        "latin_name",
        "taxon_code",
        "taxon_link",
        "red_list",
    )
    sites_with_territories = sites.where("exists(territoires, t -> t IS NOT NULL)")
    with_site_attributes = join_site_attributes(
        with_species_attributes,
        sites_with_territories,
        "station_code",
        "site_label",
        "longitude",
        "latitude",
        "territoires",
    )
    return explode_territories(with_site_attributes)


def community(
    population: DataFrame, scores: DataFrame, sites: DataFrame, codes: DataFrame
) -> DataFrame:
    """Join each catch to every metric of the scored operations with the same station and year.

    The join uses one row per scored operation; metrics and territories are only exploded afterwards.
    """
    with_species_name = with_species(
        _normalize_species_codes(population), codes, "species_name"
    )
    catches = repartition_for_parallelism(
        materialize(
            join_site_attributes(
                with_species_name, sites, "station_code", "territoires"
            )
        )
    )
    scored_operations = scores.where("station_code IS NOT NULL").withColumnRenamed(
        "ope_id", "scored_ope_id"
    )
    return classify_metrics(
        explode_territories(
            join_salted(catches, scored_operations, ["station_code", "year"])
        )
    ).select(
        "ope_id",
        "year",
        "station_code",
        "species_code",
        "species_name",
        "head_count",
        "abundance_class",
        "expected_class",
        "scored_ope_id",
        "score",
        "score_class",
        "metric",
        "metric_value",
        "metric_class",
        *TERRITORY_KEY,
    )


def summarize_published_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct stations and distinct territories, and sum values, per table, period and territory type."""
    projections = (
        table.selectExpr(
            f"'{name}' AS table_name",
            "period" if "period" in table.columns else "string(year) AS period",
            *TERRITORY_KEY,
            "station_code",
            f"double({SUMMED_COLUMNS[name]}) AS value",
        )
        for name, table in tables.items()
    )
    # Pre-aggregate by station so that the two distinct counts expand only the aggregated rows.
    grouped_by_station = union_all(*projections).groupBy(
        "table_name", "period", *TERRITORY_KEY, "station_code"
    )
    return (
        grouped_by_station.agg(
            F.count("*").alias("rows"), F.sum("value").alias("value")
        )
        .groupBy("table_name", "period", "territory_type")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct("station_code").alias("stations"),
            F.count_distinct("territory_code").alias("territories"),
            F.sum("value").alias("value_sum"),
        )
    )

"""Reshape algae metrics into named series for the dashboard and the public map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.functions.text import build_label, recode
from aquifold.operators.joins import anti_join_null_safe
from aquifold.operators.reshape import to_long
from aquifold.operators.sets import union_all, union_distinct
from aquifold.plans.algae.areas import (
    CAMPAIGN_SEASONS,
    SITE_COLUMNS,
    filter_algae_sites,
)
from aquifold.plans.sites.register import explode_territories, site_columns
from aquifold.workspace import broadcast_dimension

# The label used for each measure in series names, and the measure shown on the map for each site type.
MEASURE_LABELS = {"total_ha": "cumulée", "max_ha": "maximale", "mean_ha": "moyenne"}
MAP_MEASURE_BY_SITE_TYPE = {
    "SABLEUX": MEASURE_LABELS["mean_ha"],
    "VASIERES": MEASURE_LABELS["max_ha"],
}

_MAP_SURVEY_COUNT = 3
_SERIES_COLUMNS = ("period", "series", "result")


def _unpivot_to_series(facts: DataFrame, span: str) -> DataFrame:
    unpivoted = to_long(
        facts,
        [*SITE_COLUMNS, "period", "season", "surveys"],
        MEASURE_LABELS,
        name="kind",
        drop_null=True,
    )
    return unpivoted.withColumn(
        "series",
        build_label(
            "Surface {kind} {span} ({season} - {surveys}_inv)", span=F.lit(span)
        ),
    )


def build_long_series(
    monthly: DataFrame, annual: DataFrame, interannual: DataFrame
) -> DataFrame:
    """Union the monthly, annual and interannual areas into distinct rows of site, period, series and result."""
    year_month = "concat(year, '_', lpad(month, 2, '0'))"
    return union_distinct(
        monthly.selectExpr(
            *SITE_COLUMNS,
            f"{year_month} AS period",
            "'Surface' AS series",
            "area_ha AS result",
        ),
        _unpivot_to_series(
            annual.selectExpr("*", "string(year) AS period"), "annuelle"
        ).select(*SITE_COLUMNS, *_SERIES_COLUMNS),
        _unpivot_to_series(interannual, "interannuelle").select(
            *SITE_COLUMNS, *_SERIES_COLUMNS
        ),
    )


def find_sites_without_facts(sites: DataFrame, *fact_tables: DataFrame) -> DataFrame:
    """Return the algae sites absent from all fact tables. Every fact yields a series, so only these sites have none."""
    fact_site_ids = union_all(*(table.select("site_id") for table in fact_tables))
    return anti_join_null_safe(
        filter_algae_sites(sites).selectExpr("libelle AS site_name", "site_id"),
        fact_site_ids,
        ["site_id"],
    )


def dashboard(
    series: DataFrame, sites_without_facts: DataFrame, sites: DataFrame
) -> DataFrame:
    """Add site attributes to the series and explode by territory, keeping unmatched names and ``sites_without_facts``."""
    sites = filter_algae_sites(sites)
    attributes = ("site_code", "site_type", "in_plan", "longitude", "latitude")
    site_dim = broadcast_dimension(sites).selectExpr(
        "site_id", "territoires", *site_columns(*attributes)
    )
    enriched = union_all(series, sites_without_facts).join(site_dim, "site_id", "left")
    return explode_territories(
        enriched.select(*SITE_COLUMNS, *attributes, *_SERIES_COLUMNS, "territoires")
    )


def build_map_extract(
    interannual: DataFrame, sites: DataFrame, end_year: int
) -> DataFrame:
    """Select one multi-year metric per registered site: mean area for beaches, maximum area for mudflats."""
    end_year_means = interannual.where(
        f"year = {end_year:d} AND surveys = {_MAP_SURVEY_COUNT} AND season = '{CAMPAIGN_SEASONS[_MAP_SURVEY_COUNT]}'"
    )
    site_dim = filter_algae_sites(sites).selectExpr(
        "site_id", *site_columns("site_code", "site_type", "longitude", "latitude")
    )
    return (
        _unpivot_to_series(end_year_means, "interannuelle")
        .join(site_dim, "site_id")
        .where(
            F.col("kind")
            == recode("site_type", MAP_MEASURE_BY_SITE_TYPE, keep_other=False)
        )
        .selectExpr(
            "site_code",
            "site_name",
            "site_type",
            "longitude",
            "latitude",
            *_SERIES_COLUMNS,
            "'ha' AS unit",
        )
    )

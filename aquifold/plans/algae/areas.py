"""Monthly, annual and interannual mean areas of stranded algae, in hectares.

The sheets are in wide format, with one column per measure and period. Columns are matched by name pattern,
so a new campaign requires no code change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquifold.functions.dates import date_key, month_end_key
from aquifold.functions.text import build_label, recode
from aquifold.operators.aggregates import mean_per_year, aggregate_by_season
from aquifold.operators.columns import replace_sentinels_with_null
from aquifold.operators.joins import join_dimension
from aquifold.operators.reshape import to_long_multi, to_long_split
from aquifold.operators.sets import union_all
from aquifold.operators.timeseries import running_mean
from aquifold.plans.sites.register import ALGAE
from aquifold.workspace import broadcast_dimension

# Values of the feuille (sheet name) column.
SITE_LIST = "liste_sites"
REINFORCED = "suivis_renf"
SANDY = "sableux"
MUDFLATS = "vasieres"

NOT_MEASURED = -999
# Warehouse IDs of the monthly area series and the hectare unit.
AREA_SERIES_ID, HECTARE_ID = 53, 782
# The season covered by a campaign of three or four aerial surveys, and the seasons aggregated from monthly data.
CAMPAIGN_SEASONS = {3: "mai septembre", 4: "mai octobre"}
MONTHLY_SEASONS = {
    "avril octobre": range(1, 13),
    "avril mai": (4, 5),
    "août septembre": (8, 9),
}

MEASURE_COLUMNS = ("total_ha", "max_ha", "mean_ha")
SITE_COLUMNS = ("site_name", "site_id")


def sheet(sheets: DataFrame, sheet_name: str) -> DataFrame:
    """Return the rows of one sheet, excluding footer rows, which have no site name."""
    return sheets.where(
        f"feuille = '{sheet_name}' AND nom_site IS NOT NULL"
    ).withColumnRenamed("nom_site", "site_name")


def filter_algae_sites(sites: DataFrame) -> DataFrame:
    return sites.where(f"typesite = {ALGAE}")


def _with_site_id(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Look up ``site_id`` by site label. The join key is not unique: several sites may share a label."""
    return join_dimension(
        df,
        filter_algae_sites(broadcast_dimension(sites)),
        {"site_name": "libelle"},
        "site_id",
    )


def _unpivot_monthly_areas(sheets: DataFrame) -> DataFrame:
    return to_long_split(
        sheet(sheets, REINFORCED), ["site_name"], "sf", ["year", "month"], "area_ha"
    )


def _campaign_season() -> Column:
    return recode("surveys", CAMPAIGN_SEASONS, keep_other=False)


def build_monthly_facts(sheets: DataFrame, sites: DataFrame) -> DataFrame:
    """Build one fact row per non-empty monthly cell, keyed by site and month-end date."""
    return _with_site_id(_unpivot_monthly_areas(sheets), sites).select(
        *SITE_COLUMNS,
        "year",
        "month",
        month_end_key(F.expr("make_date(year, month, 1)")).alias("date_id"),
        "area_ha",
        F.lit(AREA_SERIES_ID).cast("bigint").alias("series_id"),
        F.lit(HECTARE_ID).cast("bigint").alias("unit_id"),
    )


def compute_month_profile(sheets: DataFrame) -> DataFrame:
    """Compute the total and yearly mean stranded area for each calendar month, across all sites."""
    profile = mean_per_year(
        _unpivot_monthly_areas(sheets), ["month"], "year", "area_ha"
    )
    return profile.withColumnsRenamed({"total": "total_ha", "mean": "mean_ha_per_year"})


def _extract_sandy_totals(sheets: DataFrame) -> DataFrame:
    pattern = r"(?P<measure>cumul|max)_(?P<surveys>\d+)inv_(?P<year>\d+)"
    campaigns = replace_sentinels_with_null(
        to_long_multi(sheet(sheets, SANDY), ["site_name"], pattern),
        {"cumul": NOT_MEASURED},
    )
    return campaigns.selectExpr(
        "site_name",
        "year",
        "surveys",
        "cumul AS total_ha",
        "cumul / surveys AS mean_ha",
    )


def _extract_mudflat_maxima(sheets: DataFrame) -> DataFrame:
    pattern = r"(?P<measure>max)_(?P<surveys>3)inv_(?P<year>\d+)"
    return to_long_multi(
        sheet(sheets, MUDFLATS), ["site_name"], pattern
    ).withColumnRenamed("max", "max_ha")


def _aggregate_seasonal_areas(sheets: DataFrame) -> DataFrame:
    totals = aggregate_by_season(
        _unpivot_monthly_areas(sheets),
        ["site_name", "year"],
        "month",
        "area_ha",
        MONTHLY_SEASONS,
    )
    return totals.selectExpr(
        "site_name",
        "year",
        "season",
        "int(count) AS surveys",
        "total AS total_ha",
        "max AS max_ha",
        "mean AS mean_ha",
    )


def build_annual_areas(sheets: DataFrame) -> DataFrame:
    """Union the sandy site totals, the mudflat maxima and the seasonal aggregates of the monthly areas."""
    provider_areas = union_all(
        _extract_sandy_totals(sheets), _extract_mudflat_maxima(sheets)
    ).withColumn("season", _campaign_season())
    return union_all(provider_areas, _aggregate_seasonal_areas(sheets))


def build_annual_facts(sheets: DataFrame, sites: DataFrame) -> DataFrame:
    """Add site and date keys to :func:`build_annual_areas`. By warehouse convention, a year is keyed to 31 January."""
    year_key = date_key(F.expr("make_date(year, 1, 31)"))
    facts = _with_site_id(build_annual_areas(sheets), sites)
    return facts.select(
        *SITE_COLUMNS,
        "year",
        year_key.alias("date_id"),
        "season",
        "surveys",
        *MEASURE_COLUMNS,
    )


def compute_interannual_means(annual: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute cumulative means of the annual areas per site and season, from the first year up to each year."""
    series_keys = ["site_name", "season"]
    series_window = Window.partitionBy(*series_keys)
    means = running_mean(
        annual, series_keys, "year", MEASURE_COLUMNS, F.max("surveys").alias("surveys")
    ).withColumns(
        {
            "period": build_label(
                "{first}-{year}", first=F.min("year").over(series_window)
            ),
            "surveys": F.max("surveys").over(series_window),
        }
    )
    return _with_site_id(means, sites).select(
        *SITE_COLUMNS, "season", "year", "period", "surveys", *MEASURE_COLUMNS
    )


def extract_provider_mudflat_means(sheets: DataFrame, sites: DataFrame) -> DataFrame:
    """Extract the provider's precomputed multi-year mudflat metrics, in the schema of :func:`compute_interannual_means`.

    Only some deliveries include them, in columns named like ``max_max_3inv_2008_2020`` and ``moyenne_max_2008_2020``.
    """
    pattern = r"(?P<measure>max|moyenne)_max_(?:3inv_)?(?P<first>\d{4})_(?P<year>\d{4})"
    unpivoted = to_long_multi(
        sheet(sheets, MUDFLATS), ["site_name"], pattern
    ).withColumn("surveys", F.lit(3))
    labelled = unpivoted.withColumns(
        {"season": _campaign_season(), "period": build_label("{first}-{year}")}
    )
    return _with_site_id(labelled, sites).selectExpr(
        *SITE_COLUMNS,
        "season",
        "year",
        "period",
        "surveys",
        "double(NULL) AS total_ha",
        "max AS max_ha",
        "moyenne AS mean_ha",
    )

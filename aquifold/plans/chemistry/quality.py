"""Water quality indicators and their trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.operators.aggregates import count_distinct_with_nulls
from aquifold.operators.columns import select_and_rename
from aquifold.operators.quantiles import summarize_with_percentile
from aquifold.operators.ranking import top_n_with_ties
from aquifold.operators.trends import FALLING, NOT_SIGNIFICANT, RISING, TOO_SHORT
from aquifold.plans.sites.register import (
    TERRITORY_KEY,
    explode_territories,
    join_site_attributes,
)

# National codes for the sample medium ("support") and the default parameters.
WATER_SUPPORT_CODE = "3"
AMMONIUM, NITRATES = "1335", "1340"

SERIES_KEY = ("site_code", "parameter_code")
_VERDICT_COLUMNS = {
    "rising": RISING,
    "falling": FALLING,
    "not_significant": NOT_SIGNIFICANT,
    "too_short": TOO_SHORT,
}


def select_water_results(raw: DataFrame, parameter: str | None = None) -> DataFrame:
    """Select complete results measured in water, optionally for one ``parameter``. Does not deduplicate."""
    columns = {
        "site_code": "cd_site",
        "parameter_code": "cd_parametre",
        "day": "date_prelevement",
        "sample_code": "cd_prelevement",
        "value": "resultat",
    }
    results = select_and_rename(
        raw.where(f"cd_support = '{WATER_SUPPORT_CODE}'"), columns
    ).where(
        "site_code IS NOT NULL AND parameter_code IS NOT NULL AND day IS NOT NULL AND value IS NOT NULL"
    )
    return (
        results.where(F.col("parameter_code") == str(parameter))
        if parameter
        else results
    )


def compute_annual_q90(results: DataFrame) -> DataFrame:
    """Compute the exact 90th percentile, count, mean and maximum per site, parameter and year.

    Duplicate rows count once, whereas a corrected result counts as a separate measurement.
    """
    summary = summarize_with_percentile(
        results.withColumn("year", F.year("day")), [*SERIES_KEY, "year"], "value", 90
    )
    renames = {
        "count": "measurements",
        "percentile": "q90",
        "mean": "mean_result",
        "max": "max_result",
    }
    return summary.withColumnsRenamed(renames)


def get_most_sampled_sites(results: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` sites by distinct sample count, including ties."""
    sample_counts = results.groupBy("site_code").agg(
        count_distinct_with_nulls("day", "sample_code").alias("samples")
    )
    return top_n_with_ties(sample_counts, "samples", count, rank="site_rank")


def count_verdicts(trends: DataFrame, *keys: str) -> DataFrame:
    """Count sites in total and per verdict, grouped by ``keys`` and parameter."""
    return trends.groupBy(*keys, "parameter_code").agg(
        F.count("*").alias("sites"),
        *(
            F.count_if(F.col("verdict") == verdict).alias(name)
            for name, verdict in _VERDICT_COLUMNS.items()
        ),
    )


def count_verdicts_by_territory(trends: DataFrame, sites: DataFrame) -> DataFrame:
    """Apply :func:`count_verdicts` per territory; a site is counted in every territory it belongs to."""
    with_territories = join_site_attributes(
        trends, sites, "site_code", "territoires", how="inner"
    )
    return count_verdicts(
        explode_territories(with_territories, labels=False, keep_unlinked=False),
        *TERRITORY_KEY,
    )

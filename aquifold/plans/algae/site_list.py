"""Transformations of the provider's list of stranding sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquifold.functions.text import recode
from aquifold.plans.algae.areas import REINFORCED, SITE_LIST, sheet
from aquifold.plans.sites.register import ALGAE


def count_sites_by_occurrence(sheets: DataFrame) -> DataFrame:
    """Count the listed sites by type and number of years with strandings, and add the total for each type."""
    return (
        sheet(sheets, SITE_LIST)
        .groupBy(
            F.col("nature_site").alias("site_type"),
            F.col("occ_2002_2020").alias("occurrences"),
        )
        .agg(F.count("*").alias("sites"))
        .withColumn(
            "sites_of_type", F.sum("sites").over(Window.partitionBy("site_type"))
        )
    )


def extract_monitoring_flags(sheets: DataFrame) -> DataFrame:
    """Return the reinforced monitoring and plan membership flags for each provider code in the site list."""
    is_reinforced = F.col("feuille") == REINFORCED
    in_plan = recode("sites_plav", {"oui": True, "non": False}, keep_other=False)
    return (
        sheets.where("nom_site IS NOT NULL AND num_geo IS NOT NULL")
        .groupBy("num_geo")
        .agg(
            F.bool_or(F.col("feuille") == SITE_LIST).alias("listed"),
            F.bool_or(is_reinforced).alias("suivi_renforce"),
            F.bool_or(F.when(is_reinforced, in_plan)).alias("site_plav"),
        )
        .where("listed")
        .selectExpr(f"{ALGAE} AS typesite", "num_geo", "suivi_renforce", "site_plav")
    )

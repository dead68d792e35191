"""Data quality checks run on invertebrate records before they are published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.functions.text import build_label
from aquifold.operators.profiling import profile_load
from aquifold.plans.invertebrates.records import INDICES, PRESSURES
from aquifold.plans.sites.register import join_site_attributes

# A delivery covers both file families for one provider and period.
DELIVERY_KEY = ("folder", "period_start")


def _family_counts() -> list[Column]:
    return [
        F.expr(f"count_if(family = '{INDICES}') AS index_records"),
        F.expr(f"count_if(family = '{PRESSURES}') AS pressure_records"),
    ]


def unknown_sites(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Return unregistered site codes with their record counts per family and a report line for the provider."""
    site_counts = records.groupBy("site_code").agg(*_family_counts())
    unmatched_sites = join_site_attributes(
        site_counts.where("site_code IS NOT NULL"), sites, "site_code", how="left_anti"
    )
    return unmatched_sites.withColumn(
        "report_line", build_label("{site_code} - INCONNU")
    )


def profile_records(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Profile each family: record count, known and unknown sites, missing dates and date range."""
    return profile_load(
        records,
        ["family"],
        "sample_date",
        {"operation_code": "operations"},
        "site_code",
        sites,
    )


def audit_deliveries(
    records: DataFrame, files: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return one audit row per delivery in ``files``.

    ``published`` is true if the delivery is non-empty and every record has a date and a registered site.
    """
    site_stats = records.groupBy(*DELIVERY_KEY, "site_code").agg(
        *_family_counts(),
        F.expr("count_if(site_code IS NULL OR sample_date IS NULL) AS bad_records"),
        F.expr("min(sample_date) AS first_date"),
        F.expr("max(sample_date) AS last_date"),
    )
    return (
        join_site_attributes(site_stats, sites, "site_code", "site_id")
        .unionByName(files.select(*DELIVERY_KEY), allowMissingColumns=True)
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.expr("coalesce(sum(index_records), 0) AS index_records"),
            F.expr("coalesce(sum(pressure_records), 0) AS pressure_records"),
            F.expr("count(site_code) AS sites"),
            F.expr("count(site_code) - count(site_id) AS unknown_sites"),
            F.expr("coalesce(sum(bad_records), 0) AS bad_records"),
            F.expr("min(first_date) AS first_date"),
            F.expr("max(last_date) AS last_date"),
        )
        .withColumn(
            "published",
            F.expr(
                "index_records + pressure_records > 0 AND unknown_sites + bad_records = 0"
            ),
        )
    )

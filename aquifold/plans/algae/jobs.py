"""Entry points for the stranded algae jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.operators.columns import with_provenance
from aquifold.operators.joins import flag_membership
from aquifold.plans.algae import areas, campaigns, publication
from aquifold.plans.algae.site_list import (
    extract_monitoring_flags,
    count_sites_by_occurrence,
)
from aquifold.plans.sites.register import get_or_create_register
from aquifold.sinks.exports import UNQUOTED, export_csv
from aquifold.sinks.loads import Target, open_table, reload_table, update_by_key
from aquifold.sinks.store import Store
from aquifold.sources.tables import RawTables, source_folders
from aquifold.workspace import checkpoint

SOURCE = "algae monitoring sheets"
MAP_END_YEAR = 2019


def _export_map(extract: DataFrame, store: Store) -> None:
    export_csv(with_provenance(extract, SOURCE), store, "algae_map", UNQUOTED)


def algae_dashboard_publish(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    end_year: int = MAP_END_YEAR,
) -> DataFrame:
    """Build the fact tables, long-format series, dashboard table and map export from the wide-format sheets.

    All five outputs are published in one transaction. The series and the map are derived in parallel from the written
    facts, and the dashboard from the written series.
    """
    raw = RawTables(spark, source)
    store = Store(spark, target)
    sheets = raw["algae_sheets"]
    sites = raw["monitoring_sites"]
    with store.transaction():
        monthly, annual = store.publish(
            lambda: reload_table(
                areas.build_monthly_facts(sheets, sites),
                store.table("algae_monthly"),
                SOURCE,
            ),
            lambda: reload_table(
                areas.build_annual_facts(sheets, sites),
                store.table("algae_annual"),
                SOURCE,
            ),
        )
        interannual = areas.compute_interannual_means(annual, sites)
        long_series = publication.build_long_series(monthly, annual, interannual)
        series, _ = store.publish(
            lambda: reload_table(long_series, store.table("algae_series"), SOURCE),
            lambda: _export_map(
                publication.build_map_extract(interannual, sites, end_year), store
            ),
        )
        dashboard = publication.dashboard(
            series, publication.find_sites_without_facts(sites, monthly, annual), sites
        )
        return reload_table(dashboard, store.table("algae_dashboard"), SOURCE)


def land_algae_campaign(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    campaign: int | None = None,
    workbooks: str | None = None,
) -> DataFrame:
    """Ingest a campaign's workbooks, publish the dashboard, and return a comparison with the previous campaign.

    ``campaign`` is the year that partitions ``algae_campaign_figures`` and defaults to the current year. ``workbooks``
    defaults to ``algae_<campaign>`` under the source and must contain one subfolder per sender, each with one workbook.
    Workbooks that violate this layout or are unreadable are recorded in ``algae_rejections``.
    """
    store = Store(spark, target)
    folders = source_folders(source)
    campaign = campaign or date.today().year
    campaigns.ingest_campaign(workbooks or f"{folders[0]}/algae_{campaign}", store)
    dashboard = algae_dashboard_publish(spark, [store.root, *folders], store.root)
    metrics_table = Store(spark, store.root).table(
        "algae_campaign_figures", partition_by="campaign"
    )
    campaign_metrics = campaigns.aggregate_dashboard(dashboard).withColumn(
        "campaign", F.lit(campaign)
    )
    metrics_table.replace_partitions(campaign_metrics, [campaign])
    return campaigns.compare_with_previous_campaign(metrics_table.read(), campaign)


def algae_monthly_load(
    spark: SparkSession, source: str, target: Target | str | None = None
) -> DataFrame:
    """Reload the monthly areas of the sites under reinforced monitoring."""
    raw = RawTables(spark, source)
    facts = areas.build_monthly_facts(raw["algae_sheets"], raw["monitoring_sites"])
    return reload_table(facts, open_table(spark, target, "algae_monthly"), SOURCE)


def algae_annual_load(
    spark: SparkSession, source: str, target: Target | str | None = None
) -> DataFrame:
    """Reload the annual areas of every site and season."""
    raw = RawTables(spark, source)
    facts = areas.build_annual_facts(raw["algae_sheets"], raw["monitoring_sites"])
    return reload_table(facts, open_table(spark, target, "algae_annual"), SOURCE)


def algae_interannual_means(spark: SparkSession, source: str) -> DataFrame:
    """Return the cumulative multi-year means of total, maximum and mean area per site and season."""
    raw = RawTables(spark, source)
    return areas.compute_interannual_means(
        areas.build_annual_areas(raw["algae_sheets"]), raw["monitoring_sites"]
    )


def algae_map_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    end_year: int = MAP_END_YEAR,
) -> DataFrame:
    """Export one multi-year metric per site, up to ``end_year``, for the public map."""
    sites = RawTables(spark, source)["monitoring_sites"]
    extract = checkpoint(
        publication.build_map_extract(
            algae_interannual_means(spark, source), sites, end_year
        )
    )
    _export_map(extract, Store(spark, target))
    return extract


def algae_site_flags_update(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the monitoring and plan flags of the stored algae sites, and return the full site register."""
    raw = RawTables(spark, source)
    keys = ["typesite", "num_geo"]
    register = get_or_create_register(Store(spark, target), raw["monitoring_sites"])
    flags = extract_monitoring_flags(raw["algae_sheets"])
    update_by_key(register, flags, keys)
    flagged_sites = flag_membership(register.read(), flags, keys, "updated")
    return flagged_sites.select(
        "site_id", "code", "suivi_renforce", "site_plav", "updated"
    )


def algae_month_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return the total and yearly mean stranded area for each calendar month."""
    return areas.compute_month_profile(RawTables(spark, source)["algae_sheets"])


def algae_occurrence_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the listed sites by type and by number of years with strandings."""
    return count_sites_by_occurrence(RawTables(spark, source)["algae_sheets"])

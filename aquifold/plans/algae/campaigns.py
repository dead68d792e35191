"""Ingest a campaign's workbooks, delivered one per folder, and compare its metrics with the previous campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.operators.sets import union_all
from aquifold.plans.intake import landing
from aquifold.plans.sites.register import TERRITORY_KEY
from aquifold.sinks.store import Store
from aquifold.sources.deliveries import IS_LOCK_FILE
from aquifold.sources.files import list_files, read_files


def ingest_campaign(folder: str, store: Store) -> None:
    """Overwrite the raw table ``algae_sheets`` with the workbooks under ``folder``, ignoring lock files and other files.

    Unreadable workbooks, and all workbooks in a folder that contains more than one, are rejected and recorded in
    ``algae_rejections``. If no usable sheet remains, the existing table is left unchanged and ``ValueError`` is raised.
    """
    path_exprs = (
        "regexp_extract(file_path, '(?s)(.*)/') AS folder",
        "substring_index(file_path, '/', -1) AS file_name",
    )
    files = list_files(store.spark, folder, shared_levels=1).selectExpr(
        "file_path", *path_exprs
    )
    workbooks = files.where(
        f"endswith(lower(file_name), '.xlsx') AND NOT {IS_LOCK_FILE}"
    )
    ambiguous_folders = workbooks.groupBy("folder").count().where("count > 1")
    cells = landing.read_algae_cells(
        read_files(workbooks.join(ambiguous_folders, "folder", "left_anti"), folder)
    )

    ambiguous_files = workbooks.join(
        ambiguous_folders, "folder", "left_semi"
    ).selectExpr("file_path", "'several workbooks' AS reason")
    unreadable_files = cells.where("error IS NOT NULL").selectExpr(
        "file_path", "'unreadable' AS reason", "error"
    )
    store.table("algae_rejections").replace(
        union_all(ambiguous_files, unreadable_files)
    )
    if cells.where("error IS NULL").isEmpty():
        raise ValueError(
            f"no usable algae workbook under {folder}; see algae_rejections in {store.root}"
        )
    store.table("algae_sheets").replace(landing.pivot_algae_cells(cells))


def aggregate_dashboard(dashboard: DataFrame) -> DataFrame:
    """Return the maximum ``result`` and the number of site-territory pairs per site name, period and series.

    ``collect_set`` deduplicates territories before the shuffle, whereas a distinct count would shuffle every row twice.
    Sets are collected per site ID, so their size does not grow with the number of sites that share a name.
    """
    group_keys = ["site_name", "period", "series"]
    max_result = F.max("result").alias("result")
    territory_count = F.size(F.collect_set(F.struct(*TERRITORY_KEY))).alias(
        "territories"
    )
    per_site = (
        dashboard.where("series IS NOT NULL")
        .groupBy(*group_keys, "site_id")
        .agg(max_result, territory_count)
    )
    return per_site.groupBy(*group_keys).agg(
        max_result, F.sum("territories").alias("placements")
    )


def compare_with_previous_campaign(metrics: DataFrame, campaign: int) -> DataFrame:
    """Return the metrics of ``campaign`` alongside those of the most recent earlier campaign."""
    earlier = metrics.where(F.col("campaign") < campaign)
    previous = earlier.where(
        F.col("campaign") == earlier.agg(F.max("campaign")).scalar()
    )
    previous = previous.withColumnRenamed("result", "previous_result").withColumn(
        "placements", F.lit(0)
    )
    grouped = union_all(previous, metrics.where(F.col("campaign") == campaign)).groupBy(
        "site_name", "period", "series"
    )
    return grouped.agg(
        *(
            F.max(name).alias(name)
            for name in ("previous_result", "result", "placements")
        )
    )

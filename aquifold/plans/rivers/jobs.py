"""The yearly overview of each river station."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.operators.sets import union_all
from aquifold.plans.biology.results import (
    classify_results,
    regional_results,
    resolve_results,
)
from aquifold.plans.biology.status import annual_status
from aquifold.plans.chemistry.quality import (
    NITRATES,
    compute_annual_q90,
    select_water_results,
)
from aquifold.plans.fish.catches import filter_operations_in_scope
from aquifold.plans.fish.score import classify_scores
from aquifold.plans.sites.register import join_site_attributes
from aquifold.plans.sites.territories import planning_areas
from aquifold.sources.tables import RawTables
from aquifold.workspace import run_concurrently


def _nitrate_levels(raw: RawTables) -> DataFrame:
    return compute_annual_q90(
        select_water_results(raw["lab_analyses"], NITRATES)
    ).select("site_code", "year", "q90")


def _biological_classes(raw: RawTables) -> DataFrame:
    regional_df = regional_results(
        raw["bio_results"], planning_areas(raw["territory_shapes"])
    )
    resolved_df = resolve_results(regional_df, raw["code_lists"])
    status_df = annual_status(classify_results(resolved_df, raw["code_lists"]))
    return status_df.selectExpr("station_code AS site_code", "year", "worst_class")


def _fish_scores(raw: RawTables) -> DataFrame:
    operations = filter_operations_in_scope(
        raw["fish_operations"], raw["territory_shapes"]
    )
    scores = classify_scores(
        operations.where("station_code IS NOT NULL"), raw["code_lists"]
    )
    return scores.selectExpr(
        "station_code AS site_code", "year", "ope_id", "score"
    ).distinct()


def river_site_year_overview(spark: SparkSession, source: str) -> DataFrame:
    """Return the nitrate level, biological class and fish score in one row per river station and year.

    The three sources are unioned and aggregated once to avoid pairwise joins.
    """
    raw = RawTables(spark, source)
    source_dfs = run_concurrently(
        spark,
        *(
            partial(builder, raw)
            for builder in (_nitrate_levels, _biological_classes, _fish_scores)
        ),
    )
    aggregations = {
        "nitrate_q90": F.max("q90"),
        "overall_class": F.max("worst_class"),
        "fish_score": F.avg("score"),
    }
    annual_metrics = (
        union_all(*source_dfs)
        .groupBy("site_code", "year")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    labelled_metrics = join_site_attributes(
        annual_metrics, raw["monitoring_sites"], "site_code", "site_label"
    )
    return labelled_metrics.select("site_code", "year", "site_label", *aggregations)

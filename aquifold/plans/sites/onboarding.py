"""Post-registration steps for new stations: assign territories and backfill site ids in existing results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.operators.columns import with_provenance
from aquifold.operators.joins import anti_join_null_safe
from aquifold.operators.sets import union_all
from aquifold.plans.sites.register import join_site_attributes
from aquifold.plans.sites.territories import build_territory_bridge
from aquifold.sinks.loads import update_by_key
from aquifold.sinks.store import StoredTable
from aquifold.workspace import checkpoint, materialize_with_metric


def extend_bridge(
    bridge: StoredTable, sites: DataFrame, shapes: DataFrame, source: str
) -> None:
    """Spatially join the sites missing from the bridge table to ``shapes``, and append the resulting rows."""
    new_sites, count = materialize_with_metric(
        checkpoint, anti_join_null_safe(sites, bridge.read(), ["site_id"])
    )
    if count:
        bridge.append(
            with_provenance(build_territory_bridge(new_sites, shapes), source)
        )


def backfill_site_ids(results: StoredTable, code_col: str, sites: DataFrame) -> None:
    """Backfill null ``site_id`` values for results whose station code in ``code_col`` is now registered."""
    unlinked = results.read().where("site_id IS NULL").select(code_col).distinct()
    matched, count = materialize_with_metric(
        checkpoint,
        join_site_attributes(unlinked, sites, code_col, "site_id", how="inner"),
    )
    if count:
        update_by_key(results, matched, [code_col], only_nulls=True)


def build_station_report(
    results: Mapping[str, DataFrame], sites: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Report the status and the counts of results, linked results and shapes for each result table and station.

    A site has the status ``added`` if a load has set its ``source`` in the register.
    """
    tagged = (
        df.select(F.lit(name).alias("result_table"), "station_code", "site_id")
        for name, df in results.items()
    )
    result_counts = (
        union_all(*tagged).groupBy("result_table", "station_code", "site_id").count()
    )
    shape_counts = bridge.groupBy("site_id").agg(F.count("feature_id").alias("shapes"))
    registered = sites.join(shape_counts, "site_id", "left").selectExpr(
        "code AS station_code",
        "site_id AS registered_id",
        "IF(source IS NULL, 'known', 'added') AS status",
        "shapes",
    )
    return (
        result_counts.join(registered, "station_code", "left")
        .groupBy("result_table", "station_code")
        .agg(
            F.expr("coalesce(max(status), 'unknown') AS status"),
            F.expr("sum(count) AS results"),
            F.expr("sum(IF(site_id = registered_id, count, 0)) AS linked_results"),
            F.expr("coalesce(max(shapes), 0) AS shapes"),
        )
    )

"""Entry points for the site register and territory jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from aquifold.operators.proximity import cluster_by_distance
from aquifold.plans.biology import jobs as biology
from aquifold.plans.nitrates import jobs as nitrates
from aquifold.plans.nitrates.analyses import to_published_facts
from aquifold.plans.sites.dimensions import (
    MAX_DETAILS,
    read_flat_tables,
    replace_dimensions,
)
from aquifold.plans.sites.onboarding import (
    extend_bridge,
    backfill_site_ids,
    build_station_report,
)
from aquifold.plans.sites.territories import (
    build_territory_bridge,
    describe_shapes,
    with_both_crs,
)
from aquifold.session import set_utc_timezone
from aquifold.sinks.loads import Target, open_table, reload_table
from aquifold.sinks.store import Store
from aquifold.sources.shapes import parse_polygons
from aquifold.sources.tables import RawTables
from aquifold.workspace import materialize

SOURCE = "territory shapes"


def land_dimensions(
    spark: SparkSession,
    source: str | Mapping[str, Target],
    target: str | None = None,
    *,
    most_details: int = MAX_DETAILS,
) -> DataFrame:
    """Load the raw tables ``monitoring_sites`` and ``code_lists`` from flat warehouse tables and return the changes.

    ``source`` is a directory, or a mapping to catalog or database tables, with ``sites``, ``site_links``, ``codes``,
    ``quality_classes``, ``species`` and ``expected_abundances``. Rows are deduplicated, and detail rows with unknown
    ids go to ``dimension_orphans``. Nothing is published if a key is null or duplicated, if an id or code has been
    remapped since the previous load, or if an id has more than ``most_details`` rows in one detail table.
    """
    set_utc_timezone(spark)
    return replace_dimensions(
        read_flat_tables(spark, source), Store(spark, target), most_details
    )


def territory_shapes_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store the territory layers as multipolygons in Lambert-93 and WGS84, and return a summary of each shape.

    Features that cannot be parsed are written to the table ``unreadable_shapes``.
    """
    store = Store(spark, target)
    parsed = parse_polygons(RawTables(spark, source)["territory_shapes"])
    territories, _ = store.publish(
        lambda: reload_table(
            with_both_crs(parsed.where("problem IS NULL")),
            store.table("territories"),
            SOURCE,
        ),
        lambda: store.table("unreadable_shapes").replace(
            parsed.where("problem IS NOT NULL").drop("polygons")
        ),
    )
    return describe_shapes(territories)


def site_territory_bridge(
    spark: SparkSession, source: str, target: Target | str | None = None
) -> DataFrame:
    """Rebuild the bridge table that links each site to the shapes containing it, across all layers."""
    raw = RawTables(spark, source)
    bridge = build_territory_bridge(raw["monitoring_sites"], raw["territory_shapes"])
    return reload_table(bridge, open_table(spark, target, "site_territories"), SOURCE)


def station_onboarding(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Register new stations, add them to the bridge table, and backfill the site ids of their stored results.

    The target holds the register, bridge and result tables; missing tables are first built from the source. Each step
    checks the stored state, so the next run resumes an interrupted one. The returned report covers every station that
    has results, and the table ``unknown_stations`` lists those that remain unregistered.
    """
    raw = RawTables(spark, source)
    store = Store(spark, target)
    if not store.table("biology_results").exists():
        # Cluster results by station, so that backfilling a station's site id later rewrites few files.
        by_station = biology.bio_results_located(spark, source).hint(
            "rebalance", "station_code"
        )
        reload_table(by_station, store.table("biology_results"), biology.SOURCE)
    if not store.table("nitrate_facts").exists():
        nitrates.nitrate_analyses_load(spark, source, store.root)
    if not store.table("site_territories").exists():
        site_territory_bridge(spark, source, store.root)
    biology.river_site_registration(spark, source, store.root)
    nitrates.groundwater_site_registration(spark, source, store.root)

    store = Store(spark, store.root)
    sites = store.table("monitoring_sites").read()
    bridge = store.table("site_territories")
    bio_results = store.table("biology_results")
    nitrate_facts = store.table("nitrate_facts")
    store.publish(
        lambda: extend_bridge(bridge, sites, raw["territory_shapes"], SOURCE),
        lambda: backfill_site_ids(bio_results, "station_code", sites),
        lambda: backfill_site_ids(nitrate_facts, "code_bss", sites),
    )
    analyses = to_published_facts(nitrate_facts.read()).withColumnRenamed(
        "code_bss", "station_code"
    )
    report = materialize(
        build_station_report(
            {"biology": bio_results.read(), "nitrates": analyses}, sites, bridge.read()
        )
    )
    store.table("unknown_stations").replace(
        report.where("status = 'unknown'").drop("linked_results", "shapes")
    )
    return report


def colocated_site_groups(
    spark: SparkSession, source: str, *, metres: float = 50.0
) -> DataFrame:
    """Transitively cluster nearby sites of the same type, which probably represent a single location."""
    sites = RawTables(spark, source)["monitoring_sites"].select(
        "site_id", "code", "typesite", "coord_x", "coord_y"
    )
    clusters = cluster_by_distance(
        sites, "site_id", "coord_x", "coord_y", metres, ["typesite"]
    )
    return clusters.select("site_id", "code", "group_id", "group_size")

"""Entry points for river fish jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.operators.profiling import count_nulls
from aquifold.operators.sets import union_all
from aquifold.plans.fish import catches, publication, score
from aquifold.plans.fish.dump import (
    ingest_dump,
    summarize_operation_outcomes,
    read_dump,
)
from aquifold.session import set_utc_timezone
from aquifold.sinks.catalog import CatalogSchema
from aquifold.sinks.exports import DECIMAL_COMMA, export_csv
from aquifold.sinks.loads import (
    Target,
    open_table,
    reload_table,
    restore_snapshot,
    load_or_compute,
    snapshot_tables,
)
from aquifold.sinks.store import Store
from aquifold.sources.tables import RawTables, source_folders
from aquifold.workspace import materialize, run_concurrently

SOURCE = "national fish database"

_INPUT_TABLES = ("fish_operations", "fish_lots", "code_lists")


def _load_operations(raw: RawTables) -> DataFrame:
    return catches.filter_operations_in_scope(
        raw["fish_operations"], raw["territory_shapes"]
    )


def _build_population(operations: DataFrame, raw: RawTables) -> DataFrame:
    return catches.build_population(
        operations, raw["fish_lots"], raw["monitoring_sites"], raw["code_lists"]
    )


def _build_metrics(operations: DataFrame, raw: RawTables) -> DataFrame:
    return score.classify_metrics(score.classify_scores(operations, raw["code_lists"]))


def _report_unusable_points(raw: RawTables, store: Store) -> None:
    store.table("unusable_fish_points").replace(
        catches.find_unusable_points(raw["fish_operations"])
    )


def fish_atlas_publish(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the regional catch atlas from the national dump, and export its intermediate tables.

    The regional operations and their populations are checkpointed, so a restart resumes from them as long
    as the inputs are unchanged. Points that could not be geolocated are written to ``unusable_fish_points``.
    """
    raw = RawTables(spark, source)
    store = Store(spark, target)
    sites = raw["monitoring_sites"]
    codes = raw["code_lists"]
    fingerprint = raw.fingerprint(
        *_INPUT_TABLES, "territory_shapes", "monitoring_sites"
    )
    operations = load_or_compute(
        store.table("regional_operations"), fingerprint, lambda: _load_operations(raw)
    )
    population = load_or_compute(
        store.table("regional_population"),
        fingerprint,
        lambda: _build_population(operations, raw),
    )
    details = catches.build_operation_details(operations, raw["fish_lots"], sites)
    atlas = publication.atlas(population, operations, sites, codes)
    published_atlas, *_ = store.publish(
        lambda: reload_table(atlas, store.table("fish_atlas"), SOURCE),
        lambda: export_csv(population, store, "fish_population", DECIMAL_COMMA),
        lambda: export_csv(details, store, "fish_operation_details", DECIMAL_COMMA),
        lambda: export_csv(
            _build_metrics(operations, raw), store, "fish_scores", DECIMAL_COMMA
        ),
        lambda: _report_unusable_points(raw, store),
    )
    return published_atlas


def land_fish_dump(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    dump: str | None = None,
) -> DataFrame:
    """Ingest the relational dump in the ``dump`` directory into the raw fish tables, and publish the atlas.

    ``dump`` defaults to the source's ``fish_dump`` directory. Lots with no operation are written to
    ``fish_orphan_lots``, and operation counts per outcome to ``fish_outcome_counts``. Returns a summary that
    accounts for every operation and lot.
    """
    set_utc_timezone(spark)
    store = Store(spark, target)
    source_dirs = source_folders(source)
    ingest_dump(read_dump(spark, dump or f"{source_dirs[0]}/fish_dump"), store)
    fish_atlas_publish(spark, [store.root, *source_dirs], store.root)
    store = Store(spark, store.root)
    with store.transaction():
        outcomes = reload_table(
            summarize_operation_outcomes(store),
            store.table("fish_operation_outcomes"),
            SOURCE,
        )
        store.table("fish_outcome_counts").replace(
            outcomes.groupBy("outcome").agg(F.count("*").alias("operations"))
        )
    return outcomes


def fish_catches_in_scope(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the lots of operations in the region or a planning area, with their species attributes.

    Points that could not be geolocated are written to ``unusable_fish_points``.
    """
    raw = RawTables(spark, source)
    store = Store(spark, target)
    operations, _ = store.publish(
        lambda: materialize(
            _load_operations(raw).select("ope_id", "pop_id", "station_code", "year")
        ),
        lambda: _report_unusable_points(raw, store),
    )
    return catches.build_catches(operations, raw["fish_lots"], raw["code_lists"])


def fish_population(spark: SparkSession, source: str) -> DataFrame:
    """Count fish per operation and species, with the observed and expected abundance classes."""
    raw = RawTables(spark, source)
    return _build_population(_load_operations(raw), raw)


def fish_operation_details(spark: SparkSession, source: str) -> DataFrame:
    """Return each regional operation's protocol, fishing method, area, pass count, position and river type."""
    raw = RawTables(spark, source)
    return catches.build_operation_details(
        _load_operations(raw), raw["fish_lots"], raw["monitoring_sites"]
    )


def fish_index_classes(spark: SparkSession, source: str) -> DataFrame:
    """Assign quality classes to each operation's score and its seven metrics."""
    raw = RawTables(spark, source)
    return _build_metrics(_load_operations(raw), raw)


def fish_community_publish(
    spark: SparkSession, source: str, target: Target | str | None = None
) -> DataFrame:
    """Reload the community table, which joins catches to score metrics on station and year."""
    raw = RawTables(spark, source)
    operations = materialize(_load_operations(raw))
    codes = raw["code_lists"]
    scores = score.classify_scores(operations, codes)
    community = publication.community(
        _build_population(operations, raw), scores, raw["monitoring_sites"], codes
    )
    return reload_table(community, open_table(spark, target, "fish_community"), SOURCE)


def fish_index_series(
    spark: SparkSession, source: str, target: Target | str | None = None
) -> DataFrame:
    """Reload the table of sixteen score series per station, year and territory."""
    raw = RawTables(spark, source)
    series = score.build_index_series(
        _build_metrics(_load_operations(raw), raw), raw["monitoring_sites"]
    )
    return reload_table(series, open_table(spark, target, "fish_score_series"), SOURCE)


def fish_index_biennial(
    spark: SparkSession, source: str, target: Target | str | None = None
) -> DataFrame:
    """Reload the table of two-year means for the score and its metrics."""
    raw = RawTables(spark, source)
    series = score.build_index_series(
        _build_metrics(_load_operations(raw), raw), raw["monitoring_sites"]
    )
    return reload_table(
        score.compute_biennial_means(series),
        open_table(spark, target, "fish_score_biennial"),
        SOURCE,
    )


def fish_catalog_publish(
    spark: SparkSession,
    source: str,
    schema: str | None = None,
    *,
    dumps_before: Sequence[int | None] = (2020, None),
) -> DataFrame:
    """Reload the atlas, community, series and biennial tables in a catalog schema, and summarise their contents.

    Publishes once per ``dumps_before`` entry, using the operations before that year, or all operations for ``None``.
    The schema is created if missing, with a generated name by default; its other tables are left unchanged.
    The four tables are updated atomically, so readers still see the complete previous version after a failure.
    """
    raw = RawTables(spark, source)
    catalog = CatalogSchema(spark, schema)
    sites = raw["monitoring_sites"]
    codes = raw["code_lists"]
    regional_operations = materialize(_load_operations(raw))
    tables = {name: catalog.table(name) for name in publication.SUMMED_COLUMNS}
    for cutoff_year in dumps_before:
        operations = (
            regional_operations.where(F.col("year") < cutoff_year)
            if cutoff_year
            else regional_operations
        )
        intermediates = _build_population(operations, raw), score.build_index_series(
            _build_metrics(operations, raw), sites
        )
        population, series = run_concurrently(
            spark, *(partial(materialize, df) for df in intermediates)
        )
        outputs = {
            "atlas": publication.atlas(population, operations, sites, codes),
            "community": publication.community(
                population, score.classify_scores(operations, codes), sites, codes
            ),
            "series": series,
            "biennial": score.compute_biennial_means(series),
        }
        catalog.publish(
            *(
                partial(reload_table, df, tables[name], SOURCE)
                for name, df in outputs.items()
            )
        )
    return publication.summarize_published_tables(
        {name: table.read() for name, table in tables.items()}
    )


def sampling_points_reproject(spark: SparkSession, source: str) -> DataFrame:
    """Reproject every sampling point to both Lambert-93 and WGS84, whichever of the two it was delivered in."""
    return catches.reproject_points(RawTables(spark, source)["fish_operations"])


def fish_dump_snapshot(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    name: str = "fish_dump",
) -> DataFrame:
    """Save the dump tables as the snapshot ``name``, restore them, and return their per-column null counts."""
    raw = RawTables(spark, source)
    snapshot_dir = f"{Store(spark, target).root}/_snapshots/{name}"
    snapshot_tables(
        {table: raw[table] for table in _INPUT_TABLES}, Store(spark, snapshot_dir)
    )
    restored = restore_snapshot(spark, snapshot_dir)
    return union_all(
        *(
            count_nulls(df).select(F.lit(table).alias("table_name"), "*")
            for table, df in restored.items()
        )
    )

"""Entry points for river invertebrates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.operators.aggregates import histogram
from aquifold.operators.columns import with_provenance
from aquifold.operators.joins import join_null_safe, semi_join_null_safe
from aquifold.operators.quantiles import compute_box_plot_stats
from aquifold.operators.reshape import to_wide
from aquifold.operators.sets import union_all, union_distinct
from aquifold.plans.invertebrates import audit, warehouse
from aquifold.plans.invertebrates.records import (
    INDEX_COLUMNS,
    INDICES,
    PRESSURE_COLUMNS,
    PRESSURES,
    join_labelled_sites,
    index_results,
    label_pressure_results,
    pressure_records,
    unpivot_pressure_results,
    read_records,
)
from aquifold.plans.sites.register import join_site_attributes
from aquifold.sinks.catalog import CatalogSchema
from aquifold.sinks.exports import QUOTED, TAB_SEPARATED, UNQUOTED, export_csv
from aquifold.sinks.loads import reload_table, replace_groups
from aquifold.sinks.store import Store
from aquifold.sources.deliveries import filter_usable_files
from aquifold.sources.tables import RawTables
from aquifold.workspace import (
    checkpoint,
    materialize_with_metric,
    materialize,
    repartition_for_parallelism,
)

SOURCE = "invertebrate index calculator"
# Parameter codes for the index, its taxon count and its five metrics.
METRIC_CODES = ("7613", "8050", "8054", "8055", "8056", "8057", "8058")

_RESULT_COLUMNS = ("sample_date", "series", "result")
_LOCATION_COLUMNS = ("site_label", "longitude", "latitude")


def _join_located_sites(df: DataFrame, sites: DataFrame) -> DataFrame:
    located_sites = sites.where("libelle IS NOT NULL AND longitude_wgs84 IS NOT NULL")
    return join_site_attributes(
        df, located_sites, "site_code", *_LOCATION_COLUMNS, how="inner"
    )


def _export_unknown_sites(unknown_sites: DataFrame, store: Store) -> None:
    export_csv(
        unknown_sites.select("report_line"),
        store,
        "invertebrate_unknown_sites",
        TAB_SEPARATED,
    )


def invertebrate_open_data_publish(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Store the index and pressure results for the given delivery ``years``, then export all years as open data.

    Both tables, the export, the file profile and the list of unknown sites are published in one transaction.
    """
    raw = RawTables(spark, source)
    store = Store(spark, target)
    sites = raw["monitoring_sites"]
    index_table = store.table(
        "invertebrate_index_results", partition_by="delivery_year"
    )
    pressure_table = store.table(
        "invertebrate_pressure_results", partition_by="delivery_year"
    )
    records = materialize(
        read_records(raw["delivery_files"], INDICES, PRESSURES, years=years)
    )
    labelled_records = with_provenance(join_labelled_sites(records, sites), SOURCE)
    with store.transaction():
        store.publish(
            lambda: index_table.replace_partitions(
                index_results(labelled_records), years
            ),
            lambda: pressure_table.replace_partitions(
                label_pressure_results(labelled_records, raw["code_lists"]), years
            ),
            lambda: store.table("invertebrate_profile").replace(
                audit.profile_records(records, sites)
            ),
            lambda: _export_unknown_sites(audit.unknown_sites(records, sites), store),
        )
        results = union_distinct(
            *(
                table.read().select("site_code", *_RESULT_COLUMNS)
                for table in (index_table, pressure_table)
            )
        )
        open_data = materialize(
            _join_located_sites(results, sites).select(
                "site_code", *_LOCATION_COLUMNS, *_RESULT_COLUMNS
            )
        )
        export_csv(
            with_provenance(repartition_for_parallelism(open_data), SOURCE),
            store,
            "invertebrate_open_data",
            QUOTED,
        )
    return open_data


def invertebrate_checked_publish(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Stage and audit the deliveries, then publish those that pass to both record tables.

    Each delivery in ``years`` overwrites its previously published rows; if it now fails the audit, those rows are
    deleted. Staged rows are discarded afterwards. Returns the audit results with each delivery's published row count
    in ``stored_records``.
    """
    raw = RawTables(spark, source)
    store = Store(spark, target)
    files = filter_usable_files(raw["delivery_files"], INDICES, PRESSURES, years=years)
    delivery_key = list(audit.DELIVERY_KEY)
    index_table = store.table(
        "invertebrate_index_records", partition_by="delivery_year"
    )
    pressure_table = store.table(
        "invertebrate_pressure_records", partition_by="delivery_year"
    )
    audit_table = store.table("invertebrate_audit")
    group_key = [*delivery_key, "delivery_year"]
    with store.staged(
        read_records(files, INDICES, PRESSURES)
    ) as staged, store.transaction():
        audit_table.replace(
            audit.audit_deliveries(staged, files, raw["monitoring_sites"])
        )
        audit_results = audit_table.read().withColumn(
            "delivery_year", F.year("period_start")
        )
        valid_records = with_provenance(
            semi_join_null_safe(staged, audit_results.where("published"), delivery_key),
            SOURCE,
        )
        store.publish(
            lambda: replace_groups(
                index_results(valid_records), index_table, audit_results, group_key
            ),
            lambda: replace_groups(
                pressure_records(valid_records),
                pressure_table,
                audit_results,
                group_key,
            ),
        )
    stored_records = union_all(
        index_table.read().select(*delivery_key),
        pressure_table.read().select(*delivery_key),
    )
    counts = stored_records.groupBy(*delivery_key).agg(
        F.count("*").alias("stored_records")
    )
    return join_null_safe(audit_table.read(), counts, delivery_key, "left").fillna(
        0, ["stored_records"]
    )


def invertebrate_index_read(spark: SparkSession, source: str) -> DataFrame:
    """Read all index files into one typed table."""
    return index_results(
        read_records(RawTables(spark, source)["delivery_files"], INDICES)
    ).select(*INDEX_COLUMNS)


def invertebrate_index_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the index results incrementally, one delivery year at a time.

    Each load appends only dates after the stored high-water mark and within its delivery year, so that a mistyped
    future date cannot block later deliveries.
    """
    table = Store(spark, target).table("invertebrate_index")
    labelled_results = join_labelled_sites(
        invertebrate_index_read(spark, source),
        RawTables(spark, source)["monitoring_sites"],
    )
    results = labelled_results.select(
        "delivery_year", "site_code", "site_label", *_RESULT_COLUMNS
    )
    results, years = materialize_with_metric(
        materialize, results, "collect_set(delivery_year)"
    )
    warehouse.load_yearly(results, table, years)
    return table.read() if table.exists() else results


def invertebrate_catalog_load(
    spark: SparkSession,
    source: str,
    schema: CatalogSchema | str | None = None,
    *,
    years: Sequence[int] | None = None,
    approve: warehouse.ApprovalCallback | None = None,
) -> DataFrame:
    """Load the given delivery ``years`` into the catalog tables ``indices`` and ``pressures`` in one transaction.

    Each table is loaded year by year, as in ``invertebrate_index_load``. ``approve`` can inspect both uncommitted
    tables and trigger a rollback. After a rollback or failure, readers still see the previous rows. Any interrupted
    commit is completed or rolled back first. The schema is created if missing, with a generated name by default, and
    its other tables are left unchanged. Returns a summary of the committed rows per table and site.
    """
    raw = RawTables(spark, source)
    schema = (
        schema if isinstance(schema, CatalogSchema) else CatalogSchema(spark, schema)
    )
    records = read_records(raw["delivery_files"], INDICES, PRESSURES, years=years)
    labelled_records = join_labelled_sites(records, raw["monitoring_sites"])
    warehouse.load_atomically(
        labelled_records, raw["code_lists"], schema, SOURCE, approve
    )
    return warehouse.summarize_by_site(schema)


def invertebrate_pressures_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reload the labelled pressure probabilities for known sites and export the list of unknown sites."""
    raw = RawTables(spark, source)
    store = Store(spark, target)
    records = materialize(read_records(raw["delivery_files"], PRESSURES))
    sites = raw["monitoring_sites"]
    pressures = label_pressure_results(
        join_labelled_sites(records, sites), raw["code_lists"]
    ).select(*PRESSURE_COLUMNS)
    stored_pressures, _ = store.publish(
        lambda: reload_table(pressures, store.table("invertebrate_pressures"), SOURCE),
        lambda: _export_unknown_sites(audit.unknown_sites(records, sites), store),
    )
    return stored_pressures


def invertebrate_metrics_wide(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Pivot the index and its metrics to one row per geolocated site and date, and export them for a map portal."""
    results = invertebrate_index_read(spark, source).where(
        F.col("sample_date").isNotNull() & F.col("parameter_code").isin(*METRIC_CODES)
    )
    sample_key = ["site_code", "sample_date"]
    wide_df = to_wide(
        results, sample_key, "parameter_code", "result", METRIC_CODES, prefix="m"
    )
    export_df = checkpoint(
        _join_located_sites(
            wide_df, RawTables(spark, source)["monitoring_sites"]
        ).selectExpr(
            *sample_key,
            "year(sample_date) AS year",
            "concat(year(sample_date), '/12/31') AS year_end",
            *_LOCATION_COLUMNS,
            *(name for name in wide_df.columns if name not in sample_key),
        )
    )
    export_csv(
        with_provenance(export_df, SOURCE),
        Store(spark, target),
        "invertebrate_metrics",
        UNQUOTED,
    )
    return export_df


def invertebrate_unknown_sites(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export and return the site codes that appear in the files but not in the register."""
    raw = RawTables(spark, source)
    records = read_records(raw["delivery_files"], INDICES, PRESSURES)
    unknown_sites = checkpoint(audit.unknown_sites(records, raw["monitoring_sites"]))
    _export_unknown_sites(unknown_sites, Store(spark, target))
    return unknown_sites


def invertebrate_load_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile both file families: records, operations, known and unknown sites, and dates."""
    raw = RawTables(spark, source)
    return audit.profile_records(
        read_records(raw["delivery_files"], INDICES, PRESSURES), raw["monitoring_sites"]
    )


def invertebrate_histograms(
    spark: SparkSession, source: str, *, bins: int = 30
) -> DataFrame:
    """Compute a histogram per series and year, using equal-width bins shared by all years of the series."""
    results = invertebrate_index_read(spark, source).where(
        "series IS NOT NULL AND sample_date IS NOT NULL"
    )
    return histogram(
        results.withColumn("year", F.year("sample_date")),
        ["series"],
        ["year"],
        "result",
        bins,
    )


def pressure_box_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute the quartiles, whiskers and outliers of each pressure's probability per year."""
    dated_records = read_records(
        RawTables(spark, source)["delivery_files"], PRESSURES
    ).where("sample_date IS NOT NULL")
    probabilities = unpivot_pressure_results(
        dated_records.withColumn("year", F.year("sample_date"))
    )
    return compute_box_plot_stats(probabilities, ["pressure_code", "year"], "result")

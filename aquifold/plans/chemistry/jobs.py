"""River chemistry entry points: load jobs, load validation and indicators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aquifold.operators.aggregates import estimate_distinct
from aquifold.operators.bloom import BloomFilter
from aquifold.operators.columns import with_provenance, drop_provenance
from aquifold.operators.profiling import (
    summarize_columns,
    profile_load,
    count_null_patterns,
    count_nulls_from_patterns,
    report_unresolved_codes,
)
from aquifold.operators.sets import checksum, diff_tables, union_all
from aquifold.operators.timeseries import (
    find_consecutive_runs,
    seasonal_decompose,
    forward_fill_daily,
)
from aquifold.operators.trends import compute_kendall_trend
from aquifold.plans.chemistry import analyses, extracts, quality
from aquifold.plans.sites.register import join_site_attributes
from aquifold.session import set_utc_timezone
from aquifold.sinks.catalog import CatalogTable, ensure_catalog_schema
from aquifold.sinks.database import Database, DatabaseTable, embedded_database
from aquifold.sinks.exports import (
    DECIMAL_COMMA,
    CsvFormat,
    export_csv,
    read_exported_lines,
)
from aquifold.sinks.loads import (
    Target,
    append_missing,
    write_audit_publish,
    reload_table,
)
from aquifold.sinks.store import Store, StoredTable
from aquifold.sources.splitting import RANGE_BYTES
from aquifold.sources.tables import RawTables
from aquifold.workspace import checkpoint

SOURCE = "river chemistry database"
# An initial load of deliveries before 2021, then the 2021 deliveries, which are submitted twice.
DELIVERY_YEARS = ((None, 2020), (2021, 2021), (2021, 2021))

_DISTINCT_COUNT_COLUMNS = {
    "cd_prelevement": "samples",
    "cd_parametre": "parameters",
    "cd_rdd": "networks",
}


def _read_analyses(
    spark: SparkSession, source: str, years: Sequence[int] | None = None
) -> DataFrame:
    return analyses.filter_by_sampling_year(
        RawTables(spark, source)["lab_analyses"], years
    )


def _get_standard_table(store: Store) -> StoredTable:
    return store.table("standard_analyses", partition_by="year")


def _replace_years(raw: DataFrame, store: Store, years: Sequence[int] | None) -> int:
    """Standardise and write ``raw``, publishing only if the written and computed rows have the same checksum."""
    table = _get_standard_table(store)
    observation = Observation()
    standardized = analyses.standardize_by_year(raw)
    observed = standardized.observe(
        observation, checksum(standardized), F.collect_set("year").alias("years")
    )

    def checksums_match() -> bool:
        written = table.read().where(F.col("year").isin(observation.get["years"]))
        return (
            written.agg(checksum(standardized)).first().checksum
            == observation.get["checksum"]
        )

    (written_count,) = write_audit_publish(
        store,
        [lambda: table.replace_partitions(with_provenance(observed, SOURCE), years)],
        {"stored rows equal the computed rows": checksums_match},
    )
    return written_count


def lab_analyses_standardize(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Deduplicate the analyses, fill defaults, and overwrite the corresponding year partitions.

    Writes the received, dropped and retained row counts to ``analysis_line_counts``.
    """
    raw = _read_analyses(spark, source, years)
    store = Store(spark, target)
    with store.transaction():
        written_count = _replace_years(raw, store, years)
        store.table("analysis_line_counts").replace(
            analyses.count_lines_by_outcome(raw, written_count)
        )
    return drop_provenance(_get_standard_table(store).read()).drop("date_livraison")


def land_lab_extracts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    sep: str = ";",
    encoding: str = "UTF-8",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Ingest new and changed extracts under ``source/<day>/``, and re-standardise only the affected years.

    Extracts have the ``lab_analyses`` columns except the delivery date, and must share a header within a run.
    The raw table and ``standard_analyses`` are updated in one transaction. Returns a summary that accounts for
    every line of every delivery.
    """
    set_utc_timezone(spark)
    store = Store(spark, target)
    with store.transaction():
        years = extracts.ingest_extracts(
            str(source), store, sep=sep, encoding=encoding, range_bytes=range_bytes
        )
        ingested = store.table("lab_analyses").read()
        if not _get_standard_table(store).exists():
            _replace_years(ingested, store, None)
        elif years:
            _replace_years(
                analyses.filter_by_sampling_year(ingested, years), store, years
            )
    return extracts.summarize_deliveries(store, _get_standard_table(store).read())


def lab_year_reload(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    years: Sequence[int] = (2020,),
    first_load_before: date = date(2021, 1, 1),
) -> DataFrame:
    """Reload only the ``years`` partitions to pick up late-arriving data, and summarise all stored years.

    If the table does not exist, it is first initialised with the rows delivered before ``first_load_before``.
    """
    raw = _read_analyses(spark, source)
    store = Store(spark, target)
    if not _get_standard_table(store).exists():
        _replace_years(
            raw.where(F.col("date_livraison") < first_load_before), store, None
        )
    _replace_years(analyses.filter_by_sampling_year(raw, years), store, years)
    return (
        _get_standard_table(store)
        .read()
        .groupBy("year")
        .agg(
            F.count("*").alias("row_count"),
            F.min("ligne_id").alias("first_line"),
            F.max("ligne_id").alias("last_line"),
            F.max("date_livraison").alias("last_delivery"),
            F.sum("resultat").alias("result_sum"),
        )
    )


def lab_facts_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reload the chemistry fact table, and write codes with no dimension id to ``chemistry_unresolved_codes``."""
    raw = RawTables(spark, source)
    store = Store(spark, target)
    keyed_analyses = analyses.build_keyed_analyses(
        raw["lab_analyses"], raw["monitoring_sites"], raw["code_lists"]
    )
    with store.transaction():
        facts = reload_table(keyed_analyses, store.table("chemistry_facts"), SOURCE)
        store.table("chemistry_unresolved_codes").replace(
            report_unresolved_codes(facts, analyses.DIMENSIONS)
        )
    return facts.select(*analyses.FACT_COLUMNS)


def lab_database_transfer(
    spark: SparkSession,
    source: str,
    *,
    database: Database | None = None,
    table: str = "chemistry.analyses",
) -> DataFrame:
    """Reload a database table with the analyses, and read back the rows with a non-null result.

    If the table does not exist, it is first created and populated. ``database`` defaults to an embedded
    database in the Spark process, which only works with a local session.
    """
    columns = (
        "ligne_id",
        "date_prelevement",
        "cd_site",
        "lb_station",
        "cd_parametre",
        "resultat",
        "rq_analyse",
    )
    raw_analyses = _read_analyses(spark, source).select(*columns)
    db_table = DatabaseTable(
        spark,
        database or embedded_database(spark),
        table,
        split_by="ligne_id",
        column_types="ligne_id bigint, date_prelevement date, resultat double, rq_analyse int",
    )
    if not db_table.exists():
        db_table.replace(raw_analyses)
    db_table.replace(raw_analyses)
    return db_table.read().where("resultat IS NOT NULL")


def lab_load_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the standardised analyses by year: row count, distinct codes, unknown sites and dates."""
    raw = RawTables(spark, source)
    raw_analyses = raw["lab_analyses"].select(
        "ligne_id", *analyses.DEDUP_KEY, "lq_analyse"
    )
    standardized = analyses.standardize_analyses(raw_analyses)
    profile = profile_load(
        standardized,
        ["year"],
        "date_prelevement",
        _DISTINCT_COUNT_COLUMNS,
        "cd_site",
        raw["monitoring_sites"],
    )
    return profile.drop("known_sites", "missing_dates")


def lab_profile_approx(spark: SparkSession, source: str) -> DataFrame:
    """Profile each delivery in one pass, with distinct counts estimated to within about one percent."""
    distinct_columns = {
        "samples": "cd_prelevement",
        "sites": "cd_site",
        "parameters": "cd_parametre",
        "networks": "cd_rdd",
    }
    return (
        _read_analyses(spark, source)
        .groupBy("date_livraison")
        .agg(
            F.count("*").alias("row_count"),
            F.min("date_prelevement").alias("first_date"),
            F.max("date_prelevement").alias("last_date"),
            *(
                estimate_distinct(column).alias(name)
                for name, column in distinct_columns.items()
            ),
        )
    )


def lab_missing_patterns(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count the raw analyses by null pattern, and write per-column null counts to ``analysis_missing_totals``."""
    raw = _read_analyses(spark, source)
    patterns = checkpoint(count_null_patterns(raw))
    Store(spark, target).table("analysis_missing_totals").replace(
        count_nulls_from_patterns(patterns, raw.columns)
    )
    return patterns.selectExpr(
        "array_join(missing_columns, ',') AS missing_columns",
        "size(missing_columns) AS missing_count",
        "row_count",
    )


def lab_column_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the numeric and date columns of the raw analyses, with exact quartiles."""
    return summarize_columns(
        _read_analyses(spark, source).select(
            "resultat", "lq_analyse", "rq_analyse", "date_prelevement"
        )
    )


def _resolve_target_table(spark: SparkSession, table: Target | str) -> Target:
    return (
        CatalogTable(spark, table, "year", ["ligne_id"])
        if isinstance(table, str)
        else table
    )


def lab_stored_comparison(
    spark: SparkSession,
    source: str,
    *,
    table: Target | str | None = None,
    stored_before: date = date(2022, 1, 1),
) -> DataFrame:
    """Return the rows that differ between a fresh load and ``table``, a target or a catalog table name.

    If ``table`` is omitted, the rows delivered before ``stored_before`` are used as the baseline.
    """
    raw = _read_analyses(spark, source)
    columns = (
        "date_prelevement",
        "cd_prelevement",
        "cd_site",
        "cd_parametre",
        "resultat",
        "lq_analyse",
    )
    stored = (
        _resolve_target_table(spark, table).read()
        if table
        else raw.where(F.col("date_livraison") < stored_before)
    )
    return diff_tables(
        stored.select(*columns),
        raw.where("resultat IS NOT NULL").select(*columns),
        distinct_fresh=True,
    )


def lab_catalog_reconcile(
    spark: SparkSession,
    source: str,
    table: Target | str | None = None,
    *,
    delivery_years: Sequence[tuple[int | None, int]] = DELIVERY_YEARS,
    reports: str | None = None,
) -> DataFrame:
    """Incrementally load deliveries into a catalog table, then reconcile it against a fresh full load.

    Each ``delivery_years`` entry is an inclusive year range for one run, which standardises the rows delivered in that
    range and appends those not yet stored. If empty, an existing table is only compared. A new table is partitioned by
    year and bucketed by ``ligne_id`` to avoid shuffling stored rows. The ``analysis_load_runs`` and
    ``analysis_side_profiles`` tables are written to the ``reports`` directory.
    """
    raw = RawTables(spark, source)
    store = Store(spark, reports)
    raw_analyses = raw["lab_analyses"]
    table = _resolve_target_table(
        spark, table or f"{ensure_catalog_schema(spark)}.analyses"
    )

    def standardize_batch(
        batch: DataFrame, duplicate_filter: BloomFilter | None
    ) -> DataFrame:
        return analyses.standardize_analyses(
            batch.drop("date_livraison"), resent=duplicate_filter
        )

    # Reuse the full history's Bloom filter of duplicates for each run, unless it is too saturated to be selective.
    duplicate_filter = analyses.build_duplicate_line_filter(raw_analyses)
    batches_by_range = {}
    insert_counts = []
    delivery_date = F.col("date_livraison")
    for start_year, end_year in delivery_years:
        batch = raw_analyses.where(delivery_date <= date(end_year, 12, 31))
        batch = (
            batch.where(delivery_date >= date(start_year, 1, 1))
            if start_year
            else batch
        )
        if (start_year, end_year) not in batches_by_range:
            batches_by_range[start_year, end_year] = standardize_batch(
                batch, None if duplicate_filter.is_overfull else duplicate_filter
            )
        insert_counts.append(
            append_missing(
                with_provenance(batches_by_range[start_year, end_year], SOURCE),
                table,
                ["ligne_id"],
            )
        )

    sides = {
        "stored": drop_provenance(table.read()),
        "fresh": standardize_batch(raw_analyses, duplicate_filter),
    }
    differences = analyses.reconcile(**sides)
    combined = union_all(
        *(df.withColumn("side", F.lit(side)) for side, df in sides.items())
    )
    profiles = profile_load(
        combined,
        ["side"],
        "date_prelevement",
        _DISTINCT_COUNT_COLUMNS,
        "cd_site",
        raw["monitoring_sites"],
    )
    runs = spark.range(1, len(insert_counts) + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("run")
    )
    runs = runs.withColumn(
        "rows_inserted",
        F.element_at(F.lit(insert_counts).cast("array<bigint>"), F.col("run")),
    )
    store.publish(
        lambda: store.table("analysis_side_profiles").replace(profiles),
        lambda: store.table("analysis_load_runs").append(with_provenance(runs, SOURCE)),
    )
    return differences


def quality_annual_q90(
    spark: SparkSession, source: str, *, years: Sequence[int] | None = None
) -> DataFrame:
    """Compute the annual 90th percentile of each parameter at each site."""
    return quality.compute_annual_q90(
        quality.select_water_results(_read_analyses(spark, source, years))
    )


def _compute_trends(
    spark: SparkSession, source: str, years: Sequence[int] | None, alpha: float
) -> DataFrame:
    return compute_kendall_trend(
        quality_annual_q90(spark, source, years=years),
        quality.SERIES_KEY,
        "year",
        "q90",
        alpha=alpha,
    )


def quality_trends(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    years: Sequence[int] | None = None,
    alpha: float = 0.05,
) -> DataFrame:
    """Test each site and parameter for a trend in its annual 90th percentile, at significance level ``alpha``.

    Writes the site count per parameter and verdict to ``trend_verdict_counts``.
    """
    store = Store(spark, target)
    with store.transaction():
        trends = reload_table(
            _compute_trends(spark, source, years, alpha),
            store.table("quality_trends"),
            SOURCE,
        )
        store.table("trend_verdict_counts").replace(quality.count_verdicts(trends))
    return trends


def quality_trends_by_territory(
    spark: SparkSession,
    source: str,
    *,
    years: Sequence[int] | None = None,
    alpha: float = 0.05,
) -> DataFrame:
    """Count sites per territory and parameter by trend verdict: rising, falling, not significant or too short."""
    sites = RawTables(spark, source)["monitoring_sites"]
    return quality.count_verdicts_by_territory(
        _compute_trends(spark, source, years, alpha), sites
    )


def quality_open_data_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    layout: CsvFormat = DECIMAL_COMMA,
) -> DataFrame:
    """Export the annual indicators as open data CSV files, and return the lines read back from them."""
    sites = RawTables(spark, source)["monitoring_sites"]
    store = Store(spark, target)
    labelled = join_site_attributes(
        quality_annual_q90(spark, source), sites, "site_code", "site_label"
    )
    indicators = labelled.select(
        "site_code", "site_label", "parameter_code", "year", "measurements", "q90"
    )
    export_csv(indicators, store, "annual_quality", layout)
    return read_exported_lines(store, "annual_quality")


def quality_quantiles_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each parameter's annual median and 90th percentile across all sites, within 0.1% rank error."""
    quantiles = "percentile_approx(resultat, array(0.5, 0.9), 1000)"
    return (
        _read_analyses(spark, source)
        .where(f"cd_support = '{quality.WATER_SUPPORT_CODE}'")
        .where(
            "cd_parametre IS NOT NULL AND date_prelevement IS NOT NULL AND resultat IS NOT NULL"
        )
        .groupBy(
            F.col("cd_parametre").alias("parameter_code"),
            F.year("date_prelevement").alias("year"),
        )
        .agg(
            F.expr("count(*) AS results"),
            F.expr("min(resultat) AS min_result"),
            F.expr(f"{quantiles}[0] AS median"),
            F.expr(f"{quantiles}[1] AS q90"),
            F.expr("max(resultat) AS max_result"),
        )
    )


def monitoring_year_runs(spark: SparkSession, source: str) -> DataFrame:
    """Find runs of consecutive monitored years for each site and parameter."""
    results = quality.select_water_results(_read_analyses(spark, source))
    return find_consecutive_runs(
        results.withColumn("year", F.year("day")), quality.SERIES_KEY, "year"
    )


def most_sampled_sites(
    spark: SparkSession,
    source: str,
    *,
    parameter: str = quality.AMMONIUM,
    count: int = 10,
) -> DataFrame:
    """Return the top ``count`` sites ranked by sample count for a parameter, including ties."""
    return quality.get_most_sampled_sites(
        quality.select_water_results(_read_analyses(spark, source), parameter), count
    )


def daily_series_fill(
    spark: SparkSession, source: str, *, parameter: str = quality.AMMONIUM
) -> DataFrame:
    """Resample each site's irregular measurements to a daily series, forward-filling the gaps."""
    measurements = quality.select_water_results(
        _read_analyses(spark, source), parameter
    ).distinct()
    return forward_fill_daily(measurements, ["site_code"], "day", "value").selectExpr(
        "*", "day = observed_on AS observed"
    )


def seasonal_decomposition(
    spark: SparkSession, source: str, *, parameter: str = quality.AMMONIUM
) -> DataFrame:
    """Decompose each site's daily series into trend, seasonal and remainder components."""
    return seasonal_decompose(
        daily_series_fill(spark, source, parameter=parameter),
        ["site_code"],
        "day",
        "value",
    )

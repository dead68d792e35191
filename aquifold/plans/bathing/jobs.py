"""Job entry points for the bathing water pipelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aquifold.operators.columns import with_provenance, drop_provenance
from aquifold.plans.bathing import season, workbooks
from aquifold.plans.bathing.combined import build_combined_series
from aquifold.plans.bathing.samples import (
    summarize_alerts,
    build_analysis_facts,
    decode_series,
)
from aquifold.plans.bathing.toxin_model import area_under_roc, predict_toxins
from aquifold.plans.bathing.workbooks import (
    BAN_SHEET,
    BATHING_FAMILY,
    COUNT_SHEET,
    SITE_SHEET,
    TOXIN_SHEET,
)
from aquifold.sinks.loads import (
    append_missing,
    repartition_for_write,
    filter_new_rows,
    reload_table,
    record_run,
    read_matching_partitions,
)
from aquifold.sinks.store import Store
from aquifold.sources.deliveries import find_ambiguous_deliveries, filter_usable_files
from aquifold.sources.tables import SCHEMAS, RawTables
from aquifold.sources.workbooks import read_sheets
from aquifold.workspace import checkpoint, materialize

SOURCE = "bathing water health monitoring"

_DELIVERY_KEY = ("folder", "period_start")


def _append_seasons(site_list: DataFrame, raw: RawTables, store: Store) -> DataFrame:
    table = store.table("bathing_seasons")
    seasons = season.build_season_facts(
        site_list, raw["monitoring_sites"], raw["code_lists"]
    )
    append_missing(with_provenance(seasons, SOURCE), table, ["file_path"])
    return drop_provenance(table.read()).drop("file_path")


def _append_bans(ban_rows: DataFrame, raw: RawTables, store: Store) -> DataFrame:
    table = store.table("bathing_bans")
    bans = season.build_ban_facts(ban_rows, raw["monitoring_sites"], raw["code_lists"])
    append_missing(with_provenance(bans, SOURCE), table, ["file_path"])
    return drop_provenance(table.read()).drop("file_path")


def _find_rejected_deliveries(
    files: DataFrame, sheet_rows: DataFrame, years: Sequence[int] | None
) -> DataFrame:
    ambiguous = find_ambiguous_deliveries(
        filter_usable_files(files, BATHING_FAMILY, years=years)
    )
    return ambiguous.selectExpr(*_DELIVERY_KEY, "'several files' AS error").unionByName(
        sheet_rows.where("error IS NOT NULL").select(*_DELIVERY_KEY, "error")
    )


def land_bathing_samples(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Append the toxin sheet of each new workbook to the raw table ``bathing_samples``, which the alert jobs read.

    Each row records its source workbook and row number. The table is append-only, so it can be a streaming source. A
    landed workbook is not parsed again. Ambiguous and unreadable deliveries are listed in
    ``bathing_sample_rejections`` and retried on every run.
    """
    files = RawTables(spark, source)["delivery_files"]
    store = Store(spark, target)
    deliveries_table = store.table("bathing_sample_deliveries")
    samples_table = store.table("bathing_samples")
    pending = filter_new_rows(
        workbooks.filter_unambiguous_workbooks(files, years),
        deliveries_table,
        _DELIVERY_KEY,
    )
    sheet_rows = materialize(read_sheets(pending, TOXIN_SHEET))
    valid_rows = sheet_rows.where("error IS NULL")
    error_rows = sheet_rows.where("error IS NOT NULL")
    parsed_deliveries = pending.select(*_DELIVERY_KEY, "file_path").join(
        error_rows, "file_path", "left_anti"
    )
    columns = (
        *StructType.fromDDL(SCHEMAS["bathing_samples"]).names,
        "file_path",
        "row_no",
    )
    store.publish(
        lambda: record_run(
            samples_table, samples_table.append(valid_rows.select(*columns))
        ),
        lambda: deliveries_table.append(parsed_deliveries),
        lambda: store.table("bathing_sample_rejections").replace(
            _find_rejected_deliveries(files, sheet_rows, years)
        ),
    )
    return samples_table.read()


def bathing_workbook_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Load the sites, seasons, analyses and bans of each yearly workbook, and return the stored analyses.

    Each workbook is parsed once. Its rows are committed together with its entry in ``bathing_deliveries``, so
    the load is idempotent. ``bathing_rejections`` lists the ambiguous and unreadable deliveries, and
    ``bathing_load_summaries`` holds the site, sample and alert counts of each load.
    """
    raw = RawTables(spark, source)
    store = Store(spark, target)
    files = raw["delivery_files"]
    sites = raw["monitoring_sites"]
    deliveries_table = store.table("bathing_deliveries")
    analyses_table = store.table("bathing_analyses")

    pending = filter_new_rows(
        workbooks.filter_unambiguous_workbooks(files, years),
        deliveries_table,
        _DELIVERY_KEY,
    )
    sheet_rows = materialize(read_sheets(pending, SITE_SHEET, TOXIN_SHEET, BAN_SHEET))
    rejected = _find_rejected_deliveries(files, sheet_rows, years)
    site_list = season.clean_site_list(
        workbooks.select_sheet_rows(sheet_rows, SITE_SHEET)
    )
    samples = workbooks.select_sheet_rows(sheet_rows, TOXIN_SHEET)
    facts = build_analysis_facts(
        samples, sites, raw["code_lists"], carried=["file_path"]
    )
    store.publish(
        lambda: analyses_table.append(with_provenance(facts, SOURCE)),
        lambda: append_missing(site_list, store.table("bathing_sites"), ["file_path"]),
        lambda: _append_seasons(site_list, raw, store),
        lambda: _append_bans(
            workbooks.select_sheet_rows(sheet_rows, BAN_SHEET), raw, store
        ),
        lambda: deliveries_table.append(
            sheet_rows.where("error IS NULL")
            .select(*_DELIVERY_KEY, "file_path")
            .distinct()
        ),
        lambda: store.table("bathing_rejections").replace(rejected),
        lambda: store.table("bathing_load_summaries").append(
            with_provenance(summarize_alerts(samples, sites), SOURCE)
        ),
    )
    sample_columns = ("file_path", "site_code", "site_id", "date_id", "sample_code")
    return analyses_table.read().select(
        *sample_columns, "series_code", "series_id", "result", "remark_id", "loq"
    )


def bathing_seasons_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the cleaned list of bathing sites, and append one season per site for each new workbook."""
    raw = RawTables(spark, source)
    store = Store(spark, target)
    sites_table = store.table("bathing_sites")
    with store.transaction():
        sites_table.replace(
            season.clean_site_list(
                workbooks.read_sheet(raw["delivery_files"], SITE_SHEET)
            )
        )
        return _append_seasons(sites_table.read(), raw, store)


def bathing_bans_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append the bans of each new workbook, with their total and in-season durations."""
    raw = RawTables(spark, source)
    return _append_bans(
        workbooks.read_sheet(raw["delivery_files"], BAN_SHEET),
        raw,
        Store(spark, target),
    )


def cyano_series_decode(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot the samples into series, decoding censored values such as ``<0,3`` and ``N.D.``."""
    return decode_series(RawTables(spark, source)["bathing_samples"])


def cyano_analyses_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Incrementally append ten fact rows for each sample row that has not been loaded yet.

    New rows are detected by comparing with the raw rows stored in ``cyano_loaded_samples``, so a corrected row or an
    extra duplicate of a loaded row counts as new. Only the partitions for the incoming ``years`` are read from it.
    """
    raw = RawTables(spark, source)
    store = Store(spark, target)
    facts_table, loaded_table = (
        store.table(name, partition_by="year")
        for name in ("cyano_facts", "cyano_loaded_samples")
    )
    samples = raw["bathing_samples"].withColumn("year", F.year("plv_date"))
    if years is not None:
        samples = samples.where(F.col("year").isin(*years))
    if loaded_table.exists():
        samples = materialize(
            samples.exceptAll(
                read_matching_partitions(samples, loaded_table, samples.columns)
            )
        )
    samples = repartition_for_write(samples, loaded_table)
    facts = build_analysis_facts(
        samples, raw["monitoring_sites"], raw["code_lists"], carried=["year"]
    )
    store.publish(
        lambda: record_run(
            facts_table, facts_table.append(with_provenance(facts, SOURCE))
        ),
        lambda: loaded_table.append(samples),
    )
    return drop_provenance(facts_table.read()).drop("year")


def cyano_results_combined(spark: SparkSession, source: str) -> DataFrame:
    """Union the workbooks' cell counts, days above the bloom limit and toxin results as named series with units."""
    raw = RawTables(spark, source)
    sheet_rows = materialize(
        read_sheets(
            workbooks.filter_unambiguous_workbooks(raw["delivery_files"]),
            COUNT_SHEET,
            TOXIN_SHEET,
        )
    )
    exceedances = season.compute_exceedance_days(
        workbooks.select_sheet_rows(sheet_rows, COUNT_SHEET)
    )
    return build_combined_series(
        exceedances,
        workbooks.select_sheet_rows(sheet_rows, TOXIN_SHEET),
        raw["code_lists"],
    )


def cyano_alert_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each year's samples: sites, toxin detections and health alerts."""
    raw = RawTables(spark, source)
    return summarize_alerts(raw["bathing_samples"], raw["monitoring_sites"])


def cyano_exceedance_days(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    limit: int = season.BLOOM_LIMIT,
) -> DataFrame:
    """Compute the in-season days above ``limit`` following each cell count, and store the series and a summary."""
    count_rows = workbooks.read_sheet(
        RawTables(spark, source)["delivery_files"], COUNT_SHEET
    )
    store = Store(spark, target)
    exceedances = checkpoint(
        season.compute_exceedance_days(count_rows, limit).drop("sample_code")
    )
    store.publish(
        lambda: reload_table(
            season.build_exceedance_series(exceedances),
            store.table("bloom_series"),
            SOURCE,
        ),
        lambda: store.table("bloom_summary").replace(
            season.summarize_exceedances(exceedances, limit)
        ),
    )
    return exceedances


def bathing_alerts_vs_bans(spark: SparkSession, source: str) -> DataFrame:
    """Count the alert days covered by a bathing ban, per site and year."""
    raw = RawTables(spark, source)
    return season.compute_ban_coverage(
        raw["bathing_samples"], workbooks.read_sheet(raw["delivery_files"], BAN_SHEET)
    )


def toxin_presence_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    held_out_year: int = 2021,
) -> DataFrame:
    """Predict toxin presence from cell counts, and write the model's ROC AUC to ``toxin_model_quality``."""
    store = Store(spark, target)
    predictions = predict_toxins(
        RawTables(spark, source)["bathing_samples"], held_out_year
    )
    with store.transaction():
        stored_predictions = reload_table(
            predictions, store.table("toxin_predictions"), SOURCE
        )
        store.table("toxin_model_quality").replace(area_under_roc(stored_predictions))
    return stored_predictions

"""Entry points for groundwater levels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.operators.columns import with_provenance, drop_provenance
from aquifold.operators.ranking import batch_codes
from aquifold.operators.timeseries import resample_daily, forward_fill
from aquifold.plans.groundwater import bulletins, drought, levels
from aquifold.plans.groundwater.forecast import forecast_errors, forecast_levels
from aquifold.plans.groundwater.regimes import cluster_profiles, build_seasonal_profiles
from aquifold.plans.groundwater.stations import (
    LEVEL_STATIONS,
    reconcile_stations,
    get_station_positions,
)
from aquifold.plans.intake import landing
from aquifold.plans.intake.refresh import fetch_pages_for_refresh
from aquifold.plans.sites.register import GROUNDWATER
from aquifold.sinks.loads import (
    Target,
    append_newer,
    upsert_by_key,
    filter_new_rows,
    open_table,
    reload_table,
    record_run,
)
from aquifold.sinks.store import Store
from aquifold.sources.api import read_records
from aquifold.sources.deliveries import filter_usable_files
from aquifold.sources.fetch import PagedApi, resolve_paged_api
from aquifold.sources.sharding import ShardingConfig, batch_keys
from aquifold.sources.tables import RawTables
from aquifold.sources.workbooks import read_sheets
from aquifold.workspace import broadcast_if_small, checkpoint

LEVEL_SOURCE = "groundwater level API"
BULLETIN_SOURCE = "groundwater expert bulletin"


def _positions(raw: RawTables) -> DataFrame:
    return broadcast_if_small(
        get_station_positions(read_records(raw["api_pages"], LEVEL_STATIONS))
    )


def _append_levels(readings: DataFrame, table: Target, run: int) -> None:
    append_newer(
        with_provenance(readings.withColumn("run", F.lit(run)), LEVEL_SOURCE),
        table,
        "epoch_ms",
    )


def land_groundwater_levels(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    service: PagedApi | str | None = None,
    row_limit: int = 20_000,
    page_size: int | None = None,
    stations_per_request: int = 50,
) -> DataFrame:
    """Fetch and land the full history of every registered groundwater station, then load newer readings.

    ``service`` is the level API client or its URL. Requests are sharded until each fits within ``row_limit``. A single
    station-day that exceeds the limit is skipped and recorded in ``level_readings_requests``. The raw table
    ``level_readings`` is overwritten and ``groundwater_levels`` appended to atomically, and only if no page is
    missing, because the incremental load would never backfill it. Returns a summary of both tables per station and day.
    """
    api = resolve_paged_api(spark, service, page_size)
    raw = RawTables(spark, source)
    store = Store(spark, target)
    raw_table = store.table("level_readings")
    levels_table = store.table("groundwater_levels", partition_by="year")
    batches = batch_keys(
        raw["monitoring_sites"].where(f"typesite = {GROUNDWATER}"),
        "code",
        stations_per_request,
    )
    sharding = ShardingConfig(
        "code_bss", ("date_debut_mesure", "date_fin_mesure"), row_limit
    )
    with fetch_pages_for_refresh(
        api, landing.level_endpoint(), batches, sharding, raw_table
    ) as pages:
        record_run(raw_table, raw_table.replace(landing.extract_level_records(pages)))
        readings = levels.normalize_readings(raw_table.read())
        _append_levels(
            levels.enrich_readings(readings, _positions(raw)),
            levels_table,
            run=len(raw_table.runs()),
        )
    return levels.summarize_daily_loads(readings, levels_table.read())


def groundwater_level_load(
    spark: SparkSession,
    source: str,
    target: Target | str | None = None,
    *,
    run_dates: Sequence[date | None] = (date(2021, 12, 1), None),
) -> DataFrame:
    """Append readings newer than the table's high-water mark, enriched with station coordinates.

    Each entry in ``run_dates`` triggers one run over the readings received before that date, or all readings for
    ``None``. Late-arriving readings are skipped; ``groundwater_corrections_merge`` handles them.
    """
    raw = RawTables(spark, source)
    table = open_table(spark, target, "groundwater_levels", partition_by="year")
    readings = levels.enrich_readings(
        levels.normalize_readings(raw["level_readings"]), _positions(raw)
    )
    for run, run_date in enumerate(run_dates, start=1):
        _append_levels(
            readings.where(F.col("received_at") < run_date) if run_date else readings,
            table,
            run,
        )
    measures = ("level", "depth", "qualification", "qualification_code")
    return table.read().select(
        *levels.READING_KEY, *measures, "month", "year", "longitude", "latitude", "run"
    )


def groundwater_corrections_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    received_from: date = date(2021, 12, 1),
) -> DataFrame:
    """Upsert readings received on or after ``received_from``, keyed by station and measurement time.

    If the table does not exist, it is initialized with the readings received earlier. Only affected year
    partitions are rewritten, and a merge that is already committed is skipped.
    """
    raw = RawTables(spark, source)
    store = Store(spark, target)
    table = store.table("corrected_levels", partition_by="year")
    readings = levels.normalize_readings(raw["level_readings"])
    is_new = F.col("received_at") >= received_from
    if not table.exists():
        table.replace(
            levels.get_latest_versions(readings.where(~is_new)).withColumn(
                "action", F.lit("kept")
            )
        )
    merge_marker = f"Merged from {received_from}: {raw.fingerprint('level_readings')}"
    if table.comment != merge_marker:
        corrections = levels.get_latest_versions(readings.where(is_new))
        with store.transaction():
            upsert_by_key(
                corrections,
                table,
                [*levels.READING_KEY, "year"],
                levels.apply_corrections,
            )
            table.stamp(merge_marker)
    return table.read().select(*levels.READING_COLUMNS, "action")


def groundwater_bulletin_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append expert level and trend ratings from workbooks that have not been loaded yet.

    Unreadable workbooks are recorded in ``unreadable_bulletins`` and retried on the next run.
    """
    raw = RawTables(spark, source)
    store = Store(spark, target)
    table = store.table("groundwater_monthly_states")
    workbooks = filter_usable_files(
        raw["delivery_files"], bulletins.CUMULATIVE, bulletins.MONTHLY
    )
    pending = filter_new_rows(
        workbooks.select("file_path", "family", "period_start", "content"),
        table,
        ["file_path"],
    )
    rows = checkpoint(read_sheets(pending, bulletins.RATINGS_SHEET))
    series = bulletins.build_bulletin_series(
        rows, raw["monitoring_sites"], raw["code_lists"]
    )
    store.publish(
        lambda: table.append(with_provenance(series, BULLETIN_SOURCE)),
        lambda: store.table("unreadable_bulletins").replace(
            rows.select("file_path", "error").dropna()
        ),
    )
    return drop_provenance(table.read())


def groundwater_monthly_means(spark: SparkSession, source: str) -> DataFrame:
    """Report the mean level and depth per registered station, year and month."""
    raw = RawTables(spark, source)
    return levels.compute_monthly_means(
        levels.normalize_readings(raw["level_readings"]), raw["monitoring_sites"]
    )


def groundwater_daily_levels(spark: SparkSession, source: str) -> DataFrame:
    """Report each station's daily level with gaps forward-filled; ``measured_level`` is null on filled days."""
    readings = levels.normalize_readings(RawTables(spark, source)["level_readings"])
    daily = resample_daily(readings, ["code_bss"], "day", "level").withColumn(
        "measured_level", F.col("level")
    )
    return forward_fill(daily, ["code_bss"], "day", "level")


def groundwater_drought_spells(
    spark: SparkSession, source: str, target: str | None = None, *, percent: int = 20
) -> DataFrame:
    """Write each station's forward-filled daily levels and its spells below the monthly ``percent``-th percentile.

    The tables ``groundwater_daily_levels`` and ``groundwater_drought_spells`` are overwritten in one transaction.
    """
    readings = levels.normalize_readings(RawTables(spark, source)["level_readings"])
    store = Store(spark, target)
    with store.transaction():
        daily = reload_table(
            drought.build_daily_levels(readings),
            store.table("groundwater_daily_levels"),
            LEVEL_SOURCE,
        )
        spells = drought.find_drought_spells(daily, percent)
        return reload_table(
            spells, store.table("groundwater_drought_spells"), LEVEL_SOURCE
        )


def groundwater_vs_normal(
    spark: SparkSession, source: str, *, months: int = 12
) -> DataFrame:
    """Compare each station's recent monthly levels with its historical normals for the same calendar month."""
    raw = RawTables(spark, source)
    readings = levels.normalize_readings(raw["level_readings"])
    report = levels.compare_recent_to_normals(readings, raw["monitoring_sites"], months)
    return report.orderBy("first_recent_at", "code_bss")


def groundwater_latest_month(spark: SparkSession, source: str) -> DataFrame:
    """Report all readings from the latest month, with station attributes."""
    raw = RawTables(spark, source)
    return levels.get_latest_month_readings(
        levels.normalize_readings(raw["level_readings"]), raw["monitoring_sites"]
    )


def groundwater_station_check(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile stations across the readings, the API and the site register."""
    raw = RawTables(spark, source)
    api_records = read_records(raw["api_pages"], LEVEL_STATIONS)
    return reconcile_stations(
        raw["level_readings"], api_records, raw["monitoring_sites"]
    )


def groundwater_request_batches(
    spark: SparkSession, source: str, *, batch_size: int = 50
) -> DataFrame:
    """Split registered groundwater station codes into batches small enough for one API request."""
    stations = RawTables(spark, source)["monitoring_sites"].where(
        f"typesite = {GROUNDWATER}"
    )
    return batch_codes(stations, "code", batch_size)


def aquifer_regime_clusters(
    spark: SparkSession, source: str, *, clusters: int = 4
) -> DataFrame:
    """Cluster stations by their seasonal level profile."""
    readings = levels.normalize_readings(RawTables(spark, source)["level_readings"])
    return cluster_profiles(build_seasonal_profiles(readings), clusters).drop("profile")


def groundwater_level_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    held_out_from: date = date(2021, 3, 1),
) -> DataFrame:
    """Forecast monthly levels from ``held_out_from`` onwards, training only on earlier months.

    The table ``forecast_errors`` compares the forecast with a calendar-month mean baseline.
    """
    readings = levels.normalize_readings(RawTables(spark, source)["level_readings"])
    store = Store(spark, target)
    with store.transaction():
        forecasts = reload_table(
            forecast_levels(readings, held_out_from),
            store.table("level_forecasts"),
            LEVEL_SOURCE,
        )
        store.table("forecast_errors").replace(forecast_errors(forecasts))
    return forecasts

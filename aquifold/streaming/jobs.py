"""Entry points for the streaming jobs.

Each job reads the unprocessed files of a raw table, ``files_per_batch`` at a time, and returns the output table
once it has caught up. Rerunning with the same ``target`` resumes from the checkpoint. If the raw table is
published by a landing job, each micro-batch contains only complete landings.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.operators.aggregates import last_per_key
from aquifold.plans.bathing.samples import alert_level
from aquifold.plans.groundwater.levels import READING_COLUMNS, normalize_readings
from aquifold.plans.invertebrates.records import INDICES, index_results, read_records
from aquifold.plans.sites.register import join_site_attributes
from aquifold.sinks.folds import MergeOnReadTable
from aquifold.sinks.store import Store
from aquifold.sources.tables import RawTables
from aquifold.streaming import deliveries, levels
from aquifold.streaming.runner import run_stream

# Process a backlog in batches so that an interruption loses at most one batch of work.
FILES_PER_BATCH = 1000

ALERTS_TABLE = "bathing_alert_states"
INDEX_TABLE = "current_index_results"

_RESULT_KEY = ("operation_code", "parameter_code")
_RESULT_COLUMNS = (*_RESULT_KEY, "site_code", "sample_date", "result", "file_path")


def alert_states(store: Store) -> MergeOnReadTable:
    """Open the table of current alert states per bathing site. States are monotonic, so the maximum is the latest."""
    order_by = ["last_date", "alert_level", "last_alert_date", "updated_at"]
    return MergeOnReadTable(
        store.table(ALERTS_TABLE),
        lambda states: last_per_key(states, ["site_code"], order_by),
    )


def current_index_results(store: Store) -> MergeOnReadTable:
    """Open the table holding the most recently received result for each operation and parameter."""
    order_by = ["received_at", "file_path", "line_no"]
    return MergeOnReadTable(
        store.table(INDEX_TABLE),
        lambda results: last_per_key(results, _RESULT_KEY, order_by),
    )


def _readings_stream_factory(
    spark: SparkSession, source: str, files_per_batch: int, *, reread: bool
) -> Callable[[str], DataFrame]:
    raw = RawTables(spark, source)
    return lambda metadata_dir: normalize_readings(
        raw.stream("level_readings", files_per_batch, metadata_dir, reread=reread)
    )


def stream_level_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    max_delay_days: int = 90,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Load deduplicated groundwater readings, quarantining those that arrive more than ``max_delay_days`` late."""
    apply_batch = partial(
        levels.store_deduplicated_readings, max_delay_days=max_delay_days
    )
    open_stream = _readings_stream_factory(spark, source, files_per_batch, reread=True)
    store = run_stream(spark, target, "level_load", open_stream, apply_batch)
    return levels.open_readings_table(store).read().select(*READING_COLUMNS)


def stream_monthly_levels(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update monthly statistics per groundwater station, however late the readings arrive."""
    open_stream = _readings_stream_factory(spark, source, files_per_batch, reread=False)
    store = run_stream(
        spark, target, "monthly_levels", open_stream, levels.update_monthly_totals
    )
    statistics = (
        "readings",
        "levels",
        "min_level",
        "max_level",
        "try_divide(level_sum, levels) AS mean_level",
    )
    return (
        levels.open_monthly_totals_table(store)
        .read()
        .selectExpr(*levels.STATION_MONTH_KEY, *statistics, "last_received_at")
    )


def stream_station_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    max_gap_days: int = 31,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally sessionize each groundwater station's activity so that outages appear as gaps."""
    apply_batch = partial(levels.update_activity_sessions, max_gap_days=max_gap_days)
    open_stream = _readings_stream_factory(spark, source, files_per_batch, reread=True)
    store = run_stream(spark, target, "station_activity", open_stream, apply_batch)
    return levels.activity_spells(store, max_gap_days).read()


def stream_cyano_alert_state(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keep each bathing site's current health alert level up to date.

    The streaming state is one small row per site. It holds maxima, so an older sample never overwrites a newer one.
    """
    raw = RawTables(spark, source)

    def open_states_stream(metadata_dir: str) -> DataFrame:
        return (
            raw.stream("bathing_samples", files_per_batch, metadata_dir)
            .where("site_code IS NOT NULL AND plv_date IS NOT NULL")
            .withColumn("alert_level", alert_level())
            .groupBy("site_code")
            .agg(
                F.expr("max(struct(plv_date AS last_date, alert_level)) AS latest"),
                F.expr("max(IF(alert_level > 0, plv_date, NULL)) AS last_alert_date"),
            )
        )

    def upsert_states(updates: DataFrame, store: Store) -> None:
        enriched = join_site_attributes(
            updates, raw["monitoring_sites"], "site_code", "site_label"
        )
        states = enriched.select(
            "site_code", "site_label", "latest.*", "last_alert_date"
        )
        alert_states(store).add(states.withColumn("updated_at", F.current_timestamp()))

    return (
        alert_states(
            run_stream(spark, target, "alert_states", open_states_stream, upsert_states)
        )
        .read()
        .drop("updated_at")
    )


def stream_invertebrate_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest invertebrate index files as they arrive, upserting results by operation and parameter.

    Records with a null operation or parameter code are dropped.
    """

    def upsert_results(files: DataFrame, store: Store) -> None:
        records = index_results(read_records(files, INDICES)).dropna(subset=_RESULT_KEY)
        current_index_results(store).add(
            records.select(*_RESULT_COLUMNS, "received_at", "line_no")
        )

    def open_files_stream(metadata_dir: str) -> DataFrame:
        files = RawTables(spark, source).stream(
            "delivery_files", files_per_batch, metadata_dir, reread=True
        )
        return files.where(F.col("family") == INDICES)

    store = run_stream(
        spark, target, "index_results", open_files_stream, upsert_results
    )
    return current_index_results(store).read().select(*_RESULT_COLUMNS)


def stream_deliveries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Load each new index, pressure or bulletin file exactly once into its family's table, and reconcile all files.

    The tables are ``delivered_indices``, ``delivered_pressures`` and ``delivered_bulletins``. ``delivery_statuses``
    records the status of every file: ``loaded``, ``lock``, ``unreadable`` or ``other_family``.
    """
    raw = RawTables(spark, source)
    apply_batch = partial(
        deliveries.load_files, sites=raw["monitoring_sites"], codes=raw["code_lists"]
    )
    store = run_stream(
        spark,
        target,
        "deliveries",
        partial(raw.stream, "delivery_files", files_per_batch),
        apply_batch,
    )
    return deliveries.reconcile_files(store)

"""Micro-batch handlers that update the groundwater tables.

Readings can arrive many months late and must still be included, so no watermark could safely evict Spark's state.
State is kept in the output table instead: each batch is reduced to mergeable rows, which are then appended.
Every merge is associative, so the result does not depend on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.operators.aggregates import first_per_key
from aquifold.operators.timeseries import merge_spans
from aquifold.plans.groundwater.levels import READING_COLUMNS, READING_KEY
from aquifold.sinks.folds import MergeOnReadTable
from aquifold.sinks.store import Store

READINGS_TABLE = "streamed_levels"
LATE_READINGS_TABLE = "too_late_levels"
MONTHS_TABLE = "monthly_levels"
SESSIONS_TABLE = "activity_spells"

STATION_MONTH_KEY = ("code_bss", "year", "month")


def open_readings_table(store: Store) -> MergeOnReadTable:
    """Open the table holding the earliest received version of each reading."""
    table = store.table(READINGS_TABLE, partition_by="year")
    order_by = ["received_at", "level", "depth"]
    return MergeOnReadTable(
        table,
        lambda readings: first_per_key(readings, [*READING_KEY, "year"], order_by),
    )


def open_monthly_totals_table(store: Store) -> MergeOnReadTable:
    """Open the table of count, sum, min and max aggregates per station and month."""

    def merge_totals(totals: DataFrame) -> DataFrame:
        return totals.groupBy(*STATION_MONTH_KEY).agg(
            *(F.sum(name).alias(name) for name in ("readings", "levels", "level_sum")),
            F.min("min_level").alias("min_level"),
            F.max("max_level").alias("max_level"),
            F.max("last_received_at").alias("last_received_at"),
        )

    return MergeOnReadTable(
        store.table(MONTHS_TABLE, partition_by="year"), merge_totals
    )


def activity_spells(store: Store, max_gap_days: int) -> MergeOnReadTable:
    """Open the table of sessions per station. Bounds and counts suffice, as membership depends only on the bounds."""

    def merge_sessions(sessions: DataFrame) -> DataFrame:
        reading_count = F.sum("readings").alias("readings")
        return merge_spans(
            sessions,
            ["code_bss"],
            "first_date",
            "last_date",
            max_gap_days,
            reading_count,
        )

    return MergeOnReadTable(store.table(SESSIONS_TABLE), merge_sessions)


def store_deduplicated_readings(
    batch: DataFrame, store: Store, max_delay_days: int
) -> None:
    """Store the earliest received version of each reading, and quarantine those over ``max_delay_days`` late."""
    is_on_time = F.expr(
        f"received_at <= measured_at + INTERVAL {max_delay_days:d} DAYS"
    )
    accepted = batch.where(is_on_time).select(
        *READING_COLUMNS, F.year("measured_at").alias("year")
    )
    store.publish(
        lambda: open_readings_table(store).add_winners(
            accepted, READING_KEY, bounded=["year", "measured_at"]
        ),
        lambda: store.table(LATE_READINGS_TABLE).append(batch.where(~is_on_time)),
    )


def update_monthly_totals(batch: DataFrame, store: Store) -> None:
    """Add the batch to the totals for each station and month."""
    partial_aggregates = batch.selectExpr(
        "code_bss",
        "year(day) AS year",
        "month(day) AS month",
        "1 AS readings",
        "int(level IS NOT NULL) AS levels",
        "level AS level_sum",
        "level AS min_level",
        "level AS max_level",
        "received_at AS last_received_at",
    )
    open_monthly_totals_table(store).add(partial_aggregates)


def update_activity_sessions(batch: DataFrame, store: Store, max_gap_days: int) -> None:
    """Extend, merge or start activity sessions for each station."""
    daily_sessions = (
        batch.where("level IS NOT NULL")
        .groupBy("code_bss", "day")
        .count()
        .selectExpr(
            "code_bss", "day AS first_date", "day AS last_date", "count AS readings"
        )
    )
    activity_spells(store, max_gap_days).add(daily_sessions)

"""Transformations and reports for groundwater level readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.functions.dates import date_parts
from aquifold.operators.aggregates import last_per_key, monthly_normals
from aquifold.operators.periods import filter_latest_month, in_trailing_months
from aquifold.operators.sets import union_all
from aquifold.plans.sites.register import join_site_attributes

READING_KEY = ("code_bss", "measured_at")
READING_COLUMNS = (*READING_KEY, "level", "depth", "received_at")
_STATION_ATTRIBUTES = ("site_label", "commune", "altitude", "water_body")


def normalize_readings(raw: DataFrame) -> DataFrame:
    """Rename raw columns to the target schema and derive the ``measured_at`` timestamp.

    ``epoch_ms`` keeps the source value so that filters on it are pushed down to the raw table scan.
    """
    return raw.selectExpr(
        "code_bss",
        "timestamp_millis(timestamp_mesure) AS measured_at",
        "timestamp_mesure AS epoch_ms",
        "date_mesure AS day",
        "niveau_nappe_eau AS level",
        "profondeur_nappe AS depth",
        "qualification",
        "nom_continuite AS continuity",
        "mode_obtention AS method",
        "statut AS status",
        "nom_producteur AS producer",
        "received_at",
    )


def enrich_readings(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Add the month, year, constant qualification code and station coordinates to match the target schema."""
    enriched = readings.withColumns(
        {"qualification_code": F.lit(1), **date_parts("day")}
    )
    return enriched.join(positions, "code_bss", "left")


def summarize_daily_loads(landed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return the landed row count and level range per station and day, with counts loaded by first and later runs."""
    group_keys = ["code_bss", "day"]
    return (
        union_all(
            landed.selectExpr(*group_keys, "level", "true AS is_landed"),
            loaded.select(*group_keys, "run"),
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("count(is_landed) AS landed"),
            F.expr("count_if(run = 1) AS loaded_first"),
            F.expr("count_if(run > 1) AS loaded_later"),
            F.expr("min(level) AS min_level"),
            F.expr("max(level) AS max_level"),
        )
    )


def compute_monthly_means(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the mean level and depth per registered station, year and month."""
    monthly_means = readings.groupBy(
        "code_bss", F.year("day").alias("year"), F.month("day").alias("month")
    ).agg(
        F.min("measured_at").alias("first_measured_at"),
        F.avg("level").alias("mean_level"),
        F.avg("depth").alias("mean_depth"),
    )
    attributes = (
        "site_label",
        "commune",
        "altitude",
        "aquifer_type",
        "water_body",
        "longitude",
        "latitude",
    )
    return join_site_attributes(
        monthly_means, sites, "code_bss", *attributes, how="inner"
    )


def compare_recent_to_normals(
    readings: DataFrame, sites: DataFrame, months: int = 12
) -> DataFrame:
    """Compare the recent mean level with the historical range, per registered station and calendar month.

    Recent and historical statistics are computed in a single aggregation to avoid a self-join.
    """
    flagged = readings.withColumn(
        "recent", in_trailing_months(readings, "measured_at", months)
    )
    normals = monthly_normals(
        flagged,
        ["code_bss"],
        "day",
        "level",
        F.expr("min(measured_at) FILTER (WHERE recent) AS first_recent_at"),
        F.expr("avg(level) FILTER (WHERE recent) AS recent_mean"),
    )
    recent_months = normals.where("first_recent_at IS NOT NULL")
    return join_site_attributes(
        recent_months, sites, "code_bss", *_STATION_ATTRIBUTES, how="inner"
    )


def get_latest_month_readings(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Return all readings from registered stations for the latest month in the table."""
    measures = ("level", "depth", "qualification", "status", "producer")
    latest = filter_latest_month(readings, "epoch_ms").select(*READING_KEY, *measures)
    return join_site_attributes(
        latest, sites, "code_bss", *_STATION_ATTRIBUTES, how="inner"
    )


def get_latest_versions(readings: DataFrame) -> DataFrame:
    """Deduplicate to each reading's last received version and add ``year``; break ties by highest level, then depth."""
    versions = last_per_key(
        readings.select(*READING_COLUMNS),
        READING_KEY,
        ["received_at", "level", "depth"],
    )
    return versions.withColumn("year", F.year("measured_at"))


def apply_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert ``corrections`` into ``stored``; ``action`` marks each row as kept, updated or inserted.

    Rows absent from the initial load stay ``inserted``, so reapplying the same corrections is idempotent.
    """
    key = [*READING_KEY, "year"]
    values = "struct(level, depth, received_at)"
    old = stored.selectExpr(*key, f"{values} AS old", "action")
    new = corrections.selectExpr(*key, f"{values} AS new")
    action_sql = """CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NOT NULL AND action = 'kept' THEN 'updated'
        ELSE action
    END AS action"""
    merged = old.join(new, key, "full").selectExpr(
        *key, "coalesce(new, old) AS winner", action_sql
    )
    return merged.select(*key, "winner.*", "action")

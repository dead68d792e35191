"""Bathing season metrics: the duration in days of monitoring, bans and blooms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquifold.functions.dates import Season, overlap_days
from aquifold.functions.numbers import parse_integer, parse_number
from aquifold.operators.aggregates import count_distinct_where
from aquifold.operators.joins import resolve_constant_ids
from aquifold.operators.reshape import to_long
from aquifold.operators.sets import union_all
from aquifold.plans.bathing.samples import BATHING_NETWORK, alert_level, sample_code
from aquifold.plans.sites.register import join_site_attributes

BATHING_SEASON = Season(opens=(6, 15), closes=(9, 15))
DAY_UNIT = ("unite", "61")
# Cells per mL above which a site is in bloom.
BLOOM_LIMIT = 100_000


def clean_site_list(site_rows: DataFrame) -> DataFrame:
    """Drop sites with a null code and parse the coordinates as numbers."""
    coordinates = {axis: parse_number(axis, grouped=True) for axis in ("x", "y")}
    return site_rows.where("site_code IS NOT NULL").withColumns(coordinates)


def build_season_facts(
    site_list: DataFrame, sites: DataFrame, codes: DataFrame
) -> DataFrame:
    """Build one monitoring season row per listed site and year."""
    season_start, season_end = BATHING_SEASON.window("year")
    season_columns = {
        "season_start": season_start,
        "season_end": season_end,
        "season_days": F.datediff(season_end, season_start),
    }
    id_columns = resolve_constant_ids(
        codes, {"network_id": BATHING_NETWORK, "unit_id": DAY_UNIT}
    )
    site_columns = (
        "site_code",
        "site_id",
        "site_name",
        "commune",
        "water_type",
        "x",
        "y",
    )
    return (
        join_site_attributes(site_list, sites, "site_code", "site_id")
        .withColumns(season_columns | id_columns)
        .select(
            "file_path", *site_columns, "year", *season_columns, *id_columns, "comment"
        )
    )


def build_ban_facts(
    ban_rows: DataFrame, sites: DataFrame, codes: DataFrame
) -> DataFrame:
    """Build ban facts with their total duration and their overlap with the delivery year's season."""
    duration_columns = {
        "total_days": F.datediff("end_date", "start_date"),
        "season_days": overlap_days(
            "start_date", "end_date", BATHING_SEASON.window("year")
        ),
        **resolve_constant_ids(codes, {"unit_id": DAY_UNIT}),
    }
    return (
        join_site_attributes(ban_rows, sites, "site_code", "site_id")
        .withColumns(duration_columns)
        .select(
            "file_path",
            "site_code",
            "site_id",
            "start_date",
            "end_date",
            *duration_columns,
            "ban_type",
            "comment",
        )
    )


def compute_exceedance_days(
    count_rows: DataFrame, limit: int = BLOOM_LIMIT
) -> DataFrame:
    """Compute the in-season days until the next sample for each cell count above ``limit``, and 0 for the others.

    The window is partitioned by file and site, so partition size is bounded by the size of a sheet.
    """
    counts = count_rows.where(
        "site_code IS NOT NULL AND plv_date IS NOT NULL"
    ).withColumns(
        {
            "sample_date": F.col("plv_date"),
            "cell_count": parse_integer("cell_count"),
            "sample_code": sample_code(),
        }
    )
    season_start, season_end = BATHING_SEASON.window("year")
    site_window = Window.partitionBy("file_path", "site_code").orderBy(
        "sample_date", "cell_count", "sample_code"
    )
    days_above = F.when(
        F.col("cell_count") > limit,
        overlap_days("sample_date", "next_date", (season_start, season_end)),
    ).otherwise(0)
    return counts.withColumn(
        "next_date", F.coalesce(F.lead("sample_date").over(site_window), season_end)
    ).select(
        "file_path",
        "site_code",
        "sample_date",
        "sample_code",
        "cell_count",
        days_above.alias("days_above"),
    )


def build_exceedance_series(exceedances: DataFrame) -> DataFrame:
    """Unpivot cell counts and exceedance days into two series in long format."""
    id_columns = ["file_path", "site_code", "sample_date"]
    return to_long(
        exceedances, id_columns, ["cell_count", "days_above"], as_type="bigint"
    )


def summarize_exceedances(
    exceedances: DataFrame, limit: int = BLOOM_LIMIT
) -> DataFrame:
    """Aggregate to one row: samples and sites above ``limit``, maximum cell count and total exceedance days."""
    exceeds_limit = F.col("cell_count") > limit
    return exceedances.agg(
        F.count_if(exceeds_limit).alias("exceedances"),
        count_distinct_where(exceeds_limit, "site_code").alias("sites_with_exceedance"),
        F.max("cell_count").alias("highest_count"),
        F.sum("days_above").alias("total_days"),
    )


def compute_ban_coverage(samples: DataFrame, bans: DataFrame) -> DataFrame:
    """Count alert days and those covered by a ban, and find the first uncovered day, per site and year.

    To avoid a range join, alerts and bans are unioned and grouped into one row per site and day. A day is covered
    if it is on or before the running maximum of the ban end dates. A ban with no end date ends with its season.
    """
    alerts = samples.where(alert_level() > 0).selectExpr(
        "site_code", "plv_date AS day", "true AS alert"
    )
    _, season_end = BATHING_SEASON.window(F.year("start_date"))
    ban_end = F.coalesce("end_date", season_end)
    ban_starts = bans.select(
        "site_code", F.col("start_date").alias("day"), ban_end.alias("until")
    )
    banned_until = F.max("until").over(Window.partitionBy("site_code").orderBy("day"))
    return (
        union_all(alerts, ban_starts)
        .where("site_code IS NOT NULL AND day IS NOT NULL")
        .groupBy("site_code", "day")
        .agg(F.bool_or("alert").alias("alert"), F.max("until").alias("until"))
        .withColumn("covered", F.col("day") <= banned_until)
        .where("alert")
        .groupBy("site_code", F.year("day").alias("year"))
        .agg(
            F.expr("count(*) AS alert_days"),
            F.expr("count_if(covered) AS covered_days"),
            F.expr("min(day) FILTER (WHERE covered IS NOT TRUE) AS first_uncovered"),
        )
    )

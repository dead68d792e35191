"""Drought spell detection: periods when groundwater is unusually low for the season.

Readings are first resampled to one row per station and day, so group and window sizes are bounded by the number of
days, regardless of a station's sampling frequency.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.operators.timeseries import forward_fill_daily
from aquifold.workspace import target_partition_count

# In metres. Smaller shortfalls are floating-point error from averaging.
TOLERANCE = 0.000001
DAYS_PER_TASK = 2_000_000


def build_daily_levels(readings: DataFrame) -> DataFrame:
    """Forward-fill each station's daily ``level`` between its first and last finite reading; flag ``measured`` days."""
    filled = forward_fill_daily(
        readings.where("abs(level) < double('Infinity')"), ["code_bss"], "day", "level"
    )
    return filled.selectExpr(
        "code_bss", "day", "level", "day = observed_on AS measured"
    )


def find_drought_spells(
    daily_levels: DataFrame, percent: int, days_per_task: int = DAYS_PER_TASK
) -> DataFrame:
    """Find runs of consecutive days below the monthly threshold that include at least one measured day.

    The threshold is the nearest-rank ``percent``-th percentile of a station's measured levels for that calendar
    month, across all years. Calendar months with no measurements have no drought days.

    ``daily_levels`` should be materialized, as it is counted and then repartitioned by station into about
    ``days_per_task`` rows per task. Thresholds are attached with a shuffle hash join to avoid a sort.
    """
    if not 0 < percent <= 100:
        raise ValueError("the threshold must be a percentile from 1 to 100")
    num_tasks = max(
        target_partition_count(daily_levels.sparkSession),
        math.ceil(daily_levels.count() / days_per_task),
    )
    daily_levels = daily_levels.repartition(num_tasks, "code_bss").withColumn(
        "month", F.month("day")
    )
    threshold = f"sort_array(collect_list(level))[int((count(*) * {percent:d} - 1) div 100)] AS threshold"
    monthly = (
        daily_levels.where("measured")
        .groupBy("code_bss", "month")
        .agg(F.expr(threshold), F.max("day").alias("latest"))
    )
    threshold_map = F.expr(
        "map_from_entries(collect_list(struct(month, threshold))) AS thresholds"
    )
    station_thresholds = monthly.groupBy("code_bss").agg(
        threshold_map, F.max("latest").alias("latest")
    )
    return (
        daily_levels.join(station_thresholds.hint("shuffle_hash"), "code_bss")
        .withColumn("shortfall", F.expr("try_element_at(thresholds, month) - level"))
        .where(F.col("shortfall") > TOLERANCE)
        .withColumn(
            "spell",
            F.expr("day - row_number() OVER (PARTITION BY code_bss ORDER BY day)"),
        )
        .groupBy("code_bss", "spell")
        .agg(
            F.expr("min(day) AS first_day"),
            F.expr("max(day) AS last_day"),
            F.expr("int(count(*)) AS days"),
            F.expr("int(count_if(measured)) AS measured_days"),
            F.expr("max(shortfall) AS peak_shortfall"),
            F.expr("sum(shortfall) AS deficit"),
            F.expr("bool_or(day = latest) AS ongoing"),
        )
        .where("measured_days > 0")
        .drop("spell")
    )

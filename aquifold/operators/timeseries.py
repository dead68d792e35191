"""Operators for daily and yearly time series.

Window functions here run on data that already has one row per series and period. The size of a window
partition is therefore bounded by the number of periods, regardless of how many measurements a series has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquifold.workspace import target_partition_count


def running_mean(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    columns: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the cumulative mean of each column per key and period, treating nulls as zero.

    Each mean includes all rows of the current period. ``extra_aggs`` are additional per-period aggregates.
    """
    sums = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]
    period_totals = df.groupBy(*keys, period_col).agg(
        F.count("*").alias("_rows"), *sums, *extra_aggs
    )
    cumulative_window = Window.partitionBy(*keys).orderBy(period_col)
    running_count = F.sum("_rows").over(cumulative_window)
    return period_totals.withColumns(
        {name: F.sum(name).over(cumulative_window) / running_count for name in columns}
    ).drop("_rows")


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Merge each key's date or year intervals that overlap or are at most ``max_gap`` apart."""
    ordered_window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_breaks", F.col(start_col) > previous_max_end + max_gap)
        .withColumn("_span", F.count_if("_breaks").over(ordered_window))
        .groupBy(*keys, "_span")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *extra_aggs,
        )
        .drop("_span")
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], year_col: str
) -> DataFrame:
    """Return the ``first_year``, ``last_year`` and length in ``years`` of each run of consecutive years per key."""
    years = (
        df.select(*keys, year_col)
        .distinct()
        .selectExpr(*keys, f"{year_col} AS first_year", f"{year_col} AS last_year")
    )
    return merge_spans(
        years,
        keys,
        "first_year",
        "last_year",
        1,
        F.count("*").cast("int").alias("years"),
    )


def forward_fill_daily(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Forward-fill each series to one row per day between its first and last observations.

    Same-day values are averaged, and ``observed_on`` is the date of the source observation. Each observation
    is exploded into the days before the next one, so only the sparse series is shuffled and sorted.
    """
    observations = (
        df.dropna(subset=[date_col, value_col])
        .groupBy(*keys, F.col(date_col).alias("observed_on"))
        .agg(F.avg(value_col).alias(value_col))
        .repartition(target_partition_count(df.sparkSession), *keys)
    )
    day_before_next = (
        F.lead("observed_on").over(Window.partitionBy(*keys).orderBy("observed_on")) - 1
    )
    return (
        observations.withColumn("_until", F.coalesce(day_before_next, "observed_on"))
        .selectExpr(
            *keys,
            "explode(sequence(0, datediff(_until, observed_on))) AS _age",
            value_col,
            "observed_on",
        )
        .selectExpr(
            *keys, f"observed_on + _age AS {date_col}", value_col, "observed_on"
        )
    )


def resample_daily(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Resample to daily rows like :func:`forward_fill_daily`, but leave days without an observation null."""
    observed_value = F.when(F.col(date_col) == F.col("observed_on"), F.col(value_col))
    return forward_fill_daily(df, keys, date_col, value_col).select(
        *keys, date_col, observed_value.alias(value_col)
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], period_col: str, value_col: str
) -> DataFrame:
    """Replace nulls with the last non-null value. Expects one row per key and period."""
    cumulative_window = Window.partitionBy(*keys).orderBy(period_col)
    return df.withColumn(
        value_col, F.last(value_col, ignorenulls=True).over(cumulative_window)
    )


def seasonal_decompose(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str, period: int = 365
) -> DataFrame:
    """Apply classical additive decomposition to gap-free series, adding ``trend``, ``seasonal`` and ``remainder``.

    The trend is the centred moving average over one period, null near both ends. It is computed as a difference
    of running sums, so its cost does not depend on the period. Series shorter than two periods are dropped.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(date_col)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    # Multiples of 1/1024 sum exactly and the residuals are tiny, so an outlier adds no rounding error to later rows.
    coarse = F.rint(F.col(value_col) * 1024) / 1024
    parts = {"_coarse_sum": coarse, "_fine_sum": F.col(value_col) - coarse}
    running_sums = df.select(
        *keys,
        date_col,
        value_col,
        *(
            F.sum(part).over(cumulative_window).alias(name)
            for name, part in parts.items()
        ),
        F.pmod(F.row_number().over(ordered_window), F.lit(period)).alias("_position"),
        F.count("*").over(full_window).alias("_length"),
    ).where(f"_length >= {2 * period}")

    # An even period has no middle row, so the first and last rows of the frame get half weight.
    half_period, is_odd = divmod(period, 2)
    end_weight = 1.0 if is_odd else 0.5
    moving_sum = sum(
        F.lead(F.col(name) - part * (1 - end_weight), half_period).over(ordered_window)
        - F.lag(F.col(name) - part * end_weight, half_period).over(ordered_window)
        for name, part in parts.items()
    )
    with_trend = running_sums.select(
        *keys, date_col, value_col, "_position", (moving_sum / period).alias("trend")
    )

    position_window = Window.partitionBy(*keys, "_position")
    with_effects = with_trend.withColumns(
        {
            "_effect": F.avg(F.col(value_col) - F.col("trend")).over(position_window),
            "_cycles": F.count("*").over(position_window),
        }
    )
    mean_effect = (
        F.sum(F.col("_effect") / F.col("_cycles")).over(Window.partitionBy(*keys))
        / period
    )
    with_seasonal = with_effects.select(
        *keys,
        date_col,
        value_col,
        "trend",
        (F.col("_effect") - mean_effect).alias("seasonal"),
    )
    return with_seasonal.selectExpr("*", f"{value_col} - trend - seasonal AS remainder")

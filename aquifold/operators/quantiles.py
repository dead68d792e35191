"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in the memory of one task. This module instead counts
each value, ranks the values with a distributed running total, and computes quantiles as conditional minimums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.operators.joins import join_null_safe
from aquifold.operators.ranking import ROWS_PER_TASK, running_total, split_by_group_size
from aquifold.workspace import broadcast_if_small, checkpoint, materialize_with_metric

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
ROWS_PER_ARRAY = 10_000
SKETCH_ACCURACY = 10_000

_SAMPLES_PER_ARRAY = 100
_MARGIN_GROWTH_FACTOR = 16


def rank_values(
    df: DataFrame, keys: Sequence[str], value: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return one row per key and distinct non-null ``value``, with its count (``copies``) and cumulative count.

    Group the result by ``keys`` and apply the aggregates in this module.
    """
    values = df.select(*keys, F.col(value).alias("value")).where("value IS NOT NULL")
    value_counts = values.groupBy(*keys, "value").agg(F.count("*").alias("copies"))
    return running_total(value_counts, keys, "value", "copies", rows_per_task)


def rank_near_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Sequence[float],
    accuracy: int = SKETCH_ACCURACY,
    margin: float = 3 / SKETCH_ACCURACY,
) -> DataFrame:
    """Like :func:`rank_values`, but rank individual values only near the quantiles at ``fractions``.

    A quantile sketch gives an interval of ``margin`` on either side of each quantile. Each gap outside the intervals is
    aggregated map-side into one bin, with minimum ``value``, maximum ``top`` and sum ``total``. The counts are
    exact, so they show whether a quantile fell inside a bin; if so, the aggregation is retried with a wider margin.
    """
    values = df.select(*keys, F.col(value).alias("value")).where("value IS NOT NULL")
    intervals = [
        (f"edges[{2 * i}]", f"edges[{2 * i + 1}]") for i in range(len(fractions))
    ]
    bin_index_sql = " + ".join(f"int(value > {high})" for _, high in intervals)
    # A bin's minimum is known exactly, so a quantile at its first position does not need a retry.
    positions = (
        f"{round_func}({fraction}D * (group_total - 1))"
        for fraction in fractions
        for round_func in ("floor", "ceil")
    )
    inside_bin_sql = " OR ".join(
        f"{position} BETWEEN running_total - copies + 1 AND running_total - 1"
        for position in positions
    )
    agg_exprs = (
        "min(value) AS value",
        "max(value) AS top",
        "sum(value) AS total",
        "count(*) AS copies",
    )
    while True:
        edge_fractions = [
            min(max(fraction + offset, 0.0), 1.0)
            for fraction in fractions
            for offset in (-margin, margin)
        ]
        edges = values.groupBy(*keys).agg(
            F.percentile_approx("value", edge_fractions, accuracy).alias("edges")
        )
        near_quantile_sql = (
            " OR ".join(f"value BETWEEN {low} AND {high}" for low, high in intervals)
            if margin < 1
            else "true"
        )
        with_edges = join_null_safe(values, broadcast_if_small(edges), keys)
        grouped = with_edges.groupBy(
            *keys,
            F.expr(f"{bin_index_sql} AS _gap"),
            F.expr(f"IF({near_quantile_sql}, value, NULL) AS _near"),
        )
        ranked = running_total(
            grouped.agg(*map(F.expr, agg_exprs)).drop("_gap", "_near"),
            keys,
            "value",
            "copies",
        )
        ranked, miss_count = materialize_with_metric(
            checkpoint, ranked, f"count_if(value < top AND ({inside_bin_sql}))"
        )
        if not miss_count:
            return ranked
        margin *= _MARGIN_GROWTH_FACTOR


def value_count() -> Column:
    return F.sum("copies")


def weighted_mean() -> Column:
    return F.expr("sum(value * copies) / sum(copies)")


def interpolated_quantile(fraction: float) -> Column:
    """Return an aggregate that linearly interpolates the sorted values at zero-based position ``fraction * (n - 1)``."""
    position = f"({fraction}D * (group_total - 1))"
    lower_value = f"min(value) FILTER (WHERE running_total > floor({position}))"
    upper_value = f"min(value) FILTER (WHERE running_total > ceil({position}))"
    return F.expr(
        f"{lower_value} + max({position} - floor({position})) * ({upper_value} - {lower_value})"
    )


def quartile_columns() -> list[Column]:
    return [
        interpolated_quantile(fraction).alias(name)
        for name, fraction in QUARTILES.items()
    ]


def summarize_with_percentile(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percent: int,
    rows_per_array: int = ROWS_PER_ARRAY,
) -> DataFrame:
    """Compute ``count``, ``percentile``, ``mean`` and ``max`` per key over the distinct rows with a non-null value.

    Uses the nearest-rank percentile: the smallest observed value that at least ``percent`` of the values do not exceed.
    Group sizes are first estimated from a sample. Nearly all groups are small, and are sorted as one array after a
    single shuffle; only those over about ``rows_per_array`` rows need the more expensive distributed ranking.
    """
    sample_one_in = max(rows_per_array // _SAMPLES_PER_ARRAY, 1)
    small_groups_df, large_groups_df = split_by_group_size(
        df.where(F.col(value).isNotNull()), keys, rows_per_array, sample_one_in
    )
    distinct_rows = F.collect_set(
        F.struct(*(name for name in df.columns if name not in keys))
    )
    summary = (
        small_groups_df.groupBy(*keys)
        .agg(F.sort_array(distinct_rows[value]).alias("sorted"))
        .selectExpr(
            *keys,
            "bigint(size(sorted)) AS count",
            f"sorted[int((size(sorted) * {percent}L - 1) div 100)] AS percentile",
            "aggregate(sorted, 0D, (total, v) -> total + v) / size(sorted) AS mean",
            "element_at(sorted, -1) AS max",
        )
    )
    if large_groups_df is None:
        return summary
    return summary.unionByName(
        rank_values(large_groups_df.distinct(), keys, value)
        .groupBy(*keys)
        .agg(
            value_count().alias("count"),
            F.expr(
                f"min(value) FILTER (WHERE running_total * 100 >= group_total * {percent}) AS percentile"
            ),
            weighted_mean().alias("mean"),
            F.max("value").alias("max"),
        )
    )


def compute_box_plot_stats(
    df: DataFrame, keys: Sequence[str], value: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute box plot statistics per key: count, quartiles, whiskers and number of outliers.

    Whiskers end at the most extreme values within ``iqr_multiplier`` interquartile ranges of the box. The fences are
    rounded to nine decimals, so that floating-point error does not turn a value on a fence into an outlier.
    """
    ranked = rank_values(df, keys, value)
    box_stats = (
        ranked.groupBy(*keys)
        .agg(value_count().alias("results"), *quartile_columns())
        .selectExpr(
            "*",
            f"round(q1 - {iqr_multiplier}D * (q3 - q1), 9) AS low_fence",
            f"round(q3 + {iqr_multiplier}D * (q3 - q1), 9) AS high_fence",
        )
    )
    within_fences_sql = "value >= low_fence AND value <= high_fence"
    return (
        join_null_safe(ranked.select(*keys, "value", "copies"), box_stats, keys)
        .groupBy(*keys, "results", *QUARTILES)
        .agg(
            F.expr(f"min(value) FILTER (WHERE {within_fences_sql}) AS whisker_low"),
            F.expr(f"max(value) FILTER (WHERE {within_fences_sql}) AS whisker_high"),
            F.expr(f"sum(IF({within_fences_sql}, 0, copies)) AS outliers"),
        )
    )

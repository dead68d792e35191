"""Tests for ranking, quantile, time series and trend operators against brute-force references."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from aquifold.operators import quantiles, ranking, timeseries, trends
from tests.comparison import assert_rows_equal


@pytest.fixture(scope="module")
def groups() -> dict:
    """Return values by key: a large group, one with many ties, a null key, and small groups around size ten."""
    rng = random.Random(3)
    sized_groups = {
        f"of {size}": [rng.gauss(0, 5) for _ in range(size)]
        for size in (1, 2, 9, 10, 11, 30, 700)
    }
    return sized_groups | {
        "ties": [float(rng.randint(0, 3)) for _ in range(200)],
        None: [float(n) for n in range(90)],
    }


@pytest.fixture(scope="module")
def values(frame, groups):
    rows = [
        (key, sample_id, value)
        for key, group in groups.items()
        for sample_id, value in enumerate([*group, None])
    ]
    return frame("k string, sample int, v double", rows)


@pytest.mark.parametrize("rows_per_task", [10_000, 50])
def test_quartiles_are_exact_with_and_without_group_splitting(
    values, groups, rows_per_task
):
    result_df = (
        quantiles.rank_values(values, ["k"], "v", rows_per_task)
        .groupBy("k")
        .agg(*quantiles.quartile_columns())
    )
    assert_rows_equal(
        result_df,
        [
            (key, *np.quantile(group, [0.25, 0.5, 0.75]).tolist())
            for key, group in groups.items()
        ],
    )


@pytest.mark.parametrize("rows_per_array", [10_000, 50])
def test_percentile_uses_nearest_rank_and_ignores_duplicate_rows(
    values, groups, rows_per_array
):
    result_df = quantiles.summarize_with_percentile(
        values.union(values), ["k"], "v", 90, rows_per_array
    )
    assert_rows_equal(
        result_df,
        [
            (
                key,
                len(group),
                sorted(group)[-(-9 * len(group) // 10) - 1],
                sum(group) / len(group),
                max(group),
            )
            for key, group in groups.items()
        ],
    )


def test_value_on_box_plot_fence_is_not_an_outlier(frame):
    stats_df = quantiles.compute_box_plot_stats(
        frame("k int, v double", [(1, v) for v in (-9, 0.1, 0.2, 0.3, 0.6)]), ["k"], "v"
    )
    assert_rows_equal(stats_df, [(1, 5, 0.1, 0.2, 0.3, 0.1, 0.6, 1)])


def test_batches_follow_code_point_order_across_partitions(frame):
    codes = [f"{prefix}{i}" for prefix in ("b", "É", "A", "a") for i in range(26)]
    sorted_codes = sorted(codes)
    batches = [
        sorted_codes[start : start + 25] for start in range(0, len(sorted_codes), 25)
    ]
    result_df = ranking.batch_codes(
        frame("code string", [*codes, "b1", None]).repartition(5), "code", 25
    )
    assert_rows_equal(
        result_df,
        [
            (batch_no, len(batch), ",".join(batch))
            for batch_no, batch in enumerate(batches, start=1)
        ],
    )


def test_top_n_keeps_ties_at_cutoff(frame):
    sites_df = frame(
        "site string, n int",
        [("a", 9), ("b", 7), ("c", 7), ("d", 7), ("e", 1), ("f", None)],
    )
    assert_rows_equal(
        ranking.top_n_with_ties(sites_df, "n", 2),
        [("a", 9, 1), ("b", 7, 2), ("c", 7, 2), ("d", 7, 2)],
    )
    assert ranking.top_n_with_ties(sites_df, "n", 10).count() == 5


def test_running_mean_treats_nulls_as_zero_and_returns_one_row_per_year(frame):
    df = frame(
        "k int, year int, v double",
        [(1, 2008, 10), (1, 2009, None), (1, 2012, 20), (1, 2012, 30)],
    )
    means_df = timeseries.running_mean(df, ["k"], "year", ["v"])
    assert_rows_equal(means_df, [(1, 2008, 10.0), (1, 2009, 5.0), (1, 2012, 15.0)])


def test_finds_consecutive_years_and_merges_nested_spans(frame):
    years_df = frame(
        "k int, year int", [(1, 2012), (1, 2013), (1, 2013), (1, 2015), (2, 2014)]
    )
    runs_df = timeseries.find_consecutive_runs(years_df, ["k"], "year")
    assert_rows_equal(
        runs_df, [(1, 2012, 2013, 2), (1, 2015, 2015, 1), (2, 2014, 2014, 1)]
    )
    spans_df = frame(
        "k int, a int, b int", [(1, 0, 100), (1, 5, 6), (1, 103, 104), (1, 108, 108)]
    )
    assert_rows_equal(
        timeseries.merge_spans(spans_df, ["k"], "a", "b", 3, F.count("*")),
        [(1, 0, 104, 3), (1, 108, 108, 1)],
    )


def test_daily_resampling_and_forward_fill_cover_leap_day_within_each_site(frame):
    first_day = date(2020, 2, 28)
    leap_day = date(2020, 2, 29)
    last_day = date(2020, 3, 1)
    rows = [
        ("a", first_day, 1),
        ("a", first_day, 3),
        ("a", leap_day, None),
        ("a", last_day, 5),
        ("b", leap_day, 9),
        ("b", None, 1),
    ]
    samples_df = frame("site string, day date, v double", rows)
    expected = [
        ("a", first_day, 2.0, first_day),
        ("a", leap_day, 2.0, first_day),
        ("a", last_day, 5.0, last_day),
        ("b", leap_day, 9.0, leap_day),
    ]
    assert_rows_equal(
        timeseries.forward_fill_daily(samples_df, ["site"], "day", "v"), expected
    )
    resampled_df = timeseries.resample_daily(samples_df, ["site"], "day", "v")
    assert_rows_equal(resampled_df.where("v IS NULL"), [("a", leap_day, None)])
    assert_rows_equal(
        timeseries.forward_fill(resampled_df, ["site"], "day", "v"),
        [row[:3] for row in expected],
    )


@pytest.mark.parametrize("period", [7, 12])
def test_seasonal_decomposition_matches_numpy_reference(frame, period):
    series = np.random.default_rng(5).normal(size=4 * period + 3).cumsum()
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(len(series))]
    weights = np.ones(period) if period == 7 else np.r_[0.5, np.ones(period - 1), 0.5]
    trend = np.pad(
        np.convolve(series, weights / period, "valid"),
        period // 2,
        constant_values=np.nan,
    )
    effects = np.array(
        [np.nanmean((series - trend)[position::period]) for position in range(period)]
    )
    seasonal = np.resize(effects - effects.mean(), len(series))
    components = np.column_stack(
        [series, trend, seasonal, series - trend - seasonal]
    ).tolist()

    rows = [("long", day, value) for day, value in zip(days, series)]
    rows += [("short", day, 1.0) for day in days[: 2 * period - 1]]
    result_df = timeseries.seasonal_decompose(
        frame("k string, day date, v double", rows), ["k"], "day", "v", period
    )
    assert_rows_equal(
        result_df,
        [
            ("long", day, *(None if math.isnan(v) else v for v in row))
            for day, row in zip(days, components)
        ],
    )


def test_outliers_do_not_leak_rounding_error_into_later_trend(frame):
    values = [1e9 + 0.1] * 30 + [0.1] * 200
    rows = [
        ("a", date(2020, 1, 1) + timedelta(offset), value)
        for offset, value in enumerate(values)
    ]
    result_df = timeseries.seasonal_decompose(
        frame("k string, day date, v double", rows), ["k"], "day", "v", 7
    )
    assert (
        result_df.where("day > '2020-03-01'")
        .selectExpr("max(abs(trend - 0.1D))")
        .first()[0]
        < 1e-14
    )


def _reference_mann_kendall(series: list[float]) -> tuple:
    n = len(series)
    tie_counts = Counter(series).values()
    if n < 5:
        return n, 0.0, None, trends.TOO_SHORT
    if len(tie_counts) == 1:
        return n, None, None, trends.NOT_SIGNIFICANT
    score = sum(
        (later > earlier) - (later < earlier)
        for earlier, later in itertools.combinations(series, 2)
    )
    tau = score / math.sqrt(
        math.comb(n, 2) * (math.comb(n, 2) - sum(math.comb(t, 2) for t in tie_counts))
    )
    variance = (
        n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in tie_counts)
    ) / 18
    p_value = math.erfc(max(abs(score) - 1, 0) / math.sqrt(2 * variance))
    return (
        n,
        tau,
        p_value,
        (
            trends.NOT_SIGNIFICANT
            if p_value > 0.05
            else trends.RISING if tau > 0 else trends.FALLING
        ),
    )


def test_kendall_trend_matches_pairwise_reference(frame):
    rng = random.Random(11)
    known_series = [[1, 2, 3, 4, 5], [1, 2, 3, 5, 4], [2] * 6, [3, 2, 1]]
    trend_params = [
        (length, slope) for length in range(1, 40, 2) for slope in (-0.4, 0, 0.4)
    ]
    all_series = known_series + [
        [round(rng.gauss(slope * i, 2)) for i in range(length)]
        for length, slope in trend_params
    ]
    rows = [
        (key, 1950 + 2 * i, value)
        for key, series in enumerate(all_series)
        for i, value in enumerate(series)
    ]
    rng.shuffle(rows)
    result_df = trends.compute_kendall_trend(
        frame("k int, year int, v double", [*rows, (0, 1900, None)]), ["k"], "year", "v"
    )
    assert_rows_equal(
        result_df,
        [
            (key, *_reference_mann_kendall(series))
            for key, series in enumerate(all_series)
        ],
    )
    assert [
        round(_reference_mann_kendall(series)[2], 4) for series in known_series[:2]
    ] == [0.0275, 0.0864]

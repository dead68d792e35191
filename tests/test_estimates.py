"""Tests for model accuracy on held-out data and for the stated error bounds of approximate reports."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aquifold.plans.bathing.jobs import toxin_presence_model
from aquifold.plans.bathing.samples import TOXINS
from aquifold.plans.bathing.toxin_model import predict_toxins
from aquifold.plans.chemistry.jobs import lab_profile_approx, quality_quantiles_approx
from aquifold.plans.groundwater.forecast import forecast_levels
from aquifold.plans.groundwater.jobs import (
    aquifer_regime_clusters,
    groundwater_level_forecast,
)
from aquifold.plans.groundwater.regimes import cluster_profiles
from aquifold.sinks.store import Store
from aquifold.sources.tables import SCHEMAS, RawTables
from tests.comparison import assert_rows_equal


@pytest.fixture(scope="module", params=["small", "rough"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def load_level_readings(source_dir: str) -> pd.DataFrame:
    readings = pd.read_parquet(f"{source_dir}/level_readings.parquet").dropna(
        subset="niveau_nappe_eau"
    )
    dates = pd.to_datetime(readings.date_mesure).dt
    return readings.assign(
        year=dates.year, month=dates.month, level=readings.niveau_nappe_eau
    )


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_stations_are_assigned_to_nearest_centroid(spark, folder):
    monthly_means = (
        load_level_readings(folder).pivot_table("level", "code_bss", "month").dropna()
    )
    amplitude = (monthly_means.max(axis=1) - monthly_means.min(axis=1)).loc[
        lambda x: x > 0.001
    ]
    profiles = monthly_means.loc[amplitude.index].apply(
        lambda row: (row - row.mean()) / row.std(ddof=0), axis=1
    )

    clusters_df = aquifer_regime_clusters(spark, folder)
    actual = clusters_df.toPandas().set_index("code_bss").sort_index()
    assert list(actual.index) == list(profiles.index)
    assert set(actual.cluster) == {0, 1, 2, 3}
    centroids = profiles.groupby(actual.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(actual.cluster)
    assert np.allclose(distances.min(axis=1), actual.distance, atol=1e-6)
    assert np.allclose(amplitude, actual.amplitude)
    assert_rows_equal(aquifer_regime_clusters(spark, folder), clusters_df)


def test_one_cluster_per_distinct_profile_when_k_exceeds_distinct_count(frame):
    rising = [float(month) for month in range(12)]
    falling = [float(-month) for month in range(12)]
    profiles_df = frame(
        "code_bss string, profile array<double>",
        [("a", rising), ("b", falling), ("c", rising)],
    )
    assert_rows_equal(
        cluster_profiles(profiles_df, 4).drop("profile"),
        [("a", 1, 0.0), ("b", 0, 0.0), ("c", 1, 0.0)],
    )


def test_forecast_beats_monthly_mean_baseline_on_holdout(spark, folder, target):
    monthly = (
        load_level_readings(folder)
        .groupby(["code_bss", "year", "month"], as_index=False)["level"]
        .mean()
    )
    is_training = monthly.year * 100 + monthly.month < 202103
    training_by_station = dict(iter(monthly[is_training].groupby("code_bss")))
    expected = []
    for code, year, month, level in monthly[~is_training].itertuples(index=False):
        if len(history := training_by_station.get(code, ())) >= 24:
            same_month = history[history.month == month]
            baseline = (history if same_month.empty else same_month).level.mean()
            expected.append((code, year, month, level, float(baseline)))

    forecasts_df = groundwater_level_forecast(spark, folder, target)
    assert_rows_equal(forecasts_df.drop("forecast"), expected)
    assert np.isfinite(forecasts_df.toPandas().forecast).all()
    errors = Store(spark, target).table("forecast_errors").read().first()
    assert errors.forecast_error < errors.baseline_error


def test_forecast_extrapolates_trend_and_seasonality_ignoring_outliers_and_holdout(
    frame,
):
    def level(year: int, month: int) -> float:
        return 50 + 0.1 * (12 * (year - 2018) + month) + 3 * math.sin(month)

    months = [(year, month) for year in range(2018, 2022) for month in range(1, 13)]
    rows = [
        ("a", date(*month, 15), level(*month) if month[0] < 2021 else -1.0)
        for month in months
    ]
    rows += [("a", date(2020, 12, 1), 400.0), ("a", date(2019, 5, 1), 2.0)]
    forecasts_df = forecast_levels(
        frame("code_bss string, day date, level double", rows), date(2021, 1, 1)
    )
    assert_rows_equal(
        forecasts_df.select("month", "forecast"),
        [(month, level(2021, month)) for month in range(1, 13)],
    )


def test_toxin_model_holdout_auc_is_comparable_to_best_single_feature(
    spark, folder, target
):
    samples = pd.read_parquet(f"{folder}/bathing_samples.parquet").drop_duplicates()
    holdout = samples[samples.plv_date >= date(2021, 1, 1)].dropna(
        subset=list(TOXINS), how="all"
    )
    measurements = (
        holdout[[*TOXINS, "toxinogenes_cell_ml"]]
        .apply(pd.to_numeric, errors="coerce")
        .fillna(0)
    )
    detected = (measurements[list(TOXINS)] > 0).any(axis=1)

    predictions_df = toxin_presence_model(spark, folder, target)
    expected = zip(holdout.site_code, holdout.plv_date, holdout.plv_code, detected)
    assert_rows_equal(predictions_df.drop("probability"), expected)
    actual = predictions_df.toPandas()
    assert actual.probability.between(0, 1).all()
    auc = area_under_roc(actual.detected, actual.probability)
    assert auc > area_under_roc(detected, measurements.toxinogenes_cell_ml) - 0.02
    assert Store(spark, target).table(
        "toxin_model_quality"
    ).read().first().area_under_roc == pytest.approx(auc)


def test_holdout_toxin_values_do_not_leak_into_predictions(spark, small):
    df = RawTables(spark, small)["bathing_samples"].where("microcystines IS NOT NULL")
    modified_df = df.withColumn(
        "microcystines", F.expr("IF(year(plv_date) < 2021, '', '9') || microcystines")
    )
    assert_rows_equal(
        predict_toxins(modified_df, 2021).drop("detected"),
        predict_toxins(df, 2021).drop("detected"),
    )


def test_probability_defaults_to_half_without_training_data(frame):
    samples_df = frame(
        SCHEMAS["bathing_samples"],
        [{"plv_date": date(2021, 7, 1), "saxitoxine": "N.D."}],
    )
    assert_rows_equal(
        predict_toxins(samples_df, 2021).select("detected", "probability"),
        [(False, 0.5)],
    )


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    deliveries = pd.read_parquet(f"{folder}/lab_analyses.parquet").groupby(
        "date_livraison"
    )
    exact_counts = deliveries[
        ["cd_prelevement", "cd_site", "cd_parametre", "cd_rdd"]
    ].nunique()
    actual = (
        lab_profile_approx(spark, folder)
        .toPandas()
        .set_index("date_livraison")
        .sort_index()
    )
    assert list(actual.row_count.items()) == list(deliveries.size().items())
    assert np.allclose(
        actual[["samples", "sites", "parameters", "networks"]], exact_counts, rtol=0.03
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    analyses = (
        pd.read_parquet(f"{folder}/lab_analyses.parquet")
        .query("cd_support == '3'")
        .dropna(subset="resultat")
    )
    groups = dict(
        iter(
            analyses.groupby(
                ["cd_parametre", pd.to_datetime(analyses.date_prelevement).dt.year]
            ).resultat
        )
    )
    actual = quality_quantiles_approx(spark, folder).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = np.sort(groups[row.parameter_code, row.year])
        assert (row.results, row.min_result, row.max_result) == (
            len(values),
            values[0],
            values[-1],
        )
        for estimate, quantile in ((row.median, 0.5), (row.q90, 0.9)):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.002 * len(values) + 1
            )

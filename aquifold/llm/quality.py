"""Quality scores from kernel ridge regression over text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, *Random Features for Large-Scale Kernel Machines*, 2007) approximate the
Gaussian kernel with a dot product. Each partition computes partial sums of the normal equations and Spark aggregates
them, so the fit is exact over all labelled rows and only one small matrix is collected to the driver. Isotonic
regression (Zadrozny and Elkan, *Transforming Classifier Scores*, 2002) then maps scores to probabilities. It is fitted
on leave-one-out scores, which ridge regression provides in closed form, so no holdout set is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.llm.batches import column, apply_in_chunks, text_or_empty
from aquifold.llm.text_statistics import RATIO_FEATURES, SIZE_FEATURES, text_statistics
from aquifold.workspace import materialize_with_metric, materialize

STATISTICS_COLUMN = "statistics"

_DIMENSION = len(SIZE_FEATURES) + len(RATIO_FEATURES)
_CHUNK_BYTES = 2**20
_CHUNK_ROWS = 4_096
# Each partition's partial sums are as large as a few thousand rows, so smaller partitions are not worth the overhead.
_ROWS_PER_SHARE = 20_000
# In standard deviations. The kernel is uninformative far from the training data, so outliers are clipped.
_MAX_Z_SCORE = 4
_MIN_STDDEV = 0.05
# Bins per unit in the histogram of leave-one-out scores, which covers -1 to 2.
_SCORE_BINS = 1_000


@dataclass(frozen=True)
class RandomFourierFeatures:
    """Standardises points and maps them to features whose dot products approximate a Gaussian kernel."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, points: pa.ListArray) -> np.ndarray:
        """Return a cosine and a sine feature per frequency, plus an intercept column."""
        z_scores = (
            points.flatten().to_numpy().reshape(-1, len(self.means)) - self.means
        ) / self.deviations
        angles = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE) @ self.frequencies
        fourier_features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            angles.shape[1]
        )
        return np.pad(fourier_features, [(0, 0), (0, 1)], constant_values=1)


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression ``weights`` with a monotonic calibration curve through (``knots``, ``probabilities``)."""

    features: RandomFourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, points: pa.ListArray) -> pa.Array:
        # Unlike a matrix product, einsum rounds identical rows identically.
        raw_scores = np.einsum("ij,j->i", self.features(points), self.weights)
        return pa.array(np.interp(raw_scores, self.knots, self.probabilities))


def add_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace the ``statistics`` struct column. No rows are dropped and no texts are truncated.

    A null text is treated as empty, so its statistics are all 0.
    """
    schema = ", ".join(f"{name} double" for name in (*SIZE_FEATURES, *RATIO_FEATURES))
    return docs.withColumn(
        STATISTICS_COLUMN,
        apply_in_chunks(text_statistics, text_or_empty(text), schema, _CHUNK_BYTES),
    )


def fit_quality(
    stats_df: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    label: str = "quality",
    frequencies: int = 128,
    bandwidth: float = 1.0,
    penalty: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the output of :func:`add_text_statistics`, joined on ``key`` to ``labels`` of 1 (good) or 0.

    ``bandwidth`` is the kernel bandwidth, in standard deviations per statistic. Other label values and null keys are
    ignored. Examples are deduplicated by statistics and label, so duplicates cannot dominate the fit. With only one
    class, all texts get the same score, on that class's side of 0.5; with no examples, they all score 0.5.
    """
    labels_df = labels.select(
        column(key).alias("key"), column(label).cast("double").alias("label")
    )
    points_df = stats_df.select(
        column(key).alias("key"), _build_feature_vector().alias("point")
    )
    training_df = (
        points_df.join(labels_df.where("label IN (0, 1)").distinct(), "key")
        .drop("key")
        .distinct()
    )
    moments = (
        f"nvl({moment}(point[{i}]), 0)"
        for moment in ("avg", "stddev_pop")
        for i in range(_DIMENSION)
    )
    training_df, (num_examples, *moments) = materialize_with_metric(
        materialize, training_df, f"array(count(*), {', '.join(moments)})"
    )

    means, stddevs = np.reshape(moments, (2, _DIMENSION))
    random_frequencies = np.random.default_rng(seed).normal(
        0, 1 / bandwidth / math.sqrt(_DIMENSION), (_DIMENSION, frequencies)
    )
    features = RandomFourierFeatures(
        means, np.maximum(stddevs, _MIN_STDDEV), random_frequencies
    )
    if not num_examples:
        return QualityModel(
            features, np.zeros(features.width), np.zeros(1), np.full(1, 0.5)
        )

    training_df = training_df.coalesce(math.ceil(num_examples / _ROWS_PER_SHARE))
    equations = _compute_normal_equations(training_df, features)
    # Avoid linalg.inv: the threaded LU in some OpenBLAS builds hangs once the process has forked, as it has under Spark.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = eigenvectors / (eigenvalues + penalty) @ eigenvectors.T
    weights = inverse @ equations[:, -1]
    scored_df = training_df.mapInArrow(
        partial(_compute_leave_one_out_scores, features, inverse, weights),
        "score double, label double",
    )
    score_bins = scored_df.groupBy(
        F.expr(
            f"rint(least(greatest(score, -1), 2) * {_SCORE_BINS}) / {_SCORE_BINS} AS score"
        )
    )
    histogram = score_bins.agg(F.count("*"), F.sum("label")).toArrow().sort_by("score")
    return QualityModel(
        features,
        weights,
        *fit_isotonic_curve(*(values.to_numpy() for values in histogram.columns)),
    )


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a text is good, to the output of :func:`add_text_statistics` without a shuffle.

    Any existing ``score`` column is replaced. All rows are kept, including duplicates; empty input gives empty output.
    """
    return stats_df.withColumn(
        "score", apply_in_chunks(model.score, _build_feature_vector(), "double")
    )


def fit_isotonic_curve(
    scores: np.ndarray, rows: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve by pooling adjacent violators, given counts of ``rows`` and ``positives`` at ascending scores.

    Returns each pool's mean score and positive rate. A pseudocount of 0.5 for the opposite class is added at each end,
    so that probabilities never reach exactly 0 or 1.
    """
    rows = rows.astype(float)
    positives = positives.astype(float)
    rows[0] += 0.5
    positives[0] += 0.5
    rows[-1] += 0.5
    pools = []
    for pool in np.column_stack([scores * rows, positives, rows]):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positives, rows = np.transpose(pools)
    return score_sums / rows, positives / rows


def _build_feature_vector() -> Column:
    """Build the feature array, using log1p for sizes and sqrt for ratios so that equal differences matter about equally."""
    size_exprs = (f"log1p({STATISTICS_COLUMN}.{name})" for name in SIZE_FEATURES)
    return F.expr(
        f"array({', '.join([*size_exprs, *(f'sqrt({STATISTICS_COLUMN}.{name})' for name in RATIO_FEATURES)])})"
    )


def _iter_feature_batches(
    features: RandomFourierFeatures, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _CHUNK_ROWS):
            chunk = batch.slice(start, _CHUNK_ROWS)
            yield features(chunk["point"]), chunk["label"].to_numpy()


def _compute_normal_equations(
    training_df: DataFrame, features: RandomFourierFeatures
) -> np.ndarray:
    """Return the Gram matrix ``X.T @ X`` over all rows, with ``X.T @ y`` appended as the last column."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((features.width, features.width + 1))
        for design_matrix, labels in _iter_feature_batches(features, batches):
            sums += design_matrix.T @ np.column_stack([design_matrix, labels])
        yield pa.record_batch(
            {"cell": np.arange(sums.size, dtype=np.int32), "value": sums.ravel()}
        )

    partial_sums_df = training_df.mapInArrow(
        compute_partial_sums, "cell int, value double"
    )
    totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    return totals.sort_by("cell")["value"].to_numpy().reshape(features.width, -1)


def _compute_leave_one_out_scores(
    features: RandomFourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each example's score under the regression fitted without that example."""
    for design_matrix, labels in _iter_feature_batches(features, batches):
        leverage = (design_matrix @ inverse * design_matrix).sum(axis=1)
        yield pa.record_batch(
            {
                "score": (design_matrix @ weights - leverage * labels) / (1 - leverage),
                "label": labels,
            }
        )

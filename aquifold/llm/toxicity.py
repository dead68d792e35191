"""Toxicity scoring with a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

See Wang and Manning, *Baselines and Bigrams*, 2012. Scaling by the ratio reduces the regularisation penalty on
class-specific n-grams, which matters when a few words determine the label of a long text. The model is trained on
a bounded sample and has a bounded size; scoring takes a single pass over the texts and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.llm.batches import (
    column,
    apply_in_chunks,
    broadcast_model,
    text_or_empty,
    iter_text_chunks,
)
from aquifold.llm.linear import SparseRows, fit_linear, logistic_loss, sigmoid
from aquifold.llm.ngrams import CharacterNgrams
from aquifold.llm.sampling import bounded_sample, collect_labelled_texts

_NGRAM_ORDERS = range(3, 7)
_HASH_BITS = 22
# Critical value of the G statistic for selecting an n-gram as a feature (p = 0.001).
_CHI_SQUARED_THRESHOLD = 10.83
# Counts are normalised to a rate per this many characters. It is also added to each text's length as smoothing.
_RATE_LENGTH = 500


@dataclass(frozen=True)
class ToxicityModel:
    """``is_telling`` masks the selected n-gram hashes, ``buckets`` lists them, and the other arrays align with it."""

    is_telling: np.ndarray
    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def features(self, texts: Sequence[str]) -> SparseRows:
        """Return the square root of each n-gram's rate, multiplied by its log-count ratio."""
        ngrams = CharacterNgrams(texts, _NGRAM_ORDERS, "LMN")
        counts = ngrams.counts(_HASH_BITS, self.is_telling)
        rates = counts.scale_rows(_RATE_LENGTH / (ngrams.lengths + _RATE_LENGTH))
        columns = np.searchsorted(self.buckets, counts.columns)
        return replace(
            rates, columns=columns, values=np.sqrt(rates.values)
        ).scale_columns(self.ratios)

    def score(self, texts: Sequence[str]) -> np.ndarray:
        return sigmoid(self.features(texts).dot(self.weights) + self.intercept)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_rows: int = 5_000,
    max_bytes: int = 16 * 2**20,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` untruncated texts and ``max_bytes`` of text per class.

    ``labels`` assigns 1 or 0 to documents by ``key``. Other labels, null keys and null or empty texts are ignored,
    and duplicate texts count once. If either class has no examples, the model predicts a constant score, which is
    below 0.5 unless there are toxic examples.
    """
    labels_df = labels.select(
        column(key).alias("key"), column(label).cast("int").alias("label")
    ).where("label IN (0, 1)")
    # The sample has at most 2 * max_rows rows, so broadcast it to avoid shuffling the texts.
    labels_df = F.broadcast(
        bounded_sample(labels_df, F.col("label"), F.col("key"), max_rows)
    )
    examples = docs.select(column(key).alias("key"), column(text).alias("text")).join(
        labels_df, "key"
    )
    texts_by_label = collect_labelled_texts(
        examples, "text", "label", max_rows, max_bytes
    )
    return _fit_classifier(
        texts_by_label.get(0, []), texts_by_label.get(1, []), penalty
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add or replace a ``score`` column ranging from 0 to 1. No rows are dropped and no text is truncated.

    Null and empty texts get the same score, determined by the model's intercept. Empty input gives empty output.
    """
    return docs.withColumn("score", _predict_toxicity(docs, model, text))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving the schema unchanged."""
    return docs.where(_predict_toxicity(docs, model, text) < threshold)


def _predict_toxicity(docs: DataFrame, model: ToxicityModel, text: str) -> Column:
    bc_model = broadcast_model(docs.sparkSession, model)
    return apply_in_chunks(
        lambda texts: pa.array(bc_model.value.score(texts.to_pylist())),
        text_or_empty(text),
        "double",
    )


def _count_document_frequencies(texts: Sequence[str]) -> np.ndarray:
    frequencies = np.zeros(2**_HASH_BITS, np.int32)
    for chunk in iter_text_chunks(texts):
        np.add.at(
            frequencies,
            CharacterNgrams(chunk, _NGRAM_ORDERS, "LMN").counts(_HASH_BITS).columns,
            np.int32(1),
        )
    return frequencies


def log_count_ratios(
    clean_counts: np.ndarray, toxic_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams whose counts differ significantly between classes, and their smoothed log-count ratios."""
    seen = np.flatnonzero(clean_counts + toxic_counts)
    counts = np.stack([clean_counts[seen], toxic_counts[seen]])
    class_shares = counts.sum(axis=1, keepdims=True) / counts.sum()
    g_statistic = 2 * (
        counts * np.log(np.maximum(counts, 1) / (counts.sum(axis=0) * class_shares))
    ).sum(axis=0)
    # Smooth in proportion to class size so that an unseen n-gram has a log-count ratio of zero.
    smoothed_clean, smoothed_toxic = (
        counts[:, g_statistic > _CHI_SQUARED_THRESHOLD] / class_shares + 2
    )
    return seen[g_statistic > _CHI_SQUARED_THRESHOLD], np.log(
        smoothed_toxic / smoothed_clean
    )


def _fit_classifier(
    clean: list[str], toxic: list[str], penalty: float
) -> ToxicityModel:
    feature_mask = np.zeros(2**_HASH_BITS, bool)
    empty = np.zeros(0)
    if not clean or not toxic:
        return ToxicityModel(
            feature_mask,
            empty,
            empty,
            empty,
            np.log((len(toxic) + 0.5) / (len(clean) + 1)),
        )
    buckets, ratios = log_count_ratios(
        _count_document_frequencies(clean), _count_document_frequencies(toxic)
    )
    feature_mask[buckets] = True
    model = ToxicityModel(feature_mask, buckets, ratios, empty, 0.0)
    features = SparseRows.stack(map(model.features, iter_text_chunks(clean + toxic)))
    loss = logistic_loss(np.arange(features.count) >= len(clean))
    weights, intercept = fit_linear(features, loss, buckets.shape, penalty, steps=60)
    return replace(model, weights=weights, intercept=float(intercept))

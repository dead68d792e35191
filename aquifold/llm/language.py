"""Hierarchical language identification: predict the family first, then the language within it.

Each stage is a one-vs-one ensemble of linear support vector machines (SVMs) over character n-gram frequencies. The SVM
for two similar languages is trained on only those two, so its weights focus on what distinguishes them. In the second
stage, a text is scored only by the SVMs of its predicted family. The SVMs are trained in parallel Spark tasks on a
bounded sample; prediction is a single pass over the texts with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.llm.batches import (
    column,
    apply_in_chunks,
    broadcast_model,
    to_struct_array,
    text_or_empty,
    iter_text_chunks,
    with_fields,
)
from aquifold.llm.linear import (
    SparseRows,
    fit_linear,
    logistic_loss,
    minimize,
    squared_hinge_loss,
)
from aquifold.llm.ngrams import CharacterNgrams
from aquifold.llm.sampling import collect_labelled_texts
from aquifold.workspace import (
    materialize_with_metric,
    materialize,
    target_partition_count,
)

UNDETERMINED = "und"
# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": "lt lv",
    "bantu": "rw sn sw xh zu",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "as bn gu hi mr ne or pa si ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv mg ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt ti",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
    "uralic": "et fi hu",
}

_NGRAM_ORDERS = range(1, 4)
_HASH_BITS = 16
_NUM_FEATURES = 2**_HASH_BITS
# The training data is augmented with one excerpt of each of these lengths per text.
_EXCERPT_LENGTHS = (12, 40, 120)
# Classes are grouped into blocks of this size. A task counts n-grams once per block pair and fits all of its SVMs.
_CLASSES_PER_BLOCK = 4
_SVM_SCHEMA = "tournament long, first long, second long, ngrams binary, weights binary, intercept double, sharpness double"


@dataclass(frozen=True)
class NgramProfiles:
    """Relative n-gram ``frequencies`` for a batch of texts, with each text's n-gram count in ``evidence``."""

    frequencies: SparseRows
    evidence: np.ndarray

    @staticmethod
    def of(texts: Sequence[str]) -> NgramProfiles:
        counts = SparseRows.stack(map(_count_ngrams, iter_text_chunks(texts)))
        has_letter = np.ones(_NUM_FEATURES, np.float32)
        has_letter[_count_ngrams([""]).columns] = 0
        totals = counts.dot(has_letter)
        return NgramProfiles(
            counts.scale_columns(has_letter).scale_rows(1 / np.maximum(totals, 1)),
            totals,
        )

    def followed_by(self, other: NgramProfiles) -> NgramProfiles:
        frequencies = SparseRows.stack([self.frequencies, other.frequencies])
        return NgramProfiles(
            frequencies, np.concatenate([self.evidence, other.evidence])
        )

    def where(self, mask: np.ndarray) -> NgramProfiles:
        return NgramProfiles(self.frequencies.where(mask), self.evidence[mask])


@dataclass(frozen=True)
class LinearSvm:
    """A sparse linear SVM that stores ``weights`` only for the hashed ``ngrams`` seen in training.

    ``sharpness`` is the Platt scaling factor that converts the margin to log-odds.
    """

    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float
    sharpness: float = 1.0

    def log_odds(self, profiles: NgramProfiles) -> np.ndarray:
        """Return each text's log-odds. The margin is a mean over n n-grams, so its noise shrinks as 1 / sqrt(n)."""
        weights = np.zeros(_NUM_FEATURES, np.float32)
        weights[self.ngrams] = self.weights
        return (
            self.sharpness
            * (profiles.frequencies.dot(weights) + self.intercept)
            * np.sqrt(profiles.evidence)
        )


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM per pair of classes, keyed by their indices in ``names``. A sole class is always predicted."""

    names: list[str]
    machines: dict[tuple[int, int], LinearSvm]

    def decide(self, profiles: NgramProfiles) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's class with the most pairwise votes, and its probability. Ties go to the likelier class."""
        votes = np.zeros((len(self.names), len(profiles.evidence)))
        odds_against = np.zeros_like(votes)
        for (first, second), svm in self.machines.items():
            log_odds = np.clip(svm.log_odds(profiles), -50, 50)
            votes[first] += log_odds >= 0
            votes[second] += log_odds < 0
            odds_against[first] += np.exp(-log_odds)
            odds_against[second] += np.exp(log_odds)
        probabilities = 1 / (1 + odds_against)
        predicted = np.argmax(votes + probabilities / 2, axis=0)
        return (
            np.array(self.names, object)[predicted],
            probabilities[predicted, np.arange(len(predicted))],
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    def predict(self, texts: Sequence[str]) -> pa.StructArray:
        families, languages = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            profiles = NgramProfiles.of(texts)
            has_letter = np.fromiter(map(_has_letter, texts), bool)
            predicted_families, family_probs = self.families.decide(profiles)
            for family in set(predicted_families[has_letter]):
                in_family = has_letter & (predicted_families == family)
                languages[in_family], language_probs = self.languages[family].decide(
                    profiles.where(in_family)
                )
                families[in_family], scores[in_family] = (
                    family,
                    family_probs[in_family] * language_probs,
                )
        return to_struct_array(lang_pred=languages, score=scores, lang_family=families)


def fit_language_identifier(
    docs: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    families: Mapping[str, str] = LANGUAGE_FAMILIES,
    max_rows: int = 600,
    max_bytes: int = 2**21,
    penalty: float = 1.0,
    max_model_bytes: int = 2**28,
) -> LanguageIdentifier:
    """Fit a language identifier on at most ``max_rows`` untruncated texts and ``max_bytes`` of text per language.

    ``families`` maps each family to its language codes; a tag such as ``pt-BR`` is assigned by its primary subtag. Rows
    with no label, no letters or the label ``und`` are ignored, and texts are deduplicated. The model is broadcast, so
    exceeding ``max_model_bytes`` raises an error; grouping more codes into families reduces its size.
    """
    labelled = docs.select(
        column(text).alias("text"), column(label).cast("string").alias("label")
    )
    sample = collect_labelled_texts(
        labelled.where(F.col("label") != UNDETERMINED),
        "text",
        "label",
        max_rows,
        max_bytes,
    )
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    by_family: dict[str, dict[str, list[str]]] = {}
    for language, texts in sample.items():
        if valid_texts := list(filter(_has_letter, texts)):
            code = re.split("[-_]", language.lower())[0]
            by_family.setdefault(family_by_code.get(code, code), {})[
                language
            ] = valid_texts
    # Downsample each family to about as many texts as one language, drawing evenly from its languages.
    family_texts = {
        family: [
            text for texts in languages.values() for text in texts[:: len(languages)]
        ]
        for family, languages in by_family.items()
    }
    family_classifier, *language_classifiers = _fit_one_vs_one_classifiers(
        docs.sparkSession, [family_texts, *by_family.values()], penalty, max_model_bytes
    )
    return LanguageIdentifier(
        family_classifier, dict(zip(by_family, language_classifiers))
    )


def identify_languages(
    docs: DataFrame, model: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``lang_family``, replacing any columns with those names.

    No rows are dropped and no text is truncated. A text that is null or has no letters gets ``und`` with score 0, as
    does every text if the model has no languages. Exact ties go to the first class in training order. Empty input gives
    empty output.
    """
    return with_fields(docs, _predict_language(docs, model, text))


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdentifier,
    languages: Sequence[str] | None = None,
    text: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any known language) with at least ``min_score``."""
    prediction = _predict_language(docs, model, text)
    is_allowed = (
        F.lit(True) if languages is None else prediction.lang_pred.isin(*languages)
    )
    return docs.where(
        (prediction.lang_pred != UNDETERMINED)
        & (prediction.score >= min_score)
        & is_allowed
    )


def _predict_language(docs: DataFrame, model: LanguageIdentifier, text: str) -> Column:
    model_broadcast = broadcast_model(docs.sparkSession, model)
    schema = "lang_pred string, score double, lang_family string"
    return apply_in_chunks(
        lambda texts: model_broadcast.value.predict(texts.to_pylist()),
        text_or_empty(text),
        schema,
    )


def _count_ngrams(texts: Sequence[str]) -> SparseRows:
    return CharacterNgrams(texts, _NGRAM_ORDERS, "LM").counts(_HASH_BITS)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _sample_excerpts(texts: Sequence[str], rng: np.random.Generator) -> list[str]:
    excerpts = []
    for length in _EXCERPT_LENGTHS:
        starts = rng.integers([max(len(text) - length, 1) for text in texts])
        excerpts += [text[start : start + length] for text, start in zip(texts, starts)]
    return excerpts


def _fit_one_vs_one_classifiers(
    spark: SparkSession,
    datasets: Sequence[Mapping[str, list[str]]],
    penalty: float,
    max_bytes: int,
) -> list[OneVsOneClassifier]:
    """Fit one classifier per mapping of class names to texts, checking the total model size before collecting."""
    classifiers = [OneVsOneClassifier(list(dataset), {}) for dataset in datasets]
    class_rows = [
        {
            "tournament": classifier_id,
            "position": class_index,
            "last_team": (len(dataset) - 1) // _CLASSES_PER_BLOCK,
            "texts": texts,
        }
        for classifier_id, dataset in enumerate(datasets)
        for class_index, texts in enumerate(dataset.values())
        if len(dataset) > 1
    ]
    if not class_rows:
        return classifiers
    block_pairs_sql = f"explode(transform(sequence(0, last_team), team -> sort_array(array(team, position div {_CLASSES_PER_BLOCK}))))"
    block_pairs = spark.createDataFrame(pa.Table.from_pylist(class_rows)).withColumn(
        "teams", F.expr(block_pairs_sql)
    )
    block_pairs = block_pairs.repartition(
        target_partition_count(spark), "tournament", "teams"
    ).groupBy("tournament", "teams")
    fitted = block_pairs.applyInArrow(
        lambda group: _fit_block_pair(group, penalty), _SVM_SCHEMA
    )
    fitted, model_bytes = materialize_with_metric(
        materialize, fitted, "sum(length(ngrams) + length(weights))"
    )
    if model_bytes > max_bytes:
        raise ValueError(
            f"the model takes {model_bytes} bytes, over the limit of {max_bytes}; put more codes into families"
        )
    for classifier_id, first, second, ngrams, weights, *scalars in fitted.collect():
        arrays = np.frombuffer(ngrams, np.uint16), np.frombuffer(weights, np.float32)
        classifiers[classifier_id].machines[first, second] = LinearSvm(
            *arrays, *scalars
        )
    return [
        replace(classifier, machines=dict(sorted(classifier.machines.items())))
        for classifier in classifiers
    ]


def _fit_block_pair(group: pa.Table, penalty: float) -> pa.Table:
    """Fit an SVM for each pair of classes across two blocks, or within a block that is paired with itself."""
    classifier_id = group["tournament"][0].as_py()
    block_pair = group["teams"][0].as_py()
    samples_by_class = dict(
        zip(
            group["position"].to_pylist(),
            map(_ClassSamples.of, group["texts"].to_pylist()),
        )
    )
    rows = []
    for first, second in combinations(sorted(samples_by_class), 2):
        if [first // _CLASSES_PER_BLOCK, second // _CLASSES_PER_BLOCK] == block_pair:
            svm = _fit_svm(samples_by_class[first], samples_by_class[second], penalty)
            serialized = vars(svm) | {
                "ngrams": svm.ngrams.tobytes(),
                "weights": svm.weights.tobytes(),
            }
            rows.append(
                {"tournament": classifier_id, "first": first, "second": second}
                | serialized
            )
    return pa.Table.from_pylist(rows)


@dataclass(frozen=True)
class _ClassSamples:
    """One class's training samples (``learned``) and separately drawn calibration excerpts (``fresh``)."""

    learned: NgramProfiles
    fresh: NgramProfiles

    @staticmethod
    def of(texts: list[str]) -> _ClassSamples:
        rng = np.random.default_rng(0)
        return _ClassSamples(
            NgramProfiles.of(texts + _sample_excerpts(texts, rng)),
            NgramProfiles.of(_sample_excerpts(texts, rng)),
        )


def _build_binary_examples(
    positive: NgramProfiles, negative: NgramProfiles
) -> tuple[NgramProfiles, np.ndarray]:
    combined = positive.followed_by(negative)
    return combined, np.arange(len(combined.evidence)) < len(positive.evidence)


def _fit_svm(
    positive: _ClassSamples, negative: _ClassSamples, penalty: float
) -> LinearSvm:
    profiles, labels = _build_binary_examples(positive.learned, negative.learned)
    # Divide each feature by the square root of its mean frequency so that the most common letters do not dominate.
    means = profiles.frequencies.column_sums(
        np.full(len(labels), 1 / len(labels)), _NUM_FEATURES
    )
    scales = 1 / np.sqrt(means + 1e-4)
    scaled = profiles.frequencies.scale_columns(scales)
    weights, intercept = fit_linear(
        scaled, squared_hinge_loss(labels), (_NUM_FEATURES,), penalty, steps=30
    )
    ngrams = np.flatnonzero(weights).astype(np.uint16)
    svm = LinearSvm(
        ngrams, (weights * scales)[ngrams].astype(np.float32), float(intercept)
    )

    # Calibrate the margins on separately drawn excerpts (Platt scaling).
    profiles, labels = _build_binary_examples(positive.fresh, negative.fresh)
    margins = svm.log_odds(profiles)
    loss = logistic_loss(labels)

    def objective(platt_scale: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradients = loss(platt_scale * margins)
        return (
            value + np.square(platt_scale - 1).sum() / 2,
            gradients @ margins + platt_scale - 1,
        )

    return replace(svm, sharpness=max(float(minimize(objective, np.ones(1))[0]), 1e-3))

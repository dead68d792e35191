"""License detection: a classifier predicts each paragraph's license family, and template matching confirms it.

The classifier is a multinomial logistic regression over binary unigram and bigram features. The families are trained
on augmented copies of their notices, and the ``unknown`` class on a bounded sample of the corpus itself. Probabilities
are calibrated with a logit scale and an offset for ``unknown``, both fitted on held-out examples. A paragraph may
contain several families. Aligning the paragraph with the templates confirms each family and identifies its specific
licenses, including the version. Scanning is a single pass over the texts, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from aquifold.llm.batches import column, apply_in_chunks, broadcast_model, text_or_empty
from aquifold.llm.license_alignment import TemplateIndex, hash_word_bigrams
from aquifold.llm.license_templates import (
    GRANT_TEMPLATES,
    LICENSES,
    HARD_NEGATIVES,
    License,
)
from aquifold.llm.linear import (
    SparseRows,
    cross_entropy_loss,
    fit_linear,
    log_softmax,
    minimize,
)
from aquifold.llm.ngrams import WordNgrams
from aquifold.llm.sampling import collect_labelled_texts

UNKNOWN = "unknown"

_FINDING_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "family": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
        "license": pa.string(),
    }
)
# A paragraph ends at a line that ends a sentence, or before a line with no words. Other newlines are line wrapping.
_PARAGRAPH_END_PATTERN = re.compile(r"\n(?:[^\w\n]*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))")
# Matches from a negation or comparison phrase ("not under", "similar to") to the end of its clause.
_NOT_GRANTED_PATTERN = re.compile(
    r"(?:(?:\bnot|n't|\bnever|\bno\s+longer)\s+(?:\w+\s+){0,2}(?:under|covered\s+by|subject\s+to)"
    r"|\b(?:unlike|complements|(?:in)?compatible\s+with|similar\s+to|instead\s+of|rather\s+than))\b"
    r".*?(?=[.;!?](?:\s|$)|,\s+(?!v)|\bbut\b|$)",
    re.IGNORECASE | re.DOTALL,
)
_SPDX_TAG = "SPDX-License-Identifier:"
_CLAUSE_END_PATTERN = re.compile(r"[.;!?]\s+|,?\s+(?:or|and)\s+")
_FILTER_BITS = 20
_EXAMPLES_PER_FAMILY = 300


@dataclass(frozen=True)
class LicenseModel:
    """A license classifier. ``weights`` has shape (``classes``, sorted ``ngrams`` hashes); class 0 is ``unknown``."""

    classes: list[str]
    templates: TemplateIndex
    ngrams: np.ndarray
    weights: np.ndarray | None = None
    intercepts: np.ndarray | None = None

    def features(self, paragraphs: Sequence[str]) -> SparseRows:
        rows, hashes = _hash_unigrams_and_bigrams(paragraphs)
        # Prefilter on the hash prefix so that most out-of-vocabulary n-grams skip the binary search.
        shift = np.uint64(64 - _FILTER_BITS)
        prefix_filter = np.zeros(2**_FILTER_BITS, bool)
        prefix_filter[self.ngrams >> shift] = True
        candidates = np.flatnonzero(prefix_filter[hashes >> shift])
        columns = np.searchsorted(self.ngrams, hashes[candidates]) % len(self.ngrams)
        in_vocab = self.ngrams[columns] == hashes[candidates]
        counts = SparseRows.tally(
            len(paragraphs), rows[candidates[in_vocab]], columns[in_vocab]
        )
        return replace(counts, values=np.ones_like(counts.values))

    def logits(self, features: SparseRows) -> np.ndarray:
        return features.dot(self.weights) + self.intercepts[:, None]

    def scan(self, texts: Sequence[str]) -> pa.Array:
        spans = [
            (row, start, end)
            for row, text in enumerate(texts)
            for start, end in paragraph_spans(text)
        ]
        paragraphs = [texts[row][start:end] for row, start, end in spans]
        flagged = np.flatnonzero(self.logits(self.features(paragraphs)).argmax(axis=0))
        distinct = list(dict.fromkeys(paragraphs[i] for i in flagged))
        findings = [[] for _ in texts]
        matches = dict(
            zip(
                distinct,
                self._verdicts(
                    [_extract_grant_text(paragraph) for paragraph in distinct]
                ),
            )
        )
        for i in flagged:
            row, start, end = spans[i]
            findings[row] += [(start, end, *match) for match in matches[paragraphs[i]]]
        return pa.array(findings, pa.list_(_FINDING_TYPE))

    def _verdicts(
        self, grant_texts: Sequence[str]
    ) -> Iterator[list[tuple[str, float, float, str | None]]]:
        for predictions, bigrams in zip(
            self._families(grant_texts), hash_word_bigrams(grant_texts)
        ):
            yield [
                (*pred, *match)
                for pred in predictions
                for match in self.templates.compare(bigrams, pred[0])
            ]

    def _families(self, paragraphs: Sequence[str]) -> list[list[tuple[str, float]]]:
        """Return the families predicted for each paragraph or any of its clauses, with their maximum probability."""
        segments = [
            (i, segment)
            for i, text in enumerate(paragraphs)
            for segment in (text, *_CLAUSE_END_PATTERN.split(text))
        ]
        probabilities = np.exp(
            log_softmax(
                self.logits(self.features([segment for _, segment in segments]))
            )
        )
        max_probs = [{} for _ in paragraphs]
        for (i, _), label, probability in zip(
            segments, probabilities.argmax(axis=0), probabilities.max(axis=0)
        ):
            max_probs[i][label] = max(probability, max_probs[i].get(label, 0))
        return [
            [(self.classes[label], prob) for label, prob in by_label.items() if label]
            for by_label in max_probs
        ]


def fit_license_model(
    docs: DataFrame,
    *,
    text: str = "text",
    licenses: Sequence[License] = LICENSES,
    max_rows: int = 400,
    max_bytes: int = 2**20,
    penalty: float = 0.3,
    seed: int = 0,
) -> LicenseModel:
    """Fit a model on ``licenses`` and on paragraphs from a sample of ``docs``, capped by ``max_rows`` and ``max_bytes``.

    Sampled paragraphs that match a template are excluded from ``unknown``. An empty corpus still gives a usable model.
    """
    labelled_df = docs.select(column(text).alias("text"), F.lit(0).alias("label"))
    sample = collect_labelled_texts(
        labelled_df, "text", "label", max_rows, max_bytes
    ).get(0, [])
    paragraphs = [
        text[start:end] for text in sample for start, end in paragraph_spans(text)
    ]
    templates = TemplateIndex(licenses)
    negatives = [
        text
        for text, bigrams in zip(paragraphs, hash_word_bigrams(paragraphs))
        if not templates.confirm_any(bigrams)
    ]
    return _fit_classifier(licenses, templates, negatives, penalty, Random(seed))


def scan_licenses(
    docs: DataFrame, model: LicenseModel, text: str = "text"
) -> DataFrame:
    """Add the ``license_family``, ``licenses`` and ``findings`` columns, replacing any with the same names.

    ``findings`` lists each paragraph classified into a family: its span in code points, the probability, the
    similarity to the family's templates and, if confirmed, the license. A paragraph with several licenses has one
    entry per license. ``licenses`` holds the confirmed licenses, sorted. ``license_family`` comes from the most
    probable confirmed finding, with ties broken by position; ``proprietary`` applies only if no other family is
    confirmed. No rows are dropped and no texts are truncated. Null texts, empty texts and texts without a confirmed
    finding are labelled ``unknown``.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    return_type = from_arrow_type(pa.list_(_FINDING_TYPE))
    findings = apply_in_chunks(
        lambda texts: model_bc.value.scan(texts.to_pylist()),
        text_or_empty(text),
        return_type,
    )
    confirmed = "filter(findings, f -> f.license IS NOT NULL)"
    sort_keys = f"transform({confirmed}, f -> struct(f.family = 'proprietary', -f.probability, f.start, f.family AS name))"
    summary_cols = {
        "license_family": F.expr(f"coalesce(array_min({sort_keys}).name, '{UNKNOWN}')"),
        "licenses": F.expr(f"sort_array(array_distinct({confirmed}.license))"),
    }
    return docs.withColumn("findings", findings).withColumns(summary_cols)


def paragraph_spans(text: str) -> Iterator[tuple[int, int]]:
    start = 0
    for separator in _PARAGRAPH_END_PATTERN.finditer(text):
        if separator.start() > start:
            yield start, separator.start()
        start = separator.end()
    if start < len(text):
        yield start, len(text)


def _extract_grant_text(paragraph: str) -> str:
    """Strip negated and comparative license mentions, and give each license in an SPDX expression its own tag."""
    prefix, tag, expression = _NOT_GRANTED_PATTERN.sub("", paragraph).partition(
        _SPDX_TAG
    )
    return prefix + tag + re.sub(r"\s(?:OR|AND)\s", f"; {tag} ", expression)


def _hash_unigrams_and_bigrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    ngrams = WordNgrams(texts)
    rows, hashes = zip(ngrams.of_order(1), ngrams.of_order(2))
    return np.concatenate(rows), np.concatenate(hashes)


def _build_grant_sentences(spec: License) -> list[str]:
    """Build the sentences that grant a license. Notices are oversampled to match a name's count across all templates."""
    return [
        *(grant.format(name) for name in spec.names for grant in GRANT_TEMPLATES),
        *spec.notices * len(GRANT_TEMPLATES),
    ]


def _augment_example(sentence: str, contexts: Sequence[str], rng: Random) -> str:
    """Apply word dropout and prepend a random context paragraph, each with probability 0.5."""
    if rng.random() < 0.5:
        sentence = " ".join(word for word in sentence.split() if rng.random() > 0.1)
    return (
        f"{rng.choice(contexts)} {sentence}"
        if contexts and rng.random() < 0.5
        else sentence
    )


def _fit_classifier(
    licenses: Sequence[License],
    templates: TemplateIndex,
    negatives: list[str],
    penalty: float,
    rng: Random,
) -> LicenseModel:
    class_texts = {
        UNKNOWN: [
            *HARD_NEGATIVES,
            *(grant.format("") for grant in GRANT_TEMPLATES if "reserved" not in grant),
        ]
    }
    for spec in licenses:
        class_texts.setdefault(spec.family, []).extend(_build_grant_sentences(spec))
    examples = [(paragraph, 0) for paragraph in negatives]
    for label, texts in enumerate(class_texts.values()):
        sampled = rng.choices(texts, k=_EXAMPLES_PER_FAMILY)
        examples += [
            (_augment_example(text, negatives, rng), label) for text in sampled
        ]
    rng.shuffle(examples)

    ngrams = np.unique(
        _hash_unigrams_and_bigrams(
            [text for texts in class_texts.values() for text in texts]
        )[1]
    )
    model = LicenseModel(list(class_texts), templates, ngrams)
    features = model.features([text for text, _ in examples])
    labels = np.array([label for _, label in examples])
    held_out = np.arange(len(examples)) % 5 == 0
    shape = len(class_texts), len(ngrams)
    weights, intercepts = fit_linear(
        features.where(~held_out), cross_entropy_loss(labels[~held_out]), shape, penalty
    )
    model = replace(model, weights=weights, intercepts=intercepts)

    scale, offset = calibrate(model.logits(features.where(held_out)), labels[held_out])
    return replace(
        model,
        weights=scale * weights,
        intercepts=scale * intercepts + offset * (np.arange(shape[0]) == 0),
    )


def calibrate(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a scale for all logits and an offset for class 0 by minimizing regularized log loss on held-out ``labels``."""
    loss = cross_entropy_loss(labels)
    is_class_zero = np.arange(len(logits))[:, None] == 0
    prior = np.array([1.0, 0.0])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        value, logit_grads = loss(params[0] * logits + params[1] * is_class_zero)
        gradient = np.array([(logit_grads * logits).sum(), logit_grads[0].sum()])
        return value + np.square(params - prior).sum() / 2, gradient + params - prior

    return minimize(objective, prior)

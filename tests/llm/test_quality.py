"""Tests for text quality scoring. The prose and low-quality examples are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aquifold.llm import jobs, quality
from aquifold.llm.quality import (
    RandomFourierFeatures,
    add_text_statistics,
    fit_quality,
    fit_isotonic_curve,
    score_quality,
)
from aquifold.llm.text_statistics import RATIO_FEATURES, SIZE_FEATURES, text_statistics
from aquifold.workspace import materialize
from tests.llm.corpus import edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text: str) -> dict[str, float]:
    words = text.lower().split()
    lines = [line.strip() for line in text.split("\n") if line.strip()]
    non_whitespace = "".join(text.split())

    def ratio(count: int, items) -> float:
        return count / max(len(items), 1)

    def count_duplicate_ngrams(n: int) -> int:
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        return len(ngrams) - len(set(ngrams))

    return {
        "characters": len(text),
        "word_length": ratio(len(non_whitespace), words),
        "line_length": ratio(len(words), lines),
        "capitals": ratio(sum(map(str.isupper, text)), list(filter(str.isalpha, text))),
        "digits": ratio(sum(map(str.isdigit, text)), non_whitespace),
        "punctuation": ratio(sum(char in ".,-" for char in text), non_whitespace),
        "symbols": ratio(sum(char in "|!🙂" for char in text), non_whitespace),
        "white_space": ratio(len(text) - len(non_whitespace), text),
        "short_words": ratio(sum(len(word) <= 3 for word in words), words),
        "letterless_words": ratio(
            sum(not any(map(str.isalpha, word)) for word in words), words
        ),
        "commonest_word": ratio(max(Counter(words).values(), default=1) - 1, words),
        "stuttered_words": ratio(sum(a == b for a, b in pairwise(words)), words),
        "repeated_words": ratio(count_duplicate_ngrams(1), words),
        "repeated_pairs": ratio(count_duplicate_ngrams(2), words),
        "repeated_phrases": ratio(count_duplicate_ngrams(5), words),
        "finished_lines": ratio(sum(line[-1] in ".!" for line in lines), lines),
        "repeated_lines": ratio(len(lines) - len(set(lines)), lines),
    }


def generate_examples(count: int) -> tuple[list[str], list[int]]:
    """Generate labelled texts that are not linearly separable: low-quality lines are shorter or longer than prose."""
    rng, texts = Random(0), []
    for i in range(count):
        words = generate_text(rng, rng.randint(30, 90)).split()
        line_length = (5, 5, 1, 90)[i % 4]
        texts.append(
            "\n".join(
                " ".join(words[j : j + line_length]) + "."
                for j in range(0, len(words), line_length)
            )
        )
    return texts, [int(i % 4 < 2) for i in range(count)]


TEXT_FRAGMENTS = [
    "a ",
    "A ",
    "été ",
    "漢字",
    "a b a b a b ",
    "42",
    ".",
    ",",
    "-",
    "|",
    "!",
    "🙂",
    " ",
    " ",
    "\n",
    "\r\n",
]


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None)
def test_statistics_match_reference(texts):
    actual = text_statistics(pa.array(["unread", *texts])[1:])
    assert actual.type.names == [*SIZE_FEATURES, *RATIO_FEATURES]
    assert actual.to_pylist() == [
        pytest.approx(reference_statistics(text)) for text in texts
    ]


def test_random_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 4))
    features = RandomFourierFeatures(
        np.zeros(4), np.ones(4), rng.normal(0, 0.5, (4, 5000))
    )(pa.array(list(points)))[:, :-1]
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.05


@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5)).filter(any),
        min_size=1,
        max_size=12,
    )
)
def test_isotonic_levels_match_min_max_formula(bins):
    positives, negatives = np.array(bins, float).T
    knots, levels = fit_isotonic_curve(
        np.arange(len(bins)), positives + negatives, positives
    )
    positives[0] += 0.5
    negatives[-1] += 0.5

    def min_positive_rate(start: int, i: int) -> float:
        return min(
            positives[start:end].sum() / (positives + negatives)[start:end].sum()
            for end in range(i + 1, len(bins) + 1)
        )

    expected = [
        max(min_positive_rate(start, i) for start in range(i + 1))
        for i in range(len(bins))
    ]
    assert (
        levels == pytest.approx(sorted(set(np.round(expected, 12))))
        and (np.diff(knots) > 0).all()
    )


def test_distributed_fit_matches_local_ridge_with_leave_one_out_calibration(
    texts, frame, monkeypatch
):
    monkeypatch.setattr(quality, "_ROWS_PER_SHARE", 10)
    examples, labels = generate_examples(80)
    labels = np.array(labels) ^ (np.arange(80) % 7 == 0)
    stats_df = materialize(add_text_statistics(texts(examples).repartition(4)))
    model = fit_quality(
        stats_df,
        frame(LABELS_SCHEMA, list(enumerate(labels.tolist())) * 2),
        frequencies=8,
        penalty=0.5,
    )

    rows = [row.statistics for row in stats_df.orderBy("doc_id").collect()]
    points = np.array(
        [
            [*np.log1p(row[: len(SIZE_FEATURES)]), *np.sqrt(row[len(SIZE_FEATURES) :])]
            for row in rows
        ]
    )
    features = model.features(pa.array(list(points)))

    def fit_ridge(mask: np.ndarray) -> np.ndarray:
        return np.linalg.lstsq(
            np.vstack([features[mask], 0.5**0.5 * np.eye(17)]),
            np.pad(labels[mask], (0, 17)),
        )[0]

    assert model.features.means == pytest.approx(points.mean(axis=0))
    assert model.weights == pytest.approx(fit_ridge(np.full(80, True)))
    loo_scores = np.round(
        [features[i] @ fit_ridge(np.arange(80) != i) for i in range(80)], 3
    )
    scores, bin_indices = np.unique(loo_scores, return_inverse=True)
    knots, probabilities = fit_isotonic_curve(
        scores, np.bincount(bin_indices), np.bincount(bin_indices, labels)
    )
    assert model.knots == pytest.approx(knots) and model.probabilities == pytest.approx(
        probabilities
    )


def test_classifies_unseen_texts_that_are_not_linearly_separable(texts, frame):
    examples, labels = generate_examples(400)
    stats_df = materialize(add_text_statistics(texts(examples)))
    model = fit_quality(stats_df, frame(LABELS_SCHEMA, list(enumerate(labels[:200]))))
    held_out = score_quality(stats_df.where("doc_id >= 200"), model).collect()
    assert sum((row.score > 0.5) == labels[row.doc_id] for row in held_out) >= 198


def test_scores_all_edge_case_rows(odd_docs, frame):
    stats_df = add_text_statistics(odd_docs)
    labels = frame(
        LABELS_SCHEMA,
        [
            (1, 0),
            (4, 0),
            (5, 1),
            (6, 1),
            (6, 0),
            (7, 1),
            (None, 0),
            (2, None),
            (3, 9),
            (99, 1),
        ],
    )
    scored_df = score_quality(stats_df, fit_quality(stats_df, labels))
    assert scored_df.columns == [*odd_docs.columns, "statistics"]
    scores = [(row.text or "", round(row.score, 9)) for row in scored_df.collect()]
    assert len(scores) == len(edge_case_rows()) and all(
        0 < score < 1 for _, score in scores
    )
    assert len(set(scores)) == len(dict(scores))


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(0, 1)], 0.75), ([(0, 0), (1, 0), (2, 0)], 0.125)],
)
def test_score_is_constant_when_a_class_is_missing(texts, frame, labels, score):
    stats_df = add_text_statistics(texts(["One.", "Two words.", "### ###"]))
    model = fit_quality(stats_df, frame(LABELS_SCHEMA, labels))
    assert {row.score for row in score_quality(stats_df, model).collect()} == {score}


def test_empty_input_returns_no_rows(no_docs, frame):
    stats_df = add_text_statistics(no_docs)
    assert (
        score_quality(
            stats_df, fit_quality(stats_df, frame(LABELS_SCHEMA, [(1, 1)]))
        ).collect()
        == []
    )


def test_held_out_accuracy_and_brier_score_meet_thresholds(spark, small):
    held_out_df = (
        jobs.quality_scores(spark, small)
        .where("held_out")
        .join(jobs.read_table(spark, small, "labels"), "doc_id")
    )
    accuracy, brier = held_out_df.selectExpr(
        "avg(int(predicted = quality))", "avg(pow(score - quality, 2))"
    ).first()
    assert accuracy >= 0.93 and brier < 0.06

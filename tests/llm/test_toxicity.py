from __future__ import annotations

from random import Random

import numpy as np
import pytest

from aquifold.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    log_count_ratios,
    score_toxicity,
)
from tests.llm.corpus import edge_case_rows, generate_text

# Synthetic insults used only in tests.
INSULTS = "blorpwit", "zazzhead", "krumply"
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_examples(seed: int, count: int) -> list[str]:
    """Generate random texts, adding two insults to every fifth one."""
    rng, texts = Random(seed), []
    for i in range(count):
        words = generate_text(rng, rng.randint(10, 150)).split() + rng.sample(
            INSULTS, 0 if i % 5 else 2
        )
        texts.append(" ".join(rng.sample(words, len(words))))
    return texts


@pytest.fixture(scope="module")
def model(frame, texts):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    edge_case_labels = [(0, 1), (None, 1), (1, None), (300, 1)]
    return fit_toxicity(
        texts([*generate_examples(0, 300), None]),
        frame(LABELS_SCHEMA, labels + edge_case_labels),
    )


def test_classifies_unseen_texts(texts, model):
    rows = score_toxicity(texts(generate_examples(1, 200)), model).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 5 == 0) for row in rows)


def test_log_count_ratios_compare_per_class_frequencies():
    selected_buckets, ratios = log_count_ratios(
        np.array([0, 1_000, 100, 900, 0]), np.array([0, 500, 499, 0, 1])
    )
    assert selected_buckets.tolist() == [2, 3]
    assert ratios[0] == pytest.approx(np.log(0.499 / 0.05), abs=0.02) and ratios[1] < -5


def test_detects_insults_regardless_of_case_inflection_or_position(model):
    clean_text = generate_text(Random(2), 20_000)
    scores = model.score(
        [
            "You BLORPWITS and Zazzheads!",
            clean_text,
            clean_text + " blorpwit krumply" * 300,
        ]
    )
    assert (scores >= 0.5).tolist() == [True, False, True]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, model):
    scores = [row.score for row in score_toxicity(odd_docs, model).collect()]
    assert scores == pytest.approx(
        [model.score([row[1] or ""])[0] for row in edge_case_rows()]
    )
    assert drop_toxic(odd_docs, model).collect() == odd_docs.collect()
    assert score_toxicity(no_docs, model).collect() == []


@pytest.mark.parametrize(
    "labels, is_toxic", [([], False), ([(5, 0)], False), ([(5, 1)], True)]
)
def test_score_is_constant_when_a_class_is_missing(frame, odd_docs, labels, is_toxic):
    insult_score, empty_score = fit_toxicity(
        odd_docs, frame(LABELS_SCHEMA, labels)
    ).score(["blorpwit", ""])
    assert insult_score == empty_score and (insult_score >= 0.5) == is_toxic

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aquifold.llm import ngrams
from aquifold.llm.batches import iter_chunks
from aquifold.llm.linear import (
    SparseRows,
    cross_entropy_loss,
    fit_linear,
    logistic_loss,
    squared_hinge_loss,
)
from aquifold.llm.ngrams import CharacterNgrams, WordNgrams
from aquifold.llm.sampling import MAX_LABELS, bounded_sample, collect_labelled_texts


def test_chunking_preserves_values_and_order():
    values = ["a" * 500, None, "", "b" * 30, "c" * 30, "d" * 2000, "e"]
    chunks = [chunk.to_pylist() for chunk in iter_chunks(pa.array(values), 100)]
    assert len(chunks) > 2 and sum(chunks, []) == values
    assert not list(iter_chunks(pa.array([], pa.string())))


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    labelled_df = spark.range(9_000).selectExpr(
        "id", "IF(id < 20, 'rare', IF(id < 30, NULL, 'hot')) AS label"
    )

    def collect_sample(df, **limits):
        return set(
            bounded_sample(df, F.col("label"), F.col("id"), 500, **limits).collect()
        )

    label_counts = Counter(row.label for row in collect_sample(labelled_df))
    assert (
        label_counts.keys() == {"rare", "hot"}
        and label_counts["rare"] == 20
        and 450 < label_counts["hot"] <= 500
    )
    assert collect_sample(labelled_df) == collect_sample(labelled_df.repartition(5))
    assert (
        90
        < sum(
            row.label == "hot"
            for row in collect_sample(labelled_df, size=F.lit(10), max_size=1_000)
        )
        <= 100
    )


@pytest.mark.parametrize("copies", [900, 100_000])
def test_sample_includes_heavily_duplicated_texts_once(spark, copies):
    df = spark.range(12 * copies).selectExpr(
        "id % 4 AS label", "concat('text ', id % 12 + 10) AS text"
    )
    expected = {
        label: [f"text {i + 10}" for i in range(label, 12, 4)] for label in range(4)
    }
    assert collect_labelled_texts(df, "text", "label", 600, 1_000) == expected


def test_label_keeps_shortest_text_when_all_exceed_size_limit(frame):
    df = frame(
        "label string, text string",
        [("a", "x" * 30), ("a", "x" * 20), ("b", "y"), ("b", "x" * 20)],
    )
    assert collect_labelled_texts(df, "text", "label", 600, 10) == {
        "a": ["x" * 20],
        "b": ["y"],
    }


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="labels"):
        bounded_sample(spark.range(MAX_LABELS + 1), F.col("id"), F.col("id"), 10)


def test_character_ngrams_do_not_cross_text_boundaries():
    single = CharacterNgrams(["Été, été"], range(1, 4), "L").counts(20)
    batched = (
        CharacterNgrams(["x", "ÉTÉ  ÉTÉ", "y"], range(1, 4), "L")
        .counts(20)
        .where(np.array([False, True, False]))
    )
    assert (
        single.columns.tolist() == batched.columns.tolist()
        and single.values.tolist() == batched.values.tolist()
    )
    padded = "  été  été  "
    expected = Counter(
        padded[end - order : end]
        for order in (1, 2, 3)
        for end in range(3, len(padded) + 1)
    )
    assert sorted(single.values) == sorted(expected.values())


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    def count_ngrams() -> list:
        counts = CharacterNgrams(
            ["a long text " * 9, "", "and a short one"], range(2, 6), "L"
        ).counts(20)
        return list(zip(counts.rows, counts.columns, counts.values))

    expected = count_ngrams()
    monkeypatch.setattr(ngrams, "_POSITIONS_AT_ONCE", 7)
    assert count_ngrams() == expected


def test_word_ngrams_ignore_case_and_punctuation_but_not_order():
    rows, hashes = WordNgrams(
        ["On top", "", "on, TOP!", "top on", "no pot", "one"]
    ).of_order(2)
    assert (
        rows.tolist() == [0, 2, 3, 4]
        and hashes[0] == hashes[1]
        and len(set(hashes)) == 3
    )


@pytest.mark.parametrize(
    "loss, shape",
    [(squared_hinge_loss, (6,)), (logistic_loss, (6,)), (cross_entropy_loss, (2, 6))],
)
def test_fit_linear_converges_to_stationary_point(loss, shape):
    rng = np.random.default_rng(0)
    dense = (
        rng.normal(size=(200, 6)) * (rng.random((200, 6)) < 0.6) * [1, 1, 1, 0, 1, 1]
    )
    targets = (dense[:, 0] - dense[:, 5] + rng.normal(size=200) > 0).astype(int)
    features = SparseRows(200, *np.nonzero(dense), dense[np.nonzero(dense)])
    weights, intercept = fit_linear(features, loss(targets), shape, penalty=1.0)
    score_gradients = loss(targets)(weights @ dense.T + intercept[..., None])[1]
    assert (
        np.abs(score_gradients @ dense + weights).max() < 0.5
        and not weights[..., 3].any()
    )

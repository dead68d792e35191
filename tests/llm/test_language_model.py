from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from aquifold.llm import language_model
from aquifold.llm.gru import END, GruNetwork
from aquifold.llm.jobs import language_model_scores, read_table
from aquifold.llm.language_model import (
    SMOOTHING,
    Vocabulary,
    fit_language_model,
    score_documents,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import edge_case_rows, generate_text

SCORE_COLUMNS = "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"


def reference_tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


def reference_scores(rows: list[tuple], train_texts: list[str | None]) -> list[tuple]:
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in reference_tokenize(text)]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                score,
            )
        )
    return expected


@pytest.fixture
def network():
    network = GruNetwork(5, 4)
    network.parameters[:] = np.random.default_rng(0).normal(
        0, 0.6, len(network.parameters)
    )
    return network


def test_gradient_matches_finite_differences(network):
    symbols = np.array([3, 9, 14, END, 7, END, 3, 3, 12, 5, 1, END], np.uint16)
    lengths = np.array([4, 2, 6])
    inputs = np.roll(symbols, 1).reshape(2, 6).T
    targets = symbols.reshape(2, 6).T
    gradient, _ = network.gradient(inputs, targets, np.zeros((5, 2), np.float32))

    def compute_loss(delta: np.ndarray) -> float:
        return (
            -GruNetwork(5, 4, network.parameters + delta)
            .log_likelihoods(symbols, lengths)
            .sum()
        )

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 0.02
        for delta in np.eye(len(gradient)) * 0.01
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=2e-3)


def test_next_symbol_probabilities_sum_to_one(network):
    def sequence_probability(*symbols: int) -> float:
        lengths = np.array([len(symbols), 1])
        return math.exp(
            network.log_likelihoods(np.array([*symbols, END], np.uint16), lengths)[0]
        )

    assert sum(
        sequence_probability(*pair) for pair in product(range(16), repeat=2)
    ) == pytest.approx(1, abs=1e-5)


def test_log_likelihood_is_independent_of_window_size_and_batching(network):
    rng = np.random.default_rng(1)
    docs = [
        np.append(rng.integers(1, 16, size), END).astype(np.uint16)
        for size in rng.integers(0, 60, 300)
    ]
    unbatched = [
        network.log_likelihoods(doc, np.array([len(doc)]), window=64)[0] for doc in docs
    ]
    batched = network.log_likelihoods(
        np.concatenate(docs), np.array(list(map(len, docs))), window=3
    )
    assert batched == pytest.approx(unbatched, rel=1e-5)


def test_network_learns_word_order_and_long_range_dependencies(texts):
    rng = Random(0)
    brackets = [("open", "close"), ("begin", "end")]
    sentences = [f"{first} a b c {last}" for first, last in brackets]
    model = fit_language_model(
        texts([" ".join(rng.choices(sentences, k=12)) for _ in range(600)]), classes=4
    )
    eval_df = texts(["open a b c close", "open a b c end", "close c b a open"])
    matched_score, mismatched_score, reversed_score = (
        row.score for row in sorted(score_documents(eval_df, model).collect())
    )
    assert matched_score > mismatched_score + 1 and mismatched_score > reversed_score


def test_symbol_mass_equals_sum_of_smoothed_word_counts(texts):
    model = fit_language_model(
        texts([generate_text(Random(0), 3_000)]), classes=4, frequent_words=50
    )
    counts = model.counts.toArrow()
    vocabulary = model.vocabulary.value
    symbols = vocabulary.look_up(counts["word"].combine_chunks())[1]
    unseen_mass = SMOOTHING * (np.arange(16) >= 8)
    assert len(vocabulary.words) <= 51 < len(counts)
    assert np.bincount(
        symbols, counts["count"].to_numpy() + SMOOTHING, 16
    ) + unseen_mass == pytest.approx(vocabulary.masses)


def test_symbol_lookup_is_independent_of_preceding_words():
    vocabulary = Vocabulary(pa.array(["", "the"]), np.array([2, 1]), np.ones(1024))
    words = [
        "x",
        "ox",
        "the",
        "walking",
        "x",
        "talking",
        "\u00e9",
        "ox",
        "walked",
        "\u00e9",
    ]
    word_symbols = [vocabulary.look_up(pa.array([word]))[1][0] for word in words]
    assert vocabulary.symbols(pa.array([" ".join(words), ""])).tolist() == [
        *word_symbols,
        END,
        END,
    ]
    assert vocabulary.look_up(pa.array(words)[4:])[1].tolist() == word_symbols[4:]
    assert (
        word_symbols[2] == 1 and word_symbols[3] == word_symbols[5] != word_symbols[8]
    )
    assert vocabulary.symbols(pa.array([""])).tolist() == [END]


@pytest.mark.parametrize("frequent_words", [0, 40, 10_000])
def test_edge_case_counts_are_exact_for_any_broadcast_vocabulary_size(
    odd_docs, frequent_words
):
    model = fit_language_model(
        odd_docs.where("doc_id < 7"), classes=4, frequent_words=frequent_words
    )
    scored_df = score_documents(odd_docs, model)
    train_texts = [
        text
        for doc_id, text, *_ in edge_case_rows()
        if doc_id is not None and doc_id < 7
    ]
    assert_rows_equal(
        scored_df.select(*SCORE_COLUMNS),
        reference_scores(edge_case_rows(), train_texts),
    )
    assert all(
        -math.inf < row.score < 0 and row.word == "extra" for row in scored_df.collect()
    )


def test_log_likelihood_matches_reference_gru(network):
    symbols, state, expected = [3, 9, 14, 14, 1, END], np.zeros(5), 0.0
    w_update, w_reset, w_input, w_state = np.split(
        network.gate_weights.astype(float), 4
    )
    for prev_symbol, symbol in zip([END, *symbols], symbols):
        embedding, zeros = network.embedding[prev_symbol], np.zeros(5)
        update, reset = (
            1 / (1 + np.exp(-2 * w_gate @ [*embedding, *state, 1]))
            for w_gate in (w_update, w_reset)
        )
        candidate = np.tanh(
            w_input @ [*embedding, *zeros, 1] + reset * (w_state @ [*zeros, *state, 1])
        )
        state = update * state + (1 - update) * candidate
        for softmax_index, target in ((-1, symbol // 4), divmod(symbol, 4)):
            exp_logits = np.exp(network.output_weights[softmax_index] @ [*state, 1])
            expected += math.log(exp_logits[target] / exp_logits.sum())
    actual = network.log_likelihoods(
        np.array(symbols, np.uint16), np.array([len(symbols)])
    )
    assert actual[0] == pytest.approx(expected, rel=1e-5)


def test_weights_are_independent_of_row_order_and_partitioning(texts, monkeypatch):
    monkeypatch.setattr(language_model, "_SHARD_TOKENS", 1_000)
    docs_df = texts([generate_text(Random(seed % 150), 40) for seed in range(200)])
    partitioned_dfs = docs_df.coalesce(1), docs_df.repartition(8).sortWithinPartitions(
        "text"
    )
    first, second = (
        fit_language_model(df, classes=4, warm_up_tokens=3_000).network
        for df in partitioned_dfs
    )
    assert first.parameters.tolist() == second.parameters.tolist()


def test_handles_empty_input(odd_docs, no_docs):
    model = fit_language_model(no_docs)
    assert score_documents(no_docs, model).collect() == []
    assert_rows_equal(
        score_documents(odd_docs, model).select(*SCORE_COLUMNS),
        reference_scores(edge_case_rows(), []),
    )


def test_model_beats_unigram_baseline_on_held_out_documents(spark, tiny):
    rows = read_table(spark, tiny, "documents").select("doc_id", "text").collect()
    train_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 10
    ]
    scored_df = language_model_scores(spark, tiny)
    assert_rows_equal(
        scored_df.select(*SCORE_COLUMNS), reference_scores(rows, train_texts)
    )
    assert (
        scored_df.where("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.05
    )

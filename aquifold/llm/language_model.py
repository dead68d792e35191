"""Document scoring with a gated recurrent unit (GRU) language model trained on the full corpus.

Text is split on ASCII whitespace with A-Z lowercased, and each document gets one end token. The network predicts a
*symbol* (word class) for each token. The most frequent words have dedicated symbols; all other words are bucketed by a
hash of their suffix and split their symbol's probability in proportion to their smoothed corpus counts. The model is
therefore a normalized distribution over the whole corpus vocabulary, whatever its size, plus unseen words.

Spark counts every word. Counts of frequent words are broadcast, while the rest stay in a table that is joined to the
rare-word occurrences. Training uses iterative parameter mixing: each round trains a replica of the network on each
shard, and Spark averages the weights (McDonald et al., *Distributed Training Strategies for the Structured Perceptron*,
2010). A content hash determines each document's round, shard and order within the shard, so the result is independent
of file layout and partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.llm.batches import (
    column,
    iter_chunks,
    apply_in_chunks,
    broadcast_model,
    to_struct_array,
    text_or_empty,
    temp_column_name,
)
from aquifold.llm.gru import END, GruNetwork, Trainer
from aquifold.workspace import materialize_with_metric, materialize

SMOOTHING = 0.1

_END_TOKEN = ""
_SUFFIX_BYTES = 3
_MAX_FREQUENT_WORD_LENGTH = 64
_CHUNK_BYTES = 12 * 2**20
_WARM_UP_PASSES = 2
_WARM_UP_LEARNING_RATE = 0.01
# Target maximum and minimum tokens per shard. A small round is still split into several shards, down to the minimum.
_SHARD_TOKENS = 2**21
_FEWEST_SHARD_TOKENS = 2**16
_SHARDS_OF_SHORT_ROUND = 8
# Weights are averaged in fixed point so that the result does not depend on summation order.
_FIXED_POINT_SCALE = 2**24


@dataclass(frozen=True)
class TokenBatch:
    """The concatenated tokens of a batch of documents, dictionary-encoded: ``positions`` indexes into ``words``."""

    words: pa.Array
    positions: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> TokenBatch:
        token_lists = _split_words(texts)
        encoded = token_lists.flatten().dictionary_encode()
        return TokenBatch(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            token_lists.value_lengths().to_numpy(),
        )

    def per_document(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which holds one value per distinct word, over each document's tokens."""
        return np.add.reduceat(
            word_values[self.positions], np.cumsum(self.lengths) - self.lengths
        )


@dataclass(frozen=True)
class Vocabulary:
    """The frequent ``words`` (end token first, then by descending ``counts``) and smoothed symbol counts (``masses``).

    The first half of the symbols maps to the top-ranked words; the second half holds suffix buckets for all others.
    """

    words: pa.Array
    counts: np.ndarray
    masses: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's rank among the frequent words (-1 if absent) and its symbol."""
        ranks = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        half = len(self.masses) // 2
        symbols = np.where(
            (0 <= ranks) & (ranks < half), ranks, half + _hash_suffixes(words, half)
        )
        return ranks, symbols.astype(np.uint16)

    def symbols(self, texts: pa.Array) -> np.ndarray:
        """Return each token's symbol. Few words have a dedicated one, so deduplicating first would not pay off."""
        top_vocabulary = replace(self, words=self.words[: len(self.masses) // 2])
        return top_vocabulary.look_up(_split_words(texts).flatten())[1]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``counts`` has a row for each of the ``distinct`` training tokens; ``tokens`` is their total."""

    counts: DataFrame
    tokens: int
    distinct: int
    vocabulary: Broadcast
    network: GruNetwork


def fit_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    hidden: int = 16,
    classes: int = 32,
    learning_rates: Sequence[float] = (0.004, 0.002),
    warm_up_tokens: int = 1_000_000,
    frequent_words: int = 400_000,
) -> LanguageModel:
    """Count all tokens in ``docs``, including duplicate rows, and train the network on the deduplicated texts.

    Null text is treated as empty. The network has ``hidden`` units and ``classes`` squared symbols. Documents are
    hash-partitioned into one round per entry in ``learning_rates``. Two short warm-up rounds over about
    ``warm_up_tokens`` run first to give all shards a common initialization, without which the replicas would diverge
    too far to be averaged. At most ``frequent_words`` counts are broadcast. Neither the counts nor the weights depend
    on how ``docs`` is ordered or partitioned.
    """
    if classes % 2 or not 2 <= classes <= 256:
        raise ValueError("classes must be an even number from 2 to 256")
    texts = docs.select(text_or_empty(text).alias("text"))
    endings = classes**2 // 2
    partial_counts = texts.mapInArrow(
        partial(_count_words, endings), "word string, ending int, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )
    vocabulary, num_tokens, num_distinct = _build_vocabulary(
        counts, endings, frequent_words
    )
    network = GruNetwork.untrained(hidden, vocabulary.masses)
    vocabulary_broadcast = broadcast_model(docs.sparkSession, vocabulary)

    encoded = texts.select(
        apply_in_chunks(
            partial(_encode, vocabulary_broadcast),
            F.col("text"),
            "binary",
            _CHUNK_BYTES,
        ).alias("symbols")
    )
    encoded, num_train_tokens = materialize_with_metric(
        materialize, encoded.distinct(), "coalesce(sum(length(symbols) div 2), 0)"
    )
    content_hash = F.pmod(F.xxhash64("symbols"), F.lit(2**48))
    warm_up = encoded.where(
        content_hash < 2**48 * (warm_up_tokens / max(num_train_tokens, 1))
    ), min(warm_up_tokens, num_train_tokens)
    rounds = [(*warm_up, _WARM_UP_LEARNING_RATE)] * _WARM_UP_PASSES
    rounds += [
        (
            encoded.where(content_hash % len(learning_rates) == i),
            num_train_tokens // len(learning_rates),
            lr,
        )
        for i, lr in enumerate(learning_rates)
    ]
    for seed, (round_docs, round_tokens, lr) in enumerate(rounds):
        network = _train_round(round_docs, round_tokens, network, lr, seed)
    return LanguageModel(
        counts.drop("ending"), num_tokens, num_distinct, vocabulary_broadcast, network
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Score every row, including duplicates. Drop the text and add the columns below, replacing any of the same name.

    ``score`` is the log10 probability of the full, untruncated text, and ``perplexity`` is per token. ``base_score`` is
    the log10 probability under the smoothed unigram counts alone. ``n_known`` is how many of the ``n_tokens`` were seen
    in training, and ``train_tokens`` is the training token count. A null or empty text consists of just the end token.
    A model fitted on empty input has no known tokens and a uniform distribution over symbols.
    """
    row_id_col = temp_column_name()
    stats_col = temp_column_name()
    rare_stats_col = temp_column_name()
    schema = "tokens long, known long, log_counts double, log_context double, rare_words array<string>"
    score_fn = partial(_score_texts, model.vocabulary, model.network)
    scored = docs.withColumn(
        stats_col, apply_in_chunks(score_fn, text_or_empty(text), schema, _CHUNK_BYTES)
    ).drop(column(text))
    # Materialize the non-deterministic row IDs so that both sides of the join below see the same values.
    scored = materialize(scored.withColumn(row_id_col, F.monotonically_increasing_id()))

    occurrences = scored.select(
        row_id_col, F.explode(f"{stats_col}.rare_words").alias("word")
    ).join(model.counts, "word")
    rare_stats_sql = f"struct(count(*) AS known, sum(log10(1 + count / {SMOOTHING}D)) AS gain) AS {rare_stats_col}"
    scored = scored.join(
        occurrences.groupBy(row_id_col).agg(F.expr(rare_stats_sql)), row_id_col, "left"
    )

    num_tokens = F.col(f"{stats_col}.tokens")
    log_counts = F.expr(f"{stats_col}.log_counts + coalesce({rare_stats_col}.gain, 0)")
    score = log_counts + F.col(f"{stats_col}.log_context")
    columns = {
        "n_tokens": num_tokens,
        "n_known": F.expr(f"{stats_col}.known + coalesce({rare_stats_col}.known, 0)"),
        "train_tokens": F.lit(model.tokens).cast("long"),
        "base_score": log_counts
        - num_tokens * math.log10(model.tokens + SMOOTHING * (model.distinct + 1)),
        "score": score,
        "perplexity": F.pow(10.0, -score / num_tokens),
    }
    return scored.withColumns(columns).drop(row_id_col, stats_col, rare_stats_col)


def _split_words(texts: pa.Array) -> pa.ListArray:
    # Append a space so that splitting yields a trailing empty string, which serves as the end token.
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


def _hash_suffixes(words: pa.Array, endings: int) -> np.ndarray:
    """Hash each word's trailing bytes into one of ``endings`` buckets."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(words) + 1, 4 * words.offset)
    padded = bytes(4) + data
    # A stride-1 uint32 view reads the four bytes before each offset. Bytes from preceding words are shifted out.
    last_four = np.ndarray(len(padded) - 3, "<u4", padded, strides=1)[offsets[1:]]
    suffixes = last_four >> (
        32 - 8 * np.minimum(np.diff(offsets), _SUFFIX_BYTES)
    ).astype(np.uint64)
    return ((suffixes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(
        np.int32
    ) % endings


def _iter_batch_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        chunk for batch in batches for chunk in iter_chunks(batch["text"], _CHUNK_BYTES)
    )


def _count_words(
    endings: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tokens in map(TokenBatch.of, _iter_batch_chunks(batches)):
        counts = np.bincount(tokens.positions)
        yield pa.record_batch(
            {
                "word": tokens.words,
                "ending": _hash_suffixes(tokens.words, endings),
                "count": counts,
            }
        )


def _build_vocabulary(
    counts: DataFrame, endings: int, frequent_words: int
) -> tuple[Vocabulary, int, int]:
    """Return the vocabulary, the total token count and the distinct token count.

    The frequency cutoff is chosen from a log-scale histogram of the counts, which avoids a global sort.
    """
    count_bin = F.expr("int(4 * log2(count))")
    histogram = (
        counts.groupBy("ending", count_bin).agg(F.count("*"), F.sum("count")).toArrow()
    )
    buckets, count_bins, distinct_counts, token_counts = (
        values.to_numpy() for values in histogram.columns
    )
    cumulative_words = np.cumsum(np.bincount(count_bins, distinct_counts)[::-1])
    is_frequent = count_bin >= int((cumulative_words > frequent_words).sum())
    is_short = F.octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH
    collected = counts.where(
        (is_frequent & is_short) | (F.col("word") == _END_TOKEN)
    ).toArrow()

    is_end = pc.field("word") == _END_TOKEN
    ranked = collected.filter(~is_end).sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    words = pa.concat_arrays(
        [pa.array([_END_TOKEN]), *ranked["word"].cast(pa.string()).chunks]
    )
    word_counts = np.append(
        sum(collected.filter(is_end)["count"].to_pylist()), ranked["count"].to_numpy()
    )

    # Subtract words with dedicated symbols from their suffix buckets. Each bucket reserves mass for one unseen word.
    top_counts = word_counts[:endings]
    top_buckets = _hash_suffixes(words[:endings], endings)
    bucket_tokens = np.bincount(buckets, token_counts, endings) - np.bincount(
        top_buckets, top_counts, endings
    )
    bucket_words = np.bincount(buckets, distinct_counts, endings) - np.bincount(
        top_buckets, top_counts > 0, endings
    )
    masses = np.append(
        np.pad(top_counts, (0, endings - len(top_counts))),
        bucket_tokens + SMOOTHING * bucket_words,
    )
    return (
        Vocabulary(words, word_counts, masses + SMOOTHING),
        int(token_counts.sum()),
        int(distinct_counts.sum()),
    )


def _encode(vocabulary: Broadcast, texts: pa.Array) -> pa.Array:
    """Encode each text as a binary value with two bytes per symbol."""
    symbols = vocabulary.value.symbols(texts)
    offsets = np.append(0, 2 * np.flatnonzero(symbols == END) + 2).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(symbols)]
    )


def _train_round(
    docs: DataFrame, tokens: int, start: GruNetwork, learning_rate: float, seed: int
) -> GruNetwork:
    """Train a replica of ``start`` per shard (about ``tokens`` in total) and return their token-weighted average."""

    def train_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["symbols"].to_pylist())
        )
        for _, shard_rows in groupby(rows, itemgetter(0)):
            symbols = np.frombuffer(b"".join(map(itemgetter(1), shard_rows)), np.uint16)
            trainer = Trainer(start, learning_rate)
            trainer.learn(symbols)
            quantized = np.rint(trainer.network.parameters * _FIXED_POINT_SCALE).astype(
                np.int64
            )
            token_counts = np.full(len(quantized), len(symbols))
            yield pa.record_batch(
                {
                    "at": np.arange(len(quantized)),
                    "units": quantized,
                    "seen": token_counts,
                }
            )

    num_shards = max(
        math.ceil(tokens / _SHARD_TOKENS),
        min(tokens // _FEWEST_SHARD_TOKENS, _SHARDS_OF_SHORT_ROUND),
        1,
    )
    shuffle_key = F.xxhash64(F.lit(seed), "symbols")
    sharded = docs.withColumn(
        "shard", F.pmod(shuffle_key, num_shards).cast("int")
    ).repartitionById(num_shards, "shard")
    ordered = sharded.withColumn("place", shuffle_key).sortWithinPartitions(
        "shard", "place", "symbols"
    )
    mean_sql = f"double(sum(cast(units AS decimal(18)) * seen)) / sum(seen) / {_FIXED_POINT_SCALE} AS value"
    means = (
        ordered.mapInArrow(train_shards, "at long, units long, seen long")
        .groupBy("at")
        .agg(F.expr(mean_sql))
        .toArrow()
    )
    return (
        GruNetwork(start.hidden, start.width, means.sort_by("at")["value"].to_numpy())
        if len(means)
        else start
    )


def _score_texts(
    shared: Broadcast, network: GruNetwork, texts: pa.Array
) -> pa.StructArray:
    """Compute each text's partial scores. Rare words are treated as unseen here and returned for a later join."""
    vocabulary = shared.value
    tokens = TokenBatch.of(texts)
    ranks, symbols = vocabulary.look_up(tokens.words)
    is_rare = ranks < 0
    counts = np.where(is_rare, 0, vocabulary.counts[ranks])
    symbol_log_probs = network.log_likelihoods(
        symbols[tokens.positions], tokens.lengths
    ) / math.log(10)
    rare_offsets = np.append(
        0, np.cumsum(tokens.per_document(is_rare.astype(np.int32)))
    ).astype(np.int32)
    rare_words = tokens.words.take(tokens.positions[is_rare[tokens.positions]])
    return to_struct_array(
        tokens=tokens.lengths.astype(np.int64),
        known=tokens.per_document((counts > 0).astype(np.int64)),
        log_counts=tokens.per_document(np.log10(counts + SMOOTHING)),
        log_context=symbol_log_probs
        - tokens.per_document(np.log10(vocabulary.masses[symbols])),
        rare_words=pa.ListArray.from_arrays(rare_offsets, rare_words),
    )

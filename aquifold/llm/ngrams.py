"""Vectorised hashing of character and word n-grams over batches of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from operator import add

import numpy as np

from aquifold.llm.linear import SparseRows

_SPACE = ord(" ")
# Very long texts are processed in chunks to bound the size of intermediate arrays.
_POSITIONS_AT_ONCE = 2**19
# Odd multipliers derived from the golden ratio, as in Fibonacci hashing.
_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)


def _normalize_code_points(
    texts: Sequence[str], categories: str, gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points of all texts, separated and padded by ``gap`` spaces, and each length plus ``gap``.

    Characters outside the major Unicode ``categories``, such as "L" for letters, are replaced with spaces.
    """
    code_points = np.frombuffer(
        (" " * gap).join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    lookup = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lookup).tolist():
        is_allowed = unicodedata.category(chr(code_point))[0] in categories
        lookup[code_point] = ord(chr(code_point).lower()[0]) if is_allowed else _SPACE
    return lookup[code_points], np.fromiter(map(len, texts), np.int64, len(texts)) + gap


class CharacterNgrams:
    """Character n-grams for a batch of texts, for each order in ``orders``.

    Texts are padded with spaces, so that each has ``lengths`` n-grams of every order and no n-gram spans
    two texts.
    """

    def __init__(self, texts: Sequence[str], orders: range, categories: str):
        self._orders = orders
        self._gap = max(orders[-1] - 1, 1)
        self._points, self.lengths = _normalize_code_points(
            texts, categories, self._gap
        )

    def counts(
        self, hash_bits: int, bucket_mask: np.ndarray | None = None
    ) -> SparseRows:
        """Count each text's n-grams per ``hash_bits``-bit hash bucket, optionally filtered by ``bucket_mask``."""
        num_positions = len(self._points) - self._gap
        chunk_bounds = pairwise(
            [*range(0, max(num_positions, 1), _POSITIONS_AT_ONCE), num_positions]
        )
        return reduce(
            add,
            (
                self._counts_between(start, stop, hash_bits, bucket_mask)
                for start, stop in chunk_bounds
            ),
        )

    def _counts_between(
        self, start: int, stop: int, hash_bits: int, bucket_mask: np.ndarray | None
    ) -> SparseRows:
        lengths = np.diff(np.clip(np.cumsum(self.lengths), start, stop), prepend=start)
        text_indices = np.repeat(np.arange(len(lengths)), lengths)
        rows = []
        columns = []
        for hashes in self._hashes(self._points[start : stop + self._gap]):
            buckets = hashes >> np.uint32(32 - hash_bits)
            selected = (
                slice(None)
                if bucket_mask is None
                else np.flatnonzero(bucket_mask.take(buckets))
            )
            rows.append(text_indices[selected])
            columns.append(buckets[selected])
        return SparseRows.tally(
            len(self.lengths), np.concatenate(rows), np.concatenate(columns)
        )

    def _hashes(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each order, the hash of the n-gram ending at each position."""
        hashes = np.ones(len(points) - self._gap, np.uint32)
        for lag in range(self._orders[-1]):
            hashes ^= points[self._gap - lag : len(points) - lag]
            hashes *= _HASH_MULTIPLIER_32
            if lag + 1 in self._orders:
                yield hashes


class WordNgrams:
    """Texts tokenised into lowercase runs of letters and digits. ``rows`` holds each word's text index."""

    def __init__(self, texts: Sequence[str]):
        code_points, lengths = _normalize_code_points(texts, "LMN", gap=1)
        in_word = code_points != _SPACE
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        # A word's hash is the sum of the hashes of its (position, character) pairs.
        word_lengths = ends - starts
        word_offsets = np.cumsum(word_lengths) - word_lengths
        char_positions = np.arange(word_lengths.sum()) - np.repeat(
            word_offsets, word_lengths
        )
        self._hashes = np.add.reduceat(
            _mixed(((char_positions << 21) | code_points[in_word]).view(np.uint64)),
            word_offsets,
        )
        self.counts = np.diff(np.searchsorted(starts, np.cumsum(lengths)), prepend=0)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

    def of_order(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and 64-bit hash of every n-gram of ``order`` words that lies within one text."""
        num_ngrams = max(len(self.rows) - order + 1, 0)
        hashes = self._hashes[:num_ngrams]
        for offset in range(1, order):
            hashes = _mixed(hashes) + self._hashes[offset : offset + num_ngrams]
        is_same_text = self.rows[:num_ngrams] == self.rows[order - 1 :]
        return self.rows[:num_ngrams][is_same_text], hashes[is_same_text]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER_64
    values ^= values >> np.uint64(32)
    values *= _HASH_MULTIPLIER_64
    return values

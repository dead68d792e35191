"""Document-level statistics that distinguish prose from low-quality text in any whitespace-delimited language."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Size features are unbounded; ratio features lie between 0 and 1.
SIZE_FEATURES = ("characters", "word_length", "line_length")
RATIO_FEATURES = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "white_space",
    "short_words",
    "letterless_words",
    "commonest_word",
    "stuttered_words",
    "repeated_words",
    "repeated_pairs",
    "repeated_phrases",
    "finished_lines",
    "repeated_lines",
)

_CHARACTER_CLASSES = _LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _SPACE = range(6)
# Punctuation expected in prose. Dashes, brackets and quotation marks are detected by Unicode category.
_PROSE_PUNCTUATION = ".,;:?'\"¿…。、，"
_SHORT_WORD_LENGTH = 3
_PHRASE_WORDS = 5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class _TextSegments:
    """Non-empty words or lines from ``texts`` texts. ``rows`` holds text indices and ``codes`` indexes into ``distinct``."""

    texts: int
    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @staticmethod
    def of(segment_lists: pa.ListArray) -> _TextSegments:
        segments = pc.utf8_trim_whitespace(segment_lists.flatten())
        is_non_empty = pc.greater(pc.binary_length(segments), 0)
        encoded = segments.filter(is_non_empty).dictionary_encode()
        rows = pc.list_parent_indices(segment_lists).filter(is_non_empty)
        return _TextSegments(
            len(segment_lists),
            rows.to_numpy(),
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )

    def count(self, distinct_weights: pa.Array | None = None) -> np.ndarray:
        """Count the segments in each text, optionally weighted by one value per entry in ``distinct``."""
        weights = (
            None
            if distinct_weights is None
            else distinct_weights.to_numpy(zero_copy_only=False)[self.codes]
        )
        return np.bincount(self.rows, weights, self.texts)

    def repeats(self, ngram_size: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's total and maximum repeat counts of segment n-grams, excluding first occurrences."""
        num_ngrams = max(len(self.rows) - ngram_size + 1, 0)
        hashes = np.zeros(num_ngrams, np.uint64)
        rows = self.rows[:num_ngrams]
        for offset in range(ngram_size):
            hashes = (
                hashes + self.codes[offset : offset + num_ngrams].astype(np.uint64)
            ) * _HASH_MULTIPLIER
        row_bits = self.texts.bit_length()
        packed_keys = hashes >> np.uint64(row_bits) << np.uint64(
            row_bits
        ) | rows.astype(np.uint64)
        unique_keys, counts = np.unique(
            packed_keys[rows == self.rows[ngram_size - 1 :]], return_counts=True
        )
        text_indices = (unique_keys[counts > 1] % np.uint64(2**row_bits)).astype(
            np.intp
        )
        repeat_counts = counts[counts > 1] - 1
        max_repeats = np.zeros(self.texts, np.int64)
        np.maximum.at(max_repeats, text_indices, repeat_counts)
        return np.bincount(text_indices, repeat_counts, self.texts), max_repeats

    def stutters(self) -> np.ndarray:
        is_consecutive_duplicate = (self.codes[1:] == self.codes[:-1]) & (
            self.rows[1:] == self.rows[:-1]
        )
        return np.bincount(
            self.rows[1:][is_consecutive_duplicate], minlength=self.texts
        )


def text_statistics(texts: pa.Array) -> pa.StructArray:
    """Compute ``SIZE_FEATURES`` and ``RATIO_FEATURES`` for each text. A ratio with a zero denominator is 0."""
    words = _TextSegments.of(pc.utf8_split_whitespace(pc.utf8_lower(texts)))
    lines = _TextSegments.of(pc.split_pattern(texts, "\n"))
    class_counts = _count_character_classes(texts)
    char_count = class_counts.sum(axis=0)
    word_count = words.count()
    line_count = lines.count()
    non_space_count, (total_repeats, max_repeats) = (
        char_count - class_counts[_SPACE],
        words.repeats(),
    )
    fractions = {
        "characters": (char_count, 1),
        "word_length": (non_space_count, word_count),
        "line_length": (word_count, line_count),
        "capitals": (
            class_counts[_CAPITAL],
            class_counts[_CAPITAL] + class_counts[_LETTER],
        ),
        "digits": (class_counts[_DIGIT], non_space_count),
        "punctuation": (class_counts[_PUNCTUATION], non_space_count),
        "symbols": (class_counts[_SYMBOL], non_space_count),
        "white_space": (class_counts[_SPACE], char_count),
        "short_words": (
            words.count(
                pc.less_equal(pc.utf8_length(words.distinct), _SHORT_WORD_LENGTH)
            ),
            word_count,
        ),
        "letterless_words": (
            word_count - words.count(pc.match_substring_regex(words.distinct, r"\pL")),
            word_count,
        ),
        "commonest_word": (max_repeats, word_count),
        "stuttered_words": (words.stutters(), word_count),
        "repeated_words": (total_repeats, word_count),
        "repeated_pairs": (words.repeats(2)[0], word_count),
        "repeated_phrases": (words.repeats(_PHRASE_WORDS)[0], word_count),
        "finished_lines": (
            lines.count(pc.match_substring_regex(lines.distinct, "[.!?…。][\"'”»)]?$")),
            line_count,
        ),
        "repeated_lines": (lines.repeats()[0], line_count),
    }
    features = {
        name: numerator / np.maximum(denominator, 1)
        for name, (numerator, denominator) in fractions.items()
    }
    return pa.record_batch(features).to_struct_array()


def _kind(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if character.isspace():
        return _SPACE
    if character in _PROSE_PUNCTUATION or category in ("Pd", "Ps", "Pe", "Pi", "Pf"):
        return _PUNCTUATION
    return _DIGIT if category[0] == "N" else _SYMBOL


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    """Return character counts indexed by (character class, text)."""
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.int32
    )
    class_lookup = np.bincount(code_points)
    class_lookup[class_lookup > 0] = [
        _kind(chr(code_point)) for code_point in np.flatnonzero(class_lookup).tolist()
    ]
    flat_indices = (
        np.repeat(
            np.arange(len(texts)) * len(_CHARACTER_CLASSES),
            pc.utf8_length(texts).to_numpy(),
        )
        + class_lookup[code_points]
    )
    return (
        np.bincount(flat_indices, minlength=len(texts) * len(_CHARACTER_CLASSES))
        .reshape(len(texts), -1)
        .T
    )

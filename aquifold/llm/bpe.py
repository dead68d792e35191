"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that
encoding the pair's text yields the same two tokens. A word can therefore be encoded left to right without replaying
the merges: take the longest Aho-Corasick match at the current position, try shorter tokens if it is incompatible
with the previous token, and backtrack if none is compatible. Failed positions are never revisited, so the running
time is linear in the word length. See Berglund and van der Merwe, *Formalizing BPE Tokenization*, 2023.

The vocabulary is broadcast to each worker once. Texts are encoded within their partitions, with no shuffle.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Sized
from functools import partial
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from aquifold.filesystem import FileSystem
from aquifold.llm.batches import (
    column,
    apply_in_chunks,
    broadcast_model,
    to_struct_array,
    text_or_empty,
    with_fields,
)

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {
    0x100 + rank: byte
    for rank, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}
# The two common pre-tokenization patterns: one keeps each word's leading space, the other drops all whitespace.
_WORD_PATTERN_WITH_SPACES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_PATTERN_WITHOUT_SPACES = (
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)

# Separates non-whitespace runs that are normalised and pre-tokenized together. Unicode normalisation never adds it.
_RUN_SEPARATOR = "\n"
_RUN_SEPARATOR_ID = -1

# Larger chunks have a higher share of duplicate runs, so deduplication saves more work.
_CHUNK_BYTES = 4 * 2**20
_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHE_KEY_LENGTH = 48


class _BoundedCache(dict):
    """A size-limited cache of a function's results for short keys.

    Frequent keys tend to appear early, so a full cache evicts its newest entries.
    """

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: Sized) -> Any:
        if len(self) >= _MAX_CACHE_ENTRIES:
            for _ in range(len(self) // 4):
                self.popitem()
        result = self._function(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = result
        return result


class BacktrackingEncoder:
    """BPE encoder for single words. Tokens are ranked in creation order: base symbols first, then merges."""

    def __init__(self, symbols: list[str], merges: list[tuple[str, str]]):
        self.tokens = list(symbols)
        self._parts: list[tuple[int, int] | None] = [None] * len(symbols)
        self._merged: dict[tuple[int, int], int] = {}
        ranks = {symbol: rank for rank, symbol in enumerate(symbols)}
        for left, right in merges:
            pair = ranks.get(left), ranks.get(right)
            # Skip unreachable merges, where an earlier merge would apply across the boundary of the pair.
            if None not in pair and self._stay_apart(pair):
                ranks[left + right] = self._merged[pair] = len(self.tokens)
                self.tokens.append(left + right)
                self._parts.append(pair)

        self._lengths = list(map(len, self.tokens))
        self._shorter = [
            next(
                (
                    ranks[token[:end]]
                    for end in range(len(token) - 1, 0, -1)
                    if token[:end] in ranks
                ),
                None,
            )
            for token in self.tokens
        ]
        self._automaton = ahocorasick.Automaton()
        for rank, token in enumerate(self.tokens):
            self._automaton.add_word(token, (rank, len(token) - 1))
        self._automaton.make_automaton()
        # The full compatibility table would have billions of entries, so populate it lazily.
        self._is_compatible = _BoundedCache(self._stay_apart)

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes the merges at their boundary, latest first, and checks that no merge across it would apply earlier.
        """
        (left, right), rank_limit = pair, len(self.tokens)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            parts = self._parts[max(left, right)]
            if parts is None:
                return True
            if left > right:
                rank_limit, left = left, parts[1]
            else:
                # When two merges have equal rank, the leftmost is applied first.
                rank_limit, right = right + 1, parts[0]
        return False

    def encode(self, word: str) -> list[int]:
        lengths = self._lengths
        next_prefix = self._shorter
        is_compatible = self._is_compatible
        longest_match: list[int | None] = [None] * (len(word) + 1)
        for end_index, (token, offset) in self._automaton.iter(word):
            longest_match[end_index - offset] = token

        tokens, has_failed = [], bytearray(len(word) + 1)
        start, token = 0, longest_match[0]
        while start < len(word):
            if token is None:
                has_failed[start] = True
                start -= lengths[tokens[-1]]
                token = next_prefix[tokens.pop()]
            elif has_failed[start + lengths[token]] or (
                tokens and not is_compatible[tokens[-1], token]
            ):
                token = next_prefix[token]
            else:
                tokens.append(token)
                start += lengths[token]
                token = longest_match[start]
        return tokens


class Tokenizer:
    """A byte-level BPE tokenizer built from the contents of a ``tokenizer.json``. Supports end-of-word suffixes."""

    def __init__(self, config_json: str):
        self._definition = config_json
        settings = json.loads(config_json)
        _validate_settings(settings)
        model = settings["model"]
        self._is_byte_decoded = settings["decoder"] is not None
        self._word_end = model.get("end_of_word_suffix") or ""
        pattern = _get_word_pattern(
            _get_pipeline_steps(settings["pre_tokenizer"], "pretokenizers")
        )
        self._drops_spaces = pattern == _WORD_PATTERN_WITHOUT_SPACES
        self._words = regex.compile(
            f"{_RUN_SEPARATOR}|{pattern}" if self._drops_spaces else pattern
        )
        steps = _get_pipeline_steps(settings["normalizer"], "normalizers")
        self._normalizers = [
            _build_normalizer(step, self._drops_spaces) for step in steps
        ]
        self._added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = map(regex.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")

        token_to_id = {
            self._symbols(token): token_id for token, token_id in model["vocab"].items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [(self._symbols(left), self._symbols(right)) for left, right in pairs]
        self._encoder = BacktrackingEncoder(
            [token for token in token_to_id if len(token) == 1], merges
        )
        self._ids = [token_to_id[token] for token in self._encoder.tokens]
        self._encoded_words = _BoundedCache(self._encode_word)

        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._added).items()
        }
        # An Arrow binary array serves as the offset table: a contiguous buffer of token bytes plus start offsets.
        self._spellings = pa.array(
            [
                self._spelt(id_to_token.get(token_id))
                for token_id in range(max(id_to_token) + 1)
            ]
        )

    def __reduce__(self) -> tuple:
        return Tokenizer, (self._definition,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._drops_spaces:
            return self._encode_by_runs(texts)
        encoded = list(map(self._encode_text, texts.to_pylist()))
        offsets = np.cumsum([0, *map(len, encoded)]) // 4
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.frombuffer(b"".join(encoded), np.int32)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        valid_cumsum = np.append(
            0, np.cumsum(token_bytes.is_valid().to_numpy(zero_copy_only=False))
        )
        offsets = valid_cumsum[
            np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy()))
        ]
        valid_tokens = pa.ListArray.from_arrays(
            offsets.astype(np.int32), token_bytes.drop_null()
        )
        joined = pc.binary_join(valid_tokens, b"" if self._is_byte_decoded else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_by_runs(self, texts: pa.Array) -> pa.ListArray:
        """Split on whitespace and encode each distinct run once. Only valid if the tokenizer drops whitespace."""
        runs = pc.ascii_split_whitespace(texts)
        dict_encoded = runs.flatten().dictionary_encode()
        distinct_runs = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = np.frombuffer(
            self._encode_text(_RUN_SEPARATOR.join([*distinct_runs, ""])), np.int32
        )
        run_ends = np.flatnonzero(ids == _RUN_SEPARATOR_ID)
        offsets = np.append(0, run_ends - np.arange(len(run_ends))).astype(np.int32)
        ids_by_run = pa.ListArray.from_arrays(offsets, np.delete(ids, run_ends)).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids_by_run.offsets.take(runs.offsets), ids_by_run.values
        )

    def _encode_text(self, text: str) -> bytes:
        encoded = []
        for index, segment in enumerate(self._around_added.split(text)):
            if index % 2:
                encoded.append(array("i", [self._added[segment]]).tobytes())
                continue
            for normalize in self._normalizers:
                segment = normalize(segment)
            encoded += map(
                self._encoded_words.__getitem__,
                self._words.findall(segment, concurrent=False),
            )
        return b"".join(encoded)

    def _encode_word(self, word: str) -> bytes:
        if self._drops_spaces and word == _RUN_SEPARATOR:
            return array("i", [_RUN_SEPARATOR_ID]).tobytes()
        symbols = word.encode().decode("latin-1")
        tokens = self._encoder.encode(
            _mark_word_end(symbols) if self._word_end else symbols
        )
        return array("i", [self._ids[token] for token in tokens]).tobytes()

    def _symbols(self, token: str) -> str:
        """Convert a vocabulary token to a string with one character per byte."""
        if self._word_end and token.endswith(self._word_end):
            return _mark_word_end(
                token.removesuffix(self._word_end).translate(_CODE_POINT_TO_BYTE)
            )
        return token.translate(_CODE_POINT_TO_BYTE)

    def _spelt(self, token: str | None) -> bytes | None:
        if token is not None and self._is_byte_decoded and token not in self._added:
            return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
        return token and token.encode()


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a ``tokenizer.json`` from a local path or any file system URL that Spark supports."""
    url = path if ":/" in path else f"file:{os.path.abspath(path)}"
    return Tokenizer(FileSystem(spark, url).read_text(url))


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text", decode: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``decode`` is true, a ``decoded`` column, replacing any existing ones.

    All rows are kept, including duplicates. No truncation, padding or special tokens are added, but a special token
    that appears in the text is encoded to its id. Null or empty text gives an empty array, and an empty input gives
    an empty DataFrame.
    """
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        ids = tokenizer_bc.value.encode(texts)
        return (
            to_struct_array(token_ids=ids, decoded=tokenizer_bc.value.decode(ids))
            if decode
            else to_struct_array(token_ids=ids)
        )

    schema = (
        "token_ids array<int>, decoded string" if decode else "token_ids array<int>"
    )
    return with_fields(
        docs, apply_in_chunks(encode, text_or_empty(text_col), schema, _CHUNK_BYTES)
    )


def decode_documents(
    docs: DataFrame, tokenizer: Tokenizer, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace the ``decoded`` column. Null and unknown ids are skipped; a null array gives an empty string.

    A tokenizer with a byte-level decoder restores the text, replacing invalid UTF-8 with U+FFFD. One without a
    decoder returns the raw vocabulary tokens joined by spaces.
    """
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)
    ids = column(token_ids_col).cast("array<long>")
    return docs.withColumn(
        "decoded",
        apply_in_chunks(
            lambda id_lists: tokenizer_bc.value.decode(id_lists), ids, "string"
        ),
    )


def _mark_word_end(symbols: str) -> str:
    """Mark the end of a word by mapping its last byte to a distinct end-of-word symbol."""
    return symbols[:-1] + chr(0x100 + ord(symbols[-1]))


def _get_pipeline_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _validate_settings(settings: dict) -> None:
    model = settings["model"]
    decoder = settings["decoder"]
    unsupported = [
        model.get(name)
        for name in (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
    ]
    for token in settings["added_tokens"]:
        unsupported += [token["single_word"], token["lstrip"], token["rstrip"]]
        unsupported.append(token["normalized"] and settings["normalizer"])
    if (
        model["type"] != "BPE"
        or any(unsupported)
        or (decoder and decoder["type"] != "ByteLevel")
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _build_normalizer(step: dict, drops_spaces: bool) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # This normalizer lowercases per character, so bypass Python's special case for word-final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return str if drops_spaces else partial(regex.compile(r"\s+").sub, " ")
    raise ValueError(f"unsupported normalizer {step['type']}")


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _WORD_PATTERN_WITH_SPACES
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError("unsupported pre-tokenizer")

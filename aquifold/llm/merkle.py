"""Document fingerprints as Merkle trees, with a root hash over sections and section hashes over paragraphs.

A paragraph is a line plus its trailing line breaks, so the tree covers every character and two roots are equal if
and only if their texts are. A section ends at a blank line, before a Markdown heading, or after one in eight
paragraphs on average, selected by digest. A paragraph's digest is computed from its sentence digests, so edits can
be located even in a text that is one long line. Boundaries are content-defined, so an edit leaves other subtrees
unchanged. Trees are built and compared row by row, without a shuffle.
"""

from __future__ import annotations

import re
import struct
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import blake2b
from itertools import accumulate, pairwise, repeat
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from aquifold.llm.batches import apply_in_chunks, text_or_empty

_BINARY_LIST_TYPE = pa.list_(pa.binary())
_SECTION_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "paragraphs": _BINARY_LIST_TYPE,
        "lengths": pa.list_(pa.int32()),
        "sentences": _BINARY_LIST_TYPE,
    }
)
_TREE_TYPE = pa.struct({"root": pa.string(), "sections": pa.list_(_SECTION_TYPE)})
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_COMPARISON_TYPE = pa.struct(
    {"likeness": pa.float64(), "removed": _SPANS_TYPE, "added": _SPANS_TYPE}
)

_PARAGRAPH_PATTERN = re.compile(r"[^\n]*\n(?:\r?\n)*|[^\n]+")
_HEADING_PATTERN = re.compile(r"#{1,6} ")
_PARAGRAPHS_PER_SECTION = 8
# A sentence ends at the first terminal punctuation after 24 characters. Shorter sentences would match by chance.
_SENTENCE_PATTERN = re.compile(r".{1,24}[^.!?。！？]*[.!?。！？]*\s*", re.DOTALL)
# Binary layout of each sentence's (digest, length) record within a paragraph.
_SENTENCE_STRUCT_FORMAT = "<16sI"


class _Node(NamedTuple):
    digest: bytes
    start: int
    end: int
    branches: Any


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add each text's :func:`merkle_tree` as the ``tree`` column, replacing any existing one.

    All rows are preserved, including duplicates. Empty input gives empty output.
    """
    return docs.withColumn("tree", merkle_tree(text))


def merkle_tree(text: str = "text") -> Column:
    """Return a struct of the hex-encoded ``root`` and the ``sections``, with their paragraph digests and lengths.

    ``sentences`` holds the packed sentence digests and lengths of each paragraph. Texts are never truncated. A null
    text is treated as empty and produces a root with no sections.
    """

    def build_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(build_tree, texts.to_pylist()), _TREE_TYPE)

    return apply_in_chunks(
        build_batch, text_or_empty(text), from_arrow_type(_TREE_TYPE)
    )


def compare_trees(before: Column, after: Column) -> Column:
    """Diff two trees into a struct of ``likeness`` and the ``removed`` and ``added`` spans; null if either is null.

    ``likeness`` is the fraction of characters across both texts that belong to common subtrees in the same order. It
    is 1 only for identical texts, including two empty ones. Spans are zero-based, end-exclusive code point offsets.
    A moved section, paragraph or sentence is reported as both removed and added.
    """

    def compare_batch(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        pairs = zip(old_trees.to_pylist(), new_trees.to_pylist())
        return pa.array(
            [locate_edits(old, new) if old and new else None for old, new in pairs],
            _COMPARISON_TYPE,
        )

    return F.arrow_udf(compare_batch, from_arrow_type(_COMPARISON_TYPE))(before, after)


def _digest(level: bytes, content: bytes) -> bytes:
    """Hash ``content`` with per-level domain separation, so a paragraph cannot be mistaken for a section."""
    return blake2b(content, digest_size=16, person=level).digest()


def _pack_sentences(paragraph: str) -> bytes:
    sentences = _SENTENCE_PATTERN.findall(paragraph)
    return b"".join(
        [
            struct.pack(
                _SENTENCE_STRUCT_FORMAT, _digest(b"sentence", s.encode()), len(s)
            )
            for s in sentences
        ]
    )


def build_tree(text: str) -> dict:
    sections = []
    digests = []
    lengths = []
    sentences = []
    end = 0
    for paragraph in _PARAGRAPH_PATTERN.findall(text):
        sentences.append(_pack_sentences(paragraph))
        digests.append(_digest(b"paragraph", sentences[-1]))
        lengths.append(len(paragraph))
        end += len(paragraph)
        is_explicit_boundary = (
            end == len(text)
            or paragraph.endswith(("\n\n", "\n\r\n"))
            or _HEADING_PATTERN.match(text, end)
        )
        if is_explicit_boundary or digests[-1][0] % _PARAGRAPHS_PER_SECTION == 0:
            digest = _digest(b"section", b"".join(digests))
            sections.append(
                {
                    "digest": digest,
                    "paragraphs": digests,
                    "lengths": lengths,
                    "sentences": sentences,
                }
            )
            digests, lengths, sentences = [], [], []
    root = _digest(b"document", b"".join(section["digest"] for section in sections))
    return {"root": root.hex(), "sections": sections}


def locate_edits(before: dict, after: dict) -> dict:
    """Diff two trees top-down, expanding only the subtrees that differ."""
    if before["root"] == after["root"]:
        return {"likeness": 1.0, "removed": [], "added": []}
    old_nodes = _get_section_nodes(before)
    new_nodes = _get_section_nodes(after)
    runs = zip(
        *_find_differing_runs(
            old_nodes, new_nodes, [_get_paragraph_nodes, _get_sentence_nodes]
        )
    )
    removed, added = (
        [{"start": run[0].start, "end": run[-1].end} for run in side if run]
        for side in runs
    )
    changed_chars = sum(span["end"] - span["start"] for span in removed + added)
    total_chars = sum(nodes[-1].end for nodes in (old_nodes, new_nodes) if nodes)
    return {
        "likeness": 1 - changed_chars / total_chars,
        "removed": removed,
        "added": added,
    }


def _get_section_nodes(tree: dict) -> list[_Node]:
    sections = tree["sections"]
    return _build_nodes(
        0,
        (s["digest"] for s in sections),
        (sum(s["lengths"]) for s in sections),
        sections,
    )


def _get_paragraph_nodes(section: _Node) -> list[_Node]:
    return _build_nodes(
        section.start,
        *(section.branches[name] for name in ("paragraphs", "lengths", "sentences")),
    )


def _get_sentence_nodes(paragraph: _Node) -> list[_Node]:
    return _build_nodes(
        paragraph.start,
        *zip(*struct.iter_unpack(_SENTENCE_STRUCT_FORMAT, paragraph.branches)),
        repeat(None),
    )


def _build_nodes(
    start: int, digests: Iterable[bytes], lengths: Iterable[int], children: Iterable
) -> list[_Node]:
    offsets = list(accumulate(lengths, initial=start))
    return list(map(_Node, digests, offsets, offsets[1:], children))


def _find_differing_runs(
    old_nodes: list[_Node],
    new_nodes: list[_Node],
    child_getters: Sequence[Callable[[_Node], list[_Node]]],
) -> Iterator[tuple[list[_Node], list[_Node]]]:
    """Yield (old, new) runs of unmatched nodes, recursing via ``child_getters`` when both runs are non-empty."""
    matches = _find_common_positions(
        [node.digest for node in old_nodes], [node.digest for node in new_nodes]
    )
    for (old_from, new_from), (old_to, new_to) in pairwise(
        [(-1, -1), *matches, (len(old_nodes), len(new_nodes))]
    ):
        runs = old_nodes[old_from + 1 : old_to], new_nodes[new_from + 1 : new_to]
        if all(runs) and child_getters:
            children = (
                [child for node in run for child in child_getters[0](node)]
                for run in runs
            )
            yield from _find_differing_runs(*children, child_getters[1:])
        elif any(runs):
            yield runs


def _find_common_positions(
    left: Sequence[bytes], right: Sequence[bytes]
) -> list[tuple[int, int]]:
    """Pair the n-th occurrences of each digest and return the longest increasing subsequence of those index pairs."""
    right_positions = defaultdict(deque)
    left_digests = set(left)
    for position, digest in enumerate(right):
        if digest in left_digests:
            right_positions[digest].append(position)
    tails, chains = [], []
    for position, digest in enumerate(left):
        if right_positions.get(digest):
            right_position = right_positions[digest].popleft()
            length = bisect_left(tails, right_position)
            tails[length : length + 1] = [right_position]
            chains[length : length + 1] = [
                ((position, right_position), chains[length - 1] if length else None)
            ]
    pairs, chain = [], chains[-1] if chains else None
    while chain:
        pair, chain = chain
        pairs.append(pair)
    return pairs[::-1]

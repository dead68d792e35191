"""Minimum-cost edit scripts for a batch of sequences, using dynamic programming over a shared grammar.

Re-Pair (Larsson and Moffat, *Off-line Dictionary-based Compression*, 2000) replaces the most frequent pair of symbols
with a new symbol until no pair repeats. Each symbol has a transfer matrix describing the minimum-cost script that moves
an automaton between two states while consuming that symbol. A rule's matrix is the min-plus product of its children's
matrices, so a substring shared by many sequences is solved only once.

Scripts are represented as ropes: each entry stores only the intermediate state between its two halves. Scripts with the
same start state and symbol must not be prefixes of one another. Ties can then be broken by lexicographic rank without
materializing any script.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np

_SEQUENCE_BOUNDARY = -1


@dataclass(frozen=True)
class Grammar:
    """A binary grammar in which symbol ``terminals + n`` expands to ``rules[n]``. ``roots`` has one symbol per sequence."""

    terminals: int
    rules: list[tuple[int, int]]
    roots: list[int]

    @staticmethod
    def of(sequences: Sequence[Sequence[int]], num_terminals: int) -> Grammar:
        """Jointly compress non-empty sequences with Re-Pair, then reduce each to one root with a balanced rule tree."""
        rules, compressed_sequences = _compress_re_pair(sequences, num_terminals)

        def build_balanced_tree(symbols: list[int]) -> int:
            if len(symbols) == 1:
                return symbols[0]
            rules.append(
                (
                    build_balanced_tree(symbols[: len(symbols) // 2]),
                    build_balanced_tree(symbols[len(symbols) // 2 :]),
                )
            )
            return num_terminals + len(rules) - 1

        return Grammar(
            num_terminals, rules, list(map(build_balanced_tree, compressed_sequences))
        )

    def levels(self) -> list[np.ndarray]:
        """Return rule indices grouped by height, bottom-up, so that each group depends only on earlier groups."""
        heights = [0] * self.terminals
        for left, right in self.rules:
            heights.append(max(heights[left], heights[right]) + 1)
        heights = np.array(heights[self.terminals :], np.intp)
        return np.split(np.argsort(heights), np.cumsum(np.bincount(heights))[1:-1])


class TransferMatrices:
    """Transfer matrices for all symbols of a grammar, computed from those of its terminals.

    Each matrix has shape (cost or rank, from state, to state).
    """

    def __init__(self, grammar: Grammar, terminal_matrices: np.ndarray):
        self._grammar = grammar
        children = np.array(grammar.rules, np.intp).reshape(-1, 2)
        self.matrices = np.concatenate(
            [terminal_matrices, np.empty((len(children), *terminal_matrices.shape[1:]))]
        )
        self._middles = np.empty((len(children), *terminal_matrices.shape[2:]), np.int8)
        for rule_indices in grammar.levels():
            left, right = self.matrices[children[rule_indices].T]
            (
                self.matrices[grammar.terminals + rule_indices],
                self._middles[rule_indices],
            ) = min_plus_multiply(left, right)

    def moves(
        self, symbol: int, start_state: int, end_state: int
    ) -> Iterator[tuple[int, int, int]]:
        """Expand ``symbol`` along the minimum-cost path, yielding (terminal, state before, state after) in order."""
        stack = [(symbol, start_state, end_state)]
        while stack:
            symbol, start_state, end_state = transition = stack.pop()
            if (rule_index := symbol - self._grammar.terminals) < 0:
                yield transition
            else:
                (left, right), mid_state = self._grammar.rules[
                    rule_index
                ], self._middles.item(rule_index, start_state, end_state)
                stack += (right, mid_state, end_state), (left, start_state, mid_state)


def min_plus_multiply(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min-plus product of two matrices (or stacks of matrices) and each entry's intermediate state."""
    num_states = left.shape[-1]
    path_costs = left[..., 0, :, :, None] + right[..., 0, None, :, :]
    min_costs = path_costs.min(axis=-2)
    lexicographic_keys = (
        left[..., 1, :, :, None] * num_states + right[..., 1, None, :, :]
    )
    candidate_keys = np.where(
        path_costs == min_costs[..., None, :], lexicographic_keys, np.inf
    )
    ranks = candidate_keys.min(axis=-2).argsort(kind="stable").argsort()
    return np.stack([min_costs, ranks], axis=-3), candidate_keys.argmin(axis=-2)


def multiply_chain(matrices: np.ndarray) -> tuple[TransferMatrices, int]:
    """Multiply a chain of matrices, treating each as a terminal. Return the transfer matrices and the root symbol."""
    grammar = Grammar.of([range(len(matrices))], len(matrices))
    return TransferMatrices(grammar, matrices), grammar.roots[0]


def _compress_re_pair(
    sequences: Sequence[Sequence[int]], num_terminals: int
) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Return the Re-Pair rules and compressed sequences, using a linked list of symbols and a heap of pair counts."""
    symbols = [
        _SEQUENCE_BOUNDARY,
        *(
            symbol
            for sequence in sequences
            for symbol in (*sequence, _SEQUENCE_BOUNDARY)
        ),
    ]
    prev_links = list(range(-1, len(symbols)))
    next_links = list(range(1, len(symbols) + 1))
    pair_positions = defaultdict(set)
    heap = []
    rules = []

    def push_if_repeated(pair: tuple[int, int]) -> None:
        if len(pair_positions[pair]) > 1 and _SEQUENCE_BOUNDARY not in pair:
            heappush(heap, (-len(pair_positions[pair]), max(pair), pair))

    for pos, pair in enumerate(pairwise(symbols)):
        pair_positions[pair].add(pos)
    for pair in pair_positions:
        push_if_repeated(pair)
    while heap:
        neg_count, _, pair = heappop(heap)
        if -neg_count > len(pair_positions[pair]):
            push_if_repeated(pair)
            continue
        new_symbol = num_terminals + len(rules)
        new_pairs = set()
        rules.append(pair)
        for pos in sorted(pair_positions[pair]):
            prev_pos = prev_links[pos]
            next_pos = next_links[pos]
            # Pairs overlap in a run of equal symbols, so every other one has already been consumed by a replacement.
            if (symbols[pos], symbols[next_pos]) != pair:
                continue
            for start in (prev_pos, pos, next_pos):
                pair_positions[symbols[start], symbols[next_links[start]]].discard(
                    start
                )
            symbols[pos], symbols[next_pos] = new_symbol, None
            next_links[pos], prev_links[next_links[next_pos]] = (
                next_links[next_pos],
                pos,
            )
            for start in (prev_pos, pos):
                new_pairs.add(new_pair := (symbols[start], symbols[next_links[start]]))
                pair_positions[new_pair].add(start)
        for new_pair in new_pairs:
            push_if_repeated(new_pair)

    remaining = [symbol for symbol in symbols if symbol is not None]
    boundaries = [
        pos for pos, symbol in enumerate(remaining) if symbol == _SEQUENCE_BOUNDARY
    ]
    return rules, [remaining[start + 1 : end] for start, end in pairwise(boundaries)]

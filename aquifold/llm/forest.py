"""A forest of random-projection trees over unit vectors, searched with a shared priority queue.

See Dasgupta and Freund, *Random Projection Trees*, 2008, and, for the priority search, Arya and Mount, *Algorithms for
Fast Vector Quantization*, 1993. Each tree level has one random direction, and each node splits its points at the
median projection. Nodes use 1-based heap indexing; leaf IDs are unique across the forest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from heapq import heappop, heappush
from itertools import islice

import numpy as np

# A unit query vector and a matrix of its ground-truth nearest neighbours.
RecallTrial = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class RandomProjectionForest:
    """An approximate nearest-neighbour index that visits ``probes`` leaves per query.

    ``directions`` has shape (tree, level, component), and the split thresholds in ``cuts`` have shape (tree, node).
    For large tables, the trees share a ``trunk``: an additional top-level tree whose leaves are called cells.
    """

    directions: np.ndarray
    cuts: np.ndarray
    probes: int
    trunk: RandomProjectionForest | None = None

    @staticmethod
    def single_leaf(dimension: int) -> RandomProjectionForest:
        """Return a single-leaf forest, in which every row is a candidate for every query."""
        return RandomProjectionForest(np.zeros((1, 0, dimension)), np.zeros((1, 1)), 1)

    @staticmethod
    def grow(
        sample: np.ndarray, num_trees: int, leaf_size: int, seed: int
    ) -> RandomProjectionForest:
        """Fit the split thresholds to distinct unit vectors. Until tuned, the forest probes one leaf per tree."""
        rng = np.random.default_rng(seed)
        depth = (len(sample) // leaf_size).bit_length() - 1
        if depth < 1:
            return RandomProjectionForest.single_leaf(sample.shape[1])
        sample = rng.permutation(sample)
        directions = rng.normal(size=(num_trees, depth, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        trimmed_sample = sample[: len(sample) >> depth << depth]
        return RandomProjectionForest(
            directions,
            np.array(
                [_compute_median_splits(tree @ trimmed_sample.T) for tree in directions]
            ),
            num_trees,
        )

    def tuned(
        self, trials: Sequence[RecallTrial], target_recall: float
    ) -> RandomProjectionForest:
        """Return a copy that probes enough leaves to reach ``target_recall`` on the trials."""
        required_probes = np.quantile(
            self._leaves_until_found(trials) or [0], target_recall, method="higher"
        )
        return replace(self, probes=max(int(required_probes), len(self.cuts)))

    @property
    def dimension(self) -> int:
        return self.directions.shape[2]

    def leaves(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each vector in each tree."""
        tree_ids = np.arange(len(self.cuts))
        leaves_per_tree = self.cuts.shape[1]
        nodes = np.ones((len(unit_vectors), len(tree_ids)), np.int64)
        for level_directions in self.directions.transpose(1, 2, 0):
            nodes = 2 * nodes + (
                unit_vectors @ level_directions > self.cuts[tree_ids, nodes]
            )
        return (nodes + (tree_ids - 1) * leaves_per_tree).astype(np.int32)

    def probed_leaves(self, queries: np.ndarray) -> np.ndarray:
        """Return the top ``probes`` leaf IDs for each query vector, in best-first order."""
        return np.array(
            [list(islice(self._best_first(query), self.probes)) for query in queries],
            np.int32,
        )

    def _best_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all trees' leaves, ordered by the sum of squared margins to the splits separating them from ``query``."""
        projections = (self.directions @ query).tolist()
        leaves_per_tree = self.cuts.shape[1]
        thresholds = list(map(memoryview, self.cuts))
        queue = [(0.0, tree, 1) for tree in range(len(thresholds))]
        while queue:
            cost, tree, node = heappop(queue)
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - thresholds[tree][node]
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * leaves_per_tree

    def _leaves_until_found(self, trials: Sequence[RecallTrial]) -> list[int]:
        """Return the number of probes needed to find each ground-truth neighbour."""
        probe_counts = []
        for query, neighbours in trials:
            missing = [set(leaves) for leaves in self.leaves(neighbours).tolist()]
            for num_probes, leaf in enumerate(self._best_first(query), 1):
                probe_counts += [num_probes for leaves in missing if leaf in leaves]
                if not (
                    missing := [leaves for leaves in missing if leaf not in leaves]
                ):
                    break
        return probe_counts


def _compute_median_splits(projections: np.ndarray) -> np.ndarray:
    """Compute one tree's split thresholds from projections of shape (level, point).

    The number of points must be divisible by two at every level.
    """
    thresholds = [np.zeros(1)]
    point_indices = np.arange(projections.shape[1])[None, :]
    for level_projections in projections:
        values = level_projections[point_indices]
        half = point_indices.shape[1] // 2
        point_indices = np.take_along_axis(
            point_indices, np.argpartition(values, half, axis=1), axis=1
        )
        thresholds.append(
            (
                level_projections[point_indices[:, :half]].max(axis=1)
                + level_projections[point_indices[:, half]]
            )
            / 2
        )
        point_indices = point_indices.reshape(-1, half)
    return np.concatenate(thresholds)

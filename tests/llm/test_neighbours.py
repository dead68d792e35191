from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aquifold.llm.jobs import nearest_embeddings, read_table
from aquifold.llm.neighbours import (
    fit_forest,
    index_vectors,
    measure_recall,
    nearest_neighbours,
    search_index,
)
from tests.comparison import assert_rows_equal

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def search(vectors_df, queries_df, **options):
    forest = fit_forest(vectors_df)
    return search_index(
        index_vectors(vectors_df, forest), forest, queries_df, **options
    )


def compute_exact_neighbours(matrix: np.ndarray) -> dict[tuple[int, int], float]:
    """Map (query, neighbour) to cosine similarity for the five nearest neighbours of every 50th row."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = {
        query_id: unit_vectors @ unit_vectors[query_id]
        for query_id in range(0, len(unit_vectors), 50)
    }
    return {
        (query_id, vec_id): scores[vec_id]
        for query_id, scores in similarities.items()
        for vec_id in np.argsort(-scores)[1:6].tolist()
    }


def compute_recall(results: list, ground_truth: dict) -> float:
    hits = [row for row in results if (row.query_id, row.vec_id) in ground_truth]
    assert len(results) == len(ground_truth)
    assert [row.score for row in hits] == pytest.approx(
        [ground_truth[row.query_id, row.vec_id] for row in hits], abs=1e-12
    )
    return len(hits) / len(ground_truth)


def test_high_recall_with_few_candidates_on_clustered_vectors(frame):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(100, 24))[rng.integers(0, 100, 5_000)] + rng.normal(
        0, 0.3, (5_000, 24)
    )
    vectors_df = frame(
        VECTORS_SCHEMA,
        list(enumerate((matrix * rng.uniform(0.1, 9, (5_000, 1))).tolist())),
    )
    forest = fit_forest(vectors_df, max_rows=3_000)
    queries_df = vectors_df.where("vec_id % 50 = 0")
    index = index_vectors(vectors_df, forest)
    result_df = search_index(index, forest, queries_df)
    assert (
        measure_recall(result_df, vectors_df, forest, queries_df)
        == compute_recall(result_df.collect(), compute_exact_neighbours(matrix))
        >= 0.9
    )
    assert_rows_equal(
        search_index(
            index, forest, queries_df, rows_per_block=700, queries_per_block=30
        ),
        result_df,
    )

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    assert (
        np.isin(forest.leaves(unit_vectors), forest.probed_leaves(unit_vectors[:1]))
        .any(axis=1)
        .mean()
        < 0.25
    )


def test_query_probes_few_cells_and_returns_top_k_from_probed_leaves(frame):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(100, 24))[rng.integers(0, 100, 6_400)] + rng.normal(
        0, 0.2, (6_400, 24)
    )
    vectors_df = frame(VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
    forest = fit_forest(vectors_df, max_rows=3_000, rows_per_cell=100)
    assert forest.trunk.cuts.size == 64 and forest.trunk.probes <= 16
    results = search_index(
        index_vectors(vectors_df, forest), forest, vectors_df.where("vec_id % 50 = 0")
    ).collect()
    assert compute_recall(results, compute_exact_neighbours(matrix)) >= 0.9

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = []
    leaf_assignments = [
        (partitioner, partitioner.leaves(unit_vectors))
        for partitioner in (forest.trunk, forest)
    ]
    for query_id in range(0, len(unit_vectors), 50):
        in_cell, in_leaf = (
            np.isin(leaves, partitioner.probed_leaves(unit_vectors[[query_id]])).any(
                axis=1
            )
            for partitioner, leaves in leaf_assignments
        )
        candidate_ids = np.flatnonzero(in_cell & in_leaf)
        expected += [
            (query_id, vec_id)
            for vec_id in candidate_ids[
                np.argsort(-unit_vectors[candidate_ids] @ unit_vectors[query_id])
            ][1:6]
        ]
    assert [(row.query_id, row.vec_id) for row in sorted(results)] == expected


def test_undersampled_clusters_do_not_inflate_probe_count(frame):
    rng = np.random.default_rng(3)
    matrix = np.repeat(rng.normal(size=(400, 24)), 10, axis=0) + rng.normal(
        0, 0.05, (4_000, 24)
    )
    forest = fit_forest(
        frame(VECTORS_SCHEMA, list(enumerate(matrix.tolist()))),
        max_rows=500,
        rows_per_cell=125,
    )
    assert forest.trunk.cuts.size == 32 and forest.trunk.probes <= 6


def test_recall_on_sample_embeddings(spark, small):
    rows = sorted(
        read_table(spark, small, "embeddings").select("vec_id", "embedding").collect()
    )
    ground_truth = compute_exact_neighbours(np.array([row.embedding for row in rows]))
    assert (
        compute_recall(nearest_embeddings(spark, small).collect(), ground_truth) >= 0.9
    )


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(frame):
    matrix = np.random.default_rng(1).normal(size=(900, 9))
    matrix[::3] = matrix[0]
    vectors_df = frame(VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
    result_df = search(vectors_df, vectors_df.where("vec_id = 6"), rows_per_block=100)
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 3, 9, 12, 15]


def test_handles_edge_cases(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0.0]),
        *[(3, [2.0, 0.0])] * 9,
    ]
    vectors_df = frame(
        VECTORS_SCHEMA,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
    )
    vectors_df = vectors_df.withColumns(
        {name: F.lit("extra") for name in ("id", "vector", "leaves", "score")}
    )
    result_df = search(
        vectors_df, vectors_df.where("vec_id IS NULL OR vec_id = 0 OR vec_id >= 10")
    )
    assert_rows_equal(
        result_df, [(0, 1, 3, 1.0), (0, 2, 1, math.sqrt(0.5)), (0, 3, 2, -1.0)]
    )


def test_returns_no_rows_for_empty_inputs_or_self_match_only(frame):
    empty_df = frame(VECTORS_SCHEMA, [])
    single_row_df = frame(VECTORS_SCHEMA, [(0, [1.0])])
    assert (
        search(empty_df, single_row_df).collect()
        == search(single_row_df, empty_df).collect()
        == search(single_row_df, single_row_df).collect()
        == []
    )
    assert (
        nearest_neighbours(empty_df, single_row_df).collect()
        == nearest_neighbours(single_row_df, empty_df).collect()
        == []
    )


def test_handles_queries_with_mixed_dimensions(frame):
    vectors_df = frame(
        VECTORS_SCHEMA,
        enumerate(
            [[1.0, 0.0], [2.0, 0.0], [0.0, 1.0], [1.0, 0.0, 0.0], [-1.0, 0.0, 0.0]]
        ),
    )
    expected = [(0, 1, 1.0), (1, 0, 1.0), (2, 0, 0.0), (3, 4, -1.0), (4, 3, -1.0)]
    assert_rows_equal(
        nearest_neighbours(vectors_df, vectors_df, 1).drop("rank"), expected
    )

"""Approximate nearest-neighbour search by cosine similarity, using a forest of random-projection trees.

The forest is fitted on a bounded sample. Its trees share their top levels (the trunk), which partition the table into
task-sized cells; the trunk gains a level whenever the table doubles. Each row is indexed by its cell and by its leaf in
each tree. Each query traverses the trunk to select cells, and the trees through a shared queue to select leaves. Rows
are shuffled to their cell and queries only to the cells they probe, where the rows in the probed leaves are scored
exactly. Oversized cells are split across tasks by hashing the id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquifold.llm.batches import column, apply_in_chunks, concat_ranges, broadcast_model
from aquifold.llm.forest import RandomProjectionForest, RecallTrial
from aquifold.llm.sampling import bounded_sample
from aquifold.operators.sets import union_all
from aquifold.workspace import (
    materialize_with_metric,
    materialize,
    target_partition_count,
)

ROWS_PER_CELL = 8_192
# Split thresholds are sample medians, so cell sizes vary. A cell up to this size is processed as a single block.
ROWS_PER_BLOCK = 2 * ROWS_PER_CELL
QUERIES_PER_BLOCK = 16_384
MAX_LENGTHS = 64

_NUM_RECALL_TRIALS = 200
_DUPLICATE_COSINE_THRESHOLD = 1 - 1e-12
_BLOCK_KEYS = ("cell", "row_block", "query_block")
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    neighbours: int = 5,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Index and search ``vectors``, returning the same output as :func:`search_index`.

    Cosine similarity is undefined for vectors of different lengths, so a separate forest is fitted for each query
    length. Raises ``ValueError`` if there are more than ``MAX_LENGTHS`` distinct lengths.
    """
    lengths = (
        _select_valid_vectors(queries, key, vector)
        .select(F.size("vector"))
        .distinct()
        .limit(MAX_LENGTHS + 1)
        .collect()
    )
    if len(lengths) > MAX_LENGTHS:
        raise ValueError(f"the queries have more than {MAX_LENGTHS} different lengths")
    column_args = {"key": key, "vector": vector}
    results = []
    for (length,) in lengths or [(0,)]:
        forest = fit_forest(
            vectors.where(F.size(column(vector)) == length),
            neighbours=neighbours,
            **column_args,
        )
        results.append(
            search_index(
                index_vectors(vectors, forest, **column_args),
                forest,
                queries,
                neighbours,
                **column_args,
            )
        )
    return union_all(*results)


def fit_forest(
    vectors: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    trees: int = 64,
    leaf_size: int = 16,
    neighbours: int = 5,
    recall: float = 0.98,
    max_rows: int = 40_000,
    max_components: int = 2**24,
    rows_per_cell: int = ROWS_PER_CELL,
    seed: int = 0,
) -> RandomProjectionForest:
    """Fit a forest on vectors of the most common length, sampling up to ``max_rows`` rows and ``max_components`` values.

    The numbers of leaves and cells to probe are tuned against a brute-force search of all rows for a few sampled
    vectors: the leaves reach the target ``recall`` of the nearest ``neighbours``, and the cells have half that miss
    rate. Clustered vectors need few probes, while uniformly distributed ones need many. An empty table, or one too small
    to split, yields a single leaf. Each cell needs ``neighbours + 1`` sampled vectors, so increase ``max_rows`` as the
    table grows, or cells will exceed ``rows_per_cell``.
    """
    valid_df = _select_valid_vectors(vectors, key, vector)
    most_common = (
        valid_df.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if most_common is None:
        return RandomProjectionForest.single_leaf(0)
    valid_df = valid_df.where(F.size("vector") == most_common.length)
    sample_df = bounded_sample(
        valid_df,
        F.lit(0),
        F.col("id"),
        min(max_rows, max_components // most_common.length),
    )
    unit_vectors = _normalize_vectors(
        sample_df.select("vector").toArrow()["vector"].combine_chunks(),
        most_common.length,
    )
    unit_vectors = np.unique(unit_vectors, axis=0)
    trials = _build_recall_trials(
        valid_df,
        np.random.default_rng(seed).permutation(unit_vectors)[:_NUM_RECALL_TRIALS],
        neighbours,
    )
    trunk_depth = (math.ceil(most_common["count"] / rows_per_cell) - 1).bit_length()
    forest = RandomProjectionForest.grow(
        unit_vectors, trees, max(leaf_size, neighbours + 1), seed
    )
    trunk = RandomProjectionForest.grow(
        unit_vectors, 1, max(len(unit_vectors) >> trunk_depth, neighbours + 1), seed + 1
    )
    return replace(
        forest.tuned(trials, recall), trunk=trunk.tuned(trials, (1 + recall) / 2)
    )


def index_vectors(
    vectors: DataFrame,
    forest: RandomProjectionForest,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Build the index: an ordinary, storable table of each valid row's ``id``, ``vector``, ``leaves`` and ``cell``.

    A row is excluded if its id is null, or if its vector is null, is all zeros, does not match the forest's dimension,
    or has a null or non-finite component. Other columns are not read.
    """
    indexed_df = _add_leaves(
        _select_valid_vectors(vectors, key, vector),
        forest,
        RandomProjectionForest.leaves,
    )
    # The cell is never null. Making it non-nullable stops joins from adding a null filter that traverses the trunk again.
    return indexed_df.withColumn(
        "cell",
        F.coalesce(
            _find_leaves(
                indexed_df.sparkSession,
                _get_trunk(forest),
                RandomProjectionForest.leaves,
            )[0],
            F.lit(0),
        ),
    )


def search_index(
    index: DataFrame,
    forest: RandomProjectionForest,
    queries: DataFrame,
    neighbours: int = 5,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    rows_per_block: int = ROWS_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each valid query's approximate neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

    Rows with the query's own id are excluded, and ties are broken by the smaller id. Duplicate ids in the index or the
    queries are deduplicated, keeping the best score. The result is empty if either input is empty.
    Only queries matching the forest's dimension are searched; use :func:`nearest_neighbours` for mixed lengths.
    """
    query_df = _add_leaves(
        _select_valid_vectors(queries, key, vector),
        forest,
        RandomProjectionForest.probed_leaves,
    )
    query_df = materialize(
        query_df.withColumn(
            "cells",
            _find_leaves(
                index.sparkSession,
                _get_trunk(forest),
                RandomProjectionForest.probed_leaves,
            ),
        )
    )
    probes_df = query_df.selectExpr("id", "vector", "leaves", "explode(cells) AS cell")
    block_counts = _blocks(index, rows_per_block, "row").join(
        _blocks(probes_df, queries_per_block, "query"), "cell"
    )
    block_counts, num_oversized_cells = materialize_with_metric(
        materialize, block_counts, "count_if(row_blocks > 1)"
    )
    # Safe to broadcast: there are fewer cells than sampled vectors.
    index_df, probes_df = (
        df.join(F.broadcast(block_counts), "cell") for df in (index, probes_df)
    )
    if num_oversized_cells:
        index_df = index_df.where("row_blocks = 1").unionByName(
            _limit_duplicate_vectors(index_df.where("row_blocks > 1"), neighbours + 1)
        )

    def partition_by_block(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt_expr = f"pmod(xxhash64(id), {side}_blocks) AS {side}_block"
        replicate_expr = (
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block"
        )
        salted_df = df.selectExpr(
            "id", "vector", "leaves", "cell", salt_expr, replicate_expr
        )
        return salted_df.repartition(
            target_partition_count(df.sparkSession), *_BLOCK_KEYS
        )

    index_df, probes_df = partition_by_block(
        index_df, "row", "query"
    ), partition_by_block(probes_df, "query", "row")
    cogrouped = index_df.groupBy(*_BLOCK_KEYS).cogroup(probes_df.groupBy(*_BLOCK_KEYS))
    rerank_args = forest.dimension, forest.cuts.size, neighbours
    matches_df = cogrouped.applyInArrow(
        lambda row_block, query_block: _rerank(row_block, query_block, *rerank_args),
        _MATCH_SCHEMA,
    )

    deduplicated_df = matches_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduplicated_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= neighbours)


def measure_recall(
    matches: DataFrame,
    vectors: DataFrame,
    forest: RandomProjectionForest,
    queries: DataFrame,
    neighbours: int = 5,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> float:
    """Return the fraction of the exact nearest ``neighbours`` of ``queries`` in ``matches``, or 1 if there are none.

    Every row is scored against every query, so pass a sample of the queries when the table is large.
    """
    brute_force_forest = RandomProjectionForest.single_leaf(forest.dimension)
    index = index_vectors(vectors, brute_force_forest, key, vector)
    exact_df = search_index(
        index, brute_force_forest, queries, neighbours, key=key, vector=vector
    )
    hits_df = exact_df.join(
        matches.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits_df.selectExpr("coalesce(try_divide(count(hit), count(*)), 1D)").first()[
        0
    ]


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors_df = df.select(
        column(key).cast("long").alias("id"), column(vector).alias("vector")
    )
    # Also rejects NaN, which sorts above infinity, and null components, which make the predicate null.
    is_finite = "forall(vector, x -> abs(x) < double('Infinity'))"
    return vectors_df.where(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _build_recall_trials(
    df: DataFrame, query_vectors: np.ndarray, neighbours: int
) -> list[RecallTrial]:
    """Pair each query vector with its exact neighbours, excluding its duplicates. Each task emits only its local top k.

    The whole table is searched because neighbours within a sample are too distant, increasingly so as the table grows.
    """
    num_trials, dimension = query_vectors.shape

    def find_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_vectors, matches = query_vectors[:0], None
        for batch in batches:
            candidates = np.vstack(
                [top_vectors, _normalize_vectors(batch["vector"], dimension)]
            )
            cosines = query_vectors @ candidates.T
            cosines[cosines > _DUPLICATE_COSINE_THRESHOLD] = -np.inf
            top_k = np.argpartition(
                -cosines, min(neighbours, len(candidates)) - 1, axis=1
            )[:, :neighbours]
            trial_ids = np.repeat(np.arange(num_trials), top_k.shape[1])
            indices = top_k.ravel()
            top_vectors = candidates[np.unique(indices)]
            matches = {
                "trial": trial_ids,
                "score": cosines[trial_ids, indices],
                "unit": list(candidates[indices]),
            }
        if matches:
            yield pa.record_batch(matches)

    scored_df = df.select("vector").mapInArrow(
        find_partition_top_k, "trial long, score double, unit array<double>"
    )
    rank = F.row_number().over(
        Window.partitionBy("trial").orderBy(F.desc("score"), "unit")
    )
    nearest_df = (
        scored_df.where(F.col("score") > -math.inf)
        .withColumn("rank", rank)
        .where(F.col("rank") <= neighbours)
    )
    neighbours_by_trial = (
        nearest_df.groupBy("trial").agg(F.collect_list("unit")).collect()
    )
    return [
        (query_vectors[trial_id], np.array(neighbour_vectors))
        for trial_id, neighbour_vectors in neighbours_by_trial
    ]


def _get_trunk(forest: RandomProjectionForest) -> RandomProjectionForest:
    return forest.trunk or RandomProjectionForest.single_leaf(forest.dimension)


def _find_leaves(
    spark: SparkSession,
    forest: RandomProjectionForest,
    leaf_fn: Callable[[RandomProjectionForest, np.ndarray], np.ndarray],
) -> Column:
    broadcast_forest = broadcast_model(spark, forest)

    def compute_leaves(vectors: pa.Array) -> pa.Array:
        leaf_ids = leaf_fn(
            broadcast_forest.value,
            _normalize_vectors(vectors, broadcast_forest.value.dimension),
        )
        return pa.FixedSizeListArray.from_arrays(
            leaf_ids.ravel(), leaf_ids.shape[1]
        ).cast(pa.list_(pa.int32()))

    return apply_in_chunks(compute_leaves, F.col("vector"), "array<int>")


def _add_leaves(
    df: DataFrame,
    forest: RandomProjectionForest,
    leaf_fn: Callable[[RandomProjectionForest, np.ndarray], np.ndarray],
) -> DataFrame:
    valid_df = df.where(F.size("vector") == forest.dimension)
    return valid_df.withColumn("leaves", _find_leaves(df.sparkSession, forest, leaf_fn))


def _blocks(df: DataFrame, block_size: int, side: str) -> DataFrame:
    return df.groupBy("cell").agg(
        F.ceil(F.count("*") / block_size).alias(f"{side}_blocks")
    )


def _limit_duplicate_vectors(df: DataFrame, max_ids: int) -> DataFrame:
    """Keep the ``max_ids`` smallest ids per vector, as they win all ties. Spark also prunes before the shuffle."""
    id_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    return (
        df.withColumn("place", id_rank).where(F.col("place") <= max_ids).drop("place")
    )


def _scale_vectors(
    vectors: pa.ListArray, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scaled float64 vectors and their norms. Scaling by a power of two is exact and avoids overflow."""
    matrix = (
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), dimension)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt(np.square(matrix).sum(axis=1))


def _normalize_vectors(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    matrix, norms = _scale_vectors(vectors, dimension)
    return matrix / norms[:, None]


def _unpack_block(block: pa.Table, dimension: int) -> tuple[np.ndarray, ...]:
    """Return a block's ids, vectors, norms and leaves as NumPy arrays."""
    leaves = (
        block["leaves"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    )
    return (
        block["id"].to_numpy(),
        *_scale_vectors(block["vector"].combine_chunks(), dimension),
        leaves,
    )


def _rerank(
    row_block: pa.Table,
    query_block: pa.Table,
    dimension: int,
    leaf_count: int,
    neighbours: int,
) -> pa.Table:
    """Return each query's top-scoring rows among the candidates in its probed leaves."""
    matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(row_block) and len(query_block):
        ids, vectors, norms, row_leaves = _unpack_block(row_block, dimension)
        rows_by_leaf = np.argsort(row_leaves.ravel()) // row_leaves.shape[1]
        leaf_sizes = np.bincount(row_leaves.ravel(), minlength=leaf_count)
        leaf_offsets = np.cumsum(leaf_sizes) - leaf_sizes
        # Over-fetch so that duplicate ids cannot push other ids out of the top k.
        shortlist_size = neighbours * np.unique(ids, return_counts=True)[1].max()
        for query_id, query, norm, leaves in zip(
            *_unpack_block(query_block, dimension)
        ):
            is_candidate = np.zeros(len(ids), bool)
            is_candidate[
                rows_by_leaf[concat_ranges(leaf_offsets[leaves], leaf_sizes[leaves])]
            ] = True
            candidates = np.flatnonzero(is_candidate & (ids != query_id))
            # Unlike a matrix product, einsum rounds identical rows identically, which preserves ties.
            scores = np.einsum("ij,j->i", vectors[candidates], query) / (
                norms[candidates] * norm
            )
            top_k = _top_k_indices(ids[candidates], scores, shortlist_size)[:neighbours]
            matches.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    return pa.table(
        [np.concatenate(values) for values in zip(*matches)],
        names=["query_id", "vec_id", "score"],
    )


def _top_k_indices(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, including ties, in descending order and deduplicated by id."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    indices = np.flatnonzero(scores >= threshold)
    indices = indices[np.lexsort((ids[indices], -scores[indices]))]
    return indices[np.sort(np.unique(ids[indices], return_index=True)[1])]

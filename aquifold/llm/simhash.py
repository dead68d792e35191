"""Near-duplicate detection with SimHash, using a grid over segment bit counts to generate candidates.

Each fingerprint is split into segments, whose set-bit counts give its coordinates on an integer grid. Flipping a
bit moves the point by one step, so the Manhattan distance between two points is a lower bound on the Hamming
distance between their fingerprints. Each point is replicated to all cells within half the maximum distance. Any
two points in range then share a cell, which turns the range join into an equi-join with no false negatives.
Candidate pairs within a cell are verified by exact Hamming distance.

Identical fingerprints are deduplicated before the join, skewed cells are split into tiles, and each task emits a
spanning forest of the edges it finds rather than all pairs in a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.llm.batches import (
    column,
    apply_in_chunks,
    find_run_starts,
    text_or_empty,
    temp_column_name,
)
from aquifold.operators.components import connected_components
from aquifold.operators.joins import join_dimension
from aquifold.workspace import (
    broadcast_if_small,
    materialize_with_metric,
    materialize,
    target_partition_count,
)

TILE_SIZE = 2_048
EDGES_PER_TASK = 1_000_000

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_SAMPLES_PER_TILE = 32
_EDGE_SCHEMA = "node long, component long"


def simhash(text: str = "text", shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash as a signed long: the bits set in over half of the XXH64 hashes of the word shingles.

    Only A-Z are lowercased, words are split on ASCII whitespace, and repeated shingles count each time. A text with fewer
    than ``shingle_words`` words forms one shingle; a null text or one without words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return apply_in_chunks(
        compute_fingerprints, text_or_empty(text).cast("binary"), "long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    **search_options: int,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id``, the smallest key in its connected component.

    ``search_options`` are passed to :func:`find_connected_components`. Texts without words form one group. Rows with
    duplicate keys are each grouped by their own text. ``component_id`` is null only if all keys in the group are null.
    Texts are never truncated, other columns are not read, and empty input gives empty output.
    """
    members_df = _assign_components(
        docs, column(key), simhash(text, shingle_words), search_options
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("key").alias("smallest"), F.count("*").alias("rows")
    )
    members_df = join_dimension(
        members_df,
        broadcast_if_small(groups_df.where("rows > 1")),
        {"component": "component"},
        "smallest",
    )
    return members_df.select(
        F.col("key").alias(key),
        "fingerprint",
        F.coalesce("smallest", "key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    **search_options: int,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group of :func:`near_duplicate_groups`: the one with the smallest key.

    If several rows in a group share that key, or all its keys are null, one of those rows is kept.
    """
    temp_key = temp_column_name()
    temp_fingerprint = temp_column_name()
    fingerprint = simhash(text, shingle_words)
    members_df = _assign_components(docs, column(key), fingerprint, search_options)
    first_member = F.expr("min(struct(key IS NULL, key, fingerprint)) AS first")
    canonical_df = materialize(
        members_df.groupBy("component")
        .agg(first_member)
        .select("first.key", "first.fingerprint")
    )

    # Filter by key alone where possible. Keys shared by kept and dropped rows are resolved by fingerprint.
    key_counts = members_df.selectExpr("key", "1 AS rows", "0 AS wins").unionAll(
        canonical_df.selectExpr("key", "0", "1")
    )
    key_counts = key_counts.groupBy("key").agg(
        F.sum("rows").alias("rows"), F.sum("wins").alias("wins")
    )
    duplicates_df, num_ambiguous_keys = materialize_with_metric(
        materialize, key_counts.where("wins < rows"), "count_if(wins > 0)"
    )
    duplicate_keys = broadcast_if_small(
        duplicates_df.select(F.col("key").alias(temp_key))
    )
    deduplicated_df = docs.join(
        duplicate_keys, column(key).eqNullSafe(F.col(temp_key)), "left_anti"
    )
    if not num_ambiguous_keys:
        return deduplicated_df
    ambiguous_df = canonical_df.join(
        duplicate_keys, F.col("key").eqNullSafe(F.col(temp_key)), "left_semi"
    )
    ambiguous_df = broadcast_if_small(
        ambiguous_df.select(
            F.col("key").alias(temp_key), F.col("fingerprint").alias(temp_fingerprint)
        )
    )
    matched_df = docs.join(ambiguous_df, column(key).eqNullSafe(F.col(temp_key))).where(
        fingerprint == F.col(temp_fingerprint)
    )
    return deduplicated_df.unionAll(
        matched_df.dropDuplicates([temp_fingerprint]).drop(temp_key, temp_fingerprint)
    )


def _assign_components(
    docs: DataFrame, key: Column, fingerprint: Column, search_options: Mapping[str, int]
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component``, the smallest fingerprint in its group."""
    fingerprints_df = materialize(
        docs.select(key.alias("key"), fingerprint.alias("fingerprint"))
    )
    components_df = broadcast_if_small(
        find_connected_components(fingerprints_df, **search_options)
    )
    members_df = join_dimension(
        fingerprints_df, components_df, {"fingerprint": "node"}, "component"
    )
    return members_df.withColumn("component", F.coalesce("component", "fingerprint"))


def find_connected_components(
    fingerprints_df: DataFrame,
    max_distance: int = 2,
    segment_bits: int = 4,
    tile_size: int = TILE_SIZE,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Find the connected components of ``fingerprint`` values within Hamming distance ``max_distance`` of each other.

    Each connected ``node`` is mapped to the smallest fingerprint in its ``component``, which itself gets no row. The
    other options only affect performance. Shorter segments replicate a point to more cells but yield fewer false
    candidates. Up to ``links_per_task`` edges are merged in a single task; larger graphs use iterative distributed passes.
    """
    if segment_bits not in (2, 4, 8, 16, 32):
        raise ValueError("segment_bits must be 2, 4, 8, 16 or 32")
    points = materialize(fingerprints_df.select("fingerprint").distinct())
    explode_cells = partial(
        _explode_neighbour_cells,
        segment_bits=segment_bits,
        radius=(max_distance + 1) // 2,
    )
    sample_modulus = max(tile_size // _SAMPLES_PER_TILE, 1)
    sample_df = explode_cells(
        points.where(f"pmod(xxhash64(fingerprint, 1), {sample_modulus}) = 0")
    )
    slice_counts = sample_df.groupBy("cell").agg(
        F.expr(f"int(ceil(count(*) * {sample_modulus} / {tile_size})) AS slices")
    )

    # Repartition explicitly: each 8-byte point explodes into dozens of rows, so file size underestimates the work.
    num_partitions = target_partition_count(fingerprints_df.sparkSession)
    tiles_df = _assign_tiles(
        explode_cells(points.repartition(num_partitions, "fingerprint")),
        broadcast_if_small(slice_counts.where("slices > 1")),
    )
    tiles_df = tiles_df.repartition(num_partitions, "tile").sortWithinPartitions("tile")
    edges_df, num_edges = materialize_with_metric(
        materialize,
        tiles_df.mapInArrow(partial(_find_verified_edges, max_distance), _EDGE_SCHEMA),
    )
    if num_edges > links_per_task:
        return connected_components(edges_df, "node", "component")
    return edges_df.coalesce(1).mapInArrow(_merge_local_components, _EDGE_SCHEMA)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _explode_neighbour_cells(
    points: DataFrame, segment_bits: int, radius: int
) -> DataFrame:
    """Emit one row per fingerprint and ``cell`` within Manhattan distance ``radius`` of its grid point.

    A cell id encodes its coordinates as digits. An out-of-bounds offset maps to an unrelated cell, which only costs a
    few extra comparisons.
    """
    strides = [(segment_bits + 1) ** axis for axis in range(64 // segment_bits)]
    base_cell_expr = " + ".join(
        f"bit_count(shiftrightunsigned(fingerprint, {axis * segment_bits}) & {2**segment_bits - 1}) * {stride}L"
        for axis, stride in enumerate(strides)
    )
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * stride
            for offset in offsets
            for stride in strides
            for sign in (-1, 1)
        }
    offsets_expr = f"explode(array({', '.join(f'{offset}L' for offset in sorted(offsets))})) AS step"
    base_cells_df = points.selectExpr("fingerprint", f"{base_cell_expr} AS home")
    return base_cells_df.selectExpr("*", offsets_expr).selectExpr(
        "fingerprint", "home + step AS cell"
    )


def _assign_tiles(cells_df: DataFrame, skewed_cells_df: DataFrame) -> DataFrame:
    """Salt the rows of each skewed cell into ``slices`` buckets, and assign each pair of buckets its own ``tile``."""
    salted_df = join_dimension(
        cells_df, skewed_cells_df, {"cell": "cell"}, "slices"
    ).fillna(1, ["slices"])
    salted_df = salted_df.selectExpr(
        "*", "int(pmod(xxhash64(fingerprint), slices)) AS own"
    )
    replicated_df = salted_df.selectExpr(
        "*", "explode(sequence(0, slices - 1)) AS other"
    )
    return replicated_df.selectExpr(
        "xxhash64(cell, least(own, other), greatest(own, other)) AS tile", "fingerprint"
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted (tile, fingerprint) rows so that no tile spans two batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [values.to_numpy() for values in batch.columns]])
        complete_tiles, pending = np.hsplit(rows, find_run_starts(rows[0])[-1:])
        yield complete_tiles
    yield pending


def _find_verified_edges(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles, fingerprints in _rebatch_by_tile(batches):
        edges = [np.empty((2, 0), np.int64)]
        indices = np.arange(len(tiles))
        for offset in count(1):
            indices = indices[indices + offset < len(tiles)]
            indices = indices[tiles[indices] == tiles[indices + offset]]
            if not len(indices):
                break
            pairs = np.stack([fingerprints[indices], fingerprints[indices + offset]])
            edges.append(
                pairs[
                    :,
                    np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
                    <= max_distance,
                ]
            )
        yield _to_star_edges(np.hstack(edges))


def _merge_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [[values.to_numpy() for values in batch.columns] for batch in batches]
    if edges:
        yield _to_star_edges(np.hstack(edges))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce a (2, n) edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "component": nodes[roots][is_non_root]}
    )

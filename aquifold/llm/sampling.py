"""Bounded, deterministic sampling for model fitting."""

from __future__ import annotations

from collections import Counter
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.llm.batches import column, text_or_empty

MAX_LABELS = 500

_HASH_BITS = 48
_BUCKETS_PER_HALVING = 16
_NUM_BUCKETS = _HASH_BITS * _BUCKETS_PER_HALVING + 1


def bounded_sample(
    df: DataFrame,
    label: Column,
    key: Column,
    max_rows: int,
    size: Column | None = None,
    max_size: int = 0,
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows per non-null ``label``, with a total ``size`` of at most ``max_size``.

    Rows are hashed by ``key`` into buckets of geometrically decreasing size. Buckets are measured by shuffling only
    hashes, then selected greedily, largest first, if they still fit. The sample is therefore independent of partitioning,
    and a label within the limits is included in full. If none of a label's buckets fits, its smallest row is selected.
    """
    uniform = (F.pmod(F.xxhash64(key), F.lit(2**_HASH_BITS)) + 1) / 2**_HASH_BITS
    bucket = F.floor(-F.log2(uniform) * _BUCKETS_PER_HALVING)
    row_hash = F.xxhash64(*map(column, df.columns))
    label_hash = F.xxhash64(label)
    df = df.where(label.isNotNull())
    bucket_stats = (
        df.select(label_hash, bucket, row_hash, F.lit(0) if size is None else size)
        .toDF("label", "lot", "hash", "size")
        .distinct()
        .groupBy("label", "lot")
        .agg(F.count("*"), F.sum("size"), F.min(F.struct("size", "hash")))
        .orderBy("label", "lot")
        .limit(MAX_LABELS * _NUM_BUCKETS + 1)
        .collect()
    )
    if len({row.label for row in bucket_stats}) > MAX_LABELS:
        raise ValueError(f"cannot sample for more than {MAX_LABELS} different labels")

    selected_buckets = []
    min_row_by_label = {}
    rows_by_label = Counter()
    size_by_label = Counter()
    for label_id, bucket_id, row_count, bucket_size, min_row in bucket_stats:
        min_row_by_label[label_id] = min(
            min_row, min_row_by_label.get(label_id, min_row)
        )
        if (
            rows_by_label[label_id] + row_count <= max_rows
            and size_by_label[label_id] + bucket_size <= max_size
        ):
            rows_by_label[label_id] += row_count
            size_by_label[label_id] += bucket_size
            selected_buckets.append(label_id ^ bucket_id)
    fallback_hashes = [
        label_id ^ min_row.hash
        for label_id, min_row in min_row_by_label.items()
        if not rows_by_label[label_id]
    ]
    return df.where(
        label_hash.bitwiseXOR(bucket).isin(selected_buckets)
        | label_hash.bitwiseXOR(row_hash).isin(fallback_hashes)
    ).distinct()


def collect_labelled_texts(
    df: DataFrame, text: str, label: str, max_rows: int, max_bytes: int
) -> dict[Any, list[str]]:
    """Collect up to ``max_rows`` distinct, untruncated texts per label within ``max_bytes`` in total, but at least one.

    Rows with a null label or a null or empty text are skipped. Labels and texts are returned sorted.
    """
    texts_df = df.select(
        column(label).alias("label"), text_or_empty(text).alias("text")
    ).where("text != ''")
    sample_df = bounded_sample(
        texts_df,
        F.col("label"),
        F.col("text"),
        max_rows,
        F.octet_length("text"),
        max_bytes,
    )
    texts_by_label: dict[Any, set[str]] = {}
    for row in sample_df.toArrow().to_pylist():
        texts_by_label.setdefault(row["label"], set()).add(row["text"])
    return {
        label_value: sorted(texts_by_label[label_value])
        for label_value in sorted(texts_by_label)
    }

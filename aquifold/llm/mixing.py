"""Mix sources to target weights using systematic sampling.

Every document in a source has the same expected copy count: the source's target divided by its size. A running total
of these counts is computed per source and shifted by a random offset, and a document is emitted once for each integer
boundary its increment crosses. It therefore appears its expected number of times, rounded down or up. Documents are
sorted by size, which keeps the word count sampled from a source within one document of its target.

Planning shuffles only keys and sizes, and running totals are computed in parallel over range partitions, so no source
has to fit in one task. The totals use exact integer arithmetic, so results are deterministic for any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.llm.batches import column, text_or_empty
from aquifold.operators.joins import join_null_safe
from aquifold.operators.ranking import (
    with_row_number,
    running_total,
    running_total_by_range,
)
from aquifold.workspace import (
    broadcast_if_small,
    materialize_with_metric,
    materialize,
    target_partition_count,
)

# Scale factor for storing expected copy counts as fixed-point integers.
_FIXED_POINT_SCALE = 10**12
# Broadcast threshold for the plan (about 40 MB). Larger plans are joined to the texts with a sort-merge join.
_BROADCAST_ROWS = 250_000


def word_count(text: str = "text") -> Column:
    """Count the tokens separated by ASCII whitespace. Null counts as 0."""
    return F.regexp_count(text_or_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in ``docs``, sorted by code point with nulls last."""
    sources_df = docs.select(column(source).alias("source")).distinct()
    ranked_df = with_row_number(
        sources_df.selectExpr("source", "struct(source IS NULL, source) AS order"),
        "order",
        "rank",
    )
    weight = F.lit([float(weight) for weight in weights])[
        F.expr(f"int((rank - 1) % {len(weights)})")
    ]
    return ranked_df.select("source", weight.alias("weight"))


def add_source_targets(
    sources_df: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column computed from each source's ``source_size`` and ``weight``.

    ``budget`` times the total size is allocated in proportion to weight. Each target is capped at ``max_epochs``
    times its source's size, and the excess is redistributed among the other sources until none exceeds its cap.
    """
    sources_df, total_size = materialize_with_metric(
        materialize, sources_df, "coalesce(sum(source_size), 0)"
    )
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        capped_size, uncapped_weight = sources_df.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (
                next_scale := (budget * total_size - (capped_size or 0))
                / uncapped_weight
            )
            <= scale
        ):
            return sources_df.withColumn("target", F.least(cap, weight * scale))
        scale = next_scale


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``size`` in words, ``source_size``, ``target``, ``taken`` words, ``copies`` and source.

    ``weights`` has the columns source and weight; see :func:`add_source_targets` for how targets are computed. A null
    source forms its own group, and sources with no words or no positive weight are not sampled. Null and empty texts
    have size 0. Ties on size are broken by hash. Duplicate rows are sampled individually, like any other row. Texts
    are never truncated, other columns are not read, and empty input gives empty output.
    """
    return _sample_copies(
        docs,
        weights,
        _row_identity(key, source, text),
        word_count(text),
        budget,
        max_epochs,
        seed,
    ).select(
        F.col("identity.key").alias(key),
        "size",
        "source_size",
        "target",
        F.expr("size * copies AS taken"),
        "copies",
        F.col("source").alias(source),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated by its copy count from :func:`plan_mixture`.

    Among rows with the same key, source and text, a hash of the full row determines which get an extra copy.
    """
    identity = _row_identity(key, source, text)
    sampled_df = _sample_copies(
        docs, weights, identity, word_count(text), budget, max_epochs, seed
    )
    copy_aggs = F.expr("int(sum(copies) div count(*)) AS copies"), F.expr(
        "sum(copies) % count(*) AS left_over"
    )
    plan_df = (
        sampled_df.groupBy("identity").agg(*copy_aggs).where("copies + left_over > 0")
    )
    plan_df, (plan_count, num_with_remainder) = materialize_with_metric(
        materialize, plan_df, "array(count(*), count_if(left_over > 0))"
    )

    rows_df = docs.select(F.struct("*").alias("row"), identity.alias("identity"))
    rows_df = rows_df.join(
        (
            F.broadcast(plan_df)
            if plan_count <= _BROADCAST_ROWS
            else plan_df.hint("merge")
        ),
        "identity",
    )
    selected_df = rows_df.where("left_over = 0").select("row", "copies")
    if num_with_remainder:
        selected_df = selected_df.unionAll(
            _distribute_remainder(rows_df.where("left_over > 0"))
        )
    return selected_df.selectExpr("row", "explode(array_repeat(0, copies))").select(
        "row.*"
    )


def _distribute_remainder(duplicates_df: DataFrame) -> DataFrame:
    """Add one copy to the first ``left_over`` rows of each ``identity``. Large groups are numbered across tasks."""
    sort_key = "struct(xxhash64(to_json(row)), monotonically_increasing_id()) AS place"
    numbered_df = running_total(
        duplicates_df.selectExpr("*", sort_key, "1 AS one"),
        ["identity"],
        "place",
        "one",
    )
    return numbered_df.selectExpr(
        "row", "copies + int(running_total <= left_over) AS copies"
    )


def _row_identity(key: str, source: str, text: str) -> Column:
    return F.struct(
        column(key).alias("key"),
        column(source).alias("source"),
        F.xxhash64(column(text)).alias("text"),
    )


def _sample_copies(
    docs: DataFrame,
    weights: DataFrame,
    identity: Column,
    size: Column,
    budget: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Return each row's ``identity``, ``size`` and sampled ``copies``, with the size and target of its source."""
    # The serial number only breaks ties between otherwise identical rows, so it does not affect the result.
    rows_df = docs.select(
        identity.alias("identity"),
        size.alias("size"),
        F.monotonically_increasing_id().alias("serial"),
    )
    rows_df = materialize(rows_df).withColumn("source", F.col("identity.source"))
    sizes_df = rows_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.expr("double(sum(weight)) AS weight"))
    )
    targets_df = add_source_targets(
        join_null_safe(sizes_df, weights, ["source"], "left").fillna(0, "weight"),
        budget,
        max_epochs,
    )

    expected_df = join_null_safe(
        rows_df, broadcast_if_small(targets_df), ["source"]
    ).selectExpr(
        "*",
        f"cast(coalesce(try_divide(target, source_size), 0) * {_FIXED_POINT_SCALE} AS decimal(18, 0)) AS expected",
        f"struct(size, xxhash64({seed}, identity), identity, serial) AS place",
    )
    cumulative_df = running_total_by_range(
        expected_df,
        ["source"],
        "place",
        "expected",
        target_partition_count(docs.sparkSession),
    )
    shifted_total = (
        f"running_total + pmod(xxhash64({seed}, source), {_FIXED_POINT_SCALE})"
    )
    copies_expr = f"({shifted_total}) div {_FIXED_POINT_SCALE} - ({shifted_total} - expected) div {_FIXED_POINT_SCALE}"
    return cumulative_df.withColumn("copies", F.expr(f"int({copies_expr})"))

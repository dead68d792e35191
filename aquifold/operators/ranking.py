"""Exact ranks and running totals that avoid moving a large group or a whole table into a single partition."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquifold.operators.joins import join_null_safe
from aquifold.workspace import (
    BROADCAST_LIMIT,
    checkpoint,
    materialize_with_metric,
    materialize,
    target_partition_count,
)

ROWS_PER_TASK = 250_000


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int, sample_one_in: int = 1
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows of groups with at most ``max_rows`` rows and rows of larger groups (``None`` if none).

    Sizes can be estimated by sampling one in ``sample_one_in`` distinct rows, so most small groups are never shuffled.
    """
    sample_df = (
        df
        if sample_one_in == 1
        else df.where(F.pmod(F.xxhash64(*df.columns), sample_one_in) == 0)
    )
    group_sizes = sample_df.groupBy(*keys).agg(
        (F.count("*") * sample_one_in).alias("_rows")
    )
    large_group_keys, large_group_count = materialize_with_metric(
        checkpoint, group_sizes.where(f"_rows > {max_rows}").drop("_rows")
    )
    if not large_group_count:
        return df, None
    if large_group_count <= BROADCAST_LIMIT:
        large_group_keys = F.broadcast(large_group_keys)
    return join_null_safe(df, large_group_keys, keys, "left_anti"), join_null_safe(
        df, large_group_keys, keys, "left_semi"
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    weight: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``weight`` within each group, and ``group_total``.

    ``order_by`` must be unique within a group. Without ``keys``, the whole table is one group. Groups of up
    to ``rows_per_task`` rows use a plain window; larger ones are range-partitioned and summed in parallel.
    ``df`` is computed only once.
    """
    output_columns = [*df.columns, "running_total", "group_total"]
    if not keys:
        df = df.withColumn("_whole_table", F.lit(True))
        keys = ["_whole_table"]
    df, row_count = materialize_with_metric(materialize, df)
    small_groups_df, large_groups_df = (
        split_by_group_size(df, keys, rows_per_task)
        if row_count > rows_per_task
        else (df, None)
    )
    totals = _running_total_by_window(small_groups_df, keys, order_by, weight).select(
        *output_columns
    )
    if large_groups_df is None:
        return totals
    spark = df.sparkSession
    num_partitions = min(
        target_partition_count(spark),
        max(
            spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
        ),
    )
    return totals.unionByName(
        running_total_by_range(
            large_groups_df, keys, order_by, weight, num_partitions
        ).select(*output_columns)
    )


def _running_total_by_window(
    df: DataFrame, keys: Sequence[str], order_by: str, weight: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "running_total": F.sum(weight).over(cumulative_window),
            "group_total": F.sum(weight).over(full_window),
        }
    )


def running_total_by_range(
    df: DataFrame, keys: Sequence[str], order_by: str, weight: str, num_partitions: int
) -> DataFrame:
    """Compute :func:`running_total` over ``num_partitions`` range partitions, regardless of group size.

    Rows are summed within each partition, then offset by the total of earlier partitions: one offset per partition and group.
    """
    partitioned_df = df.repartitionByRange(num_partitions, *keys, order_by)
    # Range boundaries are sampled, so materialize the partition ids to keep them consistent across both uses below.
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    range_keys = [*keys, "_range"]
    range_weights = partitioned_df.groupBy(*range_keys).agg(
        F.sum(weight).alias("_weight")
    )
    offsets = _running_total_by_window(
        range_weights, keys, "_range", "_weight"
    ).selectExpr(*range_keys, "running_total - _weight AS _before", "group_total")
    local_totals = _running_total_by_window(
        partitioned_df.repartitionById(num_partitions, "_range"),
        range_keys,
        order_by,
        weight,
    ).drop("group_total")
    return join_null_safe(local_totals, offsets, range_keys).withColumn(
        "running_total", F.expr("running_total + _before")
    )


def with_row_number(df: DataFrame, order_by: str, output_column: str) -> DataFrame:
    """Add a global row number starting at 1, ordered by the unique column ``order_by``."""
    numbered_df = running_total(df.withColumn("_one", F.lit(1)), [], order_by, "_one")
    return numbered_df.select(*df.columns, F.col("running_total").alias(output_column))


def batch_codes(
    df: DataFrame, code_column: str, batch_size: int, sep: str = ","
) -> DataFrame:
    """Split the sorted distinct codes into batches of ``batch_size``, each concatenated into a delimited string."""
    return (
        with_row_number(
            df.select(code_column).dropna().distinct(), code_column, "position"
        )
        .groupBy(F.expr(f"(position - 1) div {batch_size} + 1 AS batch_no"))
        .agg(
            F.count("*").cast("int").alias("code_count"),
            F.array_join(F.sort_array(F.collect_list(code_column)), sep).alias("codes"),
        )
    )


def top_n_with_ties(
    df: DataFrame, order_by: str, n: int = 10, rank: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows by descending ``order_by``, including ties at the cutoff, with a ``rank`` column.

    A row's rank is the first position of its value among the ``n`` largest, which avoids a global sort.
    """
    top_df = df.select(order_by).orderBy(F.desc(order_by)).limit(n)
    top_values = top_df.agg(F.sort_array(F.collect_list(order_by), asc=False)).scalar()
    return df.withColumn(
        rank, F.array_position(top_values, F.col(order_by)).cast("int")
    ).where(F.col(rank) > 0)

"""Joins between facts, dimensions and thresholds.

Tables are broadcast only when small enough, and are shuffled otherwise. The shuffle joins are written so that
adaptive query execution (AQE) can split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.functions.arguments import quote_identifier, sql_literal
from aquifold.workspace import (
    broadcast_dimension,
    checkpoint,
    materialize_with_metric,
    target_partition_count,
)

PAIRS_PER_SALT_BUCKET = 100_000


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    on: Mapping[str, str],
    *columns: str,
    how: str = "left",
) -> DataFrame:
    """Add ``columns``, SQL expressions over ``dimension``; ``on`` maps join keys in ``df`` to those in ``dimension``."""
    key_aliases = {left_key: f"_key_{i}" for i, left_key in enumerate(on)}
    lookup_df = dimension.selectExpr(
        *(
            f"{quote_identifier(on[left_key])} AS {alias}"
            for left_key, alias in key_aliases.items()
        ),
        *columns,
    )
    condition = " AND ".join(
        f"{quote_identifier(left_key)} = {alias}"
        for left_key, alias in key_aliases.items()
    )
    return df.join(lookup_df, F.expr(condition), how).drop(*key_aliases.values())


def join_null_safe(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal.

    Also use this to join rows to their own aggregate: it forces a new shuffle of the aggregate, which
    Spark requires before it can split a skewed key across tasks.
    """
    key_aliases = {name: f"_key_{i}" for i, name in enumerate(on)}
    condition = " AND ".join(
        f"{quote_identifier(name)} <=> {alias}" for name, alias in key_aliases.items()
    )
    return df.join(other.withColumnsRenamed(key_aliases), F.expr(condition), how).drop(
        *key_aliases.values()
    )


def join_natural(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Left-join each table in turn on all the column names it shares with the result so far."""
    for other in others:
        common_columns = [name for name in df.columns if name in other.columns]
        if not common_columns:
            raise ValueError(f"no column in common with {other.columns}")
        df = join_null_safe(df, other, common_columns, "left")
    return df


def anti_join_null_safe(
    df: DataFrame, other: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not occur in ``other``, treating null keys as equal."""
    return join_null_safe(df, other.select(*on).distinct(), on, "left_anti")


def semi_join_null_safe(
    df: DataFrame, other: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in ``other``, treating null keys as equal."""
    return join_null_safe(df, other.select(*on).distinct(), on, "left_semi")


def flag_membership(
    df: DataFrame, members: DataFrame, on: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a non-null boolean ``flag_column`` indicating whether the row's key occurs in ``members``."""
    flagged_keys = members.select(*on, F.lit(True).alias(flag_column)).distinct()
    return join_null_safe(df, flagged_keys, on, "left").withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def left_join_skewed(
    parents: DataFrame, children: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join ``parents`` to ``children`` when ``children`` may be heavily skewed on the join key.

    Spark cannot split the right side of a left join, but it can split either side of an inner join, so
    matched and unmatched parents are computed separately.
    """
    unmatched_parents = parents.join(
        children.select(*on).distinct(), list(on), "left_anti"
    )
    return parents.join(children, list(on)).unionByName(
        unmatched_parents, allowMissingColumns=True
    )


def join_salted(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    pairs_per_lane: int = PAIRS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run a null-safe inner or left many-to-many join, salting skewed keys to spread their output across tasks.

    AQE detects skew from input sizes, so it misses keys with a large join output. This function counts the output
    rows per key first, so both sides should be materialized. A skewed key gets about one salt bucket per
    ``pairs_per_lane`` output rows: each row of ``df`` is hashed to one bucket, and ``other`` is replicated to all.
    """
    num_partitions = target_partition_count(df.sparkSession)
    tagged_keys = df.selectExpr(*on, "1 AS _ours").unionByName(
        other.selectExpr(*on, "0 AS _ours")
    )
    pair_count_sql = "double(sum(_ours)) * greatest(sum(1 - _ours), 1)"
    salt_bucket_count = F.expr(
        f"int(least(ceil({pair_count_sql} / {pairs_per_lane}), {num_partitions})) AS _lanes"
    )
    skewed_keys, skewed_key_count = materialize_with_metric(
        checkpoint, tagged_keys.groupBy(*on).agg(salt_bucket_count).where("_lanes > 1")
    )
    if not skewed_key_count:
        return join_null_safe(df, other, on, how)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_bucket_count = join_null_safe(side, skewed_keys, on, "left").fillna(
            1, ["_lanes"]
        )
        return with_bucket_count.withColumn("_lane", salt).drop("_lanes")

    left_df = add_salt(
        df, F.pmod(F.hash(*map(quote_identifier, df.columns)), F.col("_lanes"))
    )
    right_df = add_salt(other, F.expr("explode(sequence(0, _lanes - 1))"))
    salted_key = F.struct(*on, "_lane")
    left_df = left_df.withColumn("_lane", salted_key).repartition(
        num_partitions, "_lane"
    )
    right_df = (
        right_df.withColumn("_lane", salted_key)
        .drop(*on)
        .repartition(num_partitions, "_lane")
    )
    return left_df.join(right_df, "_lane", how).drop("_lane")


def join_previous_period(
    df: DataFrame, history: DataFrame, keys: Sequence[str], period: str, value: str
) -> DataFrame:
    """Left-join each row to all ``history`` rows of the preceding period, adding ``previous_<value>``.

    Unlike ``lag``, this does not fall back to an older period when the preceding one is missing.
    """
    previous_df = history.select(
        *keys,
        (F.col(period) + 1).alias(period),
        F.col(value).alias(f"previous_{value}"),
    )
    return join_salted(df, previous_df, [*keys, period], "left")


def get_code_list(codes: DataFrame, list_name: str) -> DataFrame:
    """Return one code list from the shared code table, for use as a small dimension in a join."""
    return broadcast_dimension(codes).where(f"liste = {sql_literal(list_name)}")


def resolve_surrogate_keys(
    df: DataFrame, codes: DataFrame, dimensions: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add surrogate keys; ``dimensions`` maps each id column to its (code list, code column).

    Rows with a null or unknown code are kept and get a null id.
    """
    for id_column, (list_name, code_column) in dimensions.items():
        df = join_dimension(
            df,
            get_code_list(codes, list_name),
            {code_column: "code"},
            f"ref_id AS {id_column}",
        )
    return df


def resolve_constant_ids(
    codes: DataFrame, constants: Mapping[str, tuple[str, str]]
) -> dict[str, Column]:
    """Look up ids that are constant across all facts by (code list, code), as a mapping for ``withColumns``.

    The scalar subqueries share their input, so Spark merges them into one.
    """
    return {
        id_column: codes.selectExpr(
            f"max(ref_id) FILTER (WHERE liste = {sql_literal(list_name)} AND code = {sql_literal(code)})"
        ).scalar()
        for id_column, (list_name, code) in constants.items()
    }


def classify_by_range(
    df: DataFrame, bands: DataFrame, key: str, value: str
) -> DataFrame:
    """Join each row to the bands with the same ``key`` where ``lower_bound <= value < upper_bound``."""
    return df.join(bands, key).where(
        f"lower_bound <= {quote_identifier(value)} AND {quote_identifier(value)} < upper_bound"
    )


def classify_by_band(df: DataFrame, bands: DataFrame, value: str) -> DataFrame:
    """Match each row to the bands where ``lower_bound < value <= upper_bound``, using the same bands for all rows.

    The bands table is small, so it is passed to the tasks as a single array, which avoids a join.
    """
    band_array = bands.agg(F.collect_list(F.struct(*bands.columns))).scalar()
    in_band_sql = f"band.lower_bound < {quote_identifier(value)} AND {quote_identifier(value)} <= band.upper_bound"
    with_bands = df.withColumn("_bands", band_array)
    return with_bands.selectExpr(
        *map(quote_identifier, df.columns),
        f"inline(filter(_bands, band -> {in_band_sql}))",
    )

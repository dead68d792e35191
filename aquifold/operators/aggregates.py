"""Aggregations. All use map-side partial aggregation, so a hot key shuffles only one row per task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.functions.arguments import ColumnOrName, as_column, quote_identifier
from aquifold.operators.bloom import DEFAULT_NUM_BLOCKS, BloomFilter
from aquifold.operators.joins import join_null_safe
from aquifold.workspace import checkpoint


def strict(aggregate: Callable[[Column], Column], value: ColumnOrName) -> Column:
    """Apply ``aggregate`` to ``value``, returning null if any input is null to avoid reporting a partial result."""
    value = as_column(value)
    return F.when(F.bool_and(value.isNotNull()), aggregate(value))


def count_distinct_with_nulls(*columns: ColumnOrName) -> Column:
    """Return the exact count of distinct values or combinations, treating null as a value."""
    return F.count_distinct(F.struct(*columns))


def count_distinct_where(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Return the exact count of distinct non-null values in the rows that satisfy ``condition``."""
    return F.count_distinct(F.when(as_column(condition), as_column(value)))


def estimate_distinct(column: str) -> Column:
    """Estimate the count of distinct non-null values: exact up to 16,384, with a 0.8% standard error above that.

    A theta sketch retains the smallest hashes, so the result is unaffected by row order and duplicates.
    Values are hashed first because the sketch ignores empty strings.
    """
    hash_expr = (
        f"nvl2({quote_identifier(column)}, xxhash64({quote_identifier(column)}), NULL)"
    )
    return F.expr(f"theta_sketch_estimate(theta_sketch_agg({hash_expr}, 14))")


def collapse_duplicates(
    df: DataFrame, measure: str, aggregate: Callable[[Column], Column]
) -> DataFrame:
    """Merge rows that differ only in ``measure``. The aggregated measure is null if any of its inputs is null."""
    group_cols = [name for name in df.columns if name != measure]
    return df.groupBy(*group_cols).agg(strict(aggregate, measure).alias(measure))


def _select_one_per_key(
    df: DataFrame, keys: Sequence[str], agg_func: str, order: Sequence[str]
) -> DataFrame:
    """Select one row per key by comparing structs of ``order`` then the other columns, so ties are stable on retry."""
    other_cols = [
        quote_identifier(name)
        for name in df.columns
        if name not in keys and quote_identifier(name) not in order
    ]
    selected = df.groupBy(*keys).agg(
        F.expr(f"{agg_func}(struct({', '.join([*order, *other_cols])})) AS _row")
    )
    return selected.selectExpr(
        *(
            quote_identifier(name) if name in keys else f"_row.{quote_identifier(name)}"
            for name in df.columns
        )
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key in ascending ``order``, with nulls sorted last."""
    sort_exprs = [
        expr
        for name in order
        for expr in (f"{quote_identifier(name)} IS NULL", quote_identifier(name))
    ]
    return _select_one_per_key(df, keys, "min", sort_exprs)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key in ascending ``order``, with nulls sorted first."""
    return _select_one_per_key(
        df, keys, "max", [quote_identifier(name) for name in order]
    )


def build_duplicate_filter(
    df: DataFrame, keys: Sequence[str], blocks: int = DEFAULT_NUM_BLOCKS
) -> BloomFilter:
    """Build a Bloom filter of the ``keys`` hashes that occur in more than one row."""
    counts = df.groupBy(F.xxhash64(*map(quote_identifier, keys)).alias("_hash")).count()
    return BloomFilter.of(counts.where("count > 1"), "_hash", blocks)


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    blocks: int = DEFAULT_NUM_BLOCKS,
    *,
    telling: Sequence[str] = (),
    written_by: str | None = None,
    repeated: BloomFilter | None = None,
) -> DataFrame:
    """Keep the row with the smallest ``order_col`` per key. Optimised for wide rows with few duplicates.

    Only key hashes are shuffled to find duplicates, which go into a Bloom filter of at most ``blocks`` rows. Rows that
    miss the filter are unique and skip the shuffle. The remaining candidates are compared on their full keys, so a
    hash collision costs time but never drops a row. ``df`` is scanned three times. If the duplicate hashes exceed the
    filter's capacity, this falls back to a single shuffle of all rows.

    Set ``telling`` to a high-cardinality subset of the keys to hash only those columns. Set ``written_by`` to the
    output's partition column to rebalance the candidates by it; otherwise each of their tasks would write small files.
    Pass a result of :func:`build_duplicate_filter` as ``repeated`` to skip the first scan. A filter built on a whole
    table can be reused for any subset of it.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*map(quote_identifier, telling or keys)))
    repeated = repeated or build_duplicate_filter(df, telling or keys, blocks)
    if not repeated.hashes:
        return df
    if repeated.is_overfull:
        return first_per_key(df, keys, [order_col])
    probed = repeated.probe(hashed, "_hash", "_is_suspect")
    unique, candidates = (
        probed.where(F.col("_is_suspect") == flag).drop("_is_suspect")
        for flag in (False, True)
    )
    # Put the hash first so that sorting the candidates rarely needs to compare the full keys.
    deduped = first_per_key(candidates, ["_hash", *keys], [order_col])
    return unique.unionByName(
        checkpoint(deduped.hint("rebalance", written_by) if written_by else deduped)
    ).drop("_hash")


def aggregate_by_season(
    df: DataFrame,
    keys: Sequence[str],
    month: str,
    value: str,
    seasons: Mapping[str, Sequence[int]],
) -> DataFrame:
    """Compute ``count``, ``total``, ``max`` and ``mean`` per key and ``season``. Seasons may overlap."""
    season_labels = [
        F.when(F.col(month).isin(*months), name) for name, months in seasons.items()
    ]
    return (
        df.withColumn("season", F.explode(F.array(*season_labels)))
        .where("season IS NOT NULL")
        .groupBy(*keys, "season")
        .agg(
            F.count(value).alias("count"),
            F.sum(value).alias("total"),
            F.max(value).alias("max"),
            F.avg(value).alias("mean"),
        )
    )


def mean_per_year(
    df: DataFrame, keys: Sequence[str], year: str, value: str
) -> DataFrame:
    """Compute the number of ``years`` with rows, the overall ``total`` and the ``mean`` yearly total per key."""
    yearly = df.groupBy(*keys, year).agg(F.sum(value).alias("total"))
    return yearly.groupBy(*keys).agg(
        F.count("*").cast("int").alias("years"),
        F.sum("total").alias("total"),
        F.avg("total").alias("mean"),
    )


def monthly_normals(
    df: DataFrame, keys: Sequence[str], day: str, value: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the minimum, maximum, mean and any ``extra_aggs`` per key and calendar ``month`` across all years."""
    return df.groupBy(*keys, F.month(day).alias("month")).agg(
        *extra_aggs,
        F.min(value).alias("normal_min"),
        F.max(value).alias("normal_max"),
        F.avg(value).alias("normal_mean"),
    )


def histogram(
    df: DataFrame,
    range_keys: Sequence[str],
    keys: Sequence[str],
    value: str,
    bins: int = 30,
) -> DataFrame:
    """Count values in equal-width bins, grouped by ``range_keys`` and ``keys``.

    Bins span the full value range of each ``range_keys`` group, so histograms within a group are comparable. The
    maximum value falls in the last bin, and empty bins are omitted.
    """
    values = df.select(*range_keys, *keys, F.col(value).alias("value")).where(
        "value IS NOT NULL"
    )
    counts = checkpoint(values.groupBy(*values.columns).count())
    ranges = counts.groupBy(*range_keys).agg(
        F.expr("min(value) AS low"), F.expr("max(value) - min(value) AS span")
    )
    bin_index = F.expr(
        f"cast(IF(span = 0, 0, least(floor((value - low) / span * {bins}), {bins - 1})) AS int)"
    )
    return (
        join_null_safe(counts, ranges, range_keys)
        .groupBy(*range_keys, *keys, "low", "span", bin_index.alias("bin"))
        .agg(F.sum("count").alias("results"))
        .selectExpr(
            *range_keys,
            *keys,
            "bin",
            f"low + bin * span / {bins} AS bin_start",
            f"low + (bin + 1) * span / {bins} AS bin_end",
            "results",
        )
    )

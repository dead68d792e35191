"""Table unions, diffs and checksums."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.functions.arguments import quote_identifier
from aquifold.operators.bloom import BloomFilter
from aquifold.workspace import (
    checkpoint,
    materialize_with_metric,
    target_partition_count,
)

DIGEST_BUCKETS = 2**16
# With up to this many rows in mismatched buckets, shuffling them is cheaper than another scan of both tables.
FEW_ROWS = 200_000

_HASHES_PER_TASK = 1_000_000


def union_all(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_distinct(*tables: DataFrame) -> DataFrame:
    """Union tables that have the same columns, in any order, and deduplicate the result."""
    return reduce(lambda acc, df: acc.unionByName(df), tables).distinct()


def require_same_schema(
    expected: list[tuple[str, str]], actual: list[tuple[str, str]]
) -> None:
    """Raise ``ValueError`` unless two ``dtypes`` lists have the same names and types, in any order."""
    mismatched_fields = set(expected) ^ set(actual)
    if mismatched_fields:
        raise ValueError(
            f"the tables differ in columns or types: {sorted(mismatched_fields)}"
        )


def diff_tables(
    stored: DataFrame,
    fresh: DataFrame,
    *,
    distinct_fresh: bool = False,
    buckets: int = DIGEST_BUCKETS,
    suspects: int | None = None,
) -> DataFrame:
    """Return the rows of :func:`count_copies` whose two counts differ; optimized for mostly identical tables.

    Rows are hashed into ``buckets``, and a bucket's digest is the sum of its row hashes, using 96 bits of each. The sums
    are aggregated map-side and are sensitive to duplicates. Only rows in buckets with mismatched digests are then
    rescanned and shuffled; for identical tables, none are. ``distinct_fresh`` also shuffles the hashes of ``fresh``.

    In large tables, even a small fraction of differing rows affects every bucket. In that case only the row hashes of those
    buckets are shuffled, and a Bloom filter of the hashes that do not cancel out selects the rows to compare in full.

    If the tables were prefiltered with :func:`compare_groups`, pass their combined remaining row count as
    ``suspects``. Their digests are already known to differ and are not recomputed.
    """
    require_same_schema(stored.dtypes, fresh.dtypes)
    row_hash = F.expr(_row_hash_sql(stored, 1))
    signed = _union_signed_hashes(stored, fresh, distinct_fresh=distinct_fresh)
    mismatched_buckets = None
    if suspects is None:
        signed = signed.withColumn("_bucket", F.pmod("first", F.lit(buckets)))
        digests = _aggregate_digests(signed, ["_bucket"]).where("NOT agrees")
        mismatched_buckets, suspects = materialize_with_metric(
            checkpoint, digests, "coalesce(sum(stored_rows + fresh_rows), 0)"
        )
        mismatched_buckets = F.broadcast(mismatched_buckets.select("_bucket"))
        signed = signed.join(mismatched_buckets, "_bucket", "left_semi")
    mismatch_filter = (
        _build_mismatch_filter(signed, suspects) if suspects > FEW_ROWS else None
    )

    def filter_candidates(df: DataFrame) -> DataFrame:
        if mismatch_filter:
            return mismatch_filter.passing(df, row_hash)
        if not suspects:
            return df.limit(0)
        in_bucket = F.pmod(row_hash, F.lit(buckets)) == F.col("_bucket")
        return (
            df
            if mismatched_buckets is None
            else df.join(mismatched_buckets, in_bucket, "left_semi")
        )

    counts = count_copies(
        filter_candidates(stored),
        filter_candidates(fresh),
        distinct_fresh=distinct_fresh,
    )
    return counts.where("stored_copies <> fresh_copies")


def compare_groups(
    stored: DataFrame, fresh: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``stored_rows``, ``fresh_rows`` and whether the digests match (``agrees``) per key, in one pass."""
    require_same_schema(stored.dtypes, fresh.dtypes)
    return _aggregate_digests(_union_signed_hashes(stored, fresh, keys), keys)


def _union_signed_hashes(
    stored: DataFrame,
    fresh: DataFrame,
    keys: Sequence[str] = (),
    *,
    distinct_fresh: bool = False,
) -> DataFrame:
    """Return the ``keys`` and two hashes of each row, with ``sign`` 1 for ``stored`` and -1 for ``fresh``."""
    hash_exprs = (
        f"{_row_hash_sql(stored, 1)} AS first",
        f"{_row_hash_sql(stored, 2)} AS second",
    )
    stored_hashes, fresh_hashes = (
        df.selectExpr(*map(quote_identifier, keys), *hash_exprs)
        for df in (stored, fresh)
    )
    fresh_hashes = fresh_hashes.distinct() if distinct_fresh else fresh_hashes
    return stored_hashes.selectExpr("*", "1L AS sign").unionByName(
        fresh_hashes.selectExpr("*", "-1L AS sign")
    )


def _aggregate_digests(signed: DataFrame, keys: Sequence[str]) -> DataFrame:
    # try_sum returns null on overflow, which counts as a mismatch, so those rows are still compared.
    hash_parts = (
        "shiftright(first, 32)",
        "shiftright(second, 32)",
        "shiftright(shiftleft(second, 32), 32)",
    )
    sums_match_sql = " AND ".join(
        f"try_sum(sign * {part}) <=> 0" for part in hash_parts
    )
    return signed.groupBy(*map(quote_identifier, keys)).agg(
        F.expr("count_if(sign > 0) AS stored_rows"),
        F.expr("count_if(sign < 0) AS fresh_rows"),
        F.expr(
            f"count_if(sign > 0) = count_if(sign < 0) AND {sums_match_sql} AS agrees"
        ),
    )


def _build_mismatch_filter(signed: DataFrame, rows: int) -> BloomFilter:
    """Build a Bloom filter of the ``first`` hashes of rows whose signs do not sum to zero."""
    # Matching rows come from different tables, so partial aggregation before the shuffle would only fill memory and spill.
    num_partitions = max(
        target_partition_count(signed.sparkSession), math.ceil(rows / _HASHES_PER_TASK)
    )
    net_counts = (
        signed.repartition(num_partitions, "first")
        .groupBy("first", "second")
        .agg(F.sum("sign").alias("balance"))
    )
    return BloomFilter.of(net_counts.where("balance <> 0"), "first")


def _row_hash_sql(df: DataFrame, seed: int) -> str:
    """Build SQL that hashes all columns, with nested types as JSON. Spark's hash skips nulls, so null flags are added."""
    values = (
        f"to_json({quote_identifier(name)})" if "<" in dtype else quote_identifier(name)
        for name, dtype in sorted(df.dtypes)
    )
    return f"xxhash64({seed}, {', '.join(f'{value}, {value} IS NULL' for value in values)})"


def count_copies(
    stored: DataFrame, fresh: DataFrame, *, distinct_fresh: bool = False
) -> DataFrame:
    """Count each distinct row's occurrences as ``stored_copies`` and ``fresh_copies``, using a single shuffle.

    With ``distinct_fresh``, duplicate rows in ``fresh`` count once, as they would after a deduplicating load.
    """
    require_same_schema(stored.dtypes, fresh.dtypes)
    combined_df = stored.withColumn("_fresh", F.lit(0)).unionByName(
        fresh.withColumn("_fresh", F.lit(1))
    )
    fresh_copies = F.max("_fresh").cast("bigint") if distinct_fresh else F.sum("_fresh")
    count_exprs = F.expr("sum(1 - _fresh) AS stored_copies"), fresh_copies.alias(
        "fresh_copies"
    )
    return combined_df.groupBy(*map(quote_identifier, stored.columns)).agg(*count_exprs)


def checksum(df: DataFrame) -> Column:
    """Return an order-independent checksum aggregate for comparing deduplicated tables without shuffling their rows.

    The checksum is the row count and the XOR of all row hashes. Spark's hash skips nulls, so each value is
    followed by a null flag.
    """
    hash_args_sql = ", ".join(
        f"{quote_identifier(name)}, {quote_identifier(name)} IS NULL"
        for name in sorted(df.columns)
    )
    return F.expr(f"array(count(*), bit_xor(xxhash64({hash_args_sql}))) AS checksum")

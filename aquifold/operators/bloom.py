"""A Bloom filter stored as a small DataFrame, built with an aggregation and probed with a broadcast join.

This is a split-block filter (Putze et al., *Cache-, Hash- and Space-Efficient Bloom Filters*, 2007). A 64-bit hash
selects one block (a row of eight words) and one bit in each word. Only non-empty blocks are stored, so the table is
tiny when there are few hashes and never exceeds ``blocks`` rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.workspace import checkpoint, materialize_with_metric

# At capacity, a filter of this size holds 33 million hashes and takes about 50 MB to broadcast.
DEFAULT_NUM_BLOCKS = 2**19
# The false positive rate at this load is about 3%.
HASHES_PER_BLOCK = 64

_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]
_BIT_MASK_EXPRS = [
    f"shiftleft(1L, int(shiftright(_mixed, {6 * i}) & 63))"
    for i in range(len(_WORD_COLUMNS))
]


@dataclass(frozen=True)
class BloomFilter:
    table: DataFrame
    blocks: int
    hashes: int

    @staticmethod
    def of(
        df: DataFrame, hash_col: str, blocks: int = DEFAULT_NUM_BLOCKS
    ) -> BloomFilter:
        """Build a filter from the distinct 64-bit hashes in ``hash_col``."""
        word_aggs = (
            F.expr(f"bit_or({mask}) AS {word}")
            for word, mask in zip(_WORD_COLUMNS, _BIT_MASK_EXPRS)
        )
        table = (
            _with_block_and_hash(df, hash_col, blocks)
            .groupBy("_block")
            .agg(F.count("*").alias("_hashes"), *word_aggs)
        )
        table, hash_count = materialize_with_metric(
            checkpoint, table, "coalesce(sum(_hashes), 0)"
        )
        return BloomFilter(table.drop("_hashes"), blocks, hash_count)

    @property
    def is_overfull(self) -> bool:
        """Whether the filter is over capacity, making its false positive rate too high to be worth probing."""
        return self.hashes > self.blocks * HASHES_PER_BLOCK

    def probe(self, df: DataFrame, hash_col: str, flag_col: str) -> DataFrame:
        """Add ``flag_col`` without a shuffle. It is true for every hash in the filter and for a few false positives."""
        has_all_bits = " AND ".join(
            f"({word} & {mask}) <> 0"
            for word, mask in zip(_WORD_COLUMNS, _BIT_MASK_EXPRS)
        )
        joined = _with_block_and_hash(df, hash_col, self.blocks).join(
            F.broadcast(self.table), "_block", "left"
        )
        return joined.withColumn(flag_col, F.expr(f"({has_all_bits}) IS TRUE")).drop(
            "_block", "_mixed", *_WORD_COLUMNS
        )

    def passing(self, df: DataFrame, hash_expr: Column) -> DataFrame:
        """Return the rows whose hash is in the filter, plus a few false positives."""
        probed = self.probe(df.withColumn("_hash", hash_expr), "_hash", "_passes")
        return probed.where("_passes").drop("_hash", "_passes")


def _with_block_and_hash(df: DataFrame, hash_col: str, blocks: int) -> DataFrame:
    return df.withColumns(
        {"_block": F.pmod(hash_col, F.lit(blocks)), "_mixed": F.xxhash64(hash_col)}
    )

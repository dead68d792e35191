"""Check that hash- and sketch-based operators match naive implementations despite collisions or sketch error."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aquifold.operators import sets
from aquifold.operators.aggregates import deduplicate_by_key
from aquifold.operators.bloom import DEFAULT_NUM_BLOCKS, HASHES_PER_BLOCK, BloomFilter
from aquifold.operators.quantiles import (
    QUARTILES,
    quartile_columns,
    rank_near_quantiles,
)
from tests.comparison import assert_rows_equal

PAIRS_SCHEMA = "a string, b string"


def test_bloom_filter_at_capacity_has_no_false_negatives_and_few_false_positives(spark):
    numbers_df = spark.range(100_000).withColumn("hashed", F.xxhash64("id"))
    bloom = BloomFilter.of(
        numbers_df.where(F.col("id") < 100 * HASHES_PER_BLOCK), "hashed", blocks=100
    )
    by_membership = bloom.probe(numbers_df, "hashed", "passes").groupBy(
        F.col("id") < bloom.hashes
    )
    hit_rates = dict(by_membership.agg(F.expr("avg(int(passes))")).collect())
    assert hit_rates[True] == 1 and 0.01 < hit_rates[False] < 0.04
    assert bloom.table.count() == 100 and not bloom.is_overfull


@pytest.mark.parametrize(
    ("blocks", "shuffles"), [(DEFAULT_NUM_BLOCKS, 0), (8, 0), (1, 1)]
)
def test_removes_duplicates_at_any_bloom_filter_load(frame, capsys, blocks, shuffles):
    rng = Random(0)
    # The first two keys differ, but have the same hash.
    keys = [("x", None), (None, "x"), *[("hot", None)] * 2000]
    keys += [(str(rng.randrange(20_000)), "") for _ in range(4000)]
    rows = [
        (*key, number, f"line {number}")
        for key, number in zip(keys, rng.sample(range(10**6), len(keys)))
    ]
    deduplicated_df = deduplicate_by_key(
        frame(f"{PAIRS_SCHEMA}, number int, text string", rows),
        ["a", "b"],
        "number",
        blocks,
    )
    deduplicated_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == shuffles
    assert_rows_equal(
        deduplicated_df,
        {row[:2]: row for row in sorted(rows, key=lambda row: -row[2])}.values(),
    )


@pytest.mark.parametrize(
    ("buckets", "distinct_fresh"), [(1, False), (64, False), (1, True), (64, True)]
)
def test_diff_matches_multiset_comparison(frame, buckets, distinct_fresh):
    shared = [(str(number), None) for number in range(500)] + [("twice", "")] * 2
    stored = [*shared, *[("gone", "")] * 2, ("x", None)]
    fresh = [*shared, ("7", None), (None, "x"), ("", "new")]
    stored_counts = Counter(stored)
    fresh_counts = Counter(set(fresh) if distinct_fresh else fresh)
    diff_df = sets.diff_tables(
        frame(PAIRS_SCHEMA, stored),
        frame(PAIRS_SCHEMA, fresh),
        distinct_fresh=distinct_fresh,
        buckets=buckets,
    )
    assert_rows_equal(
        diff_df,
        [
            (*row, stored_counts[row], fresh_counts[row])
            for row in stored_counts | fresh_counts
            if stored_counts[row] != fresh_counts[row]
        ],
    )


def test_diff_detects_null_position_in_nested_values(frame):
    stored_df = frame("v array<int>", [([1, None],)])
    fresh_df = frame("v array<int>", [([None, 1],)])
    assert sets.diff_tables(stored_df, fresh_df, buckets=1).count() == 2


def test_diff_compares_full_rows_only_in_mismatched_buckets(spark, monkeypatch):
    compared_counts = []
    count_copies = sets.count_copies

    def count_copies_spy(stored, fresh, **options):
        compared_counts.append(stored.count() + fresh.count())
        return count_copies(stored, fresh, **options)

    monkeypatch.setattr(sets, "count_copies", count_copies_spy)
    df = spark.range(100_000).selectExpr("id", "'text' AS text")
    assert sets.diff_tables(df, df.select("text", "id").repartition(3)).isEmpty()
    assert_rows_equal(sets.diff_tables(df, df.where("id <> 5")), [(5, "text", 1, 0)])
    assert compared_counts[0] == 0 < compared_counts[1] < 20


@pytest.mark.parametrize("distinct_fresh", [False, True])
def test_diff_compares_few_full_rows_even_when_every_bucket_differs(
    spark, monkeypatch, distinct_fresh
):
    compared_counts = []
    count_copies = sets.count_copies

    def count_copies_spy(stored, fresh, **options):
        compared_counts.append(stored.count() + fresh.count())
        return count_copies(stored, fresh, **options)

    monkeypatch.setattr(sets, "count_copies", count_copies_spy)
    stored_df = spark.range(150_000).selectExpr(
        "id", "IF(id % 3 = 0, NULL, 'text') AS text"
    )
    fresh_df = stored_df.where("id % 100 > 0").union(stored_df.where("id = 3"))
    expected = [
        (number, "text" if number % 3 else None, 1, 0)
        for number in range(0, 150_000, 100)
    ]
    diff_df = sets.diff_tables(
        stored_df, fresh_df, distinct_fresh=distinct_fresh, buckets=16
    )
    assert_rows_equal(
        diff_df, expected if distinct_fresh else [*expected, (3, None, 1, 2)]
    )
    assert compared_counts[0] < 2_000


@pytest.mark.parametrize(
    ("sketch", "most_rows"), [({}, 100), ({"accuracy": 5, "margin": 0.002}, 20_100)]
)
def test_quartiles_are_exact_even_with_inaccurate_sketch(frame, sketch, most_rows):
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.lognormal(size=20_002),
        "tied": rng.integers(4, size=999),
        "one": [7],
        None: [1, 2],
    }
    values_df = frame(
        "k string, v double",
        [(key, float(value)) for key, group in groups.items() for value in group],
    )
    ranked_df = rank_near_quantiles(
        values_df, ["k"], "v", list(QUARTILES.values()), **sketch
    )
    expected = [
        (key, *np.quantile(group, list(QUARTILES.values())).tolist())
        for key, group in groups.items()
    ]
    assert_rows_equal(ranked_df.groupBy("k").agg(*quartile_columns()), expected)
    assert ranked_df.count() < most_rows

"""Tests for reconciling stored analyses with a fresh load by site and year. All rows are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from aquifold.operators import sets
from aquifold.operators.bloom import BloomFilter
from aquifold.plans.chemistry.analyses import reconcile
from tests.comparison import assert_rows_equal

# Maps (year, site) to (stored labels, fresh labels).
GROUPS = {
    (2018, "equal"): (["a", "a", None], [None, "a", "a"]),
    (2019, "changed"): (["a", None], ["a", ""]),
    (2019, "repeated"): (["a", "a", "a", "b"], ["a", "b", "b"]),
    (2019, "withdrawn"): (["a", "a"], []),
    (2019, "new"): ([], ["a", "b"]),
    (2021, None): (["a"], ["a", "a", "b"]),
    (2021, ""): (["a"], ["a"]),
    (2022, "new"): ([], ["a"]),
    (None, None): ([None, None], []),
}


@pytest.fixture
def sides(frame):
    def build_side(groups: dict, side_index: int):
        rows = [
            (side_index, *key, label)
            for key, labels in groups.items()
            for label in labels[side_index]
        ]
        df = frame("ligne_id bigint, year int, cd_site string, lb_station string", rows)
        return df.selectExpr("*", "make_date(year, 12, 31) AS date_prelevement")

    return lambda groups: (build_side(groups, 0), build_side(groups, 1))


def expected(groups: dict) -> list[tuple]:
    rows = []
    for key, (stored, fresh) in groups.items():
        matched_count = (Counter(stored) & Counter(fresh)).total()
        unmatched_counts = len(stored) - matched_count, len(fresh) - matched_count
        rows.append(
            (
                *key,
                len(stored),
                len(fresh),
                *unmatched_counts,
                unmatched_counts == (0, 0),
            )
        )
    return rows


@pytest.mark.parametrize(
    "groups", [GROUPS, {(20190, "mistyped"): (["a", "b"], ["a"])}, {}]
)
def test_both_sides_are_compared_as_multisets(sides, groups):
    assert_rows_equal(reconcile(*sides(groups)), expected(groups))


def test_counts_are_unchanged_when_mismatched_groups_exceed_row_threshold(
    sides, monkeypatch
):
    monkeypatch.setattr(sets, "FEW_ROWS", 0)
    assert_rows_equal(reconcile(*sides(GROUPS)), expected(GROUPS))


def test_bloom_filter_false_positives_are_not_double_counted(sides, monkeypatch):
    monkeypatch.setattr(BloomFilter, "passing", lambda self, df, hashed: df)
    assert_rows_equal(reconcile(*sides(GROUPS)), expected(GROUPS))


def test_matching_year_partition_is_not_rescanned(spark, sides, tmp_path):
    stored_df, fresh_df = sides(GROUPS)
    stored_df.write.parquet(str(tmp_path / "stored"), partitionBy="year")
    reconciled_df = reconcile(spark.read.parquet(str(tmp_path / "stored")), fresh_df)
    # Deliberately corrupt the 2018 partition so that any further scan of it fails.
    for path in tmp_path.glob("stored/year=2018/*.parquet"):
        path.write_bytes(b"not parquet")
    assert_rows_equal(reconciled_df, expected(GROUPS))

"""Tests for column, period, reshape, join, aggregate, set and profiling operators."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from aquifold.operators import (
    aggregates,
    columns,
    joins,
    periods,
    profiling,
    reshape,
    sets,
)
from tests.comparison import assert_rows_equal


def test_selects_columns_by_pattern_and_range(frame):
    df = frame("name string, `SF.2020` int, sf_2021 int, max_2021 int", [])
    assert columns.select_matching(df, "^sf").columns == ["SF.2020", "sf_2021"]
    assert columns.select_matching(df, "2021", negate=True).columns == [
        "name",
        "SF.2020",
    ]
    assert columns.select_matching(df, span=("sf_2021", "max_2021")).columns == [
        "sf_2021",
        "max_2021",
    ]
    assert columns.select_and_rename(
        df, {"area": "SF.2020", "site": "name"}
    ).columns == ["area", "site"]


def test_normalizes_headers_and_rejects_name_collisions(frame):
    df = frame("`Saxitoxine TOTALE (µg/L)` int, `RESULT - Valeur traduite` int", [])
    normalized_df = columns.normalize_headers(
        df, {" TOTALE": "", "^.*traduite.*$": "count"}
    )
    assert normalized_df.columns == ["Saxitoxine (µg/L)", "count"]
    with pytest.raises(ValueError, match="one name"):
        columns.normalize_headers(df, {"^.+$": "same"})


def test_replaces_sentinels_with_null_and_adds_provenance(frame):
    cleaned_df = columns.replace_sentinels_with_null(
        frame("a double, b double", [(-999, -999)]), {"a": -999}
    )
    assert_rows_equal(
        columns.with_provenance(cleaned_df, "lab", date(2022, 1, 18)),
        [(None, -999.0, "lab", date(2022, 1, 18))],
    )


def test_period_filters_are_relative_to_latest_row(frame):
    timestamps = [
        datetime(2021, 2, 28, 11),
        datetime(2021, 2, 28, 12),
        datetime(2022, 2, 1),
        datetime(2022, 2, 28, 12),
    ]
    readings_df = frame("at timestamp", [*timestamps, None])
    assert_rows_equal(
        periods.filter_latest_month(readings_df, "at"), zip(timestamps[2:])
    )
    assert_rows_equal(
        readings_df.where(periods.in_trailing_months(readings_df, "at")),
        zip(timestamps[1:]),
    )
    years_df = frame("year int", [2016, 2017, 2019, 2020, 2020, None])
    assert_rows_equal(
        periods.filter_every_nth_period(years_df, "year"), [(2016,), (2020,), (2020,)]
    )


def test_unpivot_splits_column_names_into_keys(frame):
    wide_df = frame(
        "site string, SF_2020_05 double, sf_2021_10 double, CUMUL_3inv double, max_3inv double, max_4inv double",
        [("a", 0, None, None, 2, None), ("b", None, 7, 1, None, 4)],
    )
    monthly_df = reshape.to_long_split(
        wide_df, ["site"], "sf", ["year", "month"], "area"
    )
    assert monthly_df.columns == ["site", "year", "month", "area"]
    assert_rows_equal(monthly_df, [("a", 2020, 5, 0.0), ("b", 2021, 10, 7.0)])
    campaigns_df = reshape.to_long_multi(
        wide_df, ["site"], r"(?P<measure>cumul|max)_(?P<flights>\d)inv"
    )
    assert_rows_equal(
        campaigns_df, [("a", 3, None, 2.0), ("b", 3, 1.0, None), ("b", 4, None, 4.0)]
    )
    with pytest.raises(ValueError, match="no column"):
        reshape.to_long_multi(wide_df, ["site"], r"(?P<measure>mean)_(?P<year>\d+)")


def test_unpivot_then_pivot_round_trips(frame):
    wide_df = frame(
        "site string, a double, `b'c` double", [("x", 1, None), (None, 2, 3)]
    )
    long_df = reshape.to_long(wide_df, ["site"], ["a", "b'c"])
    assert_rows_equal(
        reshape.to_wide(long_df, ["site"], "series", "result", ["a", "b'c"]).drop(
            "conflicting"
        ),
        wide_df,
    )


def test_pivot_flags_conflicting_values_and_sets_them_to_null(frame):
    long_df = frame(
        "site string, year int, v double",
        [("x", 2020, 1), ("x", 2020, 1), ("y", 2020, 1), ("y", 2020, 2)],
    )
    assert_rows_equal(
        reshape.to_wide(long_df, ["site"], "year", "v", [2020]),
        [("x", 1.0, False), ("y", None, True)],
    )
    multi_year_df = long_df.unionByName(
        frame("site string, year int, v double", [("x", 2007, 5)])
    )
    assert reshape.to_wide_years(multi_year_df, ["site"], "year", "v").columns == [
        "site",
        "y2007",
        "y2020",
    ]


def test_membership_joins_are_null_safe_and_ignore_duplicates(frame):
    df = frame("k string, v int", [("a", 1), ("b", 2), (None, 3)])
    members_df = frame("k string", ["a", "a", None])
    assert_rows_equal(joins.anti_join_null_safe(df, members_df, ["k"]), [("b", 2)])
    assert_rows_equal(
        joins.semi_join_null_safe(df, members_df, ["k"]), [("a", 1), (None, 3)]
    )
    assert_rows_equal(
        joins.flag_membership(df, members_df, ["k"], "in"),
        [("a", 1, True), ("b", 2, False), (None, 3, True)],
    )


def test_skewed_left_join_matches_standard_left_join(frame):
    parents_df = frame("k int", [1, 2, None])
    children_df = frame("k int, v int", [(1, 10), (1, 11), (3, 30), (None, 0)])
    assert_rows_equal(
        joins.left_join_skewed(parents_df, children_df, ["k"]),
        parents_df.join(children_df, "k", "left"),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_across_partitions_without_changing_result(
    frame, how
):
    left_df = frame(
        "k string, a int",
        [("hot", n // 2) for n in range(200)] + [("cold", 1), ("alone", 2), (None, 3)],
    )
    right_df = frame(
        "k string, b int", [("hot", n) for n in range(40)] + [("cold", 1), (None, 2)]
    )
    joined_df = joins.join_salted(left_df, right_df, ["k"], how, pairs_per_lane=800)
    assert_rows_equal(joined_df, joins.join_null_safe(left_df, right_df, ["k"], how))
    max_partition_size_df = (
        joined_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
    )
    assert max_partition_size_df.first()[0] < 0.6 * 200 * 40


def test_previous_period_is_null_after_gap(frame):
    series_df = frame(
        "site string, year int, v int",
        [("a", 2017, 1), ("a", 2019, 10), ("a", 2020, 14)],
    )
    joined_df = joins.join_previous_period(series_df, series_df, ["site"], "year", "v")
    assert_rows_equal(
        joined_df, [("a", 2017, 1, None), ("a", 2019, 10, None), ("a", 2020, 14, 10)]
    )


def test_surrogate_key_lookup_is_scoped_to_code_list(frame):
    codes_df = frame(
        "ref_id bigint, liste string, code string",
        [(1, "unite", "3"), (2, "support", "3")],
    )
    facts_df = joins.resolve_surrogate_keys(
        frame("code string", ["3", "4", None]), codes_df, {"unit_id": ("unite", "code")}
    )
    facts_df = facts_df.withColumns(
        joins.resolve_constant_ids(
            codes_df, {"support_id": ("support", "3"), "lost": ("rdd", "3")}
        )
    )
    assert_rows_equal(
        facts_df, [("3", 1, 2, None), ("4", None, 2, None), (None, None, 2, None)]
    )


def test_ranges_include_lower_bound_and_bands_include_upper_bound(frame):
    values_df = frame("k string, v double", [("a", 5), ("a", 99), ("a", None)])
    bands_df = frame(
        "k string, lower_bound double, upper_bound double, class int",
        [("a", 0, 5, 1), ("a", 5, 16, 2)],
    )
    assert_rows_equal(
        joins.classify_by_range(values_df, bands_df, "k", "v").select("v", "class"),
        [(5.0, 2)],
    )
    assert_rows_equal(
        joins.classify_by_band(values_df, bands_df.drop("k"), "v").select("v", "class"),
        [(5.0, 1)],
    )


def test_first_and_last_per_key_prefer_non_null_sort_values(frame):
    df = frame(
        "k string, a int, b string",
        [("x", None, "null"), ("x", 2, "two"), ("x", 1, None), (None, None, "z")],
    )
    assert_rows_equal(
        aggregates.first_per_key(df, ["k"], ["a"]), [("x", 1, None), (None, None, "z")]
    )
    assert_rows_equal(
        aggregates.last_per_key(df, ["k"], ["a"]), [("x", 2, "two"), (None, None, "z")]
    )


def test_nulls_propagate_in_strict_sum_and_count_as_distinct_value(frame):
    df = frame("k string, v int", [("a", 1), ("a", 2), ("b", 1), ("b", None)])
    assert_rows_equal(
        aggregates.collapse_duplicates(df, "v", F.sum), [("a", 3), ("b", None)]
    )
    assert_rows_equal(
        df.agg(
            aggregates.count_distinct_with_nulls("v"),
            aggregates.count_distinct_where(F.col("v") == 1, "k"),
        ),
        [(3, 2)],
    )


def test_estimate_distinct_counts_empty_strings_and_ignores_duplicates(spark, frame):
    assert_rows_equal(
        frame("v string", ["", "a", "a", None]).agg(aggregates.estimate_distinct("v")),
        [(2,)],
    )
    unique_df = spark.range(100_000).selectExpr("string(id) AS v")
    (estimate,) = unique_df.agg(aggregates.estimate_distinct("v")).first()
    (estimate_with_duplicates,) = (
        unique_df.union(unique_df)
        .repartition(3)
        .agg(aggregates.estimate_distinct("v"))
        .first()
    )
    assert estimate == estimate_with_duplicates == pytest.approx(100_000, rel=0.03)


def test_histogram_includes_max_value_in_last_bin(frame):
    values_df = frame(
        "s string, v double",
        [("a", 0), ("a", 4.9), ("a", 5), ("a", 10), ("a", None), ("flat", 3)],
    )
    histogram_df = aggregates.histogram(values_df, ["s"], [], "v", bins=2)
    assert_rows_equal(
        histogram_df,
        [("a", 0, 0.0, 5.0, 2), ("a", 1, 5.0, 10.0, 2), ("flat", 0, 3.0, 3.0, 1)],
    )


def test_unions_match_columns_by_name(frame):
    left_df = frame("a int, b int", [(1, 2)])
    right_df = frame("b int, a int", [(2, 1)])
    assert_rows_equal(sets.union_distinct(left_df, right_df), [(1, 2)])
    assert_rows_equal(
        sets.union_all(left_df, right_df.select("b")), [(1, 2), (None, 2)]
    )


def test_tables_are_compared_as_multisets(frame):
    stored_df = frame("a int, b string", [(1, None), (2, "x"), (2, "x"), (3, "y")])
    incoming_df = frame("b string, a int", [(None, 1), ("x", 2), ("x", 2), ("z", 4)])
    assert_rows_equal(
        sets.diff_tables(stored_df, incoming_df), [(3, "y", 1, 0), (4, "z", 0, 1)]
    )
    assert_rows_equal(
        sets.diff_tables(stored_df, incoming_df, distinct_fresh=True).where("a = 2"),
        [(2, "x", 2, 1)],
    )
    with pytest.raises(ValueError, match="bigint"):
        sets.diff_tables(stored_df, frame("a bigint, b string", []))


def test_checksum_ignores_row_order_and_detects_value_moved_between_columns(frame):
    dfs = [
        frame("a int, b int", rows)
        for rows in ([(1, None), (2, 3)], [(2, 3), (1, None)], [(None, 1), (2, 3)])
    ]
    original_checksum, reordered_checksum, moved_checksum = (
        df.agg(sets.checksum(df)).first() for df in dfs
    )
    assert original_checksum == reordered_checksum != moved_checksum


def test_summary_includes_all_null_columns(frame):
    rows = [
        (1, None, True, date(1970, 1, 2), "x"),
        (2, None, False, None, "y"),
        (4, None, True, None, "z"),
    ]
    summary_df = profiling.summarize_columns(
        frame("n int, empty double, flag boolean, day date, label string", rows)
    )
    assert_rows_equal(
        summary_df,
        [
            ("n", 0, 3, 1.0, 1.5, 2.0, 7 / 3, 3.0, 4.0),
            ("empty", 3, 0, None, None, None, None, None, None),
            ("flag", 0, 3, 0.0, 0.5, 1.0, 2 / 3, 1.0, 1.0),
            ("day", 2, 1, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        ],
    )

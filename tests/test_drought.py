"""Tests for partitioning in drought spell detection, using synthetic groundwater levels."""

from __future__ import annotations

from datetime import date

from aquifold.plans.groundwater.drought import find_drought_spells
from aquifold.workspace import target_partition_count
from tests.comparison import assert_rows_equal


def test_partition_count_scales_with_input_without_changing_spells(spark):
    num_stations = 3 * target_partition_count(spark)
    daily_levels_df = spark.range(10 * num_stations).selectExpr(
        "string(id div 10) AS code_bss",
        "DATE '2020-01-01' + int(id % 10) AS day",
        "double(id % 10) AS level",
        "true AS measured",
    )
    spells_df = find_drought_spells(daily_levels_df, 30, days_per_task=10)
    assert spells_df.rdd.getNumPartitions() == num_stations
    expected_spell = date(2020, 1, 1), date(2020, 1, 2), 2, 2, 2.0, 3.0, False
    assert_rows_equal(
        spells_df, [(str(station), *expected_spell) for station in range(num_stations)]
    )

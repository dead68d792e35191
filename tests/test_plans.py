"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
import shutil
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aquifold.catalogue import jobs
from aquifold.operators.joins import left_join_skewed, anti_join_null_safe
from aquifold.plans.chemistry import analyses
from aquifold.plans.chemistry.analyses import standardize_analyses
from aquifold.sinks.store import Store
from aquifold.sources.tables import RawTables
from aquifold.workspace import (
    broadcast_dimension,
    broadcast_if_small,
    get_shared_folder,
)
from tests.comparison import assert_matches_definition, assert_rows_equal


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("cyano_series_decode", 0),
        ("fish_index_classes", 0),
        ("groundwater_latest_month", 0),
        ("groundwater_monthly_means", 1),
        ("groundwater_vs_normal", 1),
        ("fish_population", 1),
        ("lab_stored_comparison", 1),
        ("quality_annual_q90", 1),
        ("seasonal_decomposition", 3),
    ],
)
def test_reports_stay_within_shuffle_limit_and_avoid_python_udfs(
    spark, small, plan_of, name, most_shuffles
):
    plan = plan_of(jobs()[name](spark, small))
    assert plan.count("Arguments: hashpartitioning") <= most_shuffles
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|MapInArrow", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small, plan_of):
    plan = plan_of(jobs()["most_sampled_sites"](spark, small))
    assert "EqualTo(cd_parametre,1335)" in plan
    assert "lb_station" not in plan


def test_latest_month_report_skips_older_row_groups(spark, small, tmp_path):
    readings = pq.read_table(f"{small}/level_readings.parquet").sort_by(
        "timestamp_mesure"
    )
    path = tmp_path / "level_readings.parquet"
    pq.write_table(readings, path, row_group_size=5000)
    # Deliberately corrupt the level column in the oldest row group so that any scan that decodes it fails.
    oldest_chunk = (
        pq.read_metadata(path)
        .row_group(0)
        .column(readings.column_names.index("niveau_nappe_eau"))
    )
    with path.open("r+b") as file:
        file.seek(oldest_chunk.data_page_offset)
        file.write(bytes(64))
    shutil.copy(f"{small}/monitoring_sites.parquet", tmp_path)
    report_job = jobs()["groundwater_latest_month"]
    assert_rows_equal(report_job(spark, str(tmp_path)), report_job(spark, small))


def test_standardization_avoids_sort_and_writes_one_file_per_year(
    spark, rough, target, plan_of
):
    plan = plan_of(standardize_analyses(RawTables(spark, rough)["lab_analyses"]))
    assert not re.search("Sort|Arguments: hashpartitioning", plan)
    jobs()["lab_analyses_standardize"](spark, rough, target)
    stored_df = Store(spark, target).table("standard_analyses").read()
    assert len(stored_df.inputFiles()) == stored_df.select("year").distinct().count()


def test_standardization_gives_same_result_when_table_is_too_large_to_shuffle(
    spark, rough, target, monkeypatch
):
    monkeypatch.setattr(analyses, "SMALL_TABLE_BYTES", 0)
    stored_df = jobs()["lab_analyses_standardize"](spark, rough, target)
    assert_matches_definition(stored_df, "lab_analyses_standardize", rough)
    # Each year has at most one file per scan task, plus one for the rows that had to be compared.
    num_scan_tasks = (
        RawTables(spark, rough)["lab_analyses"]
        .select(F.spark_partition_id())
        .distinct()
        .count()
    )
    assert (
        len(stored_df.inputFiles())
        <= (num_scan_tasks + 1) * stored_df.select("year").distinct().count()
    )


def test_stored_partitions_are_pruned(spark, frame, target, plan_of):
    table = Store(spark, target).table("facts", partition_by="year")
    table.replace(frame("year int, v int", [(2019, 1), (2020, 2)]))
    assert re.search(
        r"PartitionFilters: .*year#\d+ = 2020",
        plan_of(table.read().where("year = 2020")),
    )


def test_derived_table_is_broadcast_only_within_threshold(spark, plan_of):
    facts_df = spark.range(1000)
    derived_df = spark.range(10)
    assert "BroadcastHashJoin" in plan_of(
        facts_df.join(broadcast_if_small(derived_df, limit=10), "id")
    )
    assert "Broadcast" not in plan_of(
        facts_df.join(broadcast_if_small(derived_df, limit=9), "id")
    )


def test_stored_dimension_is_broadcast_only_within_threshold(spark, small, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    facts_df = session.range(1000).toDF("site_id")
    sites_df = RawTables(session, small)["monitoring_sites"]
    assert "BroadcastHashJoin" in plan_of(
        facts_df.join(broadcast_dimension(sites_df), "site_id")
    )
    assert "Broadcast" not in plan_of(
        facts_df.join(broadcast_dimension(sites_df, limit=1000), "site_id")
    )
    assert "Broadcast" not in plan_of(
        sites_df.join(broadcast_dimension(facts_df), "site_id")
    )


def test_skewed_partitions_are_split_when_broadcast_is_disabled(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = session.range(60_000, numPartitions=8).select(
        F.expr("IF(id < 20000, 0, id) AS k"), F.xxhash64("id")
    )
    keys_df = session.range(50_000).toDF("k")
    for joined_df in (
        left_join_skewed(keys_df, facts_df, ["k"]),
        anti_join_null_safe(facts_df, keys_df, ["k"]),
    ):
        joined_df.collect()
        assert "skew=true" in plan_of(joined_df)


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.configure_mock(master=master, getCheckpointDir=lambda: None)
    return session


def test_only_local_session_falls_back_to_temp_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        get_shared_folder(make_mock_session("yarn", "hdfs:///scratch/"))
        == "hdfs:///scratch"
    )
    assert get_shared_folder(make_mock_session("local[2]", None)).startswith(
        str(tmp_path)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn", None))

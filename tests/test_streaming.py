"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from aquifold.filesystem import FileSystem
from aquifold.sinks.store import Store
from aquifold.streaming import jobs, levels
from tests.comparison import assert_matches_definition, connect_duckdb

# Late-arriving files may keep their modification time from the source system.
OLD_TIMESTAMP = 1_500_000_000
STREAMED_TABLES = {
    "stream_level_load": "level_readings",
    "stream_monthly_levels": "level_readings",
    "stream_station_activity": "level_readings",
    "stream_cyano_alert_state": "bathing_samples",
    "stream_invertebrate_files": "delivery_files",
}


def list_published_folders(spark, target: str) -> set[str]:
    store = Store(spark, target)
    return {
        folder
        for name in store.names()
        if store.table(name).exists()
        for folder in store.folders(name)
    }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_batches_are_written_exactly_once_on_failure_before_or_after_commit(
    spark, rough, tmp_path, target, monkeypatch, name
):
    source = tmp_path / "source"
    shutil.copytree(
        Path(rough, "monitoring_sites.parquet"), source / "monitoring_sites.parquet"
    )
    input_dir = source / f"{STREAMED_TABLES[name]}.parquet"
    input_dir.mkdir()
    first_file, *late_files = sorted(Path(rough, input_dir.name).iterdir())

    def run_stream():
        return getattr(jobs, name)(spark, str(source), target, files_per_batch=1)

    assert run_stream().isEmpty()
    shutil.copy(first_file, input_dir)
    assert_matches_definition(run_stream(), name, source)
    initial_folders = list_published_folders(spark, target)

    for late_file in late_files:
        os.utime(shutil.copy(late_file, input_dir), (OLD_TIMESTAMP, OLD_TIMESTAMP))
    original_create_text = FileSystem.create_text

    def fail_before_commit(*args):
        raise InterruptedError("stopped")

    def fail_after_commit(*args):
        original_create_text(*args)
        raise InterruptedError("stopped")

    for failing_create_text in (fail_before_commit, fail_after_commit):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(FileSystem, "create_text", failing_create_text)
            run_stream()
    assert_matches_definition(run_stream(), name, rough)
    assert initial_folders < list_published_folders(
        spark, target
    ), "a later batch rewrote what was stored"


def test_level_load_writes_each_key_once_across_micro_batches(
    spark, tiny, tmp_path, target
):
    readings = pq.read_table(f"{tiny}/level_readings.parquet")
    input_dir = tmp_path / "level_readings.parquet"
    input_dir.mkdir()
    for i, batch in enumerate(
        readings.sort_by("received_at").to_batches(len(readings) // 12 + 1)
    ):
        pq.write_table(readings.from_batches([batch]), input_dir / f"{i}.parquet")
        os.utime(input_dir / f"{i}.parquet", (OLD_TIMESTAMP, OLD_TIMESTAMP + i))
    loaded_df = jobs.stream_level_load(spark, str(tmp_path), target, files_per_batch=1)
    rows_written = sum(
        pq.read_metadata(part_file).num_rows
        for part_file in Path(target, levels.READINGS_TABLE).rglob("part-*")
    )
    assert rows_written == assert_matches_definition(
        loaded_df, "stream_level_load", tiny
    )


def test_readings_past_lateness_threshold_are_quarantined(spark, small, target):
    jobs.stream_level_load(spark, small, target)
    late_readings_sql = "FROM level_readings WHERE received_at > epoch_ms(timestamp_mesure) + INTERVAL 90 DAY"
    with connect_duckdb(small) as connection:
        assert (
            Store(spark, target).table(levels.LATE_READINGS_TABLE).read().count()
            == len(connection.sql(late_readings_sql))
            > 0
        )

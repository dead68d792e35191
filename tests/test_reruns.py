"""Tests that write jobs are idempotent: rerunning after an interrupted final commit stores the same result.

The last run reads a copy of the source with different file paths and modification times.
"""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aquifold.catalogue import jobs
from aquifold.sinks.store import Store
from aquifold.sources.tables import SCHEMAS
from tests.comparison import assert_matches_definition, collect_rows

# Jobs whose incremental load must match a full load, mapped to the source tables that grow between runs.
INCREMENTAL_TABLES_BY_JOB = {
    "cyano_analyses_load": "bathing_samples",
    "fish_atlas_publish": "fish_operations fish_lots monitoring_sites",
    "invertebrate_checked_publish": "delivery_files monitoring_sites",
    "invertebrate_open_data_publish": "delivery_files monitoring_sites",
    "lab_analyses_standardize": "lab_analyses",
    "nitrate_analyses_load": "api_pages monitoring_sites code_lists",
}


@pytest.fixture(scope="module")
def reruns(request, spark, tiny, tmp_path_factory):
    """Run the selected jobs concurrently, since each is too small to keep all cores busy."""
    source_copy = tmp_path_factory.mktemp("touched")
    for table in SCHEMAS:
        shutil.copy(Path(tiny, f"{table}.parquet"), source_copy)

    def run_three_times(name: str, target: Path) -> tuple[list, set[str]]:
        job = jobs()[name]
        results = [collect_rows(job(spark, tiny, str(target)))]
        # Delete the latest manifest to simulate an interruption just before the final commit.
        max(target.glob("_manifests/*.json")).unlink()
        results += [
            collect_rows(job(spark, str(source), str(target)))
            for source in (tiny, source_copy)
        ]
        return results, set(Store(spark, str(target)).names())

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "reruns" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_three_times, name, tmp_path_factory.mktemp(name))
        for name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", INCREMENTAL_TABLES_BY_JOB)
def test_incremental_load_with_new_rows_and_sites_matches_full_load(
    spark, tiny, tmp_path, target, name
):
    for table in SCHEMAS:
        rows = pq.read_table(Path(tiny, f"{table}.parquet"))
        pq.write_table(
            rows[::2] if table in INCREMENTAL_TABLES_BY_JOB[name].split() else rows,
            tmp_path / f"{table}.parquet",
        )
    jobs()[name](spark, str(tmp_path), target)
    assert assert_matches_definition(jobs()[name](spark, tiny, target), name, tiny)


def take_earlier_half(table: str, rows: pa.Table) -> pa.Table:
    """Return half of a table, leaving the latest readings, the latest index file and the station pages for a later load."""
    if table in ("code_lists", "territory_shapes"):
        return rows
    if table == "level_readings":
        return rows.sort_by("timestamp_mesure")[: len(rows) // 2]
    return rows[1::2] if table in ("api_pages", "delivery_files") else rows[::2]


@pytest.fixture(scope="module")
def growths(request, spark, tiny, tmp_path_factory):
    """Run the selected jobs concurrently, each once on half of the rows and then twice on the full tables."""
    partial_source = tmp_path_factory.mktemp("halved")
    for table in SCHEMAS:
        rows = pq.read_table(Path(tiny, f"{table}.parquet"))
        pq.write_table(
            take_earlier_half(table, rows), partial_source / f"{table}.parquet"
        )

    def run_incrementally(name: str, target: Path) -> list:
        return [
            collect_rows(jobs()[name](spark, str(source), str(target)))
            for source in (partial_source, tiny, tiny)
        ]

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "growths" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_incrementally, name, tmp_path_factory.mktemp(name))
        for name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)

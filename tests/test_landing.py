"""Tests for the jobs that build raw tables. All files and API responses are synthetic; some are deliberately corrupt."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest

from aquifold.catalogue import jobs
from aquifold.plans.intake.jobs import (
    land_api_pages,
    land_deliveries,
    land_territory_files,
)
from aquifold.plans.intake.pages import summarize_pages, land_pages
from aquifold.sinks.store import Store
from aquifold.sources.deliveries import parse_period_start
from aquifold.sources.fetch import PagedApi
from aquifold.sources.shapes import explode_vertices
from aquifold.sources.tables import SCHEMAS, RawTables
from tests.comparison import assert_rows_equal


def write(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


@pytest.fixture
def stored(spark, target):
    return lambda name: Store(spark, target).table(name)


def test_parses_period_start_from_file_name(frame):
    periods = {
        "x_2020_juill22.xlsx": date(2022, 7, 1),
        "x_Juill22.xlsx": None,
        "x_mai22.xlsx.bak_1999": date(1999, 1, 1),
        "x_1899_20215_2019.csv": date(2021, 1, 1),
        "2020.csv": None,
    }
    assert_rows_equal(
        frame("name string", periods).select("name", parse_period_start("name")),
        periods.items(),
    )


def test_incremental_ingestion_loads_every_new_file(spark, tmp_path, target, stored):
    initial_files = {
        "baignade/é 1/empty_2020.xlsx": "",
        "baignade/b/~$x_2020.xlsx": "lock",
        "indices/_b/.100%.gz": "plain",
    }
    inbox = write(tmp_path / "inbox", initial_files | {"stray_2020.txt": "x"})
    land_deliveries(spark, inbox, target)
    write(
        tmp_path / "inbox",
        {"indices/b/i_2019.csv": "later", "indices/_b/.100%.gz": "changed"},
    )
    for _ in range(2):
        landed_df = land_deliveries(spark, inbox, target).selectExpr(
            "file_path", "string(content)", "run"
        )
        assert_rows_equal(
            landed_df,
            [
                *((*file, 1) for file in initial_files.items()),
                ("indices/b/i_2019.csv", "later", 2),
            ],
        )

    assert [run["rows_inserted"] for run in stored("delivery_files").runs()] == [
        3,
        1,
        0,
    ]
    expected_remarks = zip(
        [*initial_files, "stray_2020.txt"],
        ["empty", "lock file", "undated", "misplaced"],
    )
    assert_rows_equal(stored("delivery_remarks").read(), expected_remarks)
    status_df = jobs()["delivery_discovery"](spark, target).where("family = 'baignade'")
    assert_rows_equal(
        status_df.select("folder", "status"), [("é 1", "unreadable"), ("b", "missing")]
    )


def test_retries_bad_responses_and_restart_fetches_only_missing_pages(
    spark, frame, target, stored
):
    body = json.dumps({"count": 4, "data": [{}]})
    seen_urls = set()

    def flaky_transport(url: str):
        is_first_attempt = url not in seen_urls
        seen_urls.add(url)
        responses = {
            "1": (206, body[:9] if is_first_attempt else body),
            "2": (404, None),
            "3": (503, None),
        }
        return responses.get(url[-1], (200, body))

    def ingest_pages(transport):
        api = PagedApi(
            "https://water.invalid",
            attempts=2,
            first_pause_seconds=0,
            transport=transport,
        )
        requests_df = frame(
            "request_id bigint, endpoint string, page_size int", [(1, "things", 1)]
        )
        pages_df = land_pages(api, requests_df, Store(spark, target), pages_per_wave=2)
        return summarize_pages(pages_df).select("page", "tries", "status", "records")

    assert_rows_equal(
        ingest_pages(flaky_transport),
        [(1, 2, 206, 1), (2, 1, 404, None), (3, 2, 503, None), (4, 1, 200, 1)],
    )
    assert_rows_equal(stored("api_failed_pages").read().select("page"), [(2,), (3,)])
    assert_rows_equal(
        ingest_pages(lambda url: (206, body)),
        [(1, 2, 206, 1), (2, 2, 206, 1), (3, 3, 206, 1), (4, 1, 200, 1)],
    )
    assert stored("api_failed_pages").read().isEmpty()


def test_ingests_pages_from_requests_table(spark, frame, tmp_path, target):
    api_dir = write(
        tmp_path / "service",
        {"things?size=5000&page=1": '{"count": "9999", "data": []}'},
    )
    frame("request_id bigint, endpoint string", [(1, "things")]).write.parquet(
        str(tmp_path / "requests")
    )
    land_api_pages(
        spark, str(tmp_path / "requests"), target, address=Path(api_dir).as_uri()
    )
    pages_df = RawTables(spark, target)["api_pages"]
    assert pages_df.dtypes == frame(SCHEMAS["api_pages"], []).dtypes
    assert_rows_equal(pages_df.select("page", "status"), [(1, 200)])


def test_ingests_geojson_and_reports_unreadable_files(spark, tmp_path, target, stored):
    polygon = {"type": "Polygon", "coordinates": [[[0.1 + 0.2, 1e-7, 5]]]}
    features = [
        {"properties": {"feature_id": 7, "code": "007"}, "geometry": polygon},
        {"geometry": None},
    ]
    layer = {
        "name": "SAGE",
        "crs": {"properties": {"name": "urn:ogc:def:crs:EPSG::2154"}},
        "features": features,
    }
    files = {
        "a.json": "\ufeff" + json.dumps(layer),
        "cut.json": json.dumps(layer)[:-3],
        "empty.json": "",
    }
    shapes_df = land_territory_files(
        spark,
        write(tmp_path / "layers", files | {"none.json": '{"features": []}'}),
        target,
    )
    assert_rows_equal(
        explode_vertices(shapes_df),
        [(7, "SAGE", "007", None, 2154, 1, 1, 1, 0.1 + 0.2, 1e-7)],
    )
    assert_rows_equal(
        stored("unreadable_features").read().select("file_path"), zip(files)
    )

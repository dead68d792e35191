"""Tests for refreshing tables from a row-limited API, using a mock service with synthetic stations and records."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable
from datetime import date, timedelta
from pathlib import Path
from random import Random
from urllib.parse import parse_qsl, unquote

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from aquifold.plans.groundwater.jobs import (
    groundwater_monthly_means,
    land_groundwater_levels,
)
from aquifold.plans.intake.refresh import IncompleteFetchError, fetch_pages_for_refresh
from aquifold.plans.nitrates.jobs import land_nitrate_analyses
from aquifold.plans.withdrawals.jobs import land_withdrawals
from aquifold.sinks.loads import replace_where
from aquifold.sinks.store import Store
from aquifold.sources.api import Endpoint
from aquifold.sources.fetch import PagedApi
from aquifold.sources.sharding import (
    FITS,
    TOO_LARGE,
    UNANSWERED,
    UNFILTERED,
    FetchScope,
    ShardingConfig,
    plan_requests,
)
from aquifold.sources.tables import SCHEMAS
from tests.builders import write_raw_tables
from tests.comparison import assert_rows_equal

DAYS = ("date_debut_mesure", "date_fin_mesure")
LIMIT = 10


def service(
    records: list[dict],
    log_dir: Path,
    limit: int = LIMIT,
    spoil: Callable | None = None,
) -> PagedApi:
    """Build a mock API that serves up to ``limit`` matching records, four per page, and logs requests to ``log_dir``."""
    log_dir.mkdir(exist_ok=True)

    def handle_request(url: str) -> tuple[int, str]:
        params = dict(parse_qsl(url.partition("?")[2], keep_blank_values=True))
        (log_dir / uuid.uuid4().hex).write_text(json.dumps(params))
        codes = {
            name: set(map(unquote, params[name].split(",")))
            for name in params
            if name.startswith(("code", "num"))
        }
        first_day = params.get("date_debut_mesure", "")
        last_day = params.get("date_fin_mesure", "A")
        matching = [r for r in records if all(r[name] in codes[name] for name in codes)]
        matching = [
            r for r in matching if first_day <= r.get("date_mesure", "") <= last_day
        ]
        data = matching[:limit][(int(params["page"]) - 1) * int(params["size"]) :][
            : int(params["size"])
        ]
        return 200, json.dumps(
            {"count": len(matching), "data": spoil(params, data) if spoil else data}
        )

    return PagedApi(
        "https://water.invalid",
        page_size=4,
        connections=2,
        first_pause_seconds=0,
        transport=handle_request,
    )


def make_reading(code: str, day: date, level: float = 1.0) -> dict:
    epoch_ms = (day - date(1970, 1, 1)).days * 86_400_000
    return {
        "code_bss": code,
        "date_mesure": str(day),
        "timestamp_mesure": epoch_ms,
        "niveau_nappe_eau": level,
    }


def register(raw_dir: Path, *codes: str) -> str:
    sites = [
        {"site_id": site_id, "code": code, "typesite": 4}
        for site_id, code in enumerate(codes)
    ]
    return write_raw_tables(
        raw_dir,
        monitoring_sites=[*sites, {"site_id": -1, "code": "river", "typesite": 1}],
    )


def count_page_requests(log_dir: Path) -> Counter:
    requests = (json.loads(path.read_text()) for path in log_dir.iterdir())
    return Counter(
        (params["code_bss"], int(params["page"]))
        for params in requests
        if params["size"] != "1"
    )


def test_lands_records_exactly_once_when_one_station_far_exceeds_row_limit(
    spark, frame, tmp_path, target
):
    hot_key_rows = [
        make_reading("hot", date(2015, 3, 1) + timedelta(3 * i), i) for i in range(150)
    ]
    sparse_rows = [
        make_reading(code, date(year, 1, 1))
        for code in ("a", "a", "b", "a,b", "")
        for year in (1850, 2020, 2150)
    ]
    oversized_day_rows = [make_reading("hot", date(2015, 3, 2))] * 2000
    records = (
        hot_key_rows
        + sparse_rows
        + oversized_day_rows
        + [make_reading("river", date(2020, 1, 1))]
    )
    source = register(tmp_path / "raw", "a", "b", "a,b", "", "hot", "silent")
    api = service(records, tmp_path / "calls")
    summary_df = land_groundwater_levels(
        spark, source, target, service=api, row_limit=LIMIT, stations_per_request=4
    )

    store = Store(spark, target)
    landed_df = store.table("level_readings").read()
    assert landed_df.dtypes == frame(SCHEMAS["level_readings"], []).dtypes
    assert_rows_equal(
        landed_df.selectExpr(
            "code_bss", "string(date_mesure)", *list(hot_key_rows[0])[2:]
        ),
        map(dict.values, hot_key_rows + sparse_rows),
    )
    assert summary_df.selectExpr("sum(landed)", "sum(loaded_first)").first() == (
        165,
        165,
    )
    skipped_df = (
        store.table("level_readings_requests").read().where(f"verdict <> '{FITS}'")
    )
    report_df = skipped_df.select(
        "keys", "first_day", "last_day", "announced", "verdict"
    )
    assert_rows_equal(
        report_df, [(["hot"], date(2015, 3, 2), date(2015, 3, 2), 2000, TOO_LARGE)]
    )
    assert (
        groundwater_monthly_means(spark, [target, source])
        .where("code_bss = 'a'")
        .count()
        == 3
    )


def test_new_run_refetches_all_pages_aborts_on_truncated_page_and_resumes_with_only_that_page(
    spark, tmp_path, target
):
    source = register(tmp_path / "raw", "a", "b")
    days = [date(2021, 1, day) for day in range(1, 8)]
    initial_records = [make_reading("a", days[1], 5.0), make_reading("b", days[1])]
    updated_records = initial_records + [make_reading("a", day) for day in days]

    def refresh(records: list[dict], run_name: str, **options):
        api = service(records, tmp_path / run_name, **options)
        return land_groundwater_levels(
            spark, source, target, service=api, row_limit=LIMIT, stations_per_request=1
        )

    refresh(initial_records, "first")
    with pytest.raises(IncompleteFetchError, match="1 pages"):
        refresh(
            updated_records,
            "short",
            spoil=lambda params, data: data[1:] if params["page"] == "2" else data,
        )
    store = Store(spark, target)
    assert (
        store.table("level_readings").read().count()
        == store.table("groundwater_levels").read().count()
        == 2
    )
    assert_rows_equal(
        store.table("level_readings_failed_pages")
        .read()
        .select("parameters.code_bss", "page"),
        [("a", 2)],
    )
    assert count_page_requests(tmp_path / "short") == {
        ("a", 1): 1,
        ("a", 2): 1,
        ("b", 1): 1,
    }

    summary_df = refresh(updated_records, "restart")
    assert count_page_requests(tmp_path / "restart") == {("a", 2): 1}
    expected = [
        ("a", days[0], 1, 0, 0, 1.0, 1.0),
        ("a", days[1], 2, 1, 0, 1.0, 5.0),
        ("b", days[1], 1, 1, 0, 1.0, 1.0),
    ]
    assert_rows_equal(
        summary_df, expected + [("a", day, 1, 0, 1, 1.0, 1.0) for day in days[2:]]
    )
    runs_by_table = (
        Store(spark, target).table(name).runs()
        for name in ("level_readings", "groundwater_levels")
    )
    assert [[run["rows_inserted"] for run in runs] for runs in runs_by_table] == [
        [2, 9],
        [2, 5],
    ]


def test_sharding_stops_when_api_is_unavailable_or_ignores_date_filters(frame):
    def handle_request(url: str) -> tuple[int, str | None]:
        return (503, None) if "down" in url else (200, '{"count": 11, "data": []}')

    api = PagedApi("", attempts=1, connections=1, transport=handle_request)
    date_range = date(2020, 1, 1), date(2020, 1, 9)
    batches_df = frame(
        "keys array<string>, first_day date, last_day date",
        [(["down"], *date_range), (["deaf"], *date_range)],
    )
    requests_df = plan_requests(
        api, "levels", batches_df, ShardingConfig("code_bss", DAYS, LIMIT)
    )
    unfiltered_shards = [
        (first, last, UNFILTERED) for first, last in [(1, 2), (3, 4), (5, 6), (7, 9)]
    ]
    assert_rows_equal(
        requests_df.selectExpr("day(first_day)", "day(last_day)", "verdict"),
        [(1, 9, UNANSWERED), *unfiltered_shards],
    )


def test_batches_are_computed_once_and_retried_requests_are_not_duplicated(
    spark, frame, tmp_path
):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for batch in record_batches:
            rows_computed.add(len(batch))
            yield batch

    def handle_request(url: str) -> tuple[int, str | None]:
        if "flaky" in url and not (tmp_path / "tried").exists():
            (tmp_path / "tried").touch()
            return 503, None
        return (
            (503, None)
            if "down" in url
            else (200, json.dumps({"count": None if "mute" in url else 3, "data": []}))
        )

    api = PagedApi("", connections=1, first_pause_seconds=0, transport=handle_request)
    sharding = ShardingConfig("code", DAYS, LIMIT)
    expected = [([key], 3, FITS) for key in ("flaky", "a,b", None)]
    expected += [([key], None, UNANSWERED) for key in ("down", "mute")]
    batches_df = frame("keys array<string>", [(keys,) for keys, *_ in expected])
    requests_df = plan_requests(
        api, "levels", batches_df.mapInArrow(count_rows, batches_df.schema), sharding
    )
    assert_rows_equal(requests_df.select("keys", "announced", "verdict"), expected)
    assert rows_computed.value == len(expected)
    assert plan_requests(api, "levels", batches_df.limit(0), sharding).isEmpty()
    with pytest.raises(ValueError, match="at least one attempt"):
        plan_requests(PagedApi("", attempts=0), "levels", batches_df, sharding)


def test_rejects_page_when_reported_count_differs_from_plan(spark, tmp_path, target):
    record = make_reading("a", date(2021, 1, 1))

    def handle_request(url: str) -> tuple[int, str]:
        count = 1 if "size=1&" in url else 2
        return 200, json.dumps({"count": count, "data": [record] * count})

    api = PagedApi("", page_size=4, connections=1, transport=handle_request)
    with pytest.raises(IncompleteFetchError, match="1 pages"):
        land_groundwater_levels(
            spark, register(tmp_path / "raw", "a"), target, service=api
        )


def test_replace_where_overwrites_matching_rows_and_preserves_other_files(
    spark, frame, target
):
    table = Store(spark, target).table("values", partition_by="year")
    schema = "code string, value int, year int"
    table.replace(
        frame(
            schema, [("a", 1, 2019), ("a", 2, 2020), ("b", 3, 2020), (None, 4, 2020)]
        ).coalesce(1)
    )
    (untouched_file,) = [
        path for path in table.read().inputFiles() if "year=2019" in path
    ]
    for _ in range(2):
        replace_where(
            frame(schema, [("a", 5, 2020), ("c", 6, 2020)]),
            table,
            F.expr("code = 'a' AND year = 2020"),
        )
    assert_rows_equal(table.read().select("value"), [(1,), (3,), (4,), (5,)])
    assert untouched_file in table.read().inputFiles()


@pytest.mark.parametrize(
    "arguments", [([],), ("29",), (["29"], date(2020, 1, 1), date(2020, 1, 1))]
)
def test_rejects_empty_or_invalid_fetch_scope(arguments):
    with pytest.raises(ValueError, match="a scope needs"):
        FetchScope(*arguments)


def test_nitrate_facts_sync_within_scope_only_when_fetch_is_complete(
    spark, tmp_path, target
):
    geometry = json.dumps(
        {
            "type": "Polygon",
            "coordinates": [[[-4, 47], [-2, 47], [-2, 49], [-4, 49], [-4, 47]]],
        }
    )
    shape = {
        "feature_id": 1,
        "couche": "SAGE",
        "code": "S",
        "epsg": 4326,
        "geometrie": geometry,
    }
    source = write_raw_tables(tmp_path / "raw", territory_shapes=[shape])

    def analysis(
        day: str, result: float, code: str = "a", department: str = "29"
    ) -> dict:
        location_fields = {
            "code_bss": code,
            "num_departement": department,
            "longitude": -3,
            "latitude": 48,
        }
        date_fields = {"date_mesure": day, "date_debut_prelevement": f"{day}T23:30:00Z"}
        return (
            location_fields | date_fields | {"code_param": "1340", "resultat": result}
        )

    def refresh(records: list[dict], **scope):
        api = service(records, tmp_path / "calls")
        return land_nitrate_analyses(
            spark, source, target, service=api, row_limit=LIMIT, **scope
        )

    def read_stored_results(table_name: str) -> list[float]:
        return sorted(
            row.result
            for row in Store(spark, target).table(table_name).read().collect()
        )

    unchanged = analysis("2020-01-01", 2)
    out_of_scope = [
        analysis("2019-12-31", 1),
        analysis("2020-04-01", 5),
        analysis("2020-03-01", 6, department="56"),
    ]
    refresh(
        [
            *out_of_scope,
            unchanged,
            unchanged,
            analysis("2020-02-01", 3),
            analysis("2020-03-01", 4),
        ]
    )
    updated_records = [
        unchanged,
        analysis("2020-02-01", 30),
        analysis("2020-03-31", 70, "b"),
    ]
    summary_df = refresh(
        updated_records, departments=[29], start=date(2020, 1, 1), end=date(2020, 4, 1)
    )
    assert_rows_equal(
        summary_df,
        [
            ("a", 2019, 0, 0, 0, 0, 1),
            ("a", 2020, 1, 0, 1, 1, 4),
            ("b", 2020, 0, 1, 0, 0, 1),
        ],
    )

    with pytest.raises(IncompleteFetchError):
        refresh(
            [unchanged] * (LIMIT + 1),
            departments=["29"],
            start=date(2020, 1, 1),
            end=date(2020, 1, 2),
        )
    assert (
        read_stored_results("nitrate_facts")
        == read_stored_results("nitrate_records")
        == [1, 2, 5, 6, 30, 70]
    )


def test_withdrawals_are_fetched_by_works_code_and_overwritten_by_period(
    spark, tmp_path, target
):
    department_by_code = {"a": "29", "idle": "29", "far": "75"}
    works = [
        {"code_ouvrage": code, "code_departement": department}
        for code, department in department_by_code.items()
    ]

    def land(volumes: dict[str, float], **period):
        records = [
            {
                "code_ouvrage": code,
                "date_mesure": day,
                "date_prelevement": day,
                "volume": volume,
            }
            for day, volume in volumes.items()
            for code in ("a", "far")
        ]
        works_transport, withdrawals_transport = (
            service(rows, tmp_path / "calls").transport for rows in (works, records)
        )
        api = PagedApi(
            "",
            4,
            2,
            transport=lambda url: (
                works_transport if "/ouvrages?" in url else withdrawals_transport
            )(url),
        )
        return land_withdrawals(
            spark, str(tmp_path), target, service=api, row_limit=LIMIT, **period
        )

    land({"2019-06-30": 1, "2019-07-01": 2, "2019-08-01": 3})
    landed_df = land(
        {"2019-06-30": 10, "2019-07-01": 20, "2020-01-01": 40}, start=date(2019, 7, 1)
    )
    assert_rows_equal(
        landed_df.select("works_code", "volume"),
        [("a", 1.0), ("a", 20.0), ("a", 40.0), ("idle", None)],
    )


def get_row_group_sizes(df) -> list[int]:
    footers = (
        pq.read_metadata(unquote(path).removeprefix("file://"))
        for path in df.inputFiles()
    )
    return [
        footer.row_group(i).num_rows
        for footer in footers
        for i in range(footer.num_row_groups)
    ]


def test_large_responses_are_stored_in_small_row_groups(spark):
    def handle_request(url: str) -> tuple[int, str]:
        return 200, json.dumps(
            {"count": 40, "data": [Random(url).randbytes(2**18).hex()]}
        )

    pages_df = spark.range(40).selectExpr(
        "1 AS request_id", "'levels' AS endpoint", "int(id + 1) AS page"
    )
    sizes = get_row_group_sizes(
        PagedApi("", connections=1, transport=handle_request).fetch_pages(pages_df)
    )
    assert sum(sizes) == 40 and max(sizes) <= 10


def test_parsed_pages_are_stored_in_small_row_groups(spark, target):
    body = json.dumps({"count": 300_000, "data": [{"level": 1}] * 10_000})
    api = PagedApi("", 10_000, 1, transport=lambda _: (200, body))
    table = Store(spark, target).table("levels")
    with fetch_pages_for_refresh(
        api,
        Endpoint("x", {"level": "int"}),
        FetchScope(["a"]).batch(spark),
        ShardingConfig("code"),
        table,
    ) as pages_df:
        assert pages_df.selectExpr("sum(size(data))").first() == (300_000,)
        sizes = get_row_group_sizes(table.store.table("levels_saved_pages").read())
    assert sum(sizes) == 30 and max(sizes) <= 10


def make_range_filter_service(
    records: list[dict], code_field: str, log_dir: Path
) -> PagedApi:
    """Build a mock API like :func:`service` that also supports a range filter on ``code_field``."""

    def handle_request(url: str) -> tuple[int, str]:
        params = dict(parse_qsl(url.partition("?")[2]))
        low = params.get("from_code", "")
        high = params.get("before_code", "\U0010ffff")
        return service(
            [record for record in records if low <= (record[code_field] or "") < high],
            log_dir,
        ).transport(url)

    return PagedApi("", page_size=4, connections=2, transport=handle_request)


def test_single_day_nitrate_request_over_row_limit_is_sharded_by_station(
    spark, tmp_path, target
):
    base_record = {
        "num_departement": "29",
        "code_param": "1340",
        "date_mesure": "2020-01-01",
    }
    base_record["date_debut_prelevement"] = "2020-01-01T10:00:00Z"
    codes = ["m"] * LIMIT + ["m/2", "é", "a,b", None, "", "z", "z", "0"]
    records = [
        base_record | {"code_bss": code, "resultat": result}
        for result, code in enumerate(codes)
    ]
    source = write_raw_tables(tmp_path / "raw")
    api = make_range_filter_service(records, "code_bss", tmp_path / "calls")
    scope = {"departments": ["29"], "start": date(2020, 1, 1), "end": date(2020, 1, 2)}
    land_nitrate_analyses(spark, source, target, service=api, row_limit=LIMIT, **scope)
    store = Store(spark, target)
    assert_rows_equal(
        store.table("nitrate_records").read().selectExpr("int(result)", "code_bss"),
        enumerate(codes),
    )
    assert store.table("nitrate_records_requests").read().selectExpr(
        "sum(announced)"
    ).first() == (len(codes),)


def test_plan_combines_date_range_and_code_range_sharding(spark, tmp_path):
    records = [
        {"num": "29", "station": str(n), "date_mesure": f"2020-01-0{day}"}
        for n in range(11)
        for day in (1, 5)
    ]
    api = make_range_filter_service(records, "station", tmp_path)
    sharding = ShardingConfig("num", DAYS, LIMIT, code_field="station")
    requests_df = plan_requests(
        api,
        "analyses",
        FetchScope(["29"], date(2020, 1, 1), date(2020, 1, 6)).batch(spark),
        sharding,
    )
    assert_rows_equal(requests_df.groupBy("verdict").sum("announced"), [(FITS, 22)])


def test_single_code_over_row_limit_is_isolated_and_marked_too_large(spark, tmp_path):
    records = [
        {"num": "29", "station": code} for code in ["m"] * (LIMIT + 1) + ["a", "z"]
    ]
    api = make_range_filter_service(records, "station", tmp_path)
    sharding = ShardingConfig("num", (), LIMIT, code_field="station")
    requests_df = plan_requests(
        api, "analyses", FetchScope(["29"]).batch(spark), sharding
    )
    assert_rows_equal(
        requests_df.select("announced", "verdict"),
        [(1, FITS), (LIMIT + 1, TOO_LARGE), (1, FITS)],
    )


def test_lands_all_works_when_department_exceeds_row_limit(spark, tmp_path, target):
    codes = [f"W{i:02d}" for i in range(23)]
    works = [{"code_ouvrage": code, "code_departement": "29"} for code in codes]
    works_transport = make_range_filter_service(
        works, "code_ouvrage", tmp_path / "calls"
    ).transport
    withdrawals_transport = service(
        [{"code_ouvrage": "W22", "date_prelevement": "2019-06-30", "volume": 7}],
        tmp_path,
    ).transport
    api = PagedApi(
        "",
        4,
        2,
        transport=lambda url: (
            works_transport if "/ouvrages?" in url else withdrawals_transport
        )(url),
    )
    landed_df = land_withdrawals(
        spark, str(tmp_path), target, service=api, departments=["29"], row_limit=LIMIT
    )
    assert_rows_equal(
        landed_df.select("works_code", "volume"),
        [(code, 7.0 if code == "W22" else None) for code in codes],
    )

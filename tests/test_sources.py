"""Tests for the source readers. All files and API responses are synthetic, and some are deliberately corrupt."""

from __future__ import annotations

import json
import os
import re
import subprocess
import sys
import tracemalloc
from datetime import date
from functools import partial
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from aquifold.plans.algae import areas
from aquifold.plans.intake import landing
from aquifold.sources import api, delimited, deliveries, fetch, shapes, workbooks
from aquifold.sources.tables import SCHEMAS, RawTables
from tests.builders import workbook
from tests.comparison import assert_rows_equal, collect_rows

FILES_SCHEMA = "file_path string, content binary"
PAGES_SCHEMA = "request_id bigint, endpoint string, page int, page_size int, status int, body string"
THINGS_ENDPOINT = api.Endpoint(
    "things", {"code": "string", "size": "double", "owner": "struct<name string>"}
)


def test_valid_page_requires_complete_json_with_data_array(frame):
    valid_body = '{"count": 1, "data": [{"code": "kept"}]}'
    invalid_bodies = [
        valid_body[:-1],
        valid_body[:-3],
        valid_body + " trailing",
        valid_body * 2,
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
    ]
    invalid_bodies += [
        '{"data": {}}',
        '{"count": 5}',
        '{"data": [{"size": "x", "code": "cut"}',
        "<html>",
        "",
        None,
    ]
    pages = [(1, "things", 1, 9, 200, body) for body in invalid_bodies]
    pages += [
        (1, "things", 1, 9, 503, valid_body),
        (1, "others", 1, 9, 200, valid_body),
        (1, "things", 1, 9, 206, valid_body),
    ]
    assert_rows_equal(
        api.read_records(frame(PAGES_SCHEMA, pages), THINGS_ENDPOINT),
        [("kept", None, None)],
    )


def test_malformed_field_becomes_null_without_affecting_other_fields(frame):
    records = [
        {"code": "007", "size": 1.1, "owner": {"name": "Élo"}},
        {"code": "b", "size": "0,5", "owner": "nobody"},
        {"code": "c", "size": True},
        {"code": "d", "size": "NaN"},
        {"size": " 2.5 "},
    ]
    pages_df = frame(
        PAGES_SCHEMA,
        [(1, "things", 1, 9, 200, json.dumps({"count": "many", "data": records}))],
    )
    expected = [
        ("007", 1.1, "Élo"),
        ("b", None, None),
        ("c", None, None),
        ("d", None, None),
        (None, 2.5, None),
    ]
    assert_rows_equal(api.read_records(pages_df, THINGS_ENDPOINT), expected)


@pytest.mark.parametrize(
    ("record", "expected"),
    [
        ({"code": {"a": 1}, "size": 1}, (None, 1.0, None)),
        ({"code": [1], "owner": {"name": ["x"]}}, (None, None, None)),
        ({"code": "[1]", "owner": {"name": "{x}"}}, ("[1]", None, "{x}")),
        ({"code": "a", "size": "12d"}, ("a", None, None)),
        ({"code": "a", "size": "Infinity"}, ("a", None, None)),
    ],
)
def test_string_fields_must_be_scalars_and_quoted_numbers_plain_decimals(
    frame, record, expected
):
    pages_df = frame(
        PAGES_SCHEMA, [(1, "things", 1, 9, 200, json.dumps({"data": [record]}))]
    )
    assert_rows_equal(api.read_records(pages_df, THINGS_ENDPOINT), [expected])


def test_large_request_enumerates_pages_across_tasks_and_reports_gaps_as_ranges(frame):
    body = json.dumps({"count": 3_000_000, "data": []})
    parsed_df = api.parse_pages(
        frame(
            PAGES_SCHEMA,
            [(1, "a", page, 1, 206, body) for page in (2, 9_999, 10_000, 50_000)],
        )
    )
    partition_counts = (
        api.explode_page_numbers(api.compute_expected_pages(parsed_df))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(row[1] for row in partition_counts) == 3_000_000
        and max(row[1] for row in partition_counts) < 1_000_000
    )
    gaps = [(1, 1), (3, 9_998), (10_001, 49_999), (50_001, 3_000_000)]
    assert_rows_equal(
        api.find_missing_page_ranges(parsed_df).drop(*api.REQUEST_KEY), gaps
    )


def test_reports_expected_or_attempted_pages_that_are_missing(frame):
    body = json.dumps({"count": 7, "data": [{}, {}]})
    attempts = [
        (1, "a", 1, 2, 206, body),
        (1, "a", 2, 2, 503, None),
        (1, "a", 2, 2, 206, body),
    ]
    attempts += [
        (1, "a", 3, 2, 504, None),
        (2, "a", 1, 2, 400, None),
        (3, "a", 1, 0, 200, body),
    ]
    attempts += [(4, "a", 1, 2, 200, '{"count": 0, "data": []}')]
    parsed_df = api.parse_pages(frame(PAGES_SCHEMA, attempts))
    assert_rows_equal(
        api.missing_pages(parsed_df), [(1, "a", 3, 1), (1, "a", 4, 0), (2, "a", 1, 1)]
    )
    assert_rows_equal(
        api.find_missing_page_ranges(parsed_df), [(1, "a", 3, 4), (2, "a", 1, 1)]
    )
    assert_rows_equal(
        api.audit_requests(parsed_df).drop("endpoint"),
        [
            (1, 4, 2, 7, 4, 2, 4, False),
            (2, 1, 1, None, None, None, 0, False),
            (3, 1, 0, 7, None, None, 2, False),
            (4, 1, 0, 0, 0, 0, 0, True),
        ],
    )


def test_sharded_requests_fetch_every_page_and_retry_on_503(frame):
    failed_urls = set()

    def fake_transport(url: str):
        query = {
            name: values[0] for name, values in parse_qs(urlsplit(url).query).items()
        }
        page = int(query["page"])
        size = int(query["size"])
        if page == 2 and url not in failed_urls:
            failed_urls.add(url)
            return 503, None
        records = [
            {
                "code_bss": code,
                "date_mesure": query["date_debut_mesure"],
                "timestamp_mesure": timestamp,
            }
            for code in query["code_bss"].split(",")
            for timestamp in range(3)
        ]
        return 206, json.dumps(
            {"count": len(records), "data": records[(page - 1) * size : page * size]}
        )

    stations = ["a/1", "b/2", "c/3"]
    keys_df = frame("code_bss string", stations)
    period = {"date_debut_mesure": "2022-01-01"}
    requests_df = landing.build_sharded_requests(
        keys_df, landing.LEVEL_ENDPOINT, "code_bss", 2, period
    )
    pages_df = fetch.PagedApi(
        "https://water.invalid", 4, first_pause_seconds=0, transport=fake_transport
    ).fetch(requests_df)

    attempts_df = pages_df.join(requests_df, "request_id").select(
        "parameters.code_bss", "page", "status"
    )
    assert_rows_equal(
        attempts_df,
        [
            ("a/1,b/2", 1, 206),
            ("a/1,b/2", 2, 503),
            ("a/1,b/2", 2, 206),
            ("c/3", 1, 206),
        ],
    )
    assert pages_df.dtypes == frame(SCHEMAS["api_pages"], []).dtypes
    readings_df = landing.level_readings(pages_df)
    assert readings_df.dtypes == frame(SCHEMAS["level_readings"], []).dtypes
    expected = [
        (code, date(2022, 1, 1), timestamp)
        for code in stations
        for timestamp in range(3)
    ]
    assert_rows_equal(
        readings_df.select("code_bss", "date_mesure", "timestamp_mesure"), expected
    )


def test_truncated_page_can_be_refetched_individually(frame):
    body = json.dumps({"count": 3, "data": [{}]})
    requests_df = frame(
        "request_id bigint, endpoint string, parameters map<string, string>",
        [(1, "things", None)],
    )
    flaky_api = fetch.PagedApi(
        "",
        1,
        attempts=1,
        transport=lambda url: (206, body[:9] if "=2" in url else body),
    )
    pages_df = flaky_api.fetch(requests_df)

    healthy_api = fetch.PagedApi(
        "https://water.invalid", 1, transport=lambda url: (206, body)
    )
    refetched_df = healthy_api.fetch_listed(
        api.missing_pages(api.parse_pages(pages_df)), requests_df
    )
    assert_rows_equal(refetched_df.select("page"), [(2,)])
    assert (
        api.audit_requests(api.parse_pages(pages_df.unionByName(refetched_df)))
        .first()
        .complete
    )


def test_page_validation_does_not_hold_records_in_memory():
    body = json.dumps(
        {
            "count": 5000,
            "data": [{"code": f"a/{n}", "size": n / 2} for n in range(5000)],
        }
    )
    invalid_bodies = [
        None,
        body[:-1],
        "true",
        f"[{body}]",
        '{"data": {"data": []}}',
        '{"data": [NaN]}',
        '{"count": 1}',
    ]
    responses = iter([*invalid_bodies, body])
    tracemalloc.start()
    try:
        attempts = list(
            fetch._fetch_with_retries(
                lambda _: (200, next(responses)), None, 0, "things"
            )
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert attempts == [(200, response) for response in [*invalid_bodies, body]]
    assert peak_bytes < len(body)


def test_executor_functions_unpickle_without_aquifold_installed(frame, monkeypatch):
    files_df = frame(FILES_SCHEMA, [])
    captured_tasks = []
    map_in_arrow = type(files_df).mapInArrow

    def record_task(df, task, schema):
        captured_tasks.append(task)
        return map_in_arrow(df, task, schema)

    monkeypatch.setattr(type(files_df), "mapInArrow", record_task)
    workbooks.read_cells(files_df)
    workbooks.read_sheets(files_df, workbooks.SheetLayout("sites", 1, 1, {}))
    requests_df = frame(
        "request_id bigint, endpoint string, parameters map<string, string>", []
    )
    fetch.PagedApi("https://water.invalid").fetch(requests_df)

    assert len(captured_tasks) == 4
    unpickle_script = "import pickle, sys; sys.modules['aquifold'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(captured_tasks),
        check=True,
    )


def test_default_transport_reports_connection_failure(tmp_path):
    (tmp_path / "page.json").write_text("{}")
    assert fetch.http_get((tmp_path / "page.json").as_uri()) == (200, "{}")
    assert fetch.http_get((tmp_path / "absent.json").as_uri()) == (
        fetch.NO_RESPONSE_STATUS,
        None,
    )


def test_biology_records_are_parsed_into_raw_table(spark, frame, tiny):
    expected_df = RawTables(spark, tiny)["bio_results"]
    body = json.dumps({"data": expected_df.toArrow().to_pylist()})
    assert_rows_equal(
        landing.bio_results(
            frame(PAGES_SCHEMA, [(1, landing.BIOLOGY_ENDPOINT, 1, 9, 200, body)])
        ),
        expected_df,
    )


def test_relational_dump_is_joined_on_common_columns(spark, tiny):
    flat_df = RawTables(spark, tiny)["fish_operations"]
    scores_df = flat_df.where("ipr IS NOT NULL").select("ope_id", "ipr")
    assert_rows_equal(
        landing.fish_operations(
            flat_df.drop("ipr", "pro_libelle"),
            scores_df,
            flat_df["ope_id", "pro_libelle"],
        ),
        flat_df,
    )
    with pytest.raises(ValueError, match="in common"):
        landing.fish_operations(flat_df, spark.range(1))


def test_delivered_files_are_discovered_by_family_sender_and_period(spark, tmp_path):
    names = [
        "a/suivi_2020.xlsx",
        "a/~$suivi_2020.xlsx",
        "b/v1_2020.xlsx",
        "b/v2_2020.xlsx",
        "b/point_fev22.xlsx",
    ]
    for name in [*names, "a/notes.xlsx"]:
        (tmp_path / "baignade" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "baignade" / name).write_bytes(b"x")
    files_df = deliveries.scan_deliveries(spark, str(tmp_path))
    assert files_df.count() == len(names) + 1
    assert_rows_equal(
        deliveries.filter_unambiguous_files(
            deliveries.filter_usable_files(files_df.dropna(), "baignade")
        ).select("file_path", "period_start"),
        [
            ("baignade/a/suivi_2020.xlsx", date(2020, 1, 1)),
            ("baignade/b/point_fev22.xlsx", date(2022, 2, 1)),
        ],
    )


def test_plain_csv_preserves_leading_zeros(spark, tmp_path):
    (tmp_path / "types.csv").write_text(
        '\ufeffstation;type\n04178000; "B4" \n04178001;\n', encoding="utf-8"
    )
    df = delimited.read_delimited(
        spark, str(tmp_path), "station string, type string", quote=False, trim=True
    )
    assert_rows_equal(df, [("04178000", '"B4"'), ("04178001", None)])


def test_plain_csv_maps_columns_by_header_and_preserves_newlines_and_empty_strings(
    spark, tmp_path
):
    (tmp_path / "sites.csv").write_text(
        '\ufefflabel;extra;n\n"a\nb";x;1\n"";x;2\n;x;\n', encoding="utf-8"
    )
    df = delimited.read_delimited(spark, str(tmp_path), "n int, label string")
    assert_rows_equal(df, [(1, "a\nb"), (2, ""), (None, None)])
    with pytest.raises(ValueError, match="no column code"):
        delimited.read_delimited(spark, str(tmp_path), "n int, code string")


def test_malformed_csv_line_raises_or_is_reported(spark, tmp_path):
    (tmp_path / "sites.csv").write_text("n;label\n1;a\nx;b\n")
    read_csv = partial(
        delimited.read_delimited,
        spark,
        str(tmp_path),
        "n int, label string",
        multi_line=False,
    )
    assert_rows_equal(read_csv(malformed="line"), [(1, "a", None), (None, "b", "x;b")])
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv().collect()


def test_large_file_is_parsed_across_multiple_tasks(frame, monkeypatch):
    monkeypatch.setattr(delimited, "LARGE_FILE_BYTES", 100)
    content = "\n".join(["A", *map(str, range(500))]).encode()
    records_df = delimited.parse_delimited_files(
        frame(FILES_SCHEMA, [("large", content)])
    )
    rows = records_df.select(
        "line_no", delimited.field("A"), F.spark_partition_id()
    ).collect()
    assert (
        sorted(row[:2] for row in rows) == [(n, str(n)) for n in range(500)]
        and len({row[2] for row in rows}) > 4
    )


def test_same_size_rewrite_of_partition_file_changes_table_fingerprint(spark, tmp_path):
    part_file = tmp_path / "fish_lots.parquet" / "year=2020" / "part"
    part_file.parent.mkdir(parents=True)
    part_file.write_text("a")
    os.utime(part_file, (1, 1))
    fingerprint_before = RawTables(spark, str(tmp_path)).fingerprint("fish_lots")
    part_file.write_text("b")
    assert (
        RawTables(spark, str(tmp_path)).fingerprint("fish_lots") != fingerprint_before
    )


def test_invalid_cell_keeps_raw_value_without_affecting_other_cells(frame):
    row_xml = '<row><c s="1"><v>20200615</v></c><c><v>n/a</v></c><c t="s"><v>9</v></c><c s="1"><v>25569</v></c></row>'
    files_df = frame(FILES_SCHEMA, [("w", workbook({"s": row_xml}))])
    expected = [
        (None, 20200615.0, None),
        ("n/a", None, None),
        ("9", None, None),
        (None, None, date(1970, 1, 1)),
    ]
    assert_rows_equal(
        workbooks.read_cells(files_df).select(
            "text_value", "number_value", "date_value"
        ),
        expected,
    )
    assert workbooks.unreadable_workbooks(files_df).isEmpty()


def test_records_are_parsed_with_per_file_headers(frame):
    long_comment = 'a ""quoted"" word; ' * 5000
    files = {
        "bom": '\ufeffbanner\r\n"A";"B"\r\n01;"x;""y"""\r\n\r\nNA;"NA"\r\n'.encode(),
        "moved": f'banner\n\nC;B;A\n;"{long_comment}";2\nshort'.encode(),
        "latin": b"banner\nA\n\xe9\n",
        "header only": b"banner\nA;B\n",
        "empty": b"",
    }
    records_df = delimited.parse_delimited_files(
        frame(FILES_SCHEMA, files.items()), banner_lines=1
    )
    assert_rows_equal(
        records_df.select(
            "file_path", "line_no", delimited.field("A"), delimited.field("B")
        ),
        [
            ("bom", 0, "01", 'x;"y"'),
            ("bom", 1, None, None),
            ("moved", 0, "2", long_comment.replace('""', '"')),
            ("moved", 1, None, None),
            ("latin", 0, "\ufffd", None),
        ],
    )


def test_parses_every_cell_type(frame):
    rows_xml = """<row r="2"><c r="AB2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c s="1"/><c t="e"><v>#N/A</v></c></row>
        <row><c s="1"><v>25569.75</v></c><c s="2"><v>43831</v></c><c s="3"><v>1E2</v></c>
        <c t="b"><v>1</v></c><c t="str"><f>A1</f><v>007</v></c></row>"""
    shared_strings = "<si><t> a &amp; b </t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>"
    mac_workbook = workbook(
        {"s": '<row><c s="1"><v>1</v></c></row>'}, options='<workbookPr date1904="1"/>'
    )
    cells_df = workbooks.read_cells(
        frame(
            FILES_SCHEMA,
            [("w", workbook({"s": rows_xml}, shared_strings)), ("mac", mac_workbook)],
        )
    )
    assert_rows_equal(
        cells_df.select(
            "row_no", "column_no", "text_value", "number_value", "date_value"
        ),
        [
            (2, 28, " a & b ", None, None),
            (2, 29, "rich", None, None),
            (3, 1, None, None, date(1970, 1, 1)),
            (3, 2, None, None, date(2020, 1, 1)),
            (3, 3, None, 100.0, None),
            (3, 4, "TRUE", None, None),
            (3, 5, "007", None, None),
            (1, 1, None, None, date(1904, 1, 2)),
        ],
    )


def test_sheets_are_selected_by_name_position_or_pattern_and_limited_to_cell_range(
    frame,
):
    sheet_rows = {1: [11, 12, 13], 2: [21, 22, 23]}
    files_df = frame(
        FILES_SCHEMA,
        [
            (
                "w",
                workbook(
                    dict.fromkeys(["one", "two", "2020_three", "four"], sheet_rows)
                ),
            )
        ],
    )
    cells_df = workbooks.read_cells(
        files_df,
        ["one", 2, re.compile("three$")],
        rows=range(2, 3),
        columns=range(2, 3),
    )
    assert_rows_equal(
        cells_df.select("sheet_no", "number_value"), [(1, 22.0), (2, 22.0), (3, 22.0)]
    )


def test_corrupt_workbook_yields_error_row_and_no_cells(frame):
    valid_workbook = workbook({"s": {1: ["x"]}})
    files = {
        "whole": valid_workbook,
        "empty": b"",
        "cut": valid_workbook[:-40],
        "bad tab": workbook({"s": {1: ["x"]}, "t": "<row>"}),
    }
    cells_df = workbooks.read_cells(frame(FILES_SCHEMA, files.items()))
    expected = [
        ("whole", "x", False),
        ("empty", None, True),
        ("cut", None, True),
        ("bad tab", None, True),
    ]
    assert_rows_equal(
        cells_df.selectExpr("file_path", "text_value", "error IS NOT NULL"), expected
    )


def test_algae_workbook_is_parsed_into_wide_table(frame):
    rows_by_sheet = {
        "x_liste_sites": {
            1: ["NOM_SITE", "NumGeo", "occ_2002-2020"],
            2: ["Anse", 12, 8],
            3: [None, None, 99],
        },
        "suivis_renf_2021": {
            1: ["nom_du_site", "SF_2021_05", "Dep"],
            2: ["Anse", 1.5, "22"],
        },
        "sableux__sf_3inv_2021": {
            1: ["NOM_SITE", "CUMUL_3INV_2021"],
            2: ["Anse", -999],
        },
        "vasières_max_2021": {
            1: [
                "NOM_SITE",
                "MAX_3INV_2021",
                "MAX_MAX_3INV_2008_2021",
                "Moyenne_max_2008_2021",
            ],
            2: ["Ria", 4, 9, 5.5],
        },
    }
    sheets_df = landing.algae_sheets(
        frame(FILES_SCHEMA, [("w", workbook(rows_by_sheet))])
    )
    sites_df = frame(
        "site_id bigint, libelle string, typesite int", [(1, "Anse", 3), (2, "Ria", 3)]
    )
    assert_rows_equal(
        areas.sheet(sheets_df, areas.SITE_LIST).select("num_geo", "occ_2002_2020"),
        [("12", 8)],
    )
    assert_rows_equal(
        areas.build_monthly_facts(sheets_df, sites_df),
        [("Anse", 1, 2021, 5, 20210531, 1.5, 53, 782)],
    )
    means_df = areas.extract_provider_mudflat_means(sheets_df, sites_df)
    assert_rows_equal(
        means_df, [("Ria", 2, "mai septembre", 2021, "2008-2021", 3, None, 9.0, 5.5)]
    )
    assert (
        means_df.dtypes
        == areas.compute_interannual_means(
            areas.build_annual_areas(sheets_df), sites_df
        ).dtypes
    )


def test_geojson_features_are_parsed_as_multipolygons_or_flagged_invalid(frame):
    ring = [[0, 0, 12.5], [4, 0], [0, 4], [0, 0]]
    geometries = {
        "single": {"type": "Polygon", "coordinates": [ring]},
        "double": {"coordinates": [[ring], [ring]], "type": "MultiPolygon"},
        "line": {"type": "LineString", "coordinates": ring},
        "half a position": {"type": "Polygon", "coordinates": [[[1], [2, 3]]]},
        "nothing": None,
    }
    features = [
        {"properties": {"id": code}, "geometry": geometry}
        for code, geometry in geometries.items()
    ]
    files_df = frame(
        FILES_SCHEMA,
        [("layers/SAGE.json", json.dumps({"features": features}, indent=1).encode())],
    )
    layer_df = shapes.read_geojson(files_df, code="id", label="name").drop("problem")
    assert_rows_equal(layer_df.select("couche", "epsg").distinct(), [("SAGE", 4326)])
    assert_rows_equal(
        shapes.read_polygons(layer_df).selectExpr("code", "size(polygons)"),
        [("single", 1), ("double", 2)],
    )
    unsupported_crs_df = shapes.parse_polygons(layer_df.replace(4326, 27572, "epsg"))
    assert set(collect_rows(unsupported_crs_df.select("problem"))) == {
        ("unsupported coordinate system",)
    }

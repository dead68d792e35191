"""Tests for workbook jobs against an independent parser and plain Python references, since SQL cannot read workbooks."""

from __future__ import annotations

import calendar
import html
import io
import re
import zipfile
from collections import Counter, defaultdict
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from aquifold.catalogue import build_sql_query
from aquifold.plans.bathing import jobs as bathing
from aquifold.plans.bathing.combined import SERIES_NAMES
from aquifold.plans.groundwater.jobs import groundwater_bulletin_load
from aquifold.plans.intake import jobs as intake
from aquifold.sinks.store import Store
from aquifold.sources.tables import SCHEMAS
from aquifold.streaming.jobs import stream_cyano_alert_state
from tests.builders import build_arrow_table
from tests.comparison import assert_rows_equal, connect_duckdb

SITE_CODE_COLUMN = "SIT - Code national"
MEASURE_COLUMNS = (
    "Colonies de cyanobactéries (%)",
    "Cyanobactéries (cell./ml)",
    "Cyanobactéries toxinogènes (cell./ml)",
    "Cyanobactéries toxinogènes (mm3/L)",
    "Microcystines (µg/L)",
    "Anatoxine A (µg/L)",
    "Cylindrospermopsine (µg/L)",
    "Saxitoxine (µg/L)",
)
ALERT_THRESHOLDS = {
    "toxinogenes_mm3_l": 1,
    "microcystines": 0.3,
    "anatoxine_a": 0,
    "cylindrospermopsine": 42,
    "saxitoxine": 30,
}


def parse_workbook(content: bytes) -> dict[str, dict] | None:
    """Parse each sheet with regexes into cells keyed by (row, column). Return None if content is not a ZIP archive."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )

    def parse_cell(attributes: str, inner_xml: str):
        raw_value = re.sub("<.*?>", "", inner_xml)
        if " t=" in attributes:
            return html.unescape(
                re.sub("<.*?>", "", shared_strings[int(raw_value)])
                if 't="s"' in attributes
                else raw_value
            )
        is_date = (
            's="1"' in attributes
            and int(raw_value) - 25569 <= (date.max - date(1970, 1, 1)).days
        )
        return (
            date(1970, 1, 1) + timedelta(int(raw_value) - 25569)
            if is_date
            else float(raw_value)
        )

    return {
        name: {
            (int(row), ord(column) - 64): parse_cell(attributes, inner_xml)
            for column, row, attributes, inner_xml in re.findall(
                r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>',
                parts[f"xl/worksheets/sheet{sheet_no}.xml"],
                re.DOTALL,
            )
        }
        for sheet_no, name in enumerate(
            re.findall('<sheet name="(.*?)"', parts["xl/workbook.xml"]), start=1
        )
    }


def records(cells: dict, header_row: int) -> list[dict]:
    rows = defaultdict(dict)
    for (row, column), value in cells.items():
        if row > header_row:
            rows[row][cells[header_row, column].replace(" TOTALE", "")] = value
    return list(rows.values())


def number(cell) -> float | None:
    text = "".join(str(cell).split())
    return float(text) if re.fullmatch(r"-?\d+(\.\d+)?", text) else None


def day(cell) -> date | None:
    return cell if isinstance(cell, date) else None


def season_days(start: date, end: date, year: int) -> int | None:
    days = (min(end, date(year, 9, 15)) - max(start, date(year, 6, 15))).days
    return days if days >= 0 else None


class RawTables:
    """In-memory workbooks, sites and code lists loaded from a folder of raw tables."""

    def __init__(self, folder: str):
        self.folder = folder
        self.files = self.table("delivery_files")
        self.sites = self.table("monitoring_sites")
        self.site_ids = {site["code"]: site["site_id"] for site in self.sites}
        self.ids = {
            (code["liste"], code["code"]): code["ref_id"]
            for code in self.table("code_lists")
        }
        self.deliveries = defaultdict(list)
        for file in self.files:
            file["lock"] = file["file_name"].startswith("~")
            file["workbook"] = not file["lock"] and file["family"] not in (
                "indices",
                "pressions",
            )
            file["tabs"] = parse_workbook(file["content"]) if file["workbook"] else None
            self.deliveries[
                file["family"], file["folder"], file["period_start"]
            ].append(file)

    def table(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def bathing_rows(self, sheet_suffix: str, header_row: int):
        for (family, _, period), files in self.deliveries.items():
            data_files = [file for file in files if not file["lock"]]
            if family == "baignade" and len(data_files) == 1 and data_files[0]["tabs"]:
                (cells,) = [
                    cells
                    for name, cells in data_files[0]["tabs"].items()
                    if name.endswith(sheet_suffix)
                ]
                yield from (
                    (data_files[0]["file_path"], period.year, row)
                    for row in records(cells, header_row)
                )

    def bans(self):
        for _, year, row in self.bathing_rows("Détail", 5):
            yield year, row, day(row.get("INT - Date de début")), day(
                row.get("INT - Date de fin")
            )


@pytest.fixture(scope="module", params=["small", "rough"])
def delivered(request) -> RawTables:
    return RawTables(request.getfixturevalue(request.param))


def test_reads_cells_and_reports_unreadable_workbooks(spark, delivered, target):
    cell_types = (str, float, date)
    expected = [
        (
            file["file_path"],
            sheet_no,
            *address,
            name,
            *(value if type(value) is cell_type else None for cell_type in cell_types),
        )
        for file in delivered.files
        for sheet_no, (name, cells) in enumerate((file["tabs"] or {}).items(), start=1)
        for address, value in cells.items()
    ]
    assert_rows_equal(
        intake.workbook_cells_read(spark, delivered.folder, target), expected
    )
    expected_unreadable = [
        (file["file_path"],)
        for file in delivered.files
        if file["workbook"] and not file["tabs"]
    ]
    assert_rows_equal(
        Store(spark, target).table("unreadable_workbooks").read().select("file_path"),
        expected_unreadable,
    )


def test_delivery_discovery_matches_reference(spark, delivered):
    expected = []
    for key, files in delivered.deliveries.items():
        data_files = [file for file in files if not file["lock"]]
        statuses = {
            "missing": not data_files,
            "ambiguous": key[0] == "baignade" and len(data_files) > 1,
            "unreadable": any(
                file["workbook"] and not file["tabs"] for file in data_files
            ),
            "accepted": True,
        }
        total_bytes = sum(len(file["content"]) for file in data_files)
        expected.append(
            (
                *key,
                len(data_files),
                len(files) - len(data_files),
                total_bytes,
                max(statuses, key=statuses.get),
            )
        )
    assert_rows_equal(intake.delivery_discovery(spark, delivered.folder), expected)


def test_bathing_seasons_match_reference(spark, delivered):
    ref_ids = delivered.ids.get(("rdd", "0000000024")), delivered.ids.get(
        ("unite", "61")
    )
    expected = [
        (
            row[SITE_CODE_COLUMN],
            delivered.site_ids.get(row[SITE_CODE_COLUMN]),
            *map(
                row.get,
                ("SIT - Nom", "PSV - Commune - Nom", "SIT - Type d'eau CEE - Libellé"),
            ),
            *(
                number(row.get(f"PSV - Coordonnées Lambert II - {axis}"))
                for axis in "XY"
            ),
            *(
                year,
                date(year, 6, 15),
                date(year, 9, 15),
                92,
                *ref_ids,
                row.get("Observations"),
            ),
        )
        for _, year, row in delivered.bathing_rows("Liste des sites BZH", 1)
        if SITE_CODE_COLUMN in row
    ]
    assert_rows_equal(bathing.bathing_seasons_load(spark, delivered.folder), expected)


def test_bathing_bans_match_reference(spark, delivered):
    expected = [
        (
            *(
                row.get(SITE_CODE_COLUMN),
                delivered.site_ids.get(row.get(SITE_CODE_COLUMN)),
                start,
                end,
            ),
            *(
                ((end - start).days, season_days(start, end, year))
                if start and end
                else (None, None)
            ),
            *(
                delivered.ids.get(("unite", "61")),
                row.get("INT - Type - Libellé"),
                row.get("INT - Commentaires"),
            ),
        )
        for year, row, start, end in delivered.bans()
    ]
    assert_rows_equal(bathing.bathing_bans_load(spark, delivered.folder), expected)


def test_exceedance_days_match_reference(spark, delivered, target):
    cell_counts = defaultdict(list)
    for path, year, row in delivered.bathing_rows("Dénombrements Cyanos", 5):
        if SITE_CODE_COLUMN in row and day(row.get("PLV - Date")):
            count = number(
                next(
                    (value for header, value in row.items() if "traduite" in header),
                    None,
                )
            )
            cell_counts[path, row[SITE_CODE_COLUMN], year].append(
                (row["PLV - Date"], None if count is None else int(count))
            )
    expected = []
    for (path, site, year), series in cell_counts.items():
        series.sort(
            key=lambda sample: (sample[0], sample[1] is not None, sample[1] or 0)
        )
        for (start, count), (end, _) in zip(
            series, [*series[1:], (date(year, 9, 15), None)]
        ):
            expected.append(
                (
                    path,
                    site,
                    start,
                    count,
                    season_days(start, end, year) if (count or 0) > 100_000 else 0,
                )
            )
    assert_rows_equal(
        bathing.cyano_exceedance_days(spark, delivered.folder, target), expected
    )
    summary = Store(spark, target).table("bloom_summary").read().first()
    assert summary.total_days == sum(row[-1] or 0 for row in expected) > 0


def test_alert_days_covered_by_bans(spark, delivered):
    alerts, bans = defaultdict(set), defaultdict(list)
    for sample in delivered.table("bathing_samples"):
        is_alert = any(
            (number(sample[name]) or 0) > threshold
            for name, threshold in ALERT_THRESHOLDS.items()
        )
        if is_alert and None not in (sample["site_code"], sample["plv_date"]):
            alerts[sample["site_code"], sample["plv_date"].year].add(sample["plv_date"])
    for _, row, start, end in delivered.bans():
        if start:
            bans[row.get(SITE_CODE_COLUMN)].append(
                (start, end or date(start.year, 9, 15))
            )
    expected = []
    for (site, year), days in alerts.items():
        uncovered_days = [
            alert_day
            for alert_day in days
            if not any(start <= alert_day <= end for start, end in bans[site])
        ]
        expected.append(
            (
                site,
                year,
                len(days),
                len(days) - len(uncovered_days),
                min(uncovered_days, default=None),
            )
        )
    assert_rows_equal(bathing.bathing_alerts_vs_bans(spark, delivered.folder), expected)


def test_workbook_load_matches_sql_decoding_and_reports_rejections(
    spark, delivered, target
):
    rows = list(delivered.bathing_rows("Cyanos_Toxines", 8))
    samples = [
        (row.get(SITE_CODE_COLUMN), day(row.get("PLV - Date")), row.get("PLV - Code"))
        + tuple(str(row[name]) if name in row else None for name in MEASURE_COLUMNS)
        for _, _, row in rows
    ]
    analyses_df = bathing.bathing_workbook_load(spark, delivered.folder, target)
    with connect_duckdb(delivered.folder) as connection:
        connection.from_arrow(
            build_arrow_table(SCHEMAS["bathing_samples"], samples)
        ).create_view("bathing_samples")
        expected = (
            connection.sql(build_sql_query("cyano_analyses_load"))
            .select(*analyses_df.columns[1:])
            .fetchall()
        )
    assert_rows_equal(analyses_df.drop("file_path"), expected)
    rows_per_file = Counter(path for path, _, _ in rows)
    assert_rows_equal(
        analyses_df.groupBy("file_path").count(),
        [(path, 10 * count) for path, count in rows_per_file.items()],
    )

    deliveries_df = intake.delivery_discovery(spark, delivered.folder)
    rejected_df = deliveries_df.where(
        "family = 'baignade' AND status IN ('ambiguous', 'unreadable')"
    )
    reported_df = Store(spark, target).table("bathing_rejections").read()
    assert_rows_equal(
        reported_df.select("folder", "period_start"),
        rejected_df.select("folder", "period_start"),
    )


def test_counts_and_toxins_are_combined_as_named_series(spark, delivered):
    cell_counts, expected = defaultdict(list), set()
    for path, year, row in delivered.bathing_rows("Dénombrements Cyanos", 5):
        if SITE_CODE_COLUMN in row and day(row.get("PLV - Date")):
            count = number(
                next(
                    (value for header, value in row.items() if "traduite" in header),
                    None,
                )
            )
            code = row.get(
                "PLV - Code", f"{row[SITE_CODE_COLUMN]}{row['PLV - Date']:%y%m%d}"
            )
            cell_counts[path, row[SITE_CODE_COLUMN], year].append(
                (row["PLV - Date"], -1 if count is None else count, code, count)
            )
    for (_, site, year), series in cell_counts.items():
        series.sort()
        for (start, filled_count, code, count), (end, *_) in zip(
            series, [*series[1:], (date(year, 9, 15),)]
        ):
            days = season_days(start, end, year) if filled_count > 100_000 else 0
            expected.add(
                (
                    site,
                    start,
                    code,
                    "Nombre de cellules de cyanobactéries",
                    count,
                    "n(cellules)/mL",
                )
            )
            expected.add(
                (
                    site,
                    start,
                    code,
                    "nbjours_Sup_100000",
                    None if days is None else float(days),
                    "nb jours",
                )
            )

    codes = delivered.table("code_lists")
    symbols = {
        code["ref_id"]: code["symbole"] for code in codes if code["liste"] == "unite"
    }
    units = {
        code["code"]: symbols.get(code["unite_id"])
        for code in codes
        if code["liste"] == "serie"
    }
    for fact in bathing.bathing_workbook_load(spark, delivered.folder).collect():
        sample_key = (
            fact.site_code,
            fact.date_id and date.fromisoformat(str(fact.date_id)),
            fact.sample_code,
        )
        expected.add(
            (
                *sample_key,
                SERIES_NAMES[fact.series_code],
                fact.result,
                units.get(fact.series_code),
            )
        )
    assert_rows_equal(bathing.cyano_results_combined(spark, delivered.folder), expected)


def test_groundwater_bulletins_match_reference(spark, delivered):
    series_by_header = {
        "Niveau": "nappe_niveau_mensuel_expertise",
        "Evolution": "nappe_variation_mensuelle_expertise",
    }
    site_ids_by_code = defaultdict(list)
    for site in delivered.sites:
        if site["typesite"] == 4:
            site_ids_by_code[site["code"][:10]].append(site["site_id"])
    expected = []
    for file in delivered.files:
        if not (file["family"].startswith("bulletin") and file["tabs"]):
            continue
        for row in records(next(iter(file["tabs"].values())), 1):
            code, month = row.get("Num_BSS"), day(row.get("periode"))
            if code and file["family"] == "bulletin_mensuel":
                code, month = code.replace("-", ""), file["period_start"]
            date_id = month and int(
                f"{month:%Y%m}{calendar.monthrange(month.year, month.month)[1]}"
            )
            expected += [
                (
                    file["file_path"],
                    code,
                    site_id,
                    date_id,
                    name,
                    delivered.ids.get(("serie", name)),
                    row.get(header),
                )
                for site_id in site_ids_by_code.get(code, [None])
                for header, name in series_by_header.items()
                if code
            ]
    assert_rows_equal(groundwater_bulletin_load(spark, delivered.folder), expected)


def test_samples_are_landed_once_and_feed_alert_stream(
    spark, delivered, tmp_path, target
):
    alerts_path = str(tmp_path / "alerts")
    bathing.land_bathing_samples(spark, delivered.folder, target, years=[2020])
    stream_cyano_alert_state(spark, [target, delivered.folder], alerts_path)
    landed_df = bathing.land_bathing_samples(spark, delivered.folder, target)
    sheet_rows = list(delivered.bathing_rows("Cyanos_Toxines", 8))
    assert_rows_equal(
        [
            (row.file_path, row.site_code, row.plv_date, *map(number, row[3:11]))
            for row in landed_df.collect()
        ],
        [
            (
                path,
                row.get(SITE_CODE_COLUMN),
                day(row.get("PLV - Date")),
                *(number(row.get(name)) for name in MEASURE_COLUMNS),
            )
            for path, _, row in sheet_rows
        ],
    )
    first_run_count = sum(year == 2020 for _, year, _ in sheet_rows)
    runs = Store(spark, target).table("bathing_samples").runs()
    assert [run["rows_inserted"] for run in runs] == [
        first_run_count,
        len(sheet_rows) - first_run_count,
    ] and 0 < first_run_count < len(sheet_rows)

    samples = (
        (row.get(SITE_CODE_COLUMN), day(row.get("PLV - Date")))
        for _, _, row in sheet_rows
    )
    latest_date_by_site = dict(
        sorted(sample for sample in samples if None not in sample)
    )
    states_df = stream_cyano_alert_state(spark, [target, delivered.folder], alerts_path)
    assert_rows_equal(
        states_df.select("site_code", "last_date"), latest_date_by_site.items()
    )

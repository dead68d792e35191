"""Edge-case tests for the business rules of individual jobs and the reports they write alongside their results.

All test data is synthetic.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone

import pytest

from aquifold.catalogue import jobs
from aquifold.sinks.catalog import ensure_catalog_schema
from aquifold.sinks.exports import read_exported_lines
from aquifold.sinks.store import Store
from tests.builders import write_raw_tables, workbook
from tests.comparison import assert_rows_equal

SITE_CODE_COLUMN = "SIT - Code national"


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that runs a job on raw tables given as lists of dicts."""

    def run_job(name: str, tables: dict, **options):
        return jobs()[name](
            spark, write_raw_tables(tmp_path_factory.mktemp("raw"), **tables), **options
        )

    return run_job


@pytest.fixture
def stored(spark, target):
    return lambda name: Store(spark, target).table(name).read()


def make_square_feature(
    layer: str, code: str, min_x: float, min_y: float, side: float
) -> dict:
    ring = [
        [min_x + dx * side, min_y + dy * side]
        for dx, dy in ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))
    ]
    geometry = json.dumps({"type": "Polygon", "coordinates": [ring]})
    return {
        "feature_id": int(min_x),
        "couche": layer,
        "code": code,
        "epsg": 2154,
        "geometrie": geometry,
    }


def make_delivery_row(
    family: str, folder: str, year: int, content: bytes, name: str = "file"
) -> dict:
    metadata = {
        "file_path": f"{family}/{folder}/{name}_{year}",
        "family": family,
        "folder": folder,
        "file_name": name,
    }
    return {**metadata, "period_start": date(year, 1, 1), "content": content}


def make_reading(
    measured_at: datetime, level: float | None, delay: timedelta = timedelta(0)
) -> dict:
    epoch_ms = int(measured_at.replace(tzinfo=timezone.utc).timestamp() * 1000)
    time_fields = {
        "date_mesure": measured_at.date(),
        "timestamp_mesure": epoch_ms,
        "received_at": measured_at + delay,
    }
    return {"code_bss": "A", "niveau_nappe_eau": level, **time_fields}


def make_analysis(row_id: int, year: int = 2020, **overrides) -> dict:
    row = {
        "ligne_id": row_id,
        "date_prelevement": date(year, 1, 2),
        "resultat": 2.5,
        "cd_site": "S",
        "rq_analyse": 1,
    }
    return row | overrides


def test_standardize_deduplicates_before_applying_defaults(run, target, stored):
    rows = [
        make_analysis(1),
        make_analysis(2, lq_analyse=9.0),
        make_analysis(3, cd_rdd="0000000000"),
        make_analysis(4, rq_analyse=10, cd_rdd=""),
        make_analysis(5, rq_analyse=None, cd_site=None),
        make_analysis(6, resultat=None),
    ]
    result_df = run("lab_analyses_standardize", {"lab_analyses": rows}, target=target)
    assert_rows_equal(
        result_df.select("ligne_id", "cd_prelevement", "lq_analyse", "cd_rdd"),
        [
            (1, "202001m02dS", 0.0, "0000000000"),
            (3, "202001m02dS", 0.0, "0000000000"),
            (4, "202001m02dS", 2.5, ""),
            (5, None, None, "0000000000"),
        ],
    )
    assert_rows_equal(stored("analysis_line_counts"), [(6, 1, 1, 4)])


def test_load_overwrites_only_requested_years(run, target):
    first_batch = [
        make_analysis(1, 2019),
        make_analysis(2, 2020),
        make_analysis(3, 2021),
    ]
    run("lab_analyses_standardize", {"lab_analyses": first_batch}, target=target)
    second_batch = [make_analysis(4, 2019), make_analysis(5, 2020)]
    result_df = run(
        "lab_analyses_standardize",
        {"lab_analyses": second_batch},
        target=target,
        years=range(2020, 2022),
    )
    assert_rows_equal(result_df.select("ligne_id", "year"), [(1, 2019), (5, 2020)])


def test_missing_values_and_unresolved_codes_are_reported(run, target, stored):
    tables = {
        "lab_analyses": [
            make_analysis(1),
            make_analysis(2, cd_site="T"),
            make_analysis(3, cd_site=None),
        ],
        "monitoring_sites": [{"site_id": 1, "code": "S", "typesite": 1}],
    }
    run("lab_missing_patterns", tables, target=target)
    totals_df = stored("analysis_missing_totals").where(
        "column_name IN ('ligne_id', 'cd_site', 'cd_rdd')"
    )
    assert_rows_equal(totals_df, [("ligne_id", 0), ("cd_site", 1), ("cd_rdd", 3)])
    run("lab_facts_load", tables, target=target)
    unresolved_df = stored("chemistry_unresolved_codes").where("dimension = 'site'")
    assert_rows_equal(unresolved_df, [("site", "T", 1, 2, 3), ("site", None, 1, 2, 3)])


def test_trend_verdict_depends_on_alpha_and_years(run, target, stored):
    levels = dict(zip(range(2015, 2020), (1.0, 2.0, 3.0, 5.0, 4.0)))
    rows = [
        make_analysis(year, year, resultat=level, cd_support="3", cd_parametre="P")
        for year, level in levels.items()
    ]
    tables = {"lab_analyses": rows}
    assert run("quality_trends", tables).first().verdict == "NS"
    assert (
        run("quality_trends", tables, years=range(2016, 2020)).first().verdict
        == "Pas assez de données"
    )
    assert (
        run("quality_trends", tables, target=target, alpha=0.1).first().verdict == "+"
    )
    assert_rows_equal(stored("trend_verdict_counts"), [("P", 1, 1, 0, 0, 0)])


def test_reading_exactly_ninety_days_late_is_accepted(run):
    on_time = datetime(2021, 1, 1)
    too_late = datetime(2021, 1, 2)
    readings = [
        make_reading(on_time, level, timedelta(90)) for level in (None, 7.0, 5.0)
    ]
    loaded_df = run(
        "stream_level_load",
        {"level_readings": [*readings, make_reading(too_late, 1.0, timedelta(90, 1))]},
    )
    assert_rows_equal(loaded_df.select("measured_at", "level"), [(on_time, 5.0)])


def test_correction_can_overwrite_level_with_null(run):
    unchanged_ts, corrected_ts, late_ts = (
        datetime(2021, month, 1) for month in (1, 2, 3)
    )
    delay = timedelta(365)
    readings = [
        make_reading(unchanged_ts, 1.0),
        make_reading(corrected_ts, 2.0),
        make_reading(corrected_ts, None, delay),
        make_reading(late_ts, 3.0, delay),
    ]
    merged_df = run("groundwater_corrections_merge", {"level_readings": readings})
    assert_rows_equal(
        merged_df.select("level", "action"),
        [(1.0, "kept"), (None, "updated"), (3.0, "inserted")],
    )


def test_future_date_does_not_block_next_incremental_load(run):
    def make_index_file(year: int, *days: str) -> dict:
        text = "banner\nCODE_STATION;DATE\n" + "".join(
            f"4178000;{day}\n" for day in days
        )
        return make_delivery_row("indices", "a", year, text.encode())

    files = [
        make_index_file(2018, "31/12/2017", "01/06/2018", "01/06/2081", "31/06/2018"),
        make_index_file(2019, "01/06/2018", "02/06/2018", "31/12/2019"),
    ]
    sites = [{"site_id": 1, "code": "04178000", "libelle": "Aulne", "typesite": 1}]
    loaded_df = run(
        "invertebrate_index_load", {"delivery_files": files, "monitoring_sites": sites}
    )
    assert_rows_equal(
        loaded_df.select("sample_date"),
        zip([date(2018, 6, 1), date(2018, 6, 2), date(2019, 12, 31)]),
    )


def test_unknown_invertebrate_sites_are_exported_for_the_provider(spark, run, target):
    files = [
        make_delivery_row(
            "pressions", "a", 2020, b"banner\nCODE_STATION;DATE\n4178000;NA\nNA;NA\n"
        )
    ]
    run("invertebrate_unknown_sites", {"delivery_files": files}, target=target)
    assert_rows_equal(
        read_exported_lines(Store(spark, target), "invertebrate_unknown_sites"),
        [("04178000 - INCONNU",)],
    )


def test_rejected_bathing_delivery_is_loaded_after_resubmission(run, target, stored):
    def make_toxin_workbook(site: str) -> bytes:
        return workbook(
            {
                "2020_Cyanos_Toxines": {
                    8: ["Saxitoxine TOTALE (µg/L)", None, SITE_CODE_COLUMN],
                    9: [31.5, None, site],
                }
            }
        )

    valid = make_delivery_row("baignade", "a", 2020, make_toxin_workbook("A"))
    truncated = make_delivery_row("baignade", "b", 2020, make_toxin_workbook("B")[:50])
    duplicates = [
        make_delivery_row("baignade", "c", 2020, make_toxin_workbook("C"), name)
        for name in ("first", "second")
    ]
    run(
        "bathing_workbook_load",
        {"delivery_files": [valid, truncated, *duplicates]},
        target=target,
    )
    assert_rows_equal(stored("bathing_rejections").select("folder"), [("b",), ("c",)])
    assert stored("bathing_load_summaries").first().alert2_rows == 1

    resubmitted = [
        valid,
        make_delivery_row("baignade", "b", 2020, make_toxin_workbook("B")),
    ]
    analyses_df = run(
        "bathing_workbook_load", {"delivery_files": resubmitted}, target=target
    )
    saxitoxin_df = analyses_df.where("series_code = '7551_concentration'")
    assert_rows_equal(
        saxitoxin_df.select("site_code", "result"), [("A", 31.5), ("B", 31.5)]
    )


def test_one_centimetre_buffer_applies_only_to_departments(run, target, stored):
    shapes = [
        make_square_feature("DEPARTEMENT", "29", 0, 0, 100),
        make_square_feature("SAGE", "1", 200, 0, 100),
    ]
    shapes.append(make_square_feature("DEPARTEMENT", "44", 400, 0, 100))
    points = [
        (100.009, 2154),
        (100.011, 2154),
        (300.0, 2154),
        (300.009, 2154),
        (450.0, 2154),
        (50.0, 27572),
    ]
    common = {"pop_coordonnees_y": 50.0, "ope_date": datetime(2020, 9, 3, 8, 45)}
    operations = [
        {
            "ope_id": i,
            "pop_id": i,
            "pop_coordonnees_x": x,
            "typ_code_epsg": epsg,
            **common,
        }
        for i, (x, epsg) in enumerate(points)
    ]
    result_df = run(
        "fish_catches_in_scope",
        {"fish_operations": operations, "territory_shapes": shapes},
        target=target,
    )
    assert_rows_equal(result_df.select("ope_id", "lop_id"), [(0, None), (2, None)])
    assert_rows_equal(
        stored("unusable_fish_points").select("pop_id", "status"), [(5, "unsupported")]
    )


def test_nitrate_at_50_mg_is_neither_exceedance_nor_good_status(run):
    common = {
        "code_param": "1340",
        "date_debut_prelevement": "2019-12-31T23:30:00Z",
        "longitude": 3,
        "latitude": 46.5,
    }
    results = {"at limit": 50, "under": 49.9, "no result": None}
    body = json.dumps(
        {
            "data": [
                {"code_bss": code, "resultat": value, **common}
                for code, value in results.items()
            ]
        }
    )
    links = [("EPCI", "1", "old name"), ("EPCI", "1", "new name"), None]
    tables = {
        "api_pages": [
            {"endpoint": "qualite_nappes/analyses", "status": 200, "body": body}
        ]
        * 2,
        "territory_shapes": [
            make_square_feature("SAGE", "1", 699_000, 6_599_000, 2000)
        ],
        "monitoring_sites": [{"code": code, "territoires": links} for code in results],
    }
    indicators_df = run("nitrate_site_indicators", tables).select(
        "year", "samples", "samples_over_50", "quality_class"
    )
    assert_rows_equal(indicators_df, [(2019, 1, 0, "Médiocre"), (2019, 1, 0, "Moyen")])
    assert_rows_equal(
        run("nitrate_territory_status", tables), [("EPCI", "1", 2019, 3, 2, 1)]
    )


def make_nitrate_tables(*analyses: tuple[str, str, float | None]) -> dict:
    """Build raw tables with one API page of (station, day, result) analyses and a planning area containing them."""
    common = {"code_param": "1340", "longitude": 3, "latitude": 46.5}
    records = [
        {
            "code_bss": code,
            "date_debut_prelevement": f"{day}T08:00:00Z",
            "resultat": result,
            **common,
        }
        for code, day, result in analyses
    ]
    page = {
        "endpoint": "qualite_nappes/analyses",
        "status": 200,
        "body": json.dumps({"data": records}),
    }
    return {
        "api_pages": [page],
        "territory_shapes": [
            make_square_feature("SAGE", "1", 699_000, 6_599_000, 2000)
        ],
    }


def test_nitrate_series_matches_hand_computed_values(run):
    tables = make_nitrate_tables(
        ("A", "2019-03-01", 30), ("A", "2019-03-01", 60), ("B", "2020-01-01", None)
    )
    tables["monitoring_sites"] = [
        {"code": "A", "territoires": [("EPCI", code, None) for code in "112"]}
    ]
    statuses = (
        "Stations suivies",
        "Stations évaluées (DCE)",
        "Station en bon état (DCE)",
    )
    annual = {
        "Concentration minimale": 30.0,
        "Concentration maximale": 60.0,
        "Concentration moyenne": 45.0,
    }
    counts = {
        "Nombre de prélèvements": 2.0,
        "Nombre de prélèvements > 50mg/l": 1.0,
    } | dict.fromkeys(statuses, 1.0)
    station_a_rows = [("2019-03-01", "Concentration", 45.0, "mg/l")]
    station_a_rows += [("2019", *item, "mg/l") for item in annual.items()] + [
        ("2019", *item, None) for item in counts.items()
    ]
    expected = [("A", territory, *row) for territory in "12" for row in station_a_rows]
    expected += [
        ("B", None, "2020", *item, None) for item in zip(statuses, (1.0, 0.0, 0.0))
    ]
    series_df = run("nitrate_territory_series", tables)
    assert_rows_equal(
        series_df.select(
            "station_code", "territory_code", "period", "series", "result", "unit"
        ),
        expected,
    )


def test_registering_station_backfills_site_id_without_duplicating_facts(
    run, target, stored
):
    tables = make_nitrate_tables(("A", "2019-03-01", 30), ("B", "2020-03-01", 40))
    run("nitrate_analyses_load", tables, target=target)
    run(
        "nitrate_analyses_load",
        tables | {"monitoring_sites": [{"site_id": 7, "code": "A"}]},
        target=target,
    )
    assert_rows_equal(
        stored("nitrate_facts").select("code_bss", "site_id"), [("A", 7), ("B", None)]
    )


def test_duplicate_and_corrected_samples_each_add_ten_facts(run, target):
    sample = {"site_code": "S", "plv_date": date(2020, 7, 1), "microcystines": "0.1"}
    second_batch = [sample, sample, sample | {"microcystines": "0.2"}, {}]
    batches = [[sample], second_batch, second_batch]
    fact_counts = [
        run("cyano_analyses_load", {"bathing_samples": rows}, target=target).count()
        for rows in batches
    ]
    assert fact_counts == [10, 40, 40]


def test_invalid_file_unpublishes_delivery_until_fixed(run, target):
    valid, invalid = (
        b"banner\nCODE_STATION;DATE\n4178000;" + day for day in (b"01/06/2020", b"NA")
    )
    sites = [{"site_id": 1, "code": "04178000"}]
    index_file = make_delivery_row("indices", "a", 2020, valid)
    for pressures, expected in [
        ([], (True, 1)),
        ([invalid], (False, 0)),
        ([valid], (True, 2)),
    ]:
        files = [
            index_file,
            *(
                make_delivery_row("pressions", "a", 2020, content)
                for content in pressures
            ),
        ]
        audit_df = run(
            "invertebrate_checked_publish",
            {"delivery_files": files, "monitoring_sites": sites},
            target=target,
        )
        assert_rows_equal(audit_df.select("published", "stored_records"), [expected])


def test_stream_drops_results_missing_operation_or_parameter(run):
    file = make_delivery_row(
        "indices",
        "a",
        2020,
        b"banner\nCODE_OPERATION;CODE_PAR;RESULTAT\n1;7613;0.5\n;7613;1\n1;NA;2\n",
    )
    assert_rows_equal(
        run("stream_invertebrate_files", {"delivery_files": [file]}).select("result"),
        [(0.5,)],
    )


def test_catalog_table_can_be_reconciled_without_reloading(spark, run, target, stored):
    def make_tables(*years: int) -> dict:
        return {
            "lab_analyses": [
                make_analysis(year, resultat=year, date_livraison=date(year, 1, 1))
                for year in years
            ]
        }

    table = "chemistry_rules.analyses"
    initial_diff_df = run(
        "lab_catalog_reconcile",
        make_tables(2020, 2021, 2022),
        table=table,
        reports=target,
    )
    assert_rows_equal(initial_diff_df, [(2020, "S", 2, 3, 0, 1, False)])
    assert_rows_equal(
        stored("analysis_load_runs").select("run", "rows_inserted"),
        [(1, 1), (2, 1), (3, 0)],
    )
    assert_rows_equal(
        stored("analysis_side_profiles").select("side", "row_count"),
        [("stored", 2), ("fresh", 3)],
    )
    diff_df = run(
        "lab_catalog_reconcile", make_tables(2019), table=table, delivery_years=[]
    )
    assert_rows_equal(diff_df, [(2020, "S", 2, 1, 2, 1, False)])
    assert_rows_equal(
        run("lab_stored_comparison", {}, table=table).select("resultat"),
        [(2020.0,), (2021.0,)],
    )


def test_load_deduplicates_within_but_not_across_runs(run, target, stored):
    deliveries = {1: 2020, 2: 2021, 3: 2021, 4: 2022}
    rows = [
        make_analysis(row_id, resultat=1, date_livraison=date(year, 1, 1))
        for row_id, year in deliveries.items()
    ]
    diff_df = run(
        "lab_catalog_reconcile", {"lab_analyses": [*rows, rows[1]]}, reports=target
    )
    assert_rows_equal(diff_df, [(2020, "S", 2, 1, 1, 0, False)])
    assert_rows_equal(
        stored("analysis_load_runs").select("run", "rows_inserted"),
        [(1, 1), (2, 1), (3, 0)],
    )


def test_single_table_job_loads_catalog_target_idempotently(spark, run):
    for _ in range(2):
        readings = [make_reading(datetime(2021, 1, 1), 1.0)]
        run(
            "groundwater_level_load",
            {"level_readings": readings},
            target="catalog:groundwater_rules",
        )
    assert_rows_equal(
        spark.table("groundwater_rules.groundwater_levels").select("level"), [(1.0,)]
    )


def test_shapes_with_truncated_geometry_or_unsupported_crs_are_reported(
    run, target, stored
):
    valid, truncated, unsupported_crs = (
        make_square_feature("SAGE", str(min_x), min_x, 0, 10) for min_x in (1, 2, 3)
    )
    shapes = [
        valid,
        truncated | {"geometrie": truncated["geometrie"][:-1]},
        unsupported_crs | {"epsg": 27572},
    ]
    assert_rows_equal(
        run(
            "territory_shapes_load", {"territory_shapes": shapes}, target=target
        ).select("code"),
        [("1",)],
    )
    assert_rows_equal(stored("unreadable_shapes").select("code"), [("2",), ("3",)])


def test_withdrawal_counts_in_each_containing_territory_or_once_if_unmatched(run):
    def make_page(endpoint: str, records: list[dict]) -> dict:
        body = json.dumps({"count": len(records), "data": records})
        return {
            "request_id": 1,
            "endpoint": f"prelevements/{endpoint}",
            "page": 1,
            "status": 200,
            "body": body,
        }

    # The first facility is located at the Lambert-93 projection origin.
    facilities = [
        {"code_ouvrage": "in", "longitude": 3, "latitude": 46.5},
        {"code_ouvrage": "unplaced"},
    ]
    records = [
        ("in", "2019-01-01", 5),
        ("in", "2019-02-01", None),
        ("unplaced", "2020-01-01", 2),
        ("in", None, 9),
    ]
    withdrawals = [
        dict(zip(("code_ouvrage", "date_prelevement", "volume"), record))
        for record in records
    ]
    pages = [
        make_page("ouvrages", [f | {"code_departement": "29"} for f in facilities]),
        make_page("chroniques", withdrawals),
    ] * 2
    shapes = [
        make_square_feature("SAGE", "a", 699_000, 6_599_000, 2_000),
        make_square_feature("BASSIN", "b", 699_500, 6_599_000, 2_000),
    ]
    totals_df = run(
        "withdrawals_by_territory", {"api_pages": pages, "territory_shapes": shapes}
    )
    metrics_df = totals_df.select(
        "territory_code", "year", "works", "withdrawals", "missing_volumes", "volume"
    )
    assert_rows_equal(
        metrics_df,
        [
            ("a", 2019, 1, 2, 1, 5.0),
            ("b", 2019, 1, 2, 1, 5.0),
            (None, 2020, 1, 1, 0, 2.0),
        ],
    )


def test_fish_publish_overwrites_previous_output_and_preserves_other_tables(
    spark, frame, run
):
    schema = ensure_catalog_schema(spark)
    point = {"pop_coordonnees_x": 5, "pop_coordonnees_y": 5, "typ_code_epsg": 2154}
    frame("v int", [7]).write.saveAsTable(f"{schema}.other")
    years = {1: 2019, 2: 2020, 3: 2020}
    tables = {
        "territory_shapes": [make_square_feature("SAGE", "a", 0, 0, 9)],
        "monitoring_sites": [
            {
                "code": "007",
                "territoires": [{"typeega": "EPCI", "cdega": code} for code in "AB"],
            }
        ],
        "fish_operations": [
            point
            | {
                "ope_id": op_id,
                "sta_code_sandre": "007",
                "ope_date": datetime(year, 6, 1),
            }
            for op_id, year in years.items()
        ],
        "fish_lots": [
            {"ope_id": op_id, "esp_code_alternatif": "TRF", "lop_effectif": op_id}
            for op_id in years
        ],
    }
    metrics_df = run("fish_catalog_publish", tables, schema=schema)
    assert_rows_equal(
        metrics_df,
        [
            ("atlas", "2019", "EPCI", 2, 1, 2, 2.0),
            ("atlas", "2020", "EPCI", 4, 1, 2, 10.0),
        ],
    )
    assert_rows_equal(spark.table(f"{schema}.other"), [(7,)])

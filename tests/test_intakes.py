"""Tests for the algae campaign, fish dump and drought jobs, using synthetic inputs and hand-computed results."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from aquifold.plans.algae.jobs import land_algae_campaign
from aquifold.plans.fish.jobs import land_fish_dump
from aquifold.plans.fish.score import METRICS
from aquifold.plans.groundwater.jobs import groundwater_drought_spells
from aquifold.sinks.loads import AuditFailedError, snapshot_tables
from aquifold.sinks.store import Store
from tests.builders import write_raw_tables, workbook
from tests.comparison import assert_rows_equal


def make_campaign_workbook(**areas: float) -> bytes:
    return workbook(
        {
            "suivis_renf_x": {
                1: ["nom_du_site", *areas],
                2: ["Anse ", *areas.values()],
            },
            "sableux__sf_3inv_x": {1: ["NOM_SITE", "CUMUL_3INV_2030", "MAX_3INV_2030"]},
        }
    )


def test_algae_load_compares_with_previous_campaign_and_rejects_invalid_folders(
    spark, tmp_path, target
):
    territories = [{"typeega": "SAGE", "cdega": code} for code in "AB"]
    site = {
        "site_id": 1,
        "code": "1",
        "libelle": "Anse ",
        "typesite": 3,
        "territoires": territories,
    }
    source = write_raw_tables(tmp_path / "raw", monitoring_sites=[site])
    extra_xlsx = make_campaign_workbook(SF_2031_09=99)
    files = {
        "2030/a/x.xlsx": make_campaign_workbook(SF_2030_05=0.1 + 0.2, SF_2030_06=4),
        "2031/a/x.xlsx": make_campaign_workbook(SF_2030_05=0, SF_2031_05=2),
        "2031/a/~$x.xlsx": extra_xlsx,
        "2031/a/notes.txt": b"",
        "2031/b/x.xlsx": extra_xlsx,
        "2031/b/y.xlsx": extra_xlsx,
        "2031/c/x.xlsx": extra_xlsx[:-9],
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    for year in (2030, 2031, 2031):
        report_df = land_algae_campaign(
            spark, source, target, workbooks=str(tmp_path / str(year)), campaign=year
        )

    monthly_df = report_df.where("series = 'Surface' AND site_name = 'Anse '").drop(
        "series", "site_name"
    )
    assert sorted(monthly_df.collect()) == [
        ("2030_05", 0.1 + 0.2, 0, 2),
        ("2030_06", 4, None, 0),
        ("2031_05", None, 2, 2),
    ]
    rejected_df = Store(spark, target).table("algae_rejections").read().drop("error")
    ambiguous_files = [(path, "several workbooks") for path in ("b/x.xlsx", "b/y.xlsx")]
    assert_rows_equal(rejected_df, [*ambiguous_files, ("c/x.xlsx", "unreadable")])


def test_fish_load_reports_each_operation_outcome_and_failed_audit_preserves_tables(
    spark, frame, tmp_path, target
):
    geometry = json.dumps(
        {"type": "Polygon", "coordinates": [[[0, 0], [9, 0], [9, 9], [0, 9], [0, 0]]]}
    )
    shape = {
        "feature_id": 1,
        "couche": "SAGE",
        "code": "S",
        "epsg": 2154,
        "geometrie": geometry,
    }
    source = write_raw_tables(tmp_path / "raw", territory_shapes=[shape])
    dump = Store(spark, str(tmp_path / "dump"))
    tables = {
        "stations": frame("sta_id int, sta_code_sandre string", [(1, "007")]),
        "points": frame(
            "pop_id int, sta_id int, pop_coordonnees_x int, pop_coordonnees_y int, "
            "typ_code_epsg int, pop_libelle string",
            [(1, 1, 5, 5, 2154), (2, None, 5, 5, 2154), (3, 1, 50, 5, 2154)],
        ),
        "operations": frame(
            "ope_id int, pop_id int, pro_id int, ope_date timestamp, mop_libelle string, ope_surface_calculee double",
            [
                (*keys, datetime(2020, 6, 1))
                for keys in [(1, 1, 1), (2, 1, None), (3, 2, 1), (4, 3, 1)]
            ],
        ),
        "protocols": frame("pro_id int, pro_libelle string", [(1, "complete")]),
        "scores": frame(
            f"ope_id int, ipr double, {', '.join(f'{name} double' for name in METRICS)}",
            [(1, 12.5)],
        ),
        "lots": frame(
            "lop_id int, ope_id int, esp_code_alternatif string, lop_effectif int, pas_numero int",
            [
                (1, 1, "TRF", 3),
                (2, 1, "TRF", 4),
                (3, 1, "ANG", 1),
                (4, 3, "TRF", 1),
                (5, 9, "TRF", 1),
            ],
        ),
    }
    snapshot_tables(tables, dump)
    expected = [
        (1, 1, "007", "complete", 12.5, 3, 2, "published"),
        (2, 1, "007", None, None, 0, 0, "no_catch"),
        (3, 2, None, "complete", None, 1, 0, "uncoded"),
        (4, 3, "007", "complete", None, 0, 0, "out_of_scope"),
        (9, None, None, None, None, 1, 0, "orphan"),
    ]
    assert_rows_equal(land_fish_dump(spark, source, target, dump=dump.root), expected)
    assert_rows_equal(
        Store(spark, target).table("fish_outcome_counts").read(),
        [(row[-1], 1) for row in expected],
    )

    dump.table("protocols").append(tables["protocols"])
    with pytest.raises(AuditFailedError, match="one row per operation"):
        land_fish_dump(spark, source, target, dump=dump.root)
    loaded_dfs = (
        Store(spark, target).table(name).read()
        for name in ("fish_operations", "fish_lots", "fish_orphan_lots")
    )
    assert [df.count() for df in loaded_dfs] == [4, 4, 1]


def test_drought_spell_spans_months_and_requires_a_measured_day(spark, tmp_path):
    levels = {
        (1, 1): [9.0],
        (1, 30): [1.0, 3.0, float("nan")],
        (2, 2): [5.0],
        (4, 2): [8.0],
        (4, 3): [7.5, None],
    }
    readings = [
        {"code_bss": "a", "date_mesure": date(2021, *day), "niveau_nappe_eau": level}
        for day, day_levels in levels.items()
        for level in day_levels
    ]
    # Monthly thresholds are 9, 5 and 8; March has none. April 1 is below its threshold but is only forward-filled.
    spells_df = groundwater_drought_spells(
        spark, write_raw_tables(tmp_path, level_readings=readings), percent=100
    )
    winter_spell = "a", date(2021, 1, 30), date(2021, 2, 1), 3, 1, 7.0, 17.0, False
    assert_rows_equal(
        spells_df,
        [winter_spell, ("a", date(2021, 4, 3), date(2021, 4, 3), 1, 1, 0.5, 0.5, True)],
    )

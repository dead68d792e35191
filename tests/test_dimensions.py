"""Tests for loading the site and code dimensions from flat tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from aquifold.catalogue import jobs
from aquifold.plans.sites.dimensions import DIMENSIONS
from aquifold.plans.sites.jobs import land_dimensions
from aquifold.sinks.loads import AuditFailedError
from aquifold.sinks.store import Store
from aquifold.sources.tables import RawTables
from tests.builders import build_arrow_table
from tests.comparison import assert_rows_equal


def site(site_id: int | None, code: str | None, label: str = "") -> dict:
    return {"site_id": site_id, "code": code, "libelle": label, "typesite": 1}


def warehouse(output_dir: Path, **tables: list) -> str:
    """Write all flat tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir()
    for dimension in DIMENSIONS:
        for name, schema in dimension.flat_schemas().items():
            pq.write_table(
                build_arrow_table(schema.toDDL(), tables.get(name, ())),
                output_dir / f"{name}.parquet",
            )
    return str(output_dir)


def test_reports_changes_and_orphan_rows(spark, tmp_path, target):
    source_v1 = warehouse(
        tmp_path / "first",
        sites=[site(1, "A"), site(2, "B"), site(3, "C"), site(4, "D")],
    )
    land_dimensions(spark, source_v1, target)
    links = [
        (2, "SAGE", "9", "Aulne"),
        (2, "EPCI", "1", None),
        (2, "EPCI", "1", None),
        (7, "SAGE", "9", "Aulne"),
    ]
    sites = [
        site(1, "A"),
        site(1, "A"),
        site(2, "B"),
        site(3, "C", "renamed"),
        site(5, "E"),
    ]
    codes = [{"ref_id": 1, "liste": "espece", "code": "TRF"}]
    source_v2 = warehouse(
        tmp_path / "second",
        sites=sites,
        site_links=links,
        codes=codes,
        species=[{"ref_id": 1}],
    )
    assert_rows_equal(
        land_dimensions(spark, source_v2, target),
        [
            ("sites", 1, "A", "", 0, "unchanged"),
            ("sites", 2, "B", "", 2, "changed"),
            ("sites", 3, "C", "renamed", 0, "changed"),
            ("sites", 4, "D", "", 0, "removed"),
            ("sites", 5, "E", "", 0, "added"),
            ("codes", 1, "espece/TRF", None, 1, "added"),
        ],
    )
    territories = (
        RawTables(spark, target)["monitoring_sites"]
        .where("site_id = 2")
        .first()
        .territoires
    )
    assert list(map(tuple, territories)) == [
        ("EPCI", "1", None),
        ("SAGE", "9", "Aulne"),
    ]
    assert_rows_equal(
        Store(spark, target).table("dimension_orphans").read().drop("row"),
        [("site_links", 7)],
    )


def test_audit_reports_all_key_violations_and_blocks_publish(spark, tmp_path, target):
    land_dimensions(
        spark, warehouse(tmp_path / "first", sites=[site(1, "A"), site(2, "B")]), target
    )
    invalid_source = warehouse(
        tmp_path / "faulty",
        sites=[
            site(1, "reused"),
            site(9, "B"),
            site(3, "C"),
            site(3, "C", "twice"),
            site(4, None),
        ],
        site_links=[(3, "SAGE", str(i), None) for i in range(3)],
        species=[{"ref_id": 1, "code_taxon": taxon} for taxon in "ab"],
    )
    with pytest.raises(AuditFailedError) as exc_info:
        land_dimensions(spark, invalid_source, target, most_details=2)
    assert str(exc_info.value).partition("found: ")[2].split("), ") == [
        'codes of several sites (2, such as {"code":"B"}',
        'ids of several sites (2, such as {"site_id":1}',
        'ids with too many site_links (1, such as {"site_id":3}',
        'ids with too many species (1, such as {"ref_id":1}',
        'sites with an empty key (1, such as {"site_id":4,"code":null})',
    ]
    assert_rows_equal(
        RawTables(spark, target)["monitoring_sites"].select("site_id", "code"),
        [(1, "A"), (2, "B")],
    )

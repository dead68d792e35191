"""Tests for lab extract ingestion. All rows are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aquifold.plans.chemistry import extracts, jobs
from aquifold.sinks.loads import AuditFailedError
from aquifold.sinks.store import Store
from aquifold.sources import delimited
from aquifold.sources.splitting import RANGE_BYTES
from aquifold.sources.tables import SCHEMAS, RawTables
from tests.comparison import assert_rows_equal

MARCH, JUNE = date(2021, 3, 31), date(2021, 6, 30)
SPECIAL_CHARS_TEXT = 'Pont; "le\nVieux"'


def line(
    line_id: int | None,
    sample_date: str,
    result: float | str | None,
    **extra_fields: str,
) -> dict:
    return {
        "ligne_id": line_id,
        "date_prelevement": sample_date,
        "resultat": result,
        "cd_site": "0401",
        **extra_fields,
    }


def write_extract(path: Path, *rows: dict) -> None:
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, StructType.fromDDL(SCHEMAS["lab_analyses"]).names[:-1], delimiter=";"
    )
    writer.writeheader()
    writer.writerows(rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        (gzip.compress if path.suffix == ".gz" else bytes)(buffer.getvalue().encode())
    )


def get_folders_by_year(spark, target: str) -> dict[str, str]:
    return {
        folder.rpartition("=")[2]: folder
        for folder in Store(spark, target).folders("standard_analyses")
    }


@pytest.fixture
def inbox(spark, tmp_path) -> Path:
    write_extract(
        tmp_path / "in" / f"{MARCH}/a.csv",
        line(1, "2019-05-02", 1.0),
        line(2, "2020-05-02", 2.0),
    )
    return tmp_path / "in"


@pytest.mark.parametrize("range_bytes", [RANGE_BYTES, 100])
def test_every_row_and_file_is_accounted_for(spark, inbox, target, range_bytes):
    valid_rows = (
        line(3, "2020-05-02", 2.0),
        line(4, "2021-01-04", 3.0, lb_station=SPECIAL_CHARS_TEXT),
        line(5, "2021-01-05", None),
    )
    write_extract(
        inbox / f"{JUNE}/b é+1.csv",
        *valid_rows,
        line(6, "2021-01-06", "traces"),
        line(None, "2021-01-07", 1.0),
    )
    write_extract(inbox / f"date_livraison={JUNE}/c.csv.gz", line(7, "2021-01-08", 4.0))
    ignored_paths = [
        f"{JUNE}/~b.csv",
        f"{JUNE}/notes.txt",
        "2021-02-30/d.csv",
        "loose.csv",
    ]
    for path in ignored_paths:
        write_extract(inbox / path, line(1, "2018-01-01", 9.0))

    assert_rows_equal(
        jobs.land_lab_extracts(spark, str(inbox), target, range_bytes=range_bytes),
        [
            (MARCH, date(2019, 5, 2), date(2020, 5, 2), 2, 0, 0, 0, 2),
            (JUNE, date(2020, 5, 2), date(2021, 1, 8), 6, 2, 1, 1, 2),
        ],
    )
    store = Store(spark, target)
    landed_df = RawTables(spark, target)["lab_analyses"]
    assert_rows_equal(
        landed_df.where("ligne_id = 4").select("cd_site", "lb_station"),
        [("0401", SPECIAL_CHARS_TEXT)],
    )
    assert_rows_equal(
        store.table("lab_ignored_files").read().select("file_path"), zip(ignored_paths)
    )
    rejected_df = (
        store.table("lab_rejected_lines")
        .read()
        .selectExpr("split_part(file_path, '/', -1)", "problem")
    )
    assert_rows_equal(
        rejected_df, [("b é+1.csv", "malformed"), ("b é+1.csv", "unnumbered")]
    )


def test_rewrites_only_year_partitions_of_new_or_corrected_deliveries(
    spark, inbox, target
):
    write_extract(
        inbox / f"{JUNE}/b.csv", line(3, "2020-05-02", 2.0), line(4, "2021-01-04", 3.0)
    )
    jobs.land_lab_extracts(spark, str(inbox), target)
    initial_folders = get_folders_by_year(spark, target)
    jobs.land_lab_extracts(spark, str(inbox), target)
    assert get_folders_by_year(spark, target) == initial_folders

    # The correction empties the 2019 partition and removes the row that the June delivery duplicated.
    write_extract(inbox / f"{MARCH}/a.csv", line(1, "2018-05-02", 1.0))
    summary_df = jobs.land_lab_extracts(spark, str(inbox), target)
    assert_rows_equal(
        summary_df.select("date_livraison", "received", "repeated", "kept"),
        [(MARCH, 1, 0, 1), (JUNE, 2, 0, 2)],
    )
    standardized_df = Store(spark, target).table("standard_analyses").read()
    assert_rows_equal(
        standardized_df.select("ligne_id", "year"), [(1, 2018), (3, 2020), (4, 2021)]
    )
    assert get_folders_by_year(spark, target)["2021"] == initial_folders["2021"]
    assert_rows_equal(
        jobs.lab_analyses_standardize(spark, target),
        standardized_df.drop("date_livraison", "source", "loaded_on"),
    )


def test_failed_ingestion_changes_nothing_and_rerun_recovers(
    spark, inbox, target, monkeypatch
):
    jobs.land_lab_extracts(spark, str(inbox), target)
    write_extract(inbox / f"{JUNE}/b.csv", line(2, "2021-01-04", 3.0))
    with pytest.raises(AuditFailedError, match="line number"):
        jobs.land_lab_extracts(spark, str(inbox), target)
    write_extract(inbox / f"{JUNE}/b.csv", line(3, "2021-01-04", 3.0))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(jobs, "_replace_years", lambda *_: 1 / 0)
        jobs.land_lab_extracts(spark, str(inbox), target)
    assert RawTables(spark, target)["lab_analyses"].count() == 2
    assert_rows_equal(
        jobs.land_lab_extracts(spark, str(inbox), target).select("kept"), [(2,), (1,)]
    )


def test_initial_load_rejects_empty_inbox_but_accepts_empty_delivery(
    spark, tmp_path, target
):
    (inbox := tmp_path / "in").mkdir()
    with pytest.raises(LookupError, match="no extract"):
        jobs.land_lab_extracts(spark, str(inbox), target)
    write_extract(inbox / f"{MARCH}/a.csv")
    assert_rows_equal(
        jobs.land_lab_extracts(spark, str(inbox), target),
        [(MARCH, None, None, 0, 0, 0, 0, 0)],
    )


def test_ingests_without_materializing_and_correction_clears_rejected_rows(
    spark, inbox, target, monkeypatch
):
    monkeypatch.setattr(
        delimited, "materialize", lambda _: pytest.fail("the lines were copied")
    )
    store = Store(spark, target)
    for result, rejected_count in (("traces", 1), (3.0, 0)):
        write_extract(inbox / f"{JUNE}/b.csv", line(3, "2021-01-04", result))
        extracts.ingest_extracts(str(inbox), store)
        assert store.table("lab_rejected_lines").read().count() == rejected_count
        assert store.table("lab_analyses").read().count() == 3 - rejected_count


def test_delivery_stats_preaggregate_rows_before_collecting_years(frame, capsys):
    schema = "date_livraison date, ligne_id bigint, date_prelevement date, resultat double, problem string"
    min_date = date(2019, 5, 2)
    max_date = date(2020, 5, 2)
    rows = [
        (MARCH, 1, min_date, 1.0, None),
        (MARCH, 2, max_date, None, None),
        (MARCH, 3, None, 1.0, None),
    ]
    rows += [
        (MARCH, 9, date(1999, 1, 1), None, "malformed"),
        (JUNE, None, max_date, None, "unnumbered"),
    ]
    stats_df = extracts._compute_delivery_stats(frame(schema, rows))
    stats_df.explain()
    innermost_aggregate = [
        node for node in capsys.readouterr().out.splitlines() if "Aggregate" in node
    ][-1]
    assert "collect_set" not in innermost_aggregate
    assert_rows_equal(
        stats_df.withColumn(
            "years", F.concat_ws(" ", F.sort_array("years").cast("array<string>"))
        ),
        [
            (MARCH, 4, 1, 2, min_date, max_date, "2019 2020", 1, 3),
            (JUNE, 1, 1, 0, None, None, "", None, None),
        ],
    )

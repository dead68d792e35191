"""Tests for streaming from landed tables. All files are synthetic, including a deliberately corrupt workbook."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from aquifold import catalogue
from aquifold.filesystem import FileSystem
from aquifold.plans.intake.jobs import land_deliveries
from aquifold.plans.invertebrates.jobs import invertebrate_checked_publish
from aquifold.sinks.store import Store
from aquifold.sources.published import stream_published
from aquifold.streaming import deliveries, jobs
from aquifold.streaming.runner import run_stream
from tests.builders import write_raw_tables, workbook
from tests.comparison import assert_rows_equal, collect_rows

INDEX_CSV_HEADER = b"banner\nCODE_OPERATION;CODE_STATION;DATE;CODE_PAR;RESULTAT\n"
PRESSURE_CSV_HEADER = b"banner\nCODE_STATION;DATE;CODE_OPERATION;NITRATES;PESTICIDES\n"
ROWS = "id int, kind string, at timestamp, bytes binary, tags array<string>"


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that writes and ingests files, then returns the landed data and site registry paths."""
    registry_path = write_raw_tables(
        tmp_path / "raw",
        monitoring_sites=[{"site_id": 1, "code": "00000001", "libelle": "Aulne"}],
    )

    def ingest_files(files: dict[str, bytes]) -> list[str]:
        for name, content in files.items():
            (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "inbox" / name).write_bytes(content)
        land_deliveries(spark, str(tmp_path / "inbox"), str(tmp_path / "landed"))
        return [str(tmp_path / "landed"), registry_path]

    return ingest_files


def test_stream_reads_published_versions_and_fails_on_overwrite(spark, frame, target):
    table = Store(spark, target).table("rows", partition_by="kind")
    batches = []
    rows = [
        (
            id,
            ("a/b c", None)[id % 2],
            datetime(2021, 1, 1, 0, 0, 0, id),
            b"\x00",
            ["x", None],
        )
        for id in range(4)
    ]

    def process_available(**options) -> None:
        read_stream = partial(stream_published, table, files_per_batch=2, **options)
        run_stream(
            spark,
            f"{target}-out",
            "copy",
            read_stream,
            lambda batch_df, _: batches.append(sorted(collect_rows(batch_df))),
        )

    table.append(frame(ROWS, rows[:2]))
    table.store.table("other").append(frame("v int", [1]))
    table.append(frame(ROWS, rows[2:3]))
    # Simulate orphan files left by a load that was interrupted before publishing.
    frame(ROWS, rows).write.parquet(
        f"{target}/rows/write_id=v9-stopped", partitionBy="kind"
    )
    process_available()
    assert batches == [rows[:2], rows[2:3]]

    table.replace(frame(ROWS, rows[3:]))
    with pytest.raises(StreamingQueryException, match="replaced after version 3"):
        process_available()
    process_available(reread=True)
    assert batches[2:] == [rows[3:]]


def test_loads_each_file_exactly_once_across_ingestions_and_restarts(
    spark, land, target, monkeypatch
):
    bulletin = workbook(
        {
            "Feuil1": {
                1: ["Num_BSS", "Niveau", "Evolution"],
                2: ["01234-X0001", "bas", "baisse"],
            }
        }
    )
    initial_files = {
        "indices/a/i_2019.csv": INDEX_CSV_HEADER
        + b"o1;1;01/06/2019;7613;0.5\n" * 2
        + b"o2;2;01/06/2019;7613;0.6\no3;;;;\n",
        "indices/a/~i_2019.csv": INDEX_CSV_HEADER + b"o1;1;01/06/2019;7613;0.5\n",
        "baignade/a/b_2019.xlsx": b"",
        "bulletin_mensuel/a/b_fev22.xlsx": bulletin[:-9],
    }
    new_files = {
        "indices/b/copy.csv": initial_files["indices/a/i_2019.csv"],
        "pressions/a/p_2020.csv": PRESSURE_CSV_HEADER
        + b"1;01/06/2020;o4;0.1;0.2\n2;01/06/2020;o5;0.1;0.2\n",
        "pressions/a/empty_2020.csv": b"",
        "bulletin_mensuel/a/undated.xlsx": bulletin,
    }
    assert jobs.stream_deliveries(
        spark, source := land(initial_files), target
    ).count() == len(initial_files)
    processed_paths = list(Path(source[0], "delivery_files").rglob("part-*"))
    land(new_files)
    for path in processed_paths:
        path.write_bytes(b"not parquet")

    original_create_text = FileSystem.create_text

    def publish_then_fail(*args):
        original_create_text(*args)
        raise InterruptedError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(FileSystem, "create_text", publish_then_fail)
        jobs.stream_deliveries(spark, source, target)
    expected = [
        (date(2019, 1, 1), 1, "loaded", 4, 2),
        (date(2019, 1, 1), 1, "lock", 0, 0),
        (date(2019, 1, 1), 1, "other_family", 0, 0),
        (date(2022, 2, 1), 1, "unreadable", 0, 0),
        (None, 2, "loaded", 4, 2),
        (date(2020, 1, 1), 2, "loaded", 2, 1),
        (date(2020, 1, 1), 2, "loaded", 0, 0),
        (None, 2, "loaded", 2, 1),
    ]
    summary_df = jobs.stream_deliveries(spark, source, target).drop("family")
    assert_rows_equal(
        summary_df,
        [(path, *stats) for path, stats in zip(initial_files | new_files, expected)],
    )


def test_undated_delivery_is_published_and_streamed(spark, land, target):
    source = land(
        {
            "indices/a/undated.csv": INDEX_CSV_HEADER
            + b"o1;1;01/06/2019;7613;0.5\no1;1;01/06/2019;7613;0.7\n"
        }
    )
    for _ in range(2):
        audit_df = invertebrate_checked_publish(spark, source, target)
        assert_rows_equal(
            audit_df.select("period_start", "published", "stored_records"),
            [(None, True, 2)],
        )
    assert_rows_equal(
        jobs.stream_invertebrate_files(spark, source).select(
            "operation_code", "result"
        ),
        [("o1", 0.7)],
    )


def test_streamed_tables_match_batch_loads(spark, tiny, target):
    jobs.stream_deliveries(spark, tiny, target)
    batch_jobs = (
        "invertebrate_index_read",
        "invertebrate_pressures_load",
        "groundwater_bulletin_load",
    )
    for table, job_name in zip(deliveries.ROW_TABLES, batch_jobs):
        expected_df = catalogue.jobs()[job_name](spark, tiny)
        assert_rows_equal(
            Store(spark, target).table(table).read().select(*expected_df.columns),
            expected_df,
        )

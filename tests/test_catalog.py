"""Tests for catalog tables: read consistency after failures, rollbacks and interruptions, and keyed load pruning."""

from __future__ import annotations

import re
from datetime import date
from itertools import count
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from aquifold.plans.invertebrates.jobs import invertebrate_catalog_load
from aquifold.sinks import loads
from aquifold.sinks.catalog import CatalogSchema, CatalogTable
from aquifold.sinks.views import VersionedViews
from tests.builders import write_raw_tables
from tests.comparison import assert_rows_equal

FACTS_SCHEMA = "id int, year int, v double"


@pytest.fixture
def schema(spark) -> CatalogSchema:
    return CatalogSchema(spark)


def found(schema: CatalogSchema, *table_names: str) -> list[list[int]]:
    """Return the sorted `v` values visible to readers of each table, or an empty list for a missing table."""
    spark = schema.spark
    tables = (f"{schema.name}.{name}" for name in table_names)
    return [
        (
            sorted(row.v for row in spark.table(t).collect())
            if spark.catalog.tableExists(t)
            else []
        )
        for t in tables
    ]


def list_data_files(schema: CatalogSchema) -> set[Path]:
    return set(
        Path(
            urlsplit(schema.spark.catalog.getDatabase(schema.name).locationUri).path
        ).rglob("part-*")
    )


def test_readers_see_committed_rows_after_failure_or_rollback(frame, schema):
    a, b = schema.table("a"), schema.table("b")
    schema.publish(
        lambda: a.replace(frame("v int", [1])), lambda: b.replace(frame("v int", [1]))
    )
    files_before = list_data_files(schema)
    failing_df = frame("v int", [1]).select(
        F.raise_error("disk full").cast("int").alias("v")
    )
    with pytest.raises(Exception, match="disk full"):
        schema.publish(
            lambda: a.append(frame("v int", [2])), lambda: b.replace(failing_df)
        )
    with pytest.raises(loads.AuditFailedError):
        loads.write_audit_publish(
            schema,
            [lambda: a.replace(frame("v int", [3]))],
            {"empty": lambda: a.read().isEmpty()},
        )
    with schema.transaction():
        a.append(frame("v int", [4]))
        schema.table("c").replace(a.read())
        assert_rows_equal(schema.table("c").read(), [(1,), (4,)])
        assert found(schema, "a", "c") == [[1], []]
        schema.rollback()
    assert (
        found(schema, "a", "b") == [[1], [1]]
        and list_data_files(schema) == files_before
    )

    a.append(frame("v int", [5]))
    b.replace(b.read().selectExpr("v + 1 AS v", "'https://water.invalid' AS url"))
    assert found(schema, "a", "b") == [[1, 5], [2]] and b.read().columns == ["v", "url"]
    assert [
        table.name
        for table in schema.spark.catalog.listTables(schema.name)
        if not table.isTemporary
    ] == ["a", "b"]


def test_commit_is_atomic_and_recovers_from_interruption_at_any_step(
    spark, frame, monkeypatch
):
    original_sql = SparkSession.sql
    outcomes = []
    initial_df = frame("v int", [1])
    new_df = frame("v int", [2])
    for fail_at_step in count():
        schema, steps = CatalogSchema(spark), count()
        schema.table("old").replace(initial_df)

        def interrupting_sql(session, statement: str):
            if (
                re.match("(CREATE|ALTER) VIEW", statement)
                and next(steps) == fail_at_step
            ):
                raise InterruptedError
            return original_sql(session, statement)

        try:
            with monkeypatch.context() as patch:
                patch.setattr(SparkSession, "sql", interrupting_sql)
                schema.publish(
                    lambda: schema.table("old").append(new_df),
                    lambda: schema.table("new").append(new_df),
                )
            break
        except InterruptedError:
            outcomes.append(found(schema, "old", "new"))
        CatalogSchema(spark, schema.name).table("old").stamp("restarted")
        assert found(schema, "old", "new") == outcomes[-1]
        assert (
            "switch" not in spark.sql(f"SHOW CREATE TABLE {schema.name}.old").first()[0]
        )
    assert outcomes == [[[1], []]] * 5 + [[[1, 2], [2]]] * 4


def test_unversioned_table_is_appended_in_place_and_preserved_on_replace(
    spark, frame, schema
):
    frame("v int", [1]).write.saveAsTable(f"{schema.name}.plain")
    table = CatalogTable(spark, f"{schema.name}.plain")
    assert loads.append_newer(frame("v int", [1, 2]), table, "v") == 1
    assert (
        spark.catalog.getTable(table.name).tableType == "MANAGED"
        and "1 rows" in table.comment
    )
    with schema.transaction():
        schema.table("plain").append(frame("v int", [3]))
        assert found(schema, "plain") == [[1, 2]]
    table.replace(table.read().where("v > 1"))
    assert found(schema, "plain", "plain_unversioned") == [[2, 3], [1, 2]]


def test_interrupted_migration_to_versioned_view_loses_no_rows(
    frame, schema, monkeypatch
):
    frame("v int", [1]).write.saveAsTable(f"{schema.name}.plain")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedViews, "_cover", Mock(side_effect=InterruptedError))
        schema.table("plain").replace(frame("v int", [9]))
    schema.table("plain").append(frame("v int", [2]))
    assert found(schema, "plain") == [[1, 2]]


def test_keyed_load_prunes_partitions_and_does_not_shuffle_target(
    spark, frame, schema, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    keys = ["year", "id", "v"]
    table = loads.open_table(session, f"catalog:{schema.name}", "facts", "year", keys)

    def make_facts_df(*rows: tuple):
        return session.createDataFrame(frame(FACTS_SCHEMA, rows).toArrow())

    loads.append_missing(make_facts_df((1, 2019, 0.5), (2, 2020, 0.0)), table, keys)
    loads.append_missing(
        make_facts_df((None, None, None), (3, None, None)), table, keys
    )
    # Deliberately corrupt the 2019 partition so that any scan of it fails.
    for path in list_data_files(schema):
        if path.parent.name == "year=2019":
            path.write_bytes(b"not parquet")
    incoming_df = make_facts_df(
        (2, 2020, -0.0), (None, None, None), (None, 3, None), *[(4, 2020, 0.5)] * 3
    )
    new_df = loads.filter_new_rows(incoming_df, table, keys)
    assert_rows_equal(new_df, [(None, 3, None), *[(4, 2020, 0.5)] * 3])

    new_df.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    target_subplan = plan.partition("Bucketed: true")[0].rpartition("Sort [_key_hash")[
        2
    ]
    assert (
        "Bucketed: true" in plan
        and "Exchange" not in target_subplan
        and "FileScan" in target_subplan
    )


def make_delivery_row(family: str, year: int, *lines: str) -> dict:
    header = "CODE_STATION;DATE;CODE_OPERATION;" + (
        "RESULTAT" if family == "indices" else "NITRATES"
    )
    content = "\n".join(["banner", header, *lines]).encode()
    metadata = {
        "file_path": f"{family}/{year}",
        "family": family,
        "folder": "f",
        "file_name": "x.csv",
    }
    return metadata | {"period_start": date(year, 1, 1), "content": content}


def test_invertebrate_tables_are_audited_and_committed_atomically(
    spark, frame, schema, tmp_path
):
    files = [
        make_delivery_row("indices", 2019, "1;01/06/2019;o;0.5", "1;01/06/2091;o;9"),
        make_delivery_row("pressions", 2019, "1;01/03/2019;o;0.25"),
        make_delivery_row(
            "indices", 2020, "1;01/05/2019;o;9", "1;01/06/2020;o;2", "2;01/06/2020;o;9"
        ),
        make_delivery_row("pressions", 2020, "1;01/05/2019;o;1"),
    ]
    source = write_raw_tables(
        tmp_path,
        delivery_files=files,
        monitoring_sites=[{"code": "00000001", "libelle": "Aulne"}],
    )
    frame("v int", [7]).write.saveAsTable(f"{schema.name}.other")
    pending_counts = {}

    def reject_commit(pending_tables) -> bool:
        pending_counts.update({name: df.count() for name, df in pending_tables.items()})
        return False

    def run_load(**options):
        return invertebrate_catalog_load(spark, source, schema.name, **options).drop(
            "site_code"
        )

    expected_2019 = [
        ("indices", 1, date(2019, 6, 1), 0.5),
        ("pressures", 1, date(2019, 3, 1), 0.25),
    ]
    assert_rows_equal(run_load(years=[2019]), expected_2019)
    assert_rows_equal(run_load(years=[2020], approve=reject_commit), expected_2019)
    assert pending_counts == {"indices": 2, "pressures": 2}
    expected_all_years = [
        ("indices", 2, date(2020, 6, 1), 2.5),
        ("pressures", 2, date(2019, 5, 1), 1.25),
    ]
    for years in ([2020], None):
        assert_rows_equal(run_load(years=years), expected_all_years)
    assert spark.catalog.getTable(f"{schema.name}.pressures").description.startswith(
        f"Updated on {date.today()}"
    )
    assert found(schema, "other") == [[7]]

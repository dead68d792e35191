from __future__ import annotations

import time
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from aquifold.plans.sites.onboarding import backfill_site_ids
from aquifold.sinks import exports, folds, loads
from aquifold.sinks.store import Store
from aquifold.sources.delimited import read_delimited
from tests.comparison import assert_rows_equal

FACTS_SCHEMA = "id int, year int, v string"


@pytest.fixture
def store(spark, target) -> Store:
    return Store(spark, target)


def published(store: Store, name: str):
    """Read the committed state of a table through a separate Store instance."""
    return Store(store.spark, store.root).table(name).read()


def list_data_files(store: Store) -> set[Path]:
    return set(Path(store.root).rglob("part-*"))


def test_timestamp_watermark_has_microsecond_precision(frame, store):
    timestamps = [
        datetime(2021, 10, 31, 1, 30, 0, microsecond) for microsecond in (1, 2, 3)
    ]
    table = store.table("readings")
    table.append(frame("at timestamp", timestamps[1:2]))
    assert loads.append_newer(frame("at timestamp", timestamps), table, "at") == 1
    assert table.comment.endswith("1 rows inserted")


def corrupt_partition(store: Store, partition: str) -> None:
    """Overwrite a partition's files with invalid bytes so that any scan of them fails."""
    for path in list_data_files(store):
        if path.parent.name == partition:
            path.write_bytes(b"not parquet")


def test_incremental_loads_prune_unaffected_partitions(frame, store):
    table = store.table("facts", partition_by="year")
    table.replace(
        frame(FACTS_SCHEMA, [(1, 2019, "old"), (2, 2020, "old"), (3, None, "old")])
    )
    corrupt_partition(store, "year=2019")
    incoming_df = frame(
        FACTS_SCHEMA, [(2, 2020, "new"), (3, None, "new"), (4, 2020, "new")]
    )
    assert loads.append_missing(incoming_df, table, ["year", "id"]) == 1
    loads.upsert_by_key(incoming_df, table, ["year", "id"])
    assert_rows_equal(table.read().where("year IS DISTINCT FROM 2019"), incoming_df)


def test_watermark_is_cached_until_another_write_and_runs_are_logged(frame, store):
    table = store.table("facts", partition_by="year")
    loads.append_newer(frame(FACTS_SCHEMA, [(1, 2019, "a")]), table, "id")
    table.append(frame(FACTS_SCHEMA, [(5, 2019, "b")]))
    assert loads.append_newer(frame(FACTS_SCHEMA, [(3, 2019, "c")]), table, "id") == 0
    corrupt_partition(store, "year=2019")
    assert (
        loads.append_newer(
            frame(FACTS_SCHEMA, [(5, 2020, "d"), (6, 2020, "e")]), table, "id"
        )
        == 1
    )
    assert [(run["run"], run["rows_inserted"]) for run in table.runs()] == [
        (1, 1),
        (2, 0),
        (3, 1),
    ]


def test_merge_on_read_table_compacts_only_after_batch_and_growth_thresholds(
    frame, store, monkeypatch
):
    monkeypatch.setattr(folds, "BATCHES_PER_COMPACTION", 2)
    sums = folds.MergeOnReadTable(
        store.table("sums"), lambda df: df.groupBy("k").agg(F.sum("v").alias("v"))
    )
    stored_row_counts = []
    for keys in (range(6), [0], [0], [0], [0]):
        sums.add(frame("k int, v bigint", [(key, 1) for key in keys]))
        stored_row_counts.append(sums.table.read().count())
        assert sums.read().where("k = 0").collect() == [(0, len(stored_row_counts))]
    assert stored_row_counts == [6, 6, 7, 8, 6]


def test_changes_are_invisible_until_transaction_commits(frame, store):
    store.table("a").replace(frame("v int", [1]))
    with store.transaction():
        store.table("a").append(frame("v int", [2]))
        store.table("b").replace(store.table("a").read())
        assert_rows_equal(published(store, "a"), [(1,)])
        with pytest.raises(LookupError):
            published(store, "b")
    assert_rows_equal(published(store, "b"), [(1,), (2,)])


def test_failed_write_rolls_back_all_writes(frame, store):
    store.table("a").replace(frame("v int", [1]))
    files_before = list_data_files(store)
    failing_df = frame("v int", [1]).select(
        F.raise_error(F.lit("disk full")).cast("int").alias("v")
    )
    with pytest.raises(Exception, match="disk full"):
        store.publish(
            lambda: store.table("a").replace(frame("v int", [2])),
            lambda: store.table("b").replace(failing_df),
        )
    assert_rows_equal(store.table("a").read(), [(1,)])
    assert not store.table("b").exists()
    assert list_data_files(store) == files_before


def test_failed_audit_publishes_nothing(frame, store):
    table = store.table("a")
    with pytest.raises(loads.AuditFailedError, match="no negative value"):
        loads.write_audit_publish(
            store,
            [lambda: table.replace(frame("v int", [1, -1]))],
            {"no negative value": lambda: table.read().where("v < 0").isEmpty()},
        )
    assert not table.exists() and not list_data_files(store)


def test_concurrent_writer_cannot_overwrite_earlier_commit(spark, frame, store):
    concurrent_store = Store(spark, store.root)
    store.table("a").replace(frame("v int", [1]))
    with pytest.raises(FileExistsError):
        concurrent_store.table("a").replace(frame("v int", [2]))
    assert_rows_equal(published(store, "a"), [(1,)])


def test_append_enforces_table_schema(frame, store):
    table = store.table("a")
    table.append(frame("a int, b string", []))
    table.append(frame("b string, a int", [("x", 1)]))
    assert_rows_equal(table.read(), [(1, "x")])
    with pytest.raises(ValueError, match="double"):
        table.append(frame("a double, b string", []))


def test_replace_partitions_does_not_rewrite_other_partitions(frame, store):
    table = store.table("facts", partition_by="year")
    table.replace(
        frame(
            FACTS_SCHEMA,
            [(1, 2019, "old"), (2, 2020, "old"), (3, 2021, "old"), (4, None, "old")],
        )
    )
    untouched_file = (
        table.read().where("year = 2019").select(F.input_file_name()).first()
    )
    table.replace_partitions(frame(FACTS_SCHEMA, [(5, 2020, "new")]), range(2020, 2022))
    table.replace_partitions(frame(FACTS_SCHEMA, [(6, None, "new")]))
    assert_rows_equal(
        published(store, "facts"),
        [(1, 2019, "old"), (5, 2020, "new"), (6, None, "new")],
    )
    assert (
        table.read().where("year = 2019").select(F.input_file_name()).first()
        == untouched_file
    )


@pytest.mark.parametrize("partition_by", [None, "year"])
def test_update_writes_nulls_and_inserts_nothing(frame, store, partition_by):
    table = store.table("facts", partition_by)
    table.replace(
        frame(
            FACTS_SCHEMA,
            [(1, 2019, "old"), (2, 2020, "old"), (3, None, "old"), (None, 2020, "old")],
        )
    )
    loads.update_by_key(
        table,
        frame("id int, v string", [(2, None), (3, "new"), (9, "new"), (None, "new")]),
        ["id"],
    )
    assert_rows_equal(
        table.read(),
        [(1, 2019, "old"), (2, 2020, None), (3, None, "new"), (None, 2020, "old")],
    )


def test_upsert_moves_keys_between_partitions_without_rewriting_unaffected_data(
    frame, store
):
    table = store.table("facts", partition_by="year")
    table.replace(
        frame(FACTS_SCHEMA, [(1, 2019, "old"), (2, 2020, "old"), (3, 2020, "old")])
    )
    (untouched_folder,) = [
        folder for folder in store.folders("facts") if folder.endswith("2019")
    ]
    loads.upsert_by_key(
        frame(FACTS_SCHEMA, [(2, 2019, "new"), (4, 2021, None)]), table, ["id"]
    )
    assert_rows_equal(
        table.read(),
        [(1, 2019, "old"), (2, 2019, "new"), (3, 2020, "old"), (4, 2021, None)],
    )
    assert untouched_folder in store.folders("facts")


def write_six_files(frame, table) -> dict[tuple, str]:
    """Write ids 0 to 5 to one file each, alternating special-character and null kinds, and return each id's file."""
    df = frame(
        "id int, kind string, v string",
        [(id, ("a b/c=%", None)[id % 2], "old") for id in range(6)],
    )
    table.replace(df.repartitionById(6, "id"))
    return dict(table.read().select("id", F.input_file_name()).collect())


@pytest.mark.parametrize("partition_by", [None, "kind"])
def test_update_rewrites_only_files_with_changed_values(frame, store, partition_by):
    table = store.table("facts", partition_by)
    files_before = write_six_files(frame, table)
    updates_df = frame(
        "id int, v string", [(0, "new"), (1, None), (2, "old"), (9, "new")]
    )
    loads.update_by_key(table, updates_df, ["id"])
    files_after = dict(
        published(store, "facts").select("id", F.input_file_name()).collect()
    )
    assert {id for id in files_before if files_after[id] != files_before[id]} == {0, 1}
    assert_rows_equal(
        table.read().select("id", "v"),
        [(0, "new"), (1, None), *((id, "old") for id in range(2, 6))],
    )

    written_files = list_data_files(store)
    loads.update_by_key(table, updates_df, ["id"])
    loads.update_by_key(
        table,
        frame("id int, v string", [(0, "kept"), (3, "kept")]),
        ["id"],
        only_nulls=True,
    )
    assert list_data_files(store) == written_files


def test_site_id_backfill_rewrites_only_affected_file(frame, store):
    results = store.table("results")
    rows = [(0, "known", 1), (1, "new", None), (1, "other", None), (2, "later", None)]
    results.replace(
        frame("file int, station string, site_id bigint", rows).repartitionById(
            3, "file"
        )
    )
    other_files = results.files_with(lambda df: df.where("file <> 1"))
    backfill_site_ids(
        results,
        "station",
        frame("code string, site_id bigint", [("known", 1), ("new", 2)]),
    )
    assert (
        len(other_files) == 2
        and results.files_with(lambda df: df.where("file <> 1")) == other_files
    )
    assert_rows_equal(results.read(), [rows[0], (1, "new", 2), *rows[2:]])


def test_partially_rewritten_partition_supports_upsert_and_replace(frame, store):
    table = store.table("facts", "kind")
    schema = "id int, kind string, v string"
    files_before = write_six_files(frame, table)
    for id in (0, 2):
        loads.upsert_by_key(frame(schema, [(id, None, "moved")]), table, ["id"])
    assert {files_before[id] for id in (1, 3, 4, 5)} == set(
        table.read().inputFiles()
    ) & set(files_before.values())
    table.replace_partitions(frame(schema, [(7, "a b/c=%", "new")]))
    assert_rows_equal(table.read().select("id"), zip([0, 1, 2, 3, 5, 7]))


def test_cached_step_is_reused_until_inputs_change(frame, store):
    step = store.table("step")
    assert_rows_equal(
        loads.load_or_compute(step, "monday", lambda: frame("v int", [1])), [(1,)]
    )
    assert_rows_equal(
        loads.load_or_compute(step, "monday", lambda: pytest.fail("computed again")),
        [(1,)],
    )
    assert_rows_equal(
        loads.load_or_compute(step, "tuesday", lambda: frame("v int", [2])), [(2,)]
    )


def test_snapshot_fully_replaces_previous_snapshot(spark, frame, store):
    with pytest.raises(LookupError):
        loads.restore_snapshot(spark, store.root)
    nested_df = frame(
        "id int, bands array<struct<low double>>",
        [(1, [(0.5,), None]), (2, []), (3, None)],
    )
    loads.snapshot_tables({"gone": nested_df}, store)
    loads.snapshot_tables({"nested": nested_df, "empty": nested_df.limit(0)}, store)
    restored = loads.restore_snapshot(spark, store.root)
    assert list(restored) == ["empty", "nested"]
    assert restored["empty"].dtypes == nested_df.dtypes
    assert_rows_equal(restored["nested"], nested_df)


EXPORT_SCHEMA = "code string, label string, year int, v double, flag boolean"
EDGE_CASE_ROWS = [
    ("007", ' Étang; "Nord" ', 2020, 0.25, True),
    ("#1", "", None, 5.0, None),
    (None, "a\nb\\", 1, None, False),
]


@pytest.mark.parametrize(
    ("layout", "header", "lines"),
    [
        (
            exports.DECIMAL_COMMA,
            '"code";"label";"year";"v";"flag"',
            [
                '"007";" Étang; ""Nord"" ";2020;0,25;TRUE',
                '"#1";"";;5;',
                ';"a b\\";1;;FALSE',
            ],
        ),
        (
            exports.UNQUOTED,
            "code;label;year;v;flag",
            ['007;" Étang; ""Nord"" ";2020;0.25;TRUE', "#1;;;5;", r";a b\;1;;FALSE"],
        ),
        (
            exports.CsvFormat(
                sep="\t", null_text="NA", quote=False, encoding="ISO-8859-1"
            ),
            "code\tlabel\tyear\tv\tflag",
            [
                '007\t Étang; "Nord" \t2020\t0.25\tTRUE',
                "#1\t\tNA\t5\tNA",
                "NA\ta b\\\t1\tNA\tFALSE",
            ],
        ),
    ],
)
def test_every_exported_file_has_header_and_configured_format(
    frame, store, layout, header, lines
):
    exports.export_csv(frame("old string", ["replaced"]), store, "open_data")
    exports.export_csv(
        frame(EXPORT_SCHEMA, EDGE_CASE_ROWS).repartition(3), store, "open_data", layout
    )
    (folder,) = store.folders("open_data")
    files = [
        path.read_text(layout.encoding).splitlines()
        for path in Path(folder).glob("part-*")
    ]
    assert {file_lines[0] for file_lines in files} == {header}
    assert sorted(line for file_lines in files for line in file_lines[1:]) == sorted(
        lines
    )
    assert_rows_equal(exports.read_exported_lines(store, "open_data"), zip(lines))


def test_decimal_comma_rejects_comma_separator():
    with pytest.raises(ValueError, match="separator"):
        exports.CsvFormat(sep=",", decimal_mark=",")


def test_each_series_is_exported_separately(spark, frame, store):
    rows = [("fish", 1.5), ("fish", 2.0), ("diatoms", 3.0), ("other", 4.0)]
    exports.export_by_series(
        frame("series string, v double", rows),
        store,
        "series",
        {"fish": "f", "plants": "p"},
    )
    assert_rows_equal(
        read_delimited(spark, store.folders("f")[0], "series string, v double"),
        rows[:2],
    )
    assert exports.read_exported_lines(store, "p").isEmpty()


def test_series_are_exported_in_one_pass_and_can_be_replaced_individually(spark, store):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    df = spark.range(90).selectExpr("string(id % 3) AS series", "id")
    exports.export_by_series(
        df.mapInArrow(count_rows, df.schema), store, "series", dict(zip("0129", "abcz"))
    )
    assert rows_scanned.value == 90
    assert_rows_equal(
        exports.read_exported_lines(store, "b"),
        [(f'"1";{number}',) for number in range(1, 90, 3)],
    )
    assert read_delimited(spark, store.folders("z"), "series string, id long").isEmpty()
    exports.export_csv(df, store, "b")
    assert [exports.read_exported_lines(store, name).count() for name in "abc"] == [
        30,
        90,
        30,
    ]


def test_partitioned_write_does_not_sort_within_tasks(spark, target, tmp_path):
    """Check that output files exist once the last row is read; a task that sorts would not have written any yet."""

    def record_open_file_count(batches):
        yield from batches
        deadline = time.time() + 20
        while (
            len(open_files := list(Path(target).rglob("year=*/*.parquet"))) < 3
            and time.time() < deadline
        ):
            time.sleep(0.1)
        (tmp_path / "open").write_text(str(len(open_files)))

    df = spark.range(100_000, numPartitions=1).selectExpr(
        "id", "int(2019 + id % 3) AS year"
    )
    table = Store(spark, target).table("rows", partition_by="year")
    assert (
        table.replace(df.mapInArrow(record_open_file_count, df.schema))
        == table.read().distinct().count()
        == 100_000
    )
    assert (tmp_path / "open").read_text() == "3"
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None

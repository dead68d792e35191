from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aquifold.llm import interval_trees, jobs
from aquifold.llm.manifest import (
    DEFAULT_FIELDS,
    build_manifest,
    inclusion_proofs,
    verify_dataset,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import plain

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def documents(**source_sizes: int) -> list[tuple]:
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return [
        (i * 7919 % 1009 - 500, source, "en", 6, f"text {i}")
        for i, source in enumerate(sources)
    ]


def collect_proofs(manifest) -> list[tuple]:
    return [
        (*row[:-1], list(map(tuple, row.proof)))
        for row in inclusion_proofs(manifest).collect()
    ]


@pytest.mark.parametrize(("arity", "tile_nodes"), [(3, 1000), (3, 9), (2, 8)])
def test_proofs_match_reference_across_tree_shapes(
    frame, monkeypatch, arity, tile_nodes
):
    monkeypatch.setattr(interval_trees, "TILE_NODES", tile_nodes)
    rows = documents(
        **{f"of {size}": size for size in (1, 2, 3, 4, 8, 9, 10, 27, 28, 82, 244)}
    )
    assert_rows_equal(
        collect_proofs(build_manifest(frame(DOCUMENTS_SCHEMA, rows), arity=arity)),
        plain.reference_manifest(rows, arity),
    )


def test_creates_one_leaf_per_edge_case_row(frame):
    # The ligature sorts before the emoji in UTF-8 byte order, but after it in UTF-16 code unit order.
    rows = [
        (None,) * 5,
        (1, None, "", 0, ""),
        (1, None, None, 0, "-"),
        (2, "", "é", 3, "漢\x00字" * 50_000),
    ]
    rows += [(3, "🙂", "en", 1, "x")] * 40 + [
        (None, "ﬁ", "en", 1, "y"),
        (-4, "ﬁ", "en", 1, None),
    ]
    docs_df = frame(DOCUMENTS_SCHEMA, rows).withColumns(
        {name: F.lit("extra") for name in ("key", "tree", "digest", "leaf", "lo")}
    )
    manifest = build_manifest(docs_df.repartition(5))
    assert_rows_equal(collect_proofs(manifest), plain.reference_manifest(rows))
    assert_rows_equal(
        verify_dataset(manifest, docs_df).select("doc_id", "verified"),
        [(row[0], True) for row in rows],
    )


def test_single_leaf_hash_is_the_root(frame):
    rows = documents(only=1)
    leaf_hash = plain.compute_leaf_hash(rows[0])
    assert collect_proofs(build_manifest(frame(DOCUMENTS_SCHEMA, rows))) == [
        (-500, "only", leaf_hash, leaf_hash, leaf_hash, [])
    ]


def test_empty_manifest_root_is_hash_of_empty_bytes(frame):
    manifest = build_manifest(frame(DOCUMENTS_SCHEMA, []))
    assert (
        manifest.root == plain.sha256()
        and verify_dataset(manifest, frame(DOCUMENTS_SCHEMA, [])).collect() == []
    )


def test_only_modified_missing_and_added_rows_fail_verification(frame):
    rows = documents(web=30, books=5)
    modified = (*rows[0][:4], "forged")
    moved = (rows[1][0], "books", *rows[1][2:])
    added = (9999, *rows[3][1:])
    report_df = verify_dataset(
        build_manifest(frame(DOCUMENTS_SCHEMA, rows)),
        frame(DOCUMENTS_SCHEMA, [modified, moved, added, *rows[3:]]),
    )
    proofs = {row[0]: row[-1] for row in plain.reference_manifest(rows)}
    tampered_rows = [
        (row[0], plain.fold(plain.compute_leaf_hash(row), proofs[row[0]]), False)
        for row in (modified, moved)
    ]
    verified_rows = [
        (row[0], plain.reference_manifest(rows)[0][4], True) for row in rows[3:]
    ]
    unmatched_rows = [(rows[2][0], None, False), (9999, None, False)]
    assert_rows_equal(
        report_df.select("doc_id", "folded_root", "verified"),
        tampered_rows + verified_rows + unmatched_rows,
    )


def test_saved_manifest_verifies_sample_without_python_udfs_or_nested_loop_joins(
    spark, small, target, capsys
):
    rows = collect_rows(
        jobs.read_table(spark, small, "documents").select(*DEFAULT_FIELDS)
    )
    proofs_df = jobs.document_manifest(spark, small, target)
    assert_rows_equal(
        proofs_df.drop("proof"), [row[:-1] for row in plain.reference_manifest(rows)]
    )
    report_df = jobs.verified_documents(spark, small, target)
    assert_rows_equal(report_df.groupBy("verified").count(), [(True, len(rows))])
    report_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from aquifold.llm import jobs
from aquifold.workspace import materialize


def staged(spark, docs, data_dir: str) -> dict[str, list]:
    """Run the pipeline stages in order and return their output rows, keyed by stage name."""
    results, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results[name] = docs.collect()
    return results


def ids(rows: list) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_each_stage_consumes_previous_stage_output(spark, tiny):
    docs = jobs.read_table(spark, tiny, "documents")
    non_toxic, identified, deduped, mixed, encoded = staged(spark, docs, tiny).values()
    assert ids(non_toxic) == ids(
        jobs.toxicity_scores(spark, tiny).where("predicted = 0").collect()
    )
    assert (
        set(mixed)
        <= set(deduped)
        < set(identified)
        <= set(non_toxic)
        < set(docs.collect())
    )
    assert len(identified) >= 0.98 * len(non_toxic) >= 0.8 * docs.count()
    assert len({row.text for row in deduped}) == len(deduped)
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (deduped, mixed)
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, rel=0.1)
        and max(ids(mixed).values()) == 2
    )
    assert ids(encoded) == ids(mixed) and all(
        row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )
    assert sorted(corpus_pipeline.run(spark, tiny).collect()) == sorted(encoded)


def test_all_stages_handle_edge_case_rows(spark, odd_docs, tiny):
    results = staged(spark, odd_docs, tiny)
    assert not ids(results["language_id"]).keys() & {1, 2, 3, 4}
    assert (ids(results["language_id"])[6], ids(results["simhash_near_dedup"])[6]) == (
        2,
        1,
    )
    assert ids(results["bpe_encoding"]) == ids(results["source_mixing"])


def test_downstream_stages_handle_null_and_empty_text_in_isolation(
    spark, odd_docs, tiny
):
    deduped, mixed, encoded = (
        stage(spark, odd_docs, tiny).collect()
        for _, stage in corpus_pipeline.STAGES[2:]
    )
    assert ids(deduped) == {1: 1, 4: 1, 5: 1, 6: 1, 7: 2, None: 1, -8: 1}
    assert set(mixed) <= set(odd_docs.collect()) and ids(mixed) <= ids(
        odd_docs.collect() * 2
    )
    assert ids(encoded) == ids(odd_docs.collect()) and {
        row.doc_id for row in encoded if not row.n_tokens
    } == {1, 2, 3}


def test_empty_input_returns_no_rows(spark, frame, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    frame("doc_id long, toxic int", []).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

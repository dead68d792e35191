from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest

from aquifold.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    plan_mixture,
    add_source_targets,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import edge_case_rows

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def docs(frame):
    rng = Random(0)
    sources = rng.choices(
        ["hot", "b", "c", None, "unwanted"], [10, 5, 1, 3, 1], k=3_000
    )
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), source)
        for doc_id, source in enumerate(sources)
    ]
    return frame("doc_id long, text string, source string", rows)


@pytest.fixture(scope="module")
def weights(frame):
    return frame(
        WEIGHTS_SCHEMA,
        [("hot", 1.0), ("b", 2.0), ("c", 2.0), (None, 1.0), ("absent", 9.0)],
    )


@pytest.fixture(scope="module")
def plan(docs, weights):
    return sorted(plan_mixture(docs, weights).collect())


def test_weights_cycle_in_code_point_order_with_null_last(frame):
    weights_df = assign_cyclic_weights(
        frame("source string", ["b", None, "é", "Z", "b", "a"]), [3, 1, 2]
    )
    assert dict(weights_df.collect()) == {"Z": 3, "a": 1, "b": 2, "é": 3, None: 1}


@pytest.mark.parametrize(
    "budget, targets", [(1.0, [20, 600, 380, 0, 0]), (5.0, [20, 600, 1_280, 0, 0])]
)
def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(
    frame, budget, targets
):
    source_rows = [(10, 3.0), (300, 2.0), (640, 1.0), (0, 3.0), (50, 0.0)]
    targets_df = add_source_targets(
        frame("source_size long, weight double", source_rows), budget, 2
    )
    assert_rows_equal(
        targets_df, [(*row, float(target)) for row, target in zip(source_rows, targets)]
    )


def test_each_source_is_within_one_document_of_its_target(plan):
    assert len(plan) == 3_000
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        sum(row.size for row in plan)
    )
    for source in {row.source for row in plan}:
        rows = [row for row in plan if row.source == source]
        rate = rows[0].target / rows[0].source_size
        assert {row.copies for row in rows} <= {
            math.floor(rate),
            math.ceil(rate),
        } and rate <= 2
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= max(
            row.size for row in rows
        )
        assert (rate == 0) == (source == "unwanted")


def test_sampling_depends_on_seed_but_not_partitioning(docs, weights, plan):
    assert sorted(plan_mixture(docs.repartition(7), weights).collect()) == plan
    assert sorted(plan_mixture(docs, weights, seed=1).collect()) != plan


def test_mixture_matches_planned_copy_counts(docs, weights, plan):
    copy_counts = Counter(row.doc_id for row in mix_sources(docs, weights).collect())
    assert copy_counts == {row.doc_id: row.copies for row in plan if row.copies}


@pytest.mark.parametrize("budget", [0.5, 1.5])
def test_source_with_many_duplicate_rows_meets_target(frame, budget):
    rows = [(None, "one two", "a", i % 7) for i in range(400)] + [
        (doc_id, "x y", "a", 0) for doc_id in range(600)
    ]
    docs = frame("doc_id long, text string, source string, row int", rows)
    weights = assign_cyclic_weights(docs, [1])
    plan, mixed_rows = (
        transform(docs, weights, budget=budget).collect()
        for transform in (plan_mixture, mix_sources)
    )
    assert sum(row.taken for row in plan) == plan[0].target == 2 * len(mixed_rows)
    assert sum(row.doc_id is None for row in mixed_rows) == 400 * budget
    assert Counter(
        mix_sources(docs.repartition(5), weights, budget=budget).collect()
    ) == Counter(mixed_rows)


def test_handles_edge_cases(odd_docs):
    weights = assign_cyclic_weights(odd_docs, [1])
    plan_df = plan_mixture(odd_docs, weights, budget=2).select(
        "doc_id", "size", "copies"
    )
    assert_rows_equal(
        plan_df,
        [(row[0], len((row[1] or "").encode().split()), 2) for row in edge_case_rows()],
    )
    assert Counter(mix_sources(odd_docs, weights, budget=2).collect()) == Counter(
        odd_docs.collect() * 2
    )


def test_mixture_is_unchanged_when_plan_exceeds_broadcast_threshold(
    odd_docs, monkeypatch
):
    monkeypatch.setattr("aquifold.llm.mixing._BROADCAST_ROWS", 0)
    mixed_df = mix_sources(odd_docs, assign_cyclic_weights(odd_docs, [1]), budget=2)
    assert Counter(mixed_df.collect()) == Counter(odd_docs.collect() * 2)


def test_empty_input_returns_no_rows(no_docs):
    assert plan_mixture(no_docs, assign_cyclic_weights(no_docs, [1])).collect() == []
    assert mix_sources(no_docs, assign_cyclic_weights(no_docs, [1])).collect() == []

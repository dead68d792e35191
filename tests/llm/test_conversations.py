"""All chat turns in these tests are synthetic and deliberately corrupted."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aquifold.llm import jobs
from aquifold.llm.conversations import (
    BYTES_PER_TURN,
    repair_conversations,
    summarize_repairs,
)
from aquifold.llm.grammar import Grammar
from aquifold.llm.turn_edits import EditCosts
from aquifold.workspace import materialize
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import plain

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ("user", "assistant", "user", "assistant", "system", "agent", "Tool", "", None)
LOW_INSERT_COSTS = EditCosts(rerole=2, delete=3, insert=1, truncated=1)


def costs_to_dict(costs: EditCosts) -> dict:
    return {
        "K": 0,
        "R": costs.rerole,
        "D": costs.delete,
        "I": costs.insert,
        "truncated": costs.truncated,
    }


def generate_turns(rng: Random, conv_id: int | None, num_turns: int) -> list[tuple]:
    def random_text() -> str | None:
        body = f"Said {rng.randrange(3 * num_turns)}"
        return rng.choice(
            [
                f"{body}.",
                f"{body}.",
                f"{body}?\n",
                f"{body}!",
                body,
                f"{body}. ",
                " \x0b",
                None,
            ]
        )

    turn_numbers = [None, *range(-2, 2 * num_turns)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(ROLES), random_text())
        for _ in range(num_turns)
    ]


def build_repair_reports(turns_df, **options):
    return summarize_repairs(materialize(repair_conversations(turns_df, **options)))


@given(st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=40), max_size=8))
@settings(deadline=None)
def test_grammar_round_trips_and_merges_most_frequent_pair_first(sequences):
    grammar = Grammar.of(sequences, 3)

    def expand(symbol: int) -> list[int]:
        return (
            [symbol]
            if symbol < 3
            else [leaf for child in grammar.rules[symbol - 3] for leaf in expand(child)]
        )

    assert list(map(expand, grammar.roots)) == sequences
    pair_counts = Counter(pair for sequence in sequences for pair in pairwise(sequence))
    assert not pair_counts or pair_counts[grammar.rules[0]] == max(pair_counts.values())


def test_grammar_reuses_rules_across_conversations():
    assert (
        len(Grammar.of([[1, 2] * 1024, [0] + [1, 2] * 1024, [1, 2] * 512], 3).rules)
        == 12
    )


@pytest.mark.parametrize("costs", [EditCosts(), LOW_INSERT_COSTS])
def test_audit_matches_brute_force_for_all_short_conversations(frame, costs):
    turn_types = [
        *product(("user", "assistant"), ("Said {}.", "Said {}")),
        ("system", "{}."),
        ("tool", "{}."),
        ("user", ""),
    ]
    patterns = [
        pattern
        for length in (1, 2, 3)
        for pattern in product(turn_types, repeat=length)
    ]
    conversations = [
        [(i, role, text.format(i)) for i, (role, text) in enumerate(pattern)]
        for pattern in patterns
    ]
    repaired_df = repair_conversations(
        frame(
            TURNS_SCHEMA,
            [
                (conv_id, *t)
                for conv_id, turns in enumerate(conversations)
                for t in turns
            ],
        ),
        costs=costs,
    )
    expected = (
        plain.find_audit_brute_force(plain.annotate_faults(turns), costs_to_dict(costs))
        for turns in conversations
    )
    assert_rows_equal(repaired_df.select("conv_id", "audit"), enumerate(expected))


def test_repaired_turns_record_provenance(frame):
    turns = [
        (0, "system", "Be brief."),
        (1, "agent", "Hello."),
        (2, "user", " "),
        (5, "tool", "Why?"),
        (6, "a", "So"),
    ]
    (repaired,) = repair_conversations(
        frame(TURNS_SCHEMA, [(7, *turn) for turn in turns]), costs=LOW_INSERT_COSTS
    ).collect()
    assert repaired.turns == [
        (0, "system", "Be brief.", "K"),
        (None, "user", "", "I"),
        (1, "agent", "Hello.", "K"),
        (5, "user", "Why?", "R"),
        (6, "a", "So", "K"),
    ]
    assert repaired[4:] == (2, 1, 0, 1, 3, 7, "KIKDRK") and repaired.is_whole


@pytest.mark.parametrize(
    ("segment_turns", "costs"),
    [(512, EditCosts()), (6, EditCosts()), (16, LOW_INSERT_COSTS)],
)
def test_repair_is_independent_of_segment_boundaries(frame, segment_turns, costs):
    rng = Random(segment_turns)
    lengths = {conv_id: rng.randint(1, 30) for conv_id in range(100)} | {
        None: 20,
        -1: 900,
    }
    rows = [
        row
        for conv_id, length in lengths.items()
        for row in generate_turns(rng, conv_id, length)
    ]
    rows += (
        rows[:50]
        + [(-2, None, "user", "Again.")] * 600
        + [(-3, i, "user", "") for i in range(600)]
    )
    reports_df = build_repair_reports(
        frame(TURNS_SCHEMA, rows), costs=costs, segment_turns=segment_turns
    )
    assert_rows_equal(
        reports_df, plain.reference_repair_reports(rows, costs_to_dict(costs))
    )


def test_segments_respect_turn_and_byte_limits(frame):
    small_turns = [
        (1, i, ("user", "assistant")[i % 2], f"Said {i}.") for i in range(3000)
    ]
    large_turns = [
        (2, i, ("user", "assistant")[i % 2], f"{i} " + "é" * 40 * BYTES_PER_TURN + ".")
        for i in range(8)
    ]
    segments_df = materialize(
        repair_conversations(
            frame(TURNS_SCHEMA, small_turns + large_turns), segment_turns=64
        )
    )
    assert_rows_equal(
        segments_df.groupBy("conv_id").agg(F.max(F.size("turns"))), [(1, 64), (2, 1)]
    )
    assert_rows_equal(
        summarize_repairs(segments_df),
        plain.reference_repair_reports(small_turns + large_turns),
    )


def test_handles_custom_column_names_and_name_collisions(frame):
    rows = [("a.b", *row[1:]) for row in generate_turns(Random(0), 0, 12)]
    turns_df = frame(
        "`talk.id` string, weight int, id string, turns string", rows
    ).withColumn("text", F.lit("extra"))
    segments_df = repair_conversations(
        turns_df, key="talk.id", turn="weight", role="id", text="turns"
    )
    assert_rows_equal(
        summarize_repairs(segments_df, "talk.id"), plain.reference_repair_reports(rows)
    )


def test_empty_input_returns_no_rows(frame):
    assert build_repair_reports(frame(TURNS_SCHEMA, [])).collect() == []


def test_rejects_zero_insertion_cost():
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)


def test_sample_conversation_repairs_match_reference(spark, small):
    rows = collect_rows(jobs.read_table(spark, small, "conversations"))
    assert_rows_equal(
        summarize_repairs(jobs.repaired_conversations(spark, small)),
        plain.reference_repair_reports(rows),
    )

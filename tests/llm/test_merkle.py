from __future__ import annotations

from random import Random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aquifold.llm.merkle import (
    build_tree,
    compare_trees,
    fingerprint_documents,
    locate_edits,
    merkle_tree,
)
from tests.llm.corpus import edge_case_rows, generate_text

TEXT_STRATEGY = st.lists(
    st.sampled_from(["a", "b", "é🙂", "# h", "\n", "\r\n", " "]), max_size=30
).map("".join)


def diff_texts(before: str, after: str) -> dict:
    return locate_edits(build_tree(before), build_tree(after))


def remove_spans(text: str, spans: list[dict]) -> str:
    return "".join(
        c
        for i, c in enumerate(text)
        if not any(span["start"] <= i < span["end"] for span in spans)
    )


@given(TEXT_STRATEGY, TEXT_STRATEGY)
def test_roots_match_iff_texts_are_equal_and_spans_cover_all_edits(before, after):
    diff = diff_texts(before, after)
    assert (
        (build_tree(before)["root"] == build_tree(after)["root"])
        == (before == after)
        == (diff["likeness"] == 1)
    )
    assert remove_spans(before, diff["removed"]) == remove_spans(after, diff["added"])
    assert 0 <= diff["likeness"] <= 1


def test_insertion_changes_one_branch_and_is_located():
    rng = Random(0)
    lines = [generate_text(rng, 12) + "\n" for _ in range(200)]
    before = "".join(lines)
    after = "".join([*lines[:70], "something new\n", *lines[70:]])
    old_digests, new_digests = (
        {section["digest"] for section in build_tree(text)["sections"]}
        for text in (before, after)
    )
    assert len(old_digests) > 10 and len(old_digests - new_digests) <= 1
    start = after.index("something new")
    assert diff_texts(before, after)["removed"] == []
    assert diff_texts(before, after)["added"] == [{"start": start, "end": start + 14}]


def test_splits_sections_on_blank_lines_and_headings():
    assert [
        section["lengths"] for section in build_tree("one\n\ntwo\n## Three")["sections"]
    ] == [[5], [4], [8]]


def test_moved_paragraph_is_reported_as_removed_and_added():
    diff = diff_texts("one\ntwo\nsix\n", "two\nsix\none\n")
    assert (diff["removed"], diff["added"]) == (
        [{"start": 0, "end": 4}],
        [{"start": 8, "end": 12}],
    )


@given(
    st.permutations(
        [
            "a\n\n",
            "a\n\n",
            "b\n\n",
            "c\n",
            "d\n",
            "Rain fell on the hills all day. ",
            "The river rose. ",
        ]
    )
)
def test_detects_any_reordering(parts):
    before = "".join(sorted(parts))
    after = "".join(parts)
    diff = diff_texts(before, after)
    assert (diff["likeness"] == 1) == (before == after)
    assert remove_spans(before, diff["removed"]) == remove_spans(after, diff["added"])


def test_swapped_sections_reduce_similarity():
    assert diff_texts("a\n\nb\n\n", "b\n\na\n\n")["likeness"] == 0.5


def test_edit_in_long_line_is_located_at_sentence_level():
    sentences = [
        f"The gauge read {level} centimetres that morning. "
        for level in range(100, 200)
    ]
    before = "".join(sentences)
    diff = diff_texts(before, before.replace("read 150", "read 999"))
    start = before.index(sentences[50])
    assert (
        diff["removed"]
        == diff["added"]
        == [{"start": start, "end": start + len(sentences[50])}]
    )
    assert diff["likeness"] == 0.99


def test_diff_scales_to_many_duplicate_lines():
    assert diff_texts("same\n" * 50_000, "same\n" * 50_000 + "end")["added"] == [
        {"start": 250_000, "end": 250_003}
    ]


def test_compares_trees_in_spark(frame):
    pairs_df = frame(
        "a string, b string", [("x\ny\n", "x\nz\n"), (None, ""), ("x", None)]
    )
    right_tree = F.when(F.col("b").isNotNull(), merkle_tree("b"))
    diffs = [
        row[0]
        for row in pairs_df.select(
            compare_trees(merkle_tree("a"), right_tree)
        ).collect()
    ]
    assert diffs == [(0.5, [(2, 4)], [(2, 4)]), (1.0, [], []), None]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    result_df = fingerprint_documents(odd_docs)
    assert result_df.columns == odd_docs.columns
    assert [row.tree.root for row in result_df.collect()] == [
        build_tree(row[1] or "")["root"] for row in edge_case_rows()
    ]
    assert fingerprint_documents(no_docs).collect() == []

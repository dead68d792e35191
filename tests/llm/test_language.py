from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from aquifold.llm.jobs import document_languages, read_table
from aquifold.llm.language import (
    fit_language_identifier,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import SYLLABLES, generate_text

LABELLED_TEXT_SCHEMA = "text string, lang string"


def generate_examples(seed: int, count: int, num_words: int) -> list[tuple]:
    rng = Random(seed)
    return [
        (generate_text(rng, num_words, language), language)
        for language in SYLLABLES
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(frame):
    ignored_rows = [
        (None, "de"),
        ("some text", None),
        ("123", "xx"),
        ("unknown", "und"),
    ]
    return fit_language_identifier(
        frame(LABELLED_TEXT_SCHEMA, generate_examples(0, 40, 60) + ignored_rows)
    )


def test_builds_family_and_within_family_classifiers(model):
    assert model.families.names == ["germanic", "romance"]
    assert [classifier.names for classifier in model.languages.values()] == [
        ["de", "nl"],
        ["es", "pt"],
    ]


def test_distinguishes_related_languages_in_unseen_texts(frame, model):
    rows = identify_languages(
        frame(LABELLED_TEXT_SCHEMA, generate_examples(1, 50, 12)), model
    ).collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.99 * len(rows)


def test_four_language_family_has_six_pairwise_classifiers(frame):
    model = fit_language_identifier(
        frame(LABELLED_TEXT_SCHEMA, generate_examples(0, 20, 60)),
        families={"all": "de nl es pt"},
    )
    texts, languages = zip(*generate_examples(1, 10, 30))
    assert len(model.languages["all"].machines) == 6
    assert tuple(model.predict(texts).field("lang_pred").to_pylist()) == languages


def test_shared_words_lower_confidence_and_end_of_text_affects_prediction(model):
    rng = Random(2)
    mostly_spanish = (
        generate_text(rng, 3_000, "de") + " " + generate_text(rng, 30_000, "es")
    )
    ambiguous, unambiguous, mixed = model.predict(
        ["gever", generate_text(rng, 50), mostly_spanish]
    ).to_pylist()
    assert (
        ambiguous["lang_family"] == "germanic"
        and ambiguous["score"] < unambiguous["score"]
    )
    assert mixed["lang_pred"] == "es"


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, model):
    rows = identify_languages(odd_docs, model).collect()
    assert [(row.lang_pred, row.score) for row in rows[:4]] == [("und", 0)] * 4
    assert [row.lang_pred for row in rows[4:10]] == ["es", "de", "de", "pt", "nl", "de"]
    assert all(0 <= row.score <= 1 and row.tree == "extra" for row in rows)
    filtered_df = filter_by_language(odd_docs, model, ["es", "pt"], min_score=0.9)
    assert filtered_df.columns == odd_docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [5, 7]
    assert identify_languages(no_docs, model).collect() == []


def test_fits_with_zero_or_one_language(frame, no_docs):
    assert (
        fit_language_identifier(no_docs).predict(["text"])[0]["lang_pred"].as_py()
        == "und"
    )
    predictions = (
        fit_language_identifier(frame(LABELLED_TEXT_SCHEMA, [("text", "pt-BR")]))
        .predict(["other"])
        .to_pylist()
    )
    assert predictions == [
        {"lang_pred": "pt-BR", "score": 1.0, "lang_family": "romance"}
    ]


def test_held_out_accuracy_on_sample_corpus(spark, small):
    predictions_df = document_languages(spark, small).join(
        read_table(spark, small, "documents"), "doc_id"
    )
    assert (
        predictions_df.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.97
    )


def test_ungrouped_languages_get_one_classifier_per_pair_and_size_limit_is_enforced(
    frame,
):
    # Synthetic languages with disjoint five-letter alphabets.
    rng = Random(3)
    alphabets = {
        f"q{i:02}": [chr(0x4E00 + 5 * i + offset) for offset in range(5)]
        for i in range(13)
    }

    def generate_rows(count: int) -> list[tuple]:
        return [
            ("".join(rng.choices(alphabets[code], k=40)), code)
            for code in alphabets
            for _ in range(count)
        ]

    labelled_df = frame(LABELLED_TEXT_SCHEMA, generate_rows(8))
    model, (unseen_texts, codes) = fit_language_identifier(labelled_df), zip(
        *generate_rows(3)
    )
    assert list(model.families.machines) == list(combinations(range(13), 2))
    assert all(
        len(classifier.weights) < 500 for classifier in model.families.machines.values()
    )
    assert tuple(model.predict(unseen_texts).field("lang_pred").to_pylist()) == codes
    with pytest.raises(ValueError, match="put more codes into families"):
        fit_language_identifier(labelled_df, max_model_bytes=10_000)

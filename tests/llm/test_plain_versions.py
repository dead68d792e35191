"""Compare the vectorised and distributed operators with per-character or per-row reference implementations."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import unicodedata
import zipfile
from collections import Counter
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aquifold.llm import jobs
from aquifold.llm.licenses import fit_license_model
from aquifold.llm.merkle import build_tree, locate_edits
from aquifold.llm.mixing import plan_mixture
from aquifold.llm.toxicity import score_toxicity
from tests.llm.corpus import edge_case_rows, generate_text

EDGE_CASE_TEXTS = [text for _, text, *_ in edge_case_rows() if text is not None]


@pytest.fixture(scope="module")
def sample_texts(spark, tiny) -> list[str]:
    return [
        row.text for row in jobs.read_table(spark, tiny, "documents").take(40)
    ] + EDGE_CASE_TEXTS


def digest(level: str, parts: list[bytes]) -> bytes:
    return hashlib.blake2b(
        b"".join(parts), digest_size=16, person=level.encode()
    ).digest()


def sentences(paragraph: str) -> Iterator[str]:
    terminators = ".!?。！？"
    while paragraph:
        end = 24
        for should_advance in (
            lambda char: char not in terminators,
            terminators.__contains__,
            str.isspace,
        ):
            while end < len(paragraph) and should_advance(paragraph[end]):
                end += 1
        yield paragraph[:end]
        paragraph = paragraph[end:]


def reference_merkle_root(text: str) -> str:
    *lines, last_line = text.split("\n")
    paragraphs = []
    for line in filter(None, [*(f"{line}\n" for line in lines), last_line]):
        if paragraphs and line in ("\n", "\r\n"):
            paragraphs[-1] += line
        else:
            paragraphs.append(line)
    sections = [[]]
    for paragraph in paragraphs:
        if paragraph.startswith(tuple("#" * level + " " for level in range(1, 7))):
            sections.append([])
        leaves = [
            digest("sentence", [s.encode()]) + len(s).to_bytes(4, "little")
            for s in sentences(paragraph)
        ]
        sections[-1].append(digest("paragraph", leaves))
        if paragraph.count("\n") > 1 or sections[-1][-1][0] % 8 == 0:
            sections.append([])
    return digest(
        "document", [digest("section", section) for section in sections if section]
    ).hex()


@given(
    st.lists(
        st.sampled_from(
            ["some longer words", ".", "?! ", "é🙂", "# h", "\n", "\r\n", " "]
        ),
        max_size=60,
    )
)
def test_merkle_root_matches_reference(parts):
    assert build_tree("".join(parts))["root"] == reference_merkle_root("".join(parts))


def test_similarity_equals_fraction_of_characters_in_unchanged_lines():
    rng = Random(0)
    before = [generate_text(rng, 12) + "\n" for _ in range(60)]
    after = [
        line if i % 7 else generate_text(rng, 9, "es") + "\n"
        for i, line in enumerate(before)
    ]
    unchanged_fraction = (
        2 * sum(map(len, set(before) & set(after))) / sum(map(len, before + after))
    )
    trees = (build_tree("".join(lines)) for lines in (before, after))
    assert locate_edits(*trees)["likeness"] == pytest.approx(unchanged_fraction)


def normalize_text(text: str, categories: str) -> str:
    return "".join(
        char.lower()[0] if unicodedata.category(char)[0] in categories else " "
        for char in text
    )


def count_character_ngrams(
    text: str, orders: range, categories: str, hash_bits: int
) -> Counter:
    padding = " " * (orders[-1] - 1)
    padded = padding + normalize_text(text, categories) + padding
    buckets = Counter()
    ngrams = Counter(
        padded[end - order : end]
        for end in range(len(padding) + 1, len(padded) + 1)
        for order in orders
    )
    for ngram, count in ngrams.items():
        hash_value = 1
        for char in reversed(ngram):
            hash_value = (hash_value ^ ord(char)) * 0x9E3779B1 % 2**32
        buckets[hash_value >> (32 - hash_bits)] += count
    return buckets


def winner(classifier, ngrams: Counter) -> tuple[str, float]:
    votes, odds_against = Counter(), Counter()
    for (first, second), svm in classifier.machines.items():
        products = (
            ngrams[ngram] * weight
            for ngram, weight in zip(svm.ngrams.tolist(), svm.weights.tolist())
        )
        margin = sum(products) / ngrams.total() + svm.intercept
        log_odds = max(-50, min(50, svm.sharpness * margin * math.sqrt(ngrams.total())))
        votes[first if log_odds >= 0 else second] += 1
        odds_against.update({first: math.exp(-log_odds), second: math.exp(log_odds)})
    best_class = max(
        range(len(classifier.names)), key=lambda i: (votes[i], -odds_against[i])
    )
    return classifier.names[best_class], 1 / (1 + odds_against[best_class])


def test_language_predictions_and_scores_match_reference(spark, tiny, sample_texts):
    model = jobs.train_language_identifier(spark, tiny)
    texts = [text for text in sample_texts if any(map(str.isalpha, text))]
    padding_ngrams = count_character_ngrams("", range(1, 4), "LM", 16)
    for text, actual in zip(texts, model.predict(texts).to_pylist()):
        ngrams = count_character_ngrams(text, range(1, 4), "LM", 16)
        ngrams = Counter(
            {
                ngram: count
                for ngram, count in ngrams.items()
                if ngram not in padding_ngrams
            }
        )
        family, p_family = winner(model.families, ngrams)
        language, p_language = winner(model.languages[family], ngrams)
        assert actual == {
            "lang_pred": language,
            "score": pytest.approx(p_family * p_language),
            "lang_family": family,
        }


def test_toxicity_scores_match_reference_and_held_out_labels(
    spark, small, texts, sample_texts
):
    model = jobs.train_toxicity_model(spark, small)
    weights = dict(zip(model.buckets.tolist(), model.ratios * model.weights))
    for row in score_toxicity(texts(sample_texts), model).collect():
        ngrams, length_norm = count_character_ngrams(
            row.text, range(3, 7), "LMN", 22
        ), 500 / (len(row.text) + 505)
        margin = sum(
            weights.get(ngram, 0) * math.sqrt(count * length_norm)
            for ngram, count in ngrams.items()
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-margin - model.intercept)))

    docs, labels = (
        jobs.read_table(spark, small, name) for name in ("documents", "labels")
    )
    held_out = score_toxicity(
        docs.join(labels, "doc_id").where("crc32(string(doc_id)) % 5 = 0"), model
    ).collect()
    confusion_matrix = Counter((row.toxic, row.score >= 0.5) for row in held_out)
    assert (
        confusion_matrix[0, True] == 0
        and confusion_matrix[1, True] > confusion_matrix[1, False]
    )


def hash_unigrams_and_bigrams(text: str) -> set[int]:
    def mix64(value: int) -> int:
        value = value * 0x9E3779B97F4A7C15 % 2**64
        return (value ^ value >> 32) * 0x9E3779B97F4A7C15 % 2**64

    word_hashes = [
        sum(mix64(i << 21 | ord(char)) for i, char in enumerate(word))
        for word in normalize_text(text, "LMN").split()
    ]
    return {
        value % 2**64
        for value in [
            *word_hashes,
            *(mix64(first) + second for first, second in pairwise(word_hashes)),
        ]
    }


def test_license_logits_match_reference(no_docs, sample_texts):
    model = fit_license_model(no_docs)
    texts = [*sample_texts, "Under the MIT License, the MIT License or CC BY 4.0."]
    weights = dict(zip(model.ngrams.tolist(), model.weights.T))
    for text, logits in zip(texts, model.logits(model.features(texts)).T):
        assert logits == pytest.approx(
            model.intercepts
            + sum(weights.get(ngram, 0) for ngram in hash_unigrams_and_bigrams(text))
        )


def test_mixture_matches_sequential_sampling_per_source(frame):
    rng = Random(0)
    rows = [
        (doc_id, "w " * rng.randint(0, 9), rng.choice(["hot", "hot", "b", None]))
        for doc_id in range(500)
    ]
    docs = frame("doc_id long, text string, source string", rows)
    weights = {"hot": 1.0, "b": 1.0, None: 2.0}
    plan = plan_mixture(
        docs, frame("source string, weight double", weights.items()), max_epochs=9
    )

    sort_key = "xxhash64(0, doc_id, source, xxhash64(text))"
    keyed_rows = docs.selectExpr(
        "length(text) div 2", sort_key, "doc_id", "source", "xxhash64(0, source)"
    ).collect()
    source_sizes = Counter()
    cumulative = {}
    expected = {}
    for size, _, _, source, _ in keyed_rows:
        source_sizes[source] += size
    for _, _, doc_id, source, offset in sorted(keyed_rows):
        previous = cumulative.get(source, Fraction(offset % 10**12, 10**12))
        cumulative[source] = (
            previous
            + Fraction(weights[source] / sum(weights.values()))
            * source_sizes.total()
            / source_sizes[source]
        )
        expected[doc_id] = math.floor(cumulative[source]) - math.floor(previous)
    assert {row.doc_id: row.copies for row in plan.collect()} == expected


def iter_warc_records(archive_path: Path) -> Iterator[tuple[dict, bytes]]:
    """Yield the headers and payload of each WARC record, scanning sequentially without the index."""
    with zipfile.ZipFile(archive_path) as archive:
        content = b"".join(
            gzip.decompress(archive.read(name))
            for name in archive.namelist()
            if ".warc" in name
        )
    while content:
        header_block, content = content.split(b"\r\n\r\n", 1)
        headers = dict(
            line.split(": ", 1) for line in header_block.decode().split("\r\n")[1:]
        )
        length = int(headers["Content-Length"])
        yield headers, content[:length].split(b"\r\n\r\n", 1)[1]
        content = content[length + 4 :]


def test_range_reads_match_full_extraction(spark, tiny, tmp_path):
    actual = jobs.archived_pages(spark, tiny, str(tmp_path)).collect()
    records = [
        record
        for archive_path in tmp_path.rglob("*.wacz")
        for record in iter_warc_records(archive_path)
    ]
    by_id = {
        headers["WARC-Record-ID"]: (headers, payload) for headers, payload in records
    }
    expected = []
    for headers, _ in records:
        response, payload = by_id[
            headers.get("WARC-Refers-To", headers["WARC-Record-ID"])
        ]
        sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        refers_to = None if response is headers else int(response["Page-ID"])
        expected.append(
            (
                int(headers["Page-ID"]),
                len(payload),
                sha1,
                headers["WARC-Type"],
                refers_to,
            )
        )
    assert actual and sorted(map(tuple, actual)) == sorted(expected)

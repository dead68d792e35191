from __future__ import annotations

from functools import cache
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aquifold.llm.jobs import document_licenses, read_table
from aquifold.llm.license_alignment import MAX_GAP, Template
from aquifold.llm.licenses import calibrate, fit_license_model, scan_licenses
from aquifold.llm.linear import log_softmax
from tests.llm.corpus import generate_text
from tests.llm.license_wordings import LICENSES_BY_STATEMENT

# Synthetic license statements with wording that is not in the model's training data.
STATEMENTS = {
    "You may reuse these notes according to the MIT license, see the footer.": (
        "mit",
        "MIT",
    ),
    "SPDX-License-Identifier: Apache-2.0": ("apache", "Apache-2.0"),
    "Photo shared as CC BY-NC-SA 3.0 by its author.": (
        "creative_commons",
        "CC-BY-NC-SA-3.0",
    ),
    "Content is provided under Creative Commons Attribution 4.0 International.": (
        "creative_commons",
        "CC-BY-4.0",
    ),
    "# Covered by the GNU Lesser General\n# Public License, version 2.1 only.": (
        "gpl",
        "LGPL-2.1",
    ),
    "The kernel comes with the GNU General Public License, version 2.": (
        "gpl",
        "GPL-2.0",
    ),
    "Our code uses the 3-clause BSD license.": ("bsd", "BSD-3-Clause"),
    "© 2020 Example Ltd. ALL RIGHTS RESERVED": (
        "proprietary",
        "LicenseRef-All-Rights-Reserved",
    ),
}
NON_LICENSE_TEXTS = [
    "The captain's license was suspended under the terms of the harbour act.",
    "MIT and the general public share rights to the park.",
    "Licensed under the Imaginary Widget License, Version 7.",
]


@pytest.fixture(scope="module")
def model(texts):
    rng = Random(0)
    return fit_license_model(
        texts(
            [
                f"{generate_text(rng, 40)}.\nReleased under the MIT License."
                for _ in range(100)
            ]
        )
    )


def detect_license_ids(model, *texts: str) -> list[set[str]]:
    return [
        {finding["license"] for finding in findings} - {None}
        for findings in model.scan(texts).to_pylist()
    ]


def test_detects_license_and_span_in_unseen_statements(texts, model):
    prefix = generate_text(Random(1), 60) + " 🙂.\n"
    rows = scan_licenses(
        texts([f"{prefix}{statement}\n\nmore" for statement in STATEMENTS]), model
    ).collect()
    assert [(row.license_family, *row.licenses) for row in rows] == list(
        STATEMENTS.values()
    )
    assert [
        row.text[finding.start : finding.end]
        for row in rows
        for finding in row.findings
    ] == list(STATEMENTS)


def test_classifies_unrelated_license_mentions_as_unknown(texts, model):
    rows = scan_licenses(texts(NON_LICENSE_TEXTS), model).collect()
    assert [(row.license_family, row.licenses) for row in rows] == [
        ("unknown", [])
    ] * len(NON_LICENSE_TEXTS)


def test_handles_dual_licenses_versions_negations_and_mentions(model):
    notice = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version {}, or (at your option) any later "
        "version."
    )
    expected = {
        "SPDX-License-Identifier: MIT OR Apache-2.0": {"MIT", "Apache-2.0"},
        "// SPDX-License-Identifier: (GPL-2.0 AND MIT)": {"GPL-2.0", "MIT"},
        "Released under the MIT License. Images are licensed under CC BY-NC 4.0.": {
            "MIT",
            "CC-BY-NC-4.0",
        },
        "Use it under the Apache License, Version 2.0 or the MIT license, as you like.": {
            "Apache-2.0",
            "MIT",
        },
        notice.format("1"): {"GPL"},
        notice.format("2 of the License"): {"GPL-2.0"},
        "Licensed under the Apache License, Version 1.1.": {"Apache"},
        "Shared as CC BY-NC-SA 2.5.": {"CC-BY-NC-SA"},
        "This work is not released under the MIT License.": set(),
        "It is no longer available under the MIT License but under the Mozilla Public License 2.0.": {
            "MPL-2.0"
        },
        "It complements the GNU General Public License, which is a copyleft license designed for free software.": set(),
    }
    assert dict(zip(expected, detect_license_ids(model, *expected))) == expected


def test_precision_and_recall_on_unseen_statements(model):
    predictions = detect_license_ids(model, *LICENSES_BY_STATEMENT)
    true_positives = sum(
        len(predicted & expected)
        for predicted, expected in zip(predictions, LICENSES_BY_STATEMENT.values())
    )
    assert true_positives >= 0.9 * sum(
        map(len, predictions)
    ) and true_positives >= 0.9 * sum(map(len, LICENSES_BY_STATEMENT.values()))


def test_template_match_requires_word_order_proximity_and_distinctive_words(model):
    filler = generate_text(Random(3), 40)
    expected = {
        "SPDX-License-Identifier: GPL-2.0 OR LGPL-2.1": {"GPL-2.0", "LGPL-2.1"},
        "Under the GNU GPLv3; see the GNU General Public License for details.": {
            "GPL-3.0"
        },
        "Version 2.0 of our license version history names the Apache License": {
            "Apache"
        },
        f"Under the Apache License {filler} license version 2.0": {"Apache"},
        "Licensed under the Eclipse Public License, Version 2.0.": set(),
        "Released under the MIT License " * 5000: {"MIT"},
    }
    assert detect_license_ids(model, *expected) == list(expected.values())


@given(
    st.lists(st.integers(0, 3), max_size=8),
    st.lists(st.integers(0, 4), max_size=MAX_GAP),
)
def test_alignment_matches_longest_common_subsequence_within_max_gap(
    template, paragraph
):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if not i or not j:
            return 0
        if template[i - 1] == paragraph[j - 1]:
            return 1 + lcs_length(i - 1, j - 1)
        return max(lcs_length(i - 1, j), lcs_length(i, j - 1))

    chains = Template("", template, set()).chains(list(enumerate(paragraph)), set())
    assert max((chain.found for chain in chains), default=0) == lcs_length(
        len(template), len(paragraph)
    )


def test_grant_at_end_of_long_paragraph_takes_precedence_over_all_rights_reserved(
    texts, model
):
    text = f"All rights reserved.\n{generate_text(Random(2), 50_000)} Released under the MIT License."
    (row,) = scan_licenses(texts([text]), model).collect()
    assert (row.license_family, row.licenses) == (
        "mit",
        ["LicenseRef-All-Rights-Reserved", "MIT"],
    )


def test_calibration_corrects_overconfidence_and_bias_against_unknown_class():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4, 20_000))
    labels = (np.exp(log_softmax(logits)).cumsum(axis=0) < rng.random(20_000)).sum(
        axis=0
    )
    logits[0] -= 1
    assert calibrate(2 * logits, labels) == pytest.approx([0.5, 1], abs=0.06)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = scan_licenses(odd_docs, fit_license_model(odd_docs)).collect()
    assert [(row.license_family, row.findings, row.label) for row in rows] == [
        ("unknown", [], "extra")
    ] * 11
    model = fit_license_model(no_docs)
    assert scan_licenses(no_docs, model).collect() == [] and model.scan(
        [""]
    ).to_pylist() == [[]]
    assert (
        model.scan(["Released under the MIT License."])[0][0]["license"].as_py()
        == "MIT"
    )


def test_sample_corpus_licenses_match_substring_search(spark, small):
    license_by_phrase = {
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "General Public": "GPL-3.0",
        "rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    rows = (
        document_licenses(spark, small)
        .join(read_table(spark, small, "documents"), "doc_id")
        .collect()
    )
    expected = [
        [
            license_id
            for phrase, license_id in license_by_phrase.items()
            if phrase in row.text
        ]
        for row in rows
    ]
    assert [row.licenses for row in rows] == expected
    assert any(row.licenses for row in rows)

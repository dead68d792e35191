from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash

from aquifold.llm.jobs import near_duplicates, read_table
from aquifold.llm.simhash import (
    drop_near_duplicates,
    find_connected_components,
    near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import edge_case_rows, generate_text

UINT64_MASK = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns) or "0",
        2,
    )


def reference_clusters(
    fingerprints: set[int], max_distance: int
) -> dict[int, set[int]]:
    groups = {value: {value} for value in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance and groups[
            a
        ] is not groups[b]:
            groups[a] |= groups[b]
            groups |= dict.fromkeys(groups[b], groups[a])
    return groups


def test_fingerprints_match_reference(texts):
    examples = [row[1] for row in edge_case_rows()] + [
        "One",
        "one\x0btwo",
        "a b c d",
        "É a\x1cb c",
        "a b " * 40_000 + "c",
    ]
    actual = [
        row[0] & UINT64_MASK for row in texts(examples).select(simhash()).collect()
    ]
    assert actual == list(map(reference_simhash, examples))


@pytest.mark.parametrize(
    "options",
    [
        {"max_distance": 2},
        {"max_distance": 0},
        {"max_distance": 1, "segment_bits": 2},
        {"max_distance": 3, "segment_bits": 16},
        {"max_distance": 2, "segment_bits": 32, "tile_size": 16, "links_per_task": 10},
    ],
    ids=str,
)
def test_connected_components_match_brute_force(frame, options):
    rng = Random(0)
    fingerprints = [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    groups = reference_clusters(set(fingerprints), options["max_distance"])
    actual = find_connected_components(
        frame("fingerprint long", fingerprints), **options
    ).collect()
    assert sorted(actual) == sorted(
        (node, min(group)) for node, group in groups.items() if node != min(group)
    )


def test_sample_corpus_matches_brute_force(spark, tiny):
    fingerprints = {
        row.doc_id: reference_simhash(row.text)
        for row in read_table(spark, tiny, "documents").collect()
    }
    groups = reference_clusters(set(fingerprints.values()), 2)
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in groups[value]
            ),
        )
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(near_duplicates(spark, tiny).collect()) == sorted(expected)


def test_keeps_one_document_from_large_duplicate_group(texts):
    rng = Random(3)
    original = generate_text(rng, 5_000)
    docs = texts(
        [
            generate_text(rng, 50),
            *[original] * 100,
            original.upper(),
            original + " more",
            generate_text(rng, 50),
        ]
    )
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == [
        0,
        1,
        103,
    ]


def test_groups_and_deduplicates_edge_case_rows(odd_docs):
    groups = Counter(
        (row.doc_id, row.component_id)
        for row in near_duplicate_groups(odd_docs).collect()
    )
    assert groups == Counter(
        (row[0], 1 if row[0] in (2, 3) else row[0]) for row in edge_case_rows()
    )
    deduped = drop_near_duplicates(odd_docs).collect()
    assert Counter(deduped) == Counter(
        {row for row in odd_docs.collect() if row.doc_id not in (2, 3)}
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        near_duplicate_groups(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )

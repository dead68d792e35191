from __future__ import annotations

import hashlib
import json
import os
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tokenizers

from aquifold.llm.bpe import (
    BacktrackingEncoder,
    Tokenizer,
    decode_documents,
    encode_documents,
)
from aquifold.llm.jobs import TOKENIZER_FILE, read_table, token_digests
from tests.llm.corpus import edge_case_rows

EDGE_CASE_TEXTS = [
    "It's THEY'LL we'd 'tis ''s 12,345.6",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> </w>",
    "ΟΔΟΣ Σ İ ẞ ǅ e\u0301 \u212b ﬁ ½ ² 한글 👩\u200d👩\u200d👧",
    "a\x1cb\x85c\u00a0d\u180ee\u200bf\u2028g\ufeffh\x00i  \n\n j ",
    "a" * 5_001 + " " + "!" * 777 + " " + "ab" * 3_000,
]


def read_tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def both(request):
    return Tokenizer(read_tokenizer_file(request.param)), tokenizers.Tokenizer.from_str(
        read_tokenizer_file(request.param)
    )


def apply_bpe_merges(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(pair), index)
        for index, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        index = min(candidates)[1]
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tokens


def test_backtracking_matches_naive_bpe_for_random_merge_tables():
    rng = Random(0)
    for _ in range(150):
        tokens, merges = list("ab"), []
        while len(merges) < 14:
            pair = tuple(rng.choices(tokens, k=2))
            if "".join(pair) not in tokens and len("".join(pair)) < 7:
                merges.append(pair)
                tokens.append("".join(pair))
        encoder = BacktrackingEncoder(list("ab"), merges)
        for word in ("".join(rng.choices("ab", k=length)) for length in range(40)):
            assert [
                encoder.tokens[token] for token in encoder.encode(word)
            ] == apply_bpe_merges(word, merges)


def test_edge_case_and_random_texts_match_tokenizers_library(both):
    (tokenizer, reference), rng, characters = (
        both,
        Random(0),
        sorted(set("".join(EDGE_CASE_TEXTS))),
    )
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(characters, k=30)) for _ in range(500)
    ]
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


def test_encode_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, both):
    tokenizer, reference = both
    rows = encode_documents(
        odd_docs.withColumnRenamed("tree", "token_ids"), tokenizer
    ).collect()
    assert [row.token_ids for row in rows] == [
        reference.encode(row[1] or "").ids for row in edge_case_rows()
    ]
    assert encode_documents(no_docs, tokenizer, decode=True).collect() == []


def test_decode_skips_unknown_and_null_ids(frame, both):
    tokenizer, reference = both
    encoded_docs = frame(
        "token_ids array<long>", [([400, None, -1, 10**10, 162],), ([],), (None,)]
    )
    assert [
        row.decoded for row in decode_documents(encoded_docs, tokenizer).collect()
    ] == [reference.decode([400, 162]), "", ""]


@pytest.mark.parametrize(
    "change", [{"normalizer": {"type": "Strip"}}, {"decoder": {"type": "CTC"}}], ids=str
)
def test_rejects_unsupported_tokenizer_config(change):
    with pytest.raises(ValueError, match="support"):
        Tokenizer(json.dumps(json.loads(read_tokenizer_file()) | change))


def test_sample_corpus_matches_tokenizers_library(spark, tiny):
    reference = tokenizers.Tokenizer.from_str(read_tokenizer_file())
    expected = []
    for row in read_table(spark, tiny, "documents").collect():
        ids = reference.encode(row.text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert sorted(token_digests(spark, tiny).collect()) == sorted(expected)

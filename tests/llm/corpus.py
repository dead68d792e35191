"""Synthetic test corpus: generated text in pseudo-languages, and edge-case rows."""

from __future__ import annotations

from random import Random

# Two pairs of similar languages; each pair shares most of its syllables.
SYLLABLES = {
    "de": "ein ung sch en ge ver ich au",
    "nl": "een ing sch en ge ver ijk oo",
    "es": "os la ción de que ra ñi ue",
    "pt": "os da ção de que ra nh ão",
}
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "tree",
    "fingerprint",
    "key",
    "rows",
    "size",
    "copies",
    "word",
    "count",
    "label",
    "findings",
    "a.b",
)


def generate_text(rng: Random, num_words: int, language: str = "de") -> str:
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, a duplicate row and a duplicate ID."""
    rng = Random(1)
    duplicate_row = 6, generate_text(rng, 40), "de", "b"
    return [
        (1, None, None, None),
        (2, "", "de", "a"),
        (3, " \t\r\n ", "de", "a"),
        (4, "12 + 34 = 46 !!", None, "a"),
        (
            5,
            "\n".join(generate_text(rng, 100, "es") + "." for _ in range(400)),
            "es",
            "b",
        ),
        duplicate_row,
        duplicate_row,
        (7, generate_text(rng, 30, "pt"), "pt", None),
        (7, generate_text(rng, 30, "nl"), "nl", "b"),
        (None, generate_text(rng, 30), "de", "a"),
        (-8, "ΟΔΟΣ İstanbul 漢字 🙂\x00 e\u0301\u00a0end", "de", ""),
    ]

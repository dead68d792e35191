"""Licence confirmation by ordered alignment of word bigrams between licence templates and a paragraph.

An alignment is a chain of bigrams that occur in the same order in both, so it tolerates deleted, substituted and
inserted words but rejects scattered matches. Each alignment also has a span, which lets one paragraph match several
licences of the same family. Runtime is linear in the length of the paragraph.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from aquifold.llm.license_templates import License
from aquifold.llm.ngrams import WordNgrams

MIN_SIMILARITY = 0.8
# Maximum distance, in paragraph words, between the starts of consecutive bigrams in a chain.
MAX_GAP = 12


class AlignmentChain(NamedTuple):
    """``found`` matched bigrams spanning paragraph positions ``first`` to ``last``, ending at template index ``place``."""

    found: int
    numbered: int
    is_telling: bool
    first: int
    last: int
    place: int


class Template:
    """The word bigrams of one licence name or notice. ``numbered`` holds those that contain its version number."""

    def __init__(self, license: str, bigrams: list[int], version_bigrams: set[int]):
        self.license = license
        self.size = len(bigrams)
        self.numbered = version_bigrams
        self.required = sum(bigram in version_bigrams for bigram in bigrams)
        self.places: dict[int, list[int]] = {}
        for template_pos, bigram in enumerate(bigrams):
            self.places.setdefault(bigram, []).append(template_pos)

    def chains(
        self, anchors: Sequence[tuple[int, int]], distinctive_bigrams: set[int]
    ) -> Iterator[AlignmentChain]:
        """Yield the longest chain ending at each match between the template and a (position, bigram) anchor."""
        window: deque[AlignmentChain] = deque()
        for pos, bigram in anchors:
            while window and window[0].last < pos - MAX_GAP:
                window.popleft()
            for template_pos in self.places.get(bigram, ()):
                predecessors = (
                    chain[:4]
                    for chain in window
                    if chain.place < template_pos and chain.last < pos
                )
                num_matches, num_version_matches, is_distinctive, start = max(
                    predecessors, default=(0, 0, False, pos)
                )
                num_version_matches += bigram in self.numbered
                window.append(
                    AlignmentChain(
                        num_matches + 1,
                        num_version_matches,
                        is_distinctive or bigram in distinctive_bigrams,
                        start,
                        pos,
                        template_pos,
                    )
                )
                yield window[-1]


class TemplateIndex:
    """Templates for all licence names and notices, by family. A bigram is *distinctive* if only one family uses it."""

    def __init__(self, licenses: Sequence[License]):
        self.families: dict[str, list[Template]] = {
            license.family: [] for license in licenses
        }
        self._pairs: dict[str, set[int]] = {family: set() for family in self.families}
        for license in licenses:
            texts = [*license.names, *license.notices]
            digit_masked = hash_word_bigrams(
                [re.sub(r"\d", "x", text) for text in texts]
            )
            for bigrams, masked_bigrams in zip(hash_word_bigrams(texts), digit_masked):
                self.families[license.family].append(
                    Template(
                        license.identifier, bigrams, set(bigrams) - set(masked_bigrams)
                    )
                )
                self._pairs[license.family].update(bigrams)
        family_counts = Counter(
            bigram for bigrams in self._pairs.values() for bigram in bigrams
        )
        self._telling = {
            bigram
            for bigram, num_families in family_counts.items()
            if num_families == 1
        }

    def compare(
        self, bigrams: Sequence[int], family: str
    ) -> list[tuple[float, str | None]]:
        """Return (similarity, licence) for each licence of ``family`` that a paragraph matches.

        Similarity is the aligned fraction of the template. A match must reach ``MIN_SIMILARITY`` and include the
        version and a distinctive bigram. Overlapping matches are resolved in favour of the most specific template,
        scored as matched minus missing bigrams. An unversioned licence is dropped if a versioned form also matches. If
        no licence is confirmed, the only entry is the best similarity paired with ``None``.
        """
        anchors = [
            (pos, bigram)
            for pos, bigram in enumerate(bigrams)
            if bigram in self._pairs[family]
        ]
        best_similarity, candidates = 0.0, []
        for template in self.families[family]:
            for chain in template.chains(anchors, self._telling):
                best_similarity = max(
                    best_similarity, similarity := chain.found / template.size
                )
                if (
                    similarity >= MIN_SIMILARITY
                    and chain.numbered == template.required
                    and chain.is_telling
                ):
                    candidates.append(
                        (
                            2 * chain.found - template.size,
                            similarity,
                            template.license,
                            chain.first,
                            chain.last,
                        )
                    )
        confirmed, covered_positions = {}, set()
        for _, similarity, license, first, last in sorted(candidates, reverse=True):
            if covered_positions.isdisjoint(span := range(first, last + 2)):
                covered_positions.update(span)
                confirmed.setdefault(license, similarity)
        base_names = {
            match[1]
            for license in confirmed
            if (match := re.match(r"(.+?)-\d", license))
        }
        return [
            (similarity, license)
            for license, similarity in confirmed.items()
            if license not in base_names
        ] or [(best_similarity, None)]

    def confirm_any(self, bigrams: Sequence[int]) -> bool:
        return any(
            license
            for family in self.families
            for _, license in self.compare(bigrams, family)
        )


def hash_word_bigrams(texts: Sequence[str]) -> list[list[int]]:
    """Return the hashes of each text's word bigrams, in order."""
    rows, hashes = WordNgrams(texts).of_order(2)
    return [
        text_hashes.tolist()
        for text_hashes in np.split(
            hashes, np.searchsorted(rows, np.arange(len(texts)))
        )[1:]
    ]

"""Reference implementations of conversation repair and the dataset manifest, independent of the library code."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
DEFAULT_EDIT_COSTS = {"K": 0, "R": 1, "D": 2, "I": 5, "truncated": 5}


def sha256(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def annotate_faults(turns: Iterable[tuple]) -> list[tuple]:
    """Sort a conversation's (turn, role, text) rows and annotate each with its first fault, if any."""
    rows = sorted(
        ((turn, role or "", text or "") for turn, role, text in turns),
        key=lambda r: (r[0] is not None, r),
    )
    annotated, seen = [], set()
    for turn, role, text in rows:
        faults = {
            "blank": not text.strip(ASCII_WHITESPACE),
            "duplicate": (role, text) in seen,
            "truncated": not text.rstrip(ASCII_WHITESPACE).endswith(tuple(".!?")),
        }
        annotated.append((turn, role, text, next(filter(faults.get, faults), None)))
        seen.add((role, text))
    return annotated


def apply_audit(
    rows: list[tuple], audit: str, costs: dict = DEFAULT_EDIT_COSTS
) -> tuple[int, list[tuple]] | None:
    """Apply an edit script and return its cost and (role, text) turns, or None if a blank or duplicate turn remains."""
    cost, result, remaining_rows = 0, [], iter(rows)
    for edit in audit:
        expected_role = (
            "assistant" if result and result[-1][0].startswith("u") else "user"
        )
        _, role, text, fault = (
            (None, expected_role, "", None) if edit == "I" else next(remaining_rows)
        )
        cost += costs[edit]
        if edit != "D":
            if fault in ("blank", "duplicate"):
                return None
            cost += costs.get(fault, 0)
            result.append((role if edit == "K" else expected_role, text))
    return cost, result


def _role_initials(turns: list[tuple]) -> str:
    return "".join(role[:1] or "?" for role, _ in turns)


def _enumerate_audits(num_turns: int, max_insertions: int) -> Iterator[str]:
    if not num_turns:
        yield ""
    else:
        yield from (
            edit + suffix
            for suffix in _enumerate_audits(num_turns - 1, max_insertions)
            for edit in "KRD"
        )
    if max_insertions:
        yield from (
            "I" + suffix for suffix in _enumerate_audits(num_turns, max_insertions - 1)
        )


def find_audit_brute_force(rows: list[tuple], costs: dict = DEFAULT_EDIT_COSTS) -> str:
    candidates = (
        (apply_audit(rows, audit, costs), audit)
        for audit in _enumerate_audits(len(rows), max(len(rows), 2))
    )
    valid = (
        pair
        for pair in candidates
        if pair[0] and re.fullmatch("(s?(ua)+)?", _role_initials(pair[0][1]))
    )
    return min((cost, audit) for (cost, _), audit in valid)[1]


def find_audit_dp(rows: list[tuple], costs: dict = DEFAULT_EDIT_COSTS) -> str:
    """Find the minimum-cost edit script by backward dynamic programming.

    ``best`` maps the previous turn's role initial (empty if there is none) to the cheapest (cost, edit suffix).
    """
    next_role = {"": "u", "s": "u", "a": "u", "u": "a"}

    def relax_insertions(best: dict) -> dict:
        for _ in range(3):
            best = {
                prev: min(
                    best[prev],
                    (
                        costs["I"] + best[next_role[prev]][0],
                        "I" + best[next_role[prev]][1],
                    ),
                )
                for prev in next_role
            }
        return best

    best = relax_insertions(
        {prev: (0 if prev in ("", "a") else float("inf"), "") for prev in next_role}
    )
    for _, role, _, fault in reversed(rows):
        candidates = {
            prev: [(costs["D"] + best[prev][0], "D" + best[prev][1])]
            for prev in next_role
        }
        for prev in next_role if fault in (None, "truncated") else ():
            edits = [("R", next_role[prev])] + [("K", role[:1])] * (
                role[:1] == next_role[prev] or (prev, role[:1]) == ("", "s")
            )
            candidates[prev] += [
                (
                    costs[edit] + costs.get(fault, 0) + best[state][0],
                    edit + best[state][1],
                )
                for edit, state in edits
            ]
        best = relax_insertions({prev: min(candidates[prev]) for prev in next_role})
    return best[""][1]


def reference_repair_reports(
    turns: Iterable[tuple], costs: dict = DEFAULT_EDIT_COSTS
) -> list[tuple]:
    """Build one report of counts, audit and digest per conversation from (conversation, turn, role, text) rows."""
    conversations, reports = defaultdict(list), []
    for key, *turn in turns:
        conversations[key].append(turn)
    for key, rows in conversations.items():
        rows = annotate_faults(rows)
        turn_numbers = {row[0] for row in rows} - {None}
        faults = [row[3] for row in rows]
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        invalid_transitions = sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
        )
        cost, repaired = apply_audit(rows, audit := find_audit_dp(rows, costs), costs)
        digest = sha256("\n".join(map(":".join, repaired)))
        fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
        reports.append(
            (key, gaps, *fault_counts, invalid_transitions, cost, audit, digest)
        )
    return reports


def compute_leaf_hash(row: Iterable) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(leaves: list[str], arity: int) -> tuple[str, list[list]]:
    """Return the Merkle root and each leaf's inclusion proof, as (left, right) siblings per level."""
    level, proofs, span = leaves, [[] for _ in leaves], 1
    while len(level) > 1:
        for leaf_index, proof in enumerate(proofs):
            index = leaf_index // span
            proof.append(
                (
                    level[index - index % arity : index],
                    level[index + 1 : index - index % arity + arity],
                )
            )
        level, span = [
            sha256(*level[index : index + arity])
            for index in range(0, len(level), arity)
        ], span * arity
    return level[0], proofs


def reference_manifest(docs: Iterable[tuple], arity: int = 3) -> list[tuple]:
    """Build (key, source, leaf, subroot, root, proof) manifest entries from rows that start with key and source."""
    by_source = defaultdict(list)
    for row in docs:
        by_source[row[1]].append((row[0] is not None, row[0], compute_leaf_hash(row)))
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        build_merkle_tree([leaf for *_, leaf in sorted(by_source[source])], arity)
        for source in sources
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (key, source, leaf, subroot, root, proof + subroot_proof)
        for source, (subroot, proofs), subroot_proof in zip(
            sources, subtrees, subroot_proofs
        )
        for (_, key, leaf), proof in zip(sorted(by_source[source]), proofs)
    ]


def fold(node: str, proof: list) -> str:
    for left, right in proof:
        node = sha256(*left, node, *right)
    return node

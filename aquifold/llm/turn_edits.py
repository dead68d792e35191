"""A state machine for well-formed conversations, and the minimum-cost edit scripts for a single turn.

A conversation is well formed if it is empty, or consists of an optional system turn followed by pairs of user and
assistant turns. An audit string records each edit by its initial: Keep, Rerole, Delete or Insert.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np

# Role initials ("?" for any other role) and fault types. A turn's symbol encodes its (fault, role) pair as an integer.
ROLE_INITIALS = "sua?"
FAULT_TYPES = ("sound", "truncated", "duplicate", "blank")
# End-of-conversation symbol, which transitions from any accepting state back to the start state.
END = len(ROLE_INITIALS) * len(FAULT_TYPES)

STATES = START, _INSTRUCTED, _ASKED, _ANSWERED = range(4)
_TRANSITIONS = {
    (START, "s"): _INSTRUCTED,
    (START, "u"): _ASKED,
    (_INSTRUCTED, "u"): _ASKED,
    (_ASKED, "a"): _ANSWERED,
    (_ANSWERED, "u"): _ASKED,
}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; a truncated turn adds a ``truncated`` penalty unless deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if self.insert < 1 or not all(
            isinstance(cost, int) and cost >= 0 for cost in astuple(self)
        ):
            raise ValueError(
                "costs must be whole numbers from 0, and an insertion must not be free"
            )


class EditScript(NamedTuple):
    """The edits for one input turn. ``turns`` holds an (edit initial, new role or None) pair per output turn."""

    cost: int = 0
    audit: str = ""
    turns: tuple[tuple[str, str | None], ...] = ()

    def then(self, edit: str, cost: int, role: str | None = None) -> EditScript:
        return EditScript(
            self.cost + cost,
            self.audit + edit,
            self.turns if edit == "D" else (*self.turns, (edit, role)),
        )


class TurnEdits:
    """Minimum-cost ``scripts`` keyed by (symbol, start state, end state), and the equivalent transfer ``matrices``."""

    def __init__(self, costs: EditCosts):
        self.scripts: dict[tuple[int, int, int], EditScript] = {}
        self.matrices = np.zeros((END + 1, 2, len(STATES), len(STATES)))
        self.matrices[:, 0] = np.inf
        for symbol, start in np.ndindex(END + 1, len(STATES)):
            best = {}
            for script, end in sorted(_enumerate_scripts(symbol, start, costs)):
                best.setdefault(end, script)
            for rank, end in enumerate(
                sorted(best, key=lambda state: best[state].audit)
            ):
                self.scripts[symbol, start, end] = best[end]
                self.matrices[symbol, :, start, end] = best[end].cost, rank


def _enumerate_scripts(
    symbol: int, state: int, costs: EditCosts
) -> Iterator[tuple[EditScript, int]]:
    """Yield each script that consumes ``symbol``, with its end state. Two insertions cover all reachable states."""
    script, (fault_index, role_index) = EditScript(), divmod(symbol, len(ROLE_INITIALS))
    for _ in range(3):
        expected_role = "assistant" if state == _ASKED else "user"
        if symbol == END:
            if state in (START, _ANSWERED):
                yield script, START
        else:
            yield script.then("D", costs.delete), state
            if FAULT_TYPES[fault_index] in ("sound", "truncated"):
                penalty = (
                    costs.truncated if FAULT_TYPES[fault_index] == "truncated" else 0
                )
                yield script.then(
                    "R", costs.rerole + penalty, expected_role
                ), _TRANSITIONS[state, expected_role[0]]
                if (state, ROLE_INITIALS[role_index]) in _TRANSITIONS:
                    yield script.then("K", penalty), _TRANSITIONS[
                        state, ROLE_INITIALS[role_index]
                    ]
        script = script.then("I", costs.insert, expected_role)
        state = _TRANSITIONS[state, expected_role[0]]

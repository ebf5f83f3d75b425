"""Edits that repair a conversation's role order, modeled as transitions of a four-state automaton.

The automaton accepts an empty conversation, or an optional system turn followed by one or more user/assistant pairs.
Each row is encoded as one character, its kind: the role's initial, in upper case if the text is truncated.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple

from staffweave.llm.hirschberg import Move, Step
from staffweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

KEEP, REROLE, DELETE, INSERT = "KRDI"
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# Kinds besides `s`, `u` and `a`: any other role, a row that must be deleted, and the end marker, which resets to START.
OTHER_ROLE, UNUSABLE, END = "o-$"

_STATE_AFTER = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}
# Any state reachable by inserting turns is reachable with at most two insertions.
_MAX_CONSECUTIVE_INSERTS = 2


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free. `truncated` is a penalty for each truncated row that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError("No cost can be negative, and an insertion cannot be free")


class Edit(NamedTuple):
    """A single edit operation. `role` is the role assigned by a REROLE or INSERT."""

    letter: str
    role: str | None
    cost: int


def steps_by_kind(costs: EditCosts) -> dict[str, Step]:
    """Return the minimum-cost transitions between states for each row kind, labeled with their edits."""
    initials = "".join(_STATE_AFTER) + OTHER_ROLE
    steps = {}
    for kind in initials + initials.upper() + UNUSABLE + END:
        moves = (
            Move(source, target, sum(edit.cost for edit in edits), edits)
            for source in (START, *_STATE_AFTER.values())
            for target, edits in _enumerate_transitions(source, kind, costs)
        )
        steps[kind] = list(
            {move[:2]: move for move in sorted(moves, reverse=True)}.values()
        )
    return steps


def _enumerate_transitions(
    state: int, kind: str, costs: EditCosts
) -> Iterator[tuple[int, tuple[Edit, ...]]]:
    """Yield the target state and edits for every way to consume one row after zero or more insertions."""
    insertions = ()
    initial = kind.lower()
    penalty = costs.truncated * kind.isupper()
    for _ in range(_MAX_CONSECUTIVE_INSERTS + 1):
        expected_role = "assistant" if state == AFTER_USER else "user"
        if kind != END:
            yield state, (*insertions, Edit(DELETE, None, costs.delete))
        elif state in (START, AFTER_ASSISTANT):
            yield START, insertions
        if kind not in (END, UNUSABLE):
            yield _STATE_AFTER[expected_role[0]], (
                *insertions,
                Edit(REROLE, expected_role, costs.rerole + penalty),
            )
        if initial == expected_role[0] or (initial, state) == ("s", START):
            yield _STATE_AFTER[initial], (*insertions, Edit(KEEP, None, penalty))
        insertions = (*insertions, Edit(INSERT, expected_role, costs.insert))
        state = _STATE_AFTER[expected_role[0]]

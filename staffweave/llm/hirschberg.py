"""Find the minimum-cost path through a small automaton in linear space by divide and conquer (Hirschberg, 1975).

A path takes one move (state transition) per step. Cost ties are broken by the lexicographic order of the labels.
`compose_steps` collapses a sequence of steps into one equivalent step, so long sequences can be solved in segments.
"""

from collections.abc import Sequence
from typing import Any, NamedTuple

from staffweave.session import register_pickle_by_value

register_pickle_by_value(__name__)


class Move(NamedTuple):
    source: int
    target: int
    cost: int
    label: Any


# At most one move per (source, target) pair. Moves with the same source must have distinct, comparable labels.
Step = Sequence[Move]


def find_shortest_path(steps: Sequence[Step], start: int, end: int) -> list[Move]:
    """Return one move per step, splitting at the midpoint state with the lowest forward plus backward cost."""
    if len(steps) <= 1:
        return [
            move
            for step in steps
            for move in step
            if (move.source, move.target) == (start, end)
        ]
    first_half = steps[: len(steps) // 2]
    second_half = steps[len(steps) // 2 :]
    forward = _forward_costs(first_half, start)
    backward = _backward_costs(second_half, end)
    *_, mid_state = min(
        (cost + backward[state], rank, state)
        for state, (cost, rank) in forward.items()
        if state in backward
    )
    return find_shortest_path(first_half, start, mid_state) + find_shortest_path(
        second_half, mid_state, end
    )


def compose_steps(steps: Sequence[Step]) -> list[Move]:
    """Collapse `steps` into one step whose moves represent the best paths, labelled by their lexicographic rank."""
    sources = sorted({move.source for move in steps[0]})
    return [
        Move(source, target, *best)
        for source in sources
        for target, best in _forward_costs(steps, source).items()
    ]


def _forward_costs(steps: Sequence[Step], start: int) -> dict[int, tuple[int, int]]:
    """Map each reachable state to its minimum cost and the lexicographic rank of its best path's labels.

    Later steps only need the rank to break ties, so the paths are not stored.
    """
    best = {start: (0, 0)}
    for step in steps:
        candidates = {}
        for source, target, cost, label in step:
            if source in best:
                candidate = (best[source][0] + cost, best[source][1], label)
                candidates[target] = min(candidate, candidates.get(target, candidate))
        sorted_by_labels = sorted(candidates.items(), key=lambda item: item[1][1:])
        best = {
            state: (candidate[0], rank)
            for rank, (state, candidate) in enumerate(sorted_by_labels)
        }
    return best


def _backward_costs(steps: Sequence[Step], end: int) -> dict[int, int]:
    """Return the minimum cost to `end` from each state that can reach it."""
    cost_to_end = {end: 0}
    for step in reversed(steps):
        candidates = {}
        for source, target, cost, _label in step:
            if target in cost_to_end:
                candidate = cost + cost_to_end[target]
                candidates[source] = min(candidate, candidates.get(source, candidate))
        cost_to_end = candidates
    return cost_to_end

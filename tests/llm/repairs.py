"""Pure-Python reference implementation of conversation repair, used to verify the operator."""

import hashlib
import heapq
import itertools
import re

from staffweave.llm.turn_edits import EditCosts

REPORT_COLUMNS = (
    "conv_id",
    "gaps",
    "blank",
    "duplicate",
    "truncated",
    "illegal",
    "cost",
    "audit",
    "repaired_sha256",
)


def detect_turn_errors(rows: list[tuple]) -> list[str | None]:
    errors, seen = [], set()
    for _turn, role, text in rows:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text or "")
        truncated = (
            "truncated" if non_whitespace and non_whitespace[-1] not in ".!?" else None
        )
        errors.append(
            "blank"
            if not non_whitespace
            else "duplicate" if (role, text) in seen else truncated
        )
        seen.add((role, text))
    return errors


def find_min_cost_repair(rows: list[tuple], costs: EditCosts) -> tuple[int, str, tuple]:
    """Search edit scripts by cost, then lexicographically, and return the first that yields a valid role sequence."""
    errors = detect_turn_errors(rows)
    heap = [(0, "", 0, "", ())]
    visited = set()
    while True:
        cost, audit, position, initials, turns = heapq.heappop(heap)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, turns
        visited.add((position, initials[-1:]))
        edits = [("I", costs.insert, (role, "")) for role in ("user", "assistant")]
        if position < len(rows):
            _turn, original_role, text = rows[position]
            edits.append(("D", costs.delete))
            if errors[position] in (None, "truncated"):
                penalty = costs.truncated if errors[position] else 0
                edits += [
                    ("R", costs.rerole + penalty, (role, text))
                    for role in ("user", "assistant")
                ]
                edits += (
                    [("K", penalty, (original_role, text))] if original_role else []
                )
        for op, edit_cost, *added in edits:
            next_initials = initials + "".join(role[0] for role, _ in added)
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + op,
                    position + (op != "I"),
                    next_initials,
                    (*turns, *added),
                ),
            )


def reference_report(
    conv_id: int | None, rows: list[tuple], costs: EditCosts | None = None
) -> tuple:
    """Compute the `REPORT_COLUMNS` values for one conversation from its (turn, role, text) rows."""
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    errors = detect_turn_errors(rows)
    initials = [(role or "?")[0] for _, role, _ in rows]
    cost, audit, turns = find_min_cost_repair(rows, costs or EditCosts())
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(errors.count, ("blank", "duplicate", "truncated")),
        sum(
            prev + curr not in ("su", "ua", "au")
            for prev, curr in itertools.pairwise(initials)
        ),
        cost,
        audit,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in turns).encode()
        ).hexdigest(),
    )

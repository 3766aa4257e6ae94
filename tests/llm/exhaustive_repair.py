"""Reference implementation of conversation repair, using uniform-cost search over all edit sequences."""

import hashlib
import heapq
import re
from itertools import pairwise

WHITESPACE = " \t\n\x0b\x0c\r"


def sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [(value is not None, value or type(value)()) for value in row],
    )


def find_violations(rows: list[tuple]) -> list[str]:
    violations = []
    for index, (_, role, text) in enumerate(rows):
        content = (text or "").strip(WHITESPACE)
        is_duplicate = (role, text) in [row[1:] for row in rows[:index]]
        violations.append(
            "blank"
            if not content
            else (
                "duplicate"
                if is_duplicate
                else "truncated" * (content[-1] not in ".!?")
            )
        )
    return violations


def get_role_initials(roles) -> str:
    return "".join((role or "?")[0] for role in roles)


def repair(rows: list[tuple]) -> tuple[int, str, tuple]:
    """Return the minimum cost, the edit script and the repaired (role, text) pairs for sorted (turn, role, text) rows."""
    violations = find_violations(rows)
    queue = [(0, "", 0, ())]
    while True:
        cost, edit_script, index, turns = heapq.heappop(queue)
        role_sequence = get_role_initials(role for role, _ in turns)
        if index == len(rows) and re.fullmatch("(s?(ua)+)?", role_sequence):
            return cost, edit_script, turns
        if not re.fullmatch("s?(ua)*u?", role_sequence):
            continue
        candidate_edits = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if index < len(rows):
            (_, role, text), truncation_penalty = (
                rows[index],
                violations[index] == "truncated",
            )
            candidate_edits.append((3, "D", 1, []))
            if violations[index] not in ("blank", "duplicate"):
                candidate_edits.append(
                    (truncation_penalty, "K", 1, [(role or "?", text)])
                )
                candidate_edits += [
                    (2 + truncation_penalty, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, opcode, rows_consumed, added_turns in candidate_edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edit_script + opcode,
                    index + rows_consumed,
                    (*turns, *added_turns),
                ),
            )


def report(rows: list[tuple]) -> tuple:
    rows = sort_rows(rows)
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    violations = find_violations(rows)
    missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a + b not in ("su", "ua", "au")
        for a, b in pairwise(get_role_initials(role for _, role, _ in rows))
    )
    cost, edit_script, turns = repair(rows)
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in turns).encode()
    ).hexdigest()
    return (
        missing_turns,
        *map(violations.count, ("blank", "duplicate", "truncated")),
        invalid_transitions,
        cost,
        edit_script,
        digest,
    )

"""Edit operations that make a conversation's roles alternate, and the minimum-cost edit sequence for a segment.

A state is the initial of the last emitted role. A segment is encoded as two characters per row: its role initial and
its fault code.
"""

from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

from roadband.llm.audit_trail import Transition, find_min_cost_paths

SYSTEM, USER, ASSISTANT, OTHER = "suao"
START, DONE = "^$"
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"
KEEP, REROLE, DELETE, INSERT = "KRDI"

EDIT_COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

# The role expected next in each state, and the insertions required if the conversation ends in that state.
EXPECTED_NEXT_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
CLOSING_EDITS = {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}

ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}


class SegmentTransition(NamedTuple):
    """The minimum-cost path through a segment between two states. ``rank`` orders the segment's paths by audit."""

    entry: str
    exit: str
    cost: int
    rank: int


class RepairPlan(NamedTuple):
    """The source row index (None if inserted) and new role (None if unchanged) of each repaired turn."""

    cost: int
    audit: str
    sources: list[int | None]
    roles: list[str | None]


def plan(codes: str, entry: str = START, exit: str = DONE) -> RepairPlan:
    """Return the minimum-cost repair plan for a segment, given its entry and exit states."""
    cost, audit = _find_min_cost_edits(codes, entry)[exit]
    sources, roles, state, row_idx = [], [], entry, 0
    for edit in audit:
        if edit != DELETE:
            state = codes[2 * row_idx] if edit == KEEP else EXPECTED_NEXT_ROLE[state]
            sources.append(None if edit == INSERT else row_idx)
            roles.append(None if edit == KEEP else ROLE_NAMES[state])
        row_idx += edit != INSERT
    return RepairPlan(cost, audit, sources, roles)


def crossings(codes: str) -> list[SegmentTransition]:
    """Return a segment's transition table: the minimum cost and audit rank of each reachable (entry, exit) pair."""
    paths = [
        (entry, exit, *path)
        for entry in EXPECTED_NEXT_ROLE
        for exit, path in _find_min_cost_edits(codes, entry).items()
    ]
    sorted_audits = sorted(audit for *_, audit in paths)
    return [
        SegmentTransition(entry, exit, cost, sorted_audits.index(audit))
        for entry, exit, cost, audit in paths
    ]


def find_exit_states(segments: Sequence[Sequence[SegmentTransition]]) -> list[str]:
    """Return each segment's exit state in the minimum-cost repair. Ties are broken by rank, a proxy for the audit."""
    steps = (
        [Transition(t.entry, t.exit, t.cost, [t.rank]) for t in transitions]
        for transitions in segments
    )
    _, trail = find_min_cost_paths(START, steps)[DONE]
    exit_states, state = [], START
    for transitions, rank in zip(segments[:-1], trail.symbols()):
        state = next(
            t.exit
            for t in transitions
            if (t.entry, t.rank) == (state, rank) and t.exit != DONE
        )
        exit_states.append(state)
    return [*exit_states, DONE]


def _find_min_cost_edits(codes: str, entry: str) -> dict[str, tuple[int, str]]:
    steps = [
        *map(ROW_TRANSITIONS.__getitem__, zip(codes[::2], codes[1::2])),
        FINAL_TRANSITIONS,
    ]
    paths = find_min_cost_paths(entry, steps).items()
    return {
        state: (cost, bytes(trail.symbols()).decode()) for state, (cost, trail) in paths
    }


def _generate_row_transitions(role_initial: str, fault: str) -> Iterator[Transition]:
    """Yield the candidate transitions for one row.

    Insertions are only tried directly before a retained row. Anywhere else they would cost more or sort later.
    """
    penalty = TRUNCATED_COST if fault == TRUNCATED else 0
    yield from (_make_transition(state, state, DELETE) for state in EXPECTED_NEXT_ROLE)
    if fault in (BLANK, DUPLICATE):
        return
    if role_initial == SYSTEM:
        yield _make_transition(START, SYSTEM, KEEP, penalty)
    for state, expected_role in EXPECTED_NEXT_ROLE.items():
        for prefix, target in (
            ("", expected_role),
            (INSERT, EXPECTED_NEXT_ROLE[expected_role]),
        ):
            yield _make_transition(
                state,
                target,
                prefix + (KEEP if role_initial == target else REROLE),
                penalty,
            )


def _make_transition(
    source: str, target: str, edits: str, penalty: int = 0
) -> Transition:
    return Transition(
        source,
        target,
        sum(EDIT_COSTS[edit] for edit in edits) + penalty,
        edits.encode(),
    )


ROW_TRANSITIONS = {
    code: list(_generate_row_transitions(*code))
    for code in product(
        (SYSTEM, USER, ASSISTANT, OTHER), (SOUND, BLANK, DUPLICATE, TRUNCATED)
    )
}

# After its last row, a segment either passes its state to the next segment or ends the conversation.
FINAL_TRANSITIONS = [
    _make_transition(state, state, "") for state in EXPECTED_NEXT_ROLE
] + [
    _make_transition(state, DONE, CLOSING_EDITS[state]) for state in EXPECTED_NEXT_ROLE
]

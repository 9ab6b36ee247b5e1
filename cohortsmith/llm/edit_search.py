"""Branch-and-bound search for the minimum-cost edits that make conversation roles alternate.

A well-formed conversation is either empty or has an optional system turn followed by pairs of user
and assistant turns. The search runs a state machine over the turns, where the state determines
which role may come next.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)

# Maps each state to the initial of the expected role and the next state after that turn.
_EXPECTED_TURN_BY_STATE = {
    START: ("u", AFTER_USER),
    AFTER_SYSTEM: ("u", AFTER_USER),
    AFTER_USER: ("a", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("u", AFTER_USER),
}


class EditCosts(NamedTuple):
    """Cost of each edit operation. Keeping a turn is free, but retaining a truncated one is penalized."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Transition(NamedTuple):
    """A state transition. Transitions sort by ``audit``, the edit string used to break ties."""

    audit: str
    source: int
    target: int
    cost: int


class TransitionSet(NamedTuple):
    """Transitions for one turn or span, grouped by source state in descending order of cost.

    ``least`` is the minimum cost over all transitions.
    """

    moves: dict[int, list[Transition]]
    least: int

    @classmethod
    def of(cls, transitions: Iterable[Transition]) -> TransitionSet:
        """Sort and group the transitions once, for reuse by every search over this step."""
        ranked = sorted(transitions, key=lambda t: (t.cost, t.audit), reverse=True)
        by_source = {}
        for transition in ranked:
            by_source.setdefault(transition.source, []).append(transition)
        return cls(by_source, ranked[-1].cost)


def generate_turn_transitions(
    role_initial: str, fault: str | None, costs: EditCosts
) -> Iterator[Transition]:
    """Yield a turn's transitions: **D**elete, **K**eep or **R**erole, optionally after an **I**nsert.

    Consecutive inserts and an insert before a delete are omitted, since they are never optimal
    before the end of the conversation.
    """
    for state, (_, next_state) in _EXPECTED_TURN_BY_STATE.items():
        yield Transition("D", state, state, costs.delete)
        if fault not in (None, "truncated"):
            continue
        penalty = costs.truncated if fault else 0
        if (state, role_initial) == (START, "s"):
            yield Transition("K", START, AFTER_SYSTEM, penalty)
        for prefix, turn_state, base_cost in (
            ("", state, penalty),
            ("I", next_state, penalty + costs.insert),
        ):
            expected_initial, target = _EXPECTED_TURN_BY_STATE[turn_state]
            edit, edit_cost = (
                ("K", 0) if role_initial == expected_initial else ("R", costs.rerole)
            )
            yield Transition(prefix + edit, state, target, base_cost + edit_cost)


def get_closing_transitions(costs: EditCosts) -> list[Transition]:
    """Return the insert transitions that complete a conversation after its last turn."""
    missing_turns = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
    return [
        Transition("I" * count, state, END, count * costs.insert)
        for state, count in missing_turns.items()
    ]


def find_best_routes(
    steps: Sequence[TransitionSet], is_first: bool
) -> list[Transition]:
    """Return the optimal path through ``steps`` for each pair of start and end states, sorted by audit.

    A complete conversation, which is the first span and includes the closing step, has exactly one.
    """
    targets = {
        transition.target
        for transitions in steps[-1].moves.values()
        for transition in transitions
    }
    routes = (
        search(steps, source, target)
        for source in ([START] if is_first else _EXPECTED_TURN_BY_STATE)
        for target in targets
    )
    return sorted(filter(None, routes))


def search(
    steps: Sequence[TransitionSet], source: int, target: int
) -> Transition | None:
    """Find the optimal path from ``source`` to ``target`` with one transition per step, if any.

    The result has the minimum cost, with ties broken by the lexicographically smallest audit. The
    search is depth-first and tries the cheapest transition first. A prefix is pruned if its lower
    bound cannot beat the incumbent, or if a better prefix has reached the same step and state.
    Once the stack is empty, the incumbent is optimal.
    """
    min_remaining_cost = [
        *accumulate((step.least for step in reversed(steps)), initial=0)
    ][::-1]
    incumbent = no_solution = (math.inf, "")
    best_prefix, stack = {}, [(0, "", 0, source)]
    while stack:
        cost, audit, depth, state = stack.pop()
        if (cost + min_remaining_cost[depth], audit) >= incumbent:
            continue
        if (cost, audit) >= best_prefix.get((depth, state), no_solution):
            continue
        best_prefix[depth, state] = cost, audit
        if depth < len(steps):
            for edit, _, next_state, edit_cost in steps[depth].moves.get(state, ()):
                stack.append((cost + edit_cost, audit + edit, depth + 1, next_state))
        elif state == target:
            incumbent = cost, audit
    return (
        None
        if incumbent is no_solution
        else Transition(incumbent[1], source, target, incumbent[0])
    )

"""Compute Lyndon arrays with Baier's grouping, and use them to find runs (maximal repetitions).

Every run has a root that is the longest Lyndon word at its position, under either the alphabet
order or its reverse (Bannai et al., 2017). The first phase of Baier's suffix sorting algorithm
(2016) yields exactly those words, so the full suffix array is never built.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np

from cohortsmith.llm.words import TokenizedTexts, ranges, find_run_starts


class Runs(NamedTuple):
    """Runs sorted by ``start`` (a word offset into the concatenated texts), then by ``period``."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def compute_lyndon_groups(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of the longest Lyndon word at each position, and a group id equal words share.

    Positions are grouped by context, initially their symbol. Each group is a contiguous range of
    ``order``, identified by its start index. Groups are processed in descending order. A processed
    group's context is appended to that of its parent, the nearest unprocessed position to the left.
    The parent moves to a new group just above its old one, ranking higher the more its context grows.
    """
    n = len(symbols)
    sorted_positions = np.argsort(symbols, kind="stable")
    starts = find_run_starts(symbols[sorted_positions])
    initial_sizes = np.zeros(n, np.int64)
    initial_ranks = np.empty(n, np.int64)
    initial_sizes[starts], initial_ranks[sorted_positions] = np.diff(
        starts, append=n
    ), np.arange(n)
    group = np.repeat(starts, initial_sizes[starts])[initial_ranks].tolist()
    order = sorted_positions.tolist()
    rank = initial_ranks.tolist()
    group_size = initial_sizes.tolist()
    length, prev = [1] * n, list(range(-1, n))

    end = n
    while end:
        start = group[order[end - 1]]
        if start == end - 1:
            member = order[start]
            parent = prev[member + length[member]] = prev[member]
            end = start
            if parent < 0:
                continue
            length[parent] += length[member]
            if group_size[group[parent]] == 1:
                continue
            parent_groups = [[parent]]
        else:
            parent_groups = _append_group(order[start:end], group, length, prev)
            end = start
        for parents in parent_groups:
            old_group = group[parents[0]]
            group_size[old_group] -= len(parents)
            new_group = old_group + group_size[old_group]
            group_size[new_group] = len(parents)
            for target, parent in enumerate(parents, new_group):
                displaced, source = order[target], rank[parent]
                order[source], rank[displaced] = displaced, source
                order[target], rank[parent], group[parent] = parent, target, new_group
    return np.array(length, np.int64), np.array(group, np.int64)


def find_runs(words: TokenizedTexts, min_exponent: int, min_length: int) -> Runs:
    """Find all maximal runs of at least ``min_length`` words and ``min_exponent`` (>= 3) periods.

    Such a run contains its root twice in a row, which the Lyndon groups identify. Only those
    positions are extended, so the number of comparisons is bounded by the total length of all runs.
    """
    text_indices = words.owners
    # Later texts get smaller symbols, so that no Lyndon word crosses a text boundary.
    orderings = (sign * words.codes - (text_indices << 32) for sign in (1, -1))
    roots = np.concatenate(
        [_find_first_roots(*compute_lyndon_groups(symbols)) for symbols in orderings],
        axis=1,
    )
    root, period = roots
    text_start = words.bounds[:-1][text_indices[root]]
    text_end = words.bounds[1:][text_indices[root]]
    forward_lce = longest_common_extensions(
        words.codes, root, root + period, text_end - root - period, 1
    )
    backward_lce = longest_common_extensions(
        words.codes, root - 1, root + period - 1, root - text_start, -1
    )
    length = backward_lce + period + forward_lce
    candidates = np.stack([root - backward_lce, period, length])
    is_long_enough = length >= np.maximum(min_length, min_exponent * period)
    start, period, length = np.unique(candidates[:, is_long_enough], axis=1)
    return Runs(start, length, period)


def longest_common_extensions(
    symbols: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray, step: int
) -> np.ndarray:
    """Count consecutive matching symbols from ``a`` and ``b`` in direction ``step``, up to ``limit``.

    The comparison window doubles each round, so the work is proportional to the result.
    """
    lce = np.zeros(len(a), np.int64)
    active = np.flatnonzero(limit > 0)
    width = 1
    while len(active):
        counts = np.minimum(width, limit[active] - lce[active])
        query = np.repeat(active, counts)
        offset = ranges(lce[active], counts)
        is_mismatch = (
            symbols[a[query] + step * offset] != symbols[b[query] + step * offset]
        )
        window_end = lce[active] = lce[active] + counts
        np.minimum.at(lce, query[is_mismatch], offset[is_mismatch])
        active = active[(lce[active] == window_end) & (window_end < limit[active])]
        width = 2 * width
    return lce


def _append_group(
    members: list[int], group: list[int], length: list[int], prev: list[int]
) -> list[list[int]]:
    """Append a group's context to its parents, and return their new groups, highest rank first."""
    context_length = length[members[0]]
    added_lengths = defaultdict(int)
    for member in sorted(members):
        parent = prev[member + context_length] = prev[member]
        added_lengths[parent] += context_length
    added_lengths.pop(-1, None)
    parent_groups = defaultdict(list)
    for parent, added_length in added_lengths.items():
        length[parent] += added_length
        parent_groups[added_length, group[parent]].append(parent)
    return [parent_groups[key] for key in sorted(parent_groups, reverse=True)]


def _find_first_roots(length: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Return the position and length of the first word in each sequence of 2+ equal Lyndon words."""
    next_start = np.arange(len(length)) + length
    repeated = np.flatnonzero(np.append(group, -1)[next_start] == group)
    positions = np.setdiff1d(repeated, next_start[repeated], assume_unique=True)
    return np.stack([positions, length[positions]])

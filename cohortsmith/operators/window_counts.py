"""Count the tolerance windows containing each point in a block, without materializing the pairs."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortsmith.functions.sql import aggregate, with_expressions
from cohortsmith.operators.grouping import (
    SizedTable,
    join_skewed,
    checkpoint_and_measure,
)
from cohortsmith.session import get_max_rows_per_task

_WINDOW_BATCH_SIZE = 255


def count_windows(
    points: SizedTable,
    windows: DataFrame,
    block_keys: Sequence[str],
    axes: dict[str, str],
    tolerance: float,
) -> DataFrame:
    """Count the matching ``rows`` and not yet counted ``runs`` for each point and ``_part``.

    A row matches when its window contains the point. ``axes`` maps each point coordinate column to
    the corresponding window centre column. A window represents ``_n`` rows of a ``_run``. Windows
    in a skewed block are partitioned across tasks by run, so that distinct run counts are additive.
    A run too large for one task is partitioned separately and counted once.
    """
    group_keys = [*block_keys, "_part"]
    max_rows = get_max_rows_per_task(windows.sparkSession)
    large_run_sizes = aggregate(
        windows, [*group_keys, "_run"], _size="count(*)"
    ).filter(f"_size > {max_rows}")
    large_runs = checkpoint_and_measure(
        with_expressions(large_run_sizes, _large="_run").drop("_size")
    )
    flagged_windows = join_skewed(windows, large_runs, [*group_keys, "_run"], "left")
    task_counts = checkpoint_and_measure(
        aggregate(
            flagged_windows,
            [*group_keys, "_large"],
            _tasks=f"ceil(count(*) / {max_rows})",
        )
    )
    salt_expr = f"nvl2(_large, xxhash64({', '.join(axes.values())}), xxhash64(_run))"
    salted_windows = with_expressions(
        join_skewed(flagged_windows, task_counts, [*group_keys, "_large"]),
        _task=f"pmod({salt_expr}, _tasks)",
    )
    tasks = with_expressions(
        task_counts.frame, _task="explode(sequence(0L, _tasks - 1))"
    )
    replicated_points = join_skewed(tasks, points, block_keys)
    replicated_points = replicated_points.toDF(*replicated_points.columns)

    def count_matches(block_points: pa.Table, task_windows: pa.Table) -> pa.Table:
        return _count_matching_windows(
            block_points, task_windows.sort_by("_run"), axes, tolerance
        )

    task_keys = [*group_keys, "_large", "_task"]
    schema = with_expressions(replicated_points, rows="0L", runs="0L").schema
    partial_counts = (
        replicated_points.groupBy(*task_keys)
        .cogroup(salted_windows.groupBy(*task_keys))
        .applyInArrow(count_matches, schema)
    )
    distinct_runs_expr = "IF(_large IS NULL, sum(runs), max(runs))"
    merged_counts = aggregate(
        partial_counts,
        [*group_keys, *axes, "_large"],
        rows="sum(rows)",
        runs=distinct_runs_expr,
    )
    return aggregate(
        merged_counts, [*group_keys, *axes], rows="sum(rows)", runs="sum(runs)"
    )


def _count_matching_windows(
    points: pa.Table, windows: pa.Table, axes: dict[str, str], tolerance: float
) -> pa.Table:
    membership = ~np.uint64(0)
    for point_column, centre_column in axes.items():
        membership = membership & _window_membership_bitsets(
            points[point_column].to_numpy(),
            windows[centre_column].to_numpy(),
            tolerance,
        )
    run_ranks = pc.rank(windows["_run"], tiebreaker="dense").to_numpy()
    run_starts = np.flatnonzero(np.diff(run_ranks, prepend=0))
    is_uncounted = pc.and_not(
        pc.is_valid(windows["_run"]), windows["_counted"]
    ).to_numpy()[run_starts]
    weights = windows["_n"].to_numpy()
    row_counts = sum(
        n * _count_bits_by_position(membership[weights == n], len(points))
        for n in np.union1d(weights, 1)
    )
    run_counts = _count_bits_by_position(
        np.bitwise_or.reduceat(membership, run_starts)[is_uncounted], len(points)
    )
    return points.append_column("rows", pa.array(row_counts)).append_column(
        "runs", pa.array(run_counts)
    )


def _window_membership_bitsets(
    values: np.ndarray, centres: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a bitset of the values in each window, as the difference of two prefix bitsets."""
    radii = tolerance * np.abs(centres)
    sorted_values = np.sort(values)
    # Move bounds that were rounded outwards back by one ULP so that the comparison is exact.
    low, high = (
        np.where(np.abs(bound - centres) > radii, np.nextafter(bound, centres), bound)
        for bound in (centres - radii, centres + radii)
    )
    ranks = np.pad(np.searchsorted(sorted_values, values), (0, -len(values) % 64))
    prefix_bitsets = np.packbits(
        ranks < np.arange(len(values) + 1)[:, None], axis=1
    ).view(np.uint64)
    start = np.searchsorted(sorted_values, low)
    end = np.searchsorted(sorted_values, high, "right")
    return prefix_bitsets[end] ^ prefix_bitsets[start]


def _count_bits_by_position(bitsets: np.ndarray, n_bits: int) -> np.ndarray:
    totals = np.zeros(n_bits, np.int64)
    for start in range(0, len(bitsets), _WINDOW_BATCH_SIZE):
        batch = bitsets[start : start + _WINDOW_BATCH_SIZE].view(np.uint8)
        totals += np.unpackbits(batch, axis=1, count=n_bits).sum(axis=0, dtype=np.uint8)
    return totals

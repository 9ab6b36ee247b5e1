"""Pack pieces into sequences using the minimum bin slack heuristic (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so the packing plan for a whole corpus is computed from
its length histogram, which has at most ``capacity`` entries. Spark then ranks the pieces within
each length, and the rank determines a piece's placement in the plan.

Only lengths and placements are shuffled. The token ids are materialized once, in blocks that follow
the input partitions, and each block is joined to an array of its placements.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, floor, when, xxhash64

from cohortsmith.functions.sql import (
    ROWS_BEFORE_CURRENT,
    aggregate,
    with_expressions,
    literal_array,
    over,
)
from cohortsmith.llm.documents import pack_row_struct
from cohortsmith.llm.tokenizing import SEQUENCE_LENGTH
from cohortsmith.operators.grouping import broadcast_if_small
from cohortsmith.session import get_max_rows_per_task
from cohortsmith.storage import materialize_bucketed

_BLOCK_PIECES = 2**14
_PLACEMENT_COLUMNS = (
    "planned",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; all input
    columns are preserved. Sequences are numbered from 0 and filled contiguously. Every row gets its
    own placement, including duplicates and rows with a null id. Pieces of equal length are placed
    in order of a hash of their id, independent of partitioning. Pieces of very long texts get no
    special handling, and empty input produces empty output.
    """
    row_struct = pack_row_struct(pieces, "sequence_id", "offset").alias("row")
    hashed_df = pieces.select(
        row_struct, "length", xxhash64("doc_id", "piece").alias("draw")
    )
    numbered_df = with_expressions(
        hashed_df, content="xxhash64(row)", number="monotonically_increasing_id()"
    )
    bucketed_df = materialize_bucketed(
        with_expressions(numbered_df, block=f"number DIV {_BLOCK_PIECES}"), "block"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(bucketed_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    plan_df = pieces.sparkSession.createDataFrame(_plan_placements(histogram, capacity))
    join_condition = expr("length = planned AND rank >= first_rank AND rank < end_rank")
    placements_df = with_expressions(
        _rank_pieces_by_length(bucketed_df.drop("row"), histogram, capacity).join(
            broadcast(plan_df), join_condition
        ),
        sequence_id="first_sequence + (rank - first_rank) DIV per_sequence",
        offset="first_offset + (rank - first_rank) % per_sequence * length",
    )
    # Piece numbers are consecutive within a block, so they can index its sorted placement array.
    placements_expr = f"sort_array(collect_list(struct(number, sequence_id * {capacity} + offset AS at))).at"
    block_placements_df = aggregate(
        placements_df, ["block"], places=placements_expr
    ).hint("shuffle_hash")
    joined_df = with_expressions(
        bucketed_df.join(block_placements_df, "block"),
        at=f"places[int(number % {_BLOCK_PIECES})]",
    )
    return joined_df.selectExpr(
        "row.*", f"at DIV {capacity} sequence_id", f"at % {capacity} AS offset"
    )


def assemble(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts_expr = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return aggregate(packed_df, ["sequence_id"], parts=parts_expr).selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (done, ids) -> concat(done, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield bin patterns covering all pieces, as (piece counts by length, number of bins) pairs.

    Each bin takes the longest remaining piece plus the combination that best fills the remaining
    space. A pattern stays the best choice until its pieces run out, so all its repeats are emitted
    together. The number of distinct patterns therefore depends on capacity, not on the piece count.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        bin_pattern = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        bin_pattern[longest] += 1
        num_bins = min(
            remaining[length] // count for length, count in bin_pattern.items()
        )
        for length, count in bin_pattern.items():
            remaining[length] -= count * num_bins
            if not remaining[length]:
                del remaining[length]
        yield bin_pattern, num_bins


def solve_subset_sum(available: Mapping[int, int], target: int) -> Counter:
    """Return the multiset of available lengths with the largest sum not exceeding ``target``.

    ``reachable`` is a bitset in which bit ``s`` is set if some combination sums to ``s``. Ties go
    to the combination using the fewest of the later lengths, saving short pieces for small gaps.
    """
    reachable = 1
    mask = (2 << target) - 1
    history = []
    for length, count in available.items():
        for _ in range(min(count, target // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & mask
        if reachable >> target:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not (prev_reachable >> total) & 1:
            selected[length] += 1
            total -= length
    return selected


def _plan_placements(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table that maps rank ranges within each length to sequences and offsets."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for bin_pattern, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(bin_pattern.items(), reverse=True):
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + count * num_bins,
            )
            rows.append(
                dict(
                    zip(
                        _PLACEMENT_COLUMNS,
                        (
                            length,
                            first_rank,
                            next_rank[length],
                            count,
                            sequence_id,
                            offset,
                        ),
                    )
                )
            )
            offset += length * count
        sequence_id += num_bins
    return pa.Table.from_pylist(
        rows, pa.schema((name, pa.int64()) for name in _PLACEMENT_COLUMNS)
    )


def _rank_pieces_by_length(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Rank pieces from 0 within each length, sorting frequent lengths in chunks to avoid skew."""
    spark = pieces.sparkSession
    rows_per_partition = sum(histogram.values()) // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    max_chunk_rows = min(get_max_rows_per_task(spark), rows_per_partition + 1)
    chunk_counts = literal_array(
        (histogram.get(n, 0) // max_chunk_rows + 1 for n in range(capacity + 1)), "long"
    )
    hash_fraction = col("draw") / 2.0**64 + 0.5
    chunked_df = pieces.withColumn(
        "chunk", floor(hash_fraction * chunk_counts[col("length").cast("int")])
    )
    sizes_df = aggregate(chunked_df, ["length", "chunk"], size="count(*)")
    offset_expr = f"coalesce(sum(size) {over(['length'], 'chunk', ROWS_BEFORE_CURRENT)}, 0) AS before"
    joined_df = chunked_df.join(
        broadcast_if_small(sizes_df.selectExpr("length", "chunk", offset_expr)),
        ["length", "chunk"],
    )
    window = over(["length", "chunk"], "draw, content, number")
    return with_expressions(joined_df, rank=f"before + row_number() {window} - 1")

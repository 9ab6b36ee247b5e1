"""Build a corpus's De Bruijn graph edges and find walks that repeat an earlier document's edges.

Every ``k`` consecutive words form an edge from their first ``k - 1`` words to their last ``k - 1``.
An edge is identified by its first occurrence: the smallest document id and word position.

There is one edge per word of the corpus, so edges are shuffled as compressed messages, about nine
bytes per edge, rather than as rows. They are routed from document chunks to hash buckets, through
intermediate relays when there are too many buckets to write to directly. Every sender deduplicates
its edges first and records a *step*, a pointer from each duplicate to the first occurrence. This
avoids bucket skew even if one passage makes up a third of the corpus. Steps are routed back along
the same path, and each level resolves its own steps against those returned by the next level.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from cohortsmith.functions.sql import with_expressions
from cohortsmith.llm.words import (
    frugal,
    ranges,
    find_run_starts,
    hash_integers,
    split_words,
    batch_slices_by_bytes,
    rolling_hashes,
)

CHUNK_BYTES = 8 * 2**20
MAX_FAN_OUT = 4096

_MAX_TASKS = 2**17
_MESSAGE_SCHEMA = "level int, address long, packed binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"level": pa.int32(), "address": pa.int64(), "packed": pa.binary()}
)
_EDGE_COLUMNS = ("edge", "doc", "position", "chunk")
_STEP_COLUMNS = ("doc", "position", "source", "node", "chunk")
_WALK_COLUMNS = ("doc_id", "start", "source", "first_node", "last_node")


class ShuffleNetwork(NamedTuple):
    """A multi-level shuffle: chunks at level 0, buckets at level ``hops``, and relays in between.

    Addresses have ``hops`` digits in base ``fan_out``. An edge starts at a hash of its chunk, and
    each hop replaces one more digit with that of its bucket. Each address sends to at most
    ``fan_out`` addresses on the next level and handles about one chunk's worth of edges.
    """

    fan_out: int
    hops: int

    @classmethod
    def reaching(
        cls, min_buckets: int, max_fan_out: int = MAX_FAN_OUT
    ) -> ShuffleNetwork:
        """Return the network with the fewest hops that has at least ``min_buckets`` buckets."""
        hops = next(n for n in count(1) if max_fan_out**n >= min_buckets)
        return cls(next(base for base in count(1) if base**hops >= min_buckets), hops)

    def send(
        self, level: int, records: np.ndarray, bucket: np.ndarray | int
    ) -> pa.Table:
        """Pack edges or steps into one message per address at ``level`` on the route to ``bucket``."""
        chunk = records[-1]
        bucket_modulus = self.fan_out**level
        origin = hash_integers(chunk) % self.fan_out ** (self.hops - level)
        address = origin * bucket_modulus + bucket % bucket_modulus if level else chunk
        address_codes = (
            pa.array(address).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        order = np.sort(address_codes << 32 | np.arange(len(address_codes))) % 2**32
        groups = (
            order[a:b]
            for a, b in pairwise([*find_run_starts(address_codes[order]), len(order)])
        )
        return _build_messages(
            level,
            ((address[indices[0]], records.take(indices, 1)) for indices in groups),
        )


def find_repeated_walks(
    texts: DataFrame,
    k: int,
    chunk_bytes: int = CHUNK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Find the maximal runs of edges that a document repeats from one document with a smaller id.

    Starting at word ``start``, ``doc_id`` repeats the walk from ``first_node`` to ``last_node``,
    which are word positions in ``source``. ``texts`` must have unique ids and no nulls.
    """
    total_bytes = texts.selectExpr("sum(octet_length(text))").first()[0] or 0
    n_buckets = max(
        total_bytes // chunk_bytes + 1,
        4 * texts.sparkSession.sparkContext.defaultParallelism,
    )
    network = ShuffleNetwork.reaching(n_buckets, max_fan_out)
    n_tasks = min(n_buckets, _MAX_TASKS)

    def shuffle_and_apply(
        parcels: DataFrame, level: int, handler: Callable
    ) -> DataFrame:
        def process_group(group: pa.Table) -> pa.Table:
            is_current_level = group["level"][0].as_py() == level
            return (
                handler(network, level, group)
                if is_current_level
                else group.drop_columns("task")
            )

        task_expr = f"int(pmod(IF(level = 0, xxhash64(address), address), {n_tasks}))"
        partitioned_df = with_expressions(parcels, task=task_expr).repartitionById(
            n_tasks, "task"
        )
        return partitioned_df.groupBy("task", "level", "address").applyInArrow(
            process_group, _MESSAGE_SCHEMA
        )

    sorted_df = texts.sortWithinPartitions("doc_id")
    messages_df = sorted_df.mapInArrow(
        partial(send_edges, k, network, chunk_bytes), _MESSAGE_SCHEMA
    )
    for level in range(1, network.hops + 1):
        messages_df = shuffle_and_apply(messages_df, level, _merge_edges)
    for level in range(network.hops - 1, 0, -1):
        messages_df = shuffle_and_apply(messages_df, level, _route_steps_back)
    schema = ", ".join(f"{name} long" for name in _WALK_COLUMNS)
    return messages_df.groupBy("address").applyInArrow(_chain_steps_into_walks, schema)


@frugal
def send_edges(
    k: int, network: ShuffleNetwork, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit messages with each chunk's distinct edges, plus a self-addressed one for its duplicates."""
    for chunk in _rechunk_batches(batches, chunk_bytes):
        doc_ids = chunk["doc_id"].to_numpy()
        words = split_words(chunk["text"])
        edge_counts = np.maximum(words.counts - k + 1, 0)
        edges = np.full((len(_EDGE_COLUMNS), edge_counts.sum()), doc_ids[0])
        edges[0] = rolling_hashes(words.hashes(), k)[
            ranges(words.bounds[:-1], edge_counts)
        ].view(int)
        edges[1], edges[2] = np.repeat(doc_ids, edge_counts), ranges(
            np.zeros_like(edge_counts), edge_counts
        )
        edges, steps = _deduplicate_edges(edges, _first_occurrence_indices(edges[0]))
        yield from _build_messages(0, [(doc_ids[0], steps)]).to_batches()
        yield from network.send(1, edges, edges[0] >> 16).to_batches()


def _rechunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a task's rows into chunks of about ``chunk_bytes`` of text, regardless of Spark's batching."""
    remainder = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*remainder, batch])
        *full_slices, last_slice = batch_slices_by_bytes(rows["text"], chunk_bytes)
        yield from (rows[chunk_slice] for chunk_slice in full_slices)
        remainder = [rows[last_slice]]
    yield from remainder


def _merge_edges(network: ShuffleNetwork, level: int, parcels: pa.Table) -> pa.Table:
    """Deduplicate edges. Relays retain the steps and forward the edges; buckets send the steps back."""
    address = parcels["address"][0].as_py()
    edges = _unpack_messages(parcels, _EDGE_COLUMNS)
    edge_hash, doc = edges[:2]
    first_indices = _first_occurrence_indices(edge_hash)
    duplicated = np.flatnonzero(np.bincount(first_indices)[first_indices] > 1)
    duplicated = duplicated[np.argsort(doc[duplicated])]
    first_indices[duplicated] = duplicated[
        _first_occurrence_indices(edge_hash[duplicated])
    ]
    edges, steps = _deduplicate_edges(edges, first_indices)
    if level == network.hops:
        return network.send(level - 1, steps, address)
    edges = edges.take(np.argsort(edges[1], kind="stable"), 1)
    forwarded = network.send(level + 1, edges, edges[0] >> 16)
    return pa.concat_tables([_build_messages(level, [(address, steps)]), forwarded])


def _route_steps_back(
    network: ShuffleNetwork, level: int, parcels: pa.Table
) -> pa.Table:
    return network.send(
        level - 1, _resolve_steps(parcels), parcels["address"][0].as_py()
    )


def _chain_steps_into_walks(parcels: pa.Table) -> pa.Table:
    """Merge a chunk's consecutive steps along repeated edges into walks."""
    steps = _resolve_steps(parcels)
    doc, position, source, node, _ = steps[:, steps[2] < steps[0]]
    starts = find_run_starts(
        doc, source, position - node, position - np.arange(len(doc))
    )
    last_node = node[starts] + np.diff(starts, append=len(doc))
    return pa.table(
        [doc[starts], position[starts], source[starts], node[starts], last_node],
        _WALK_COLUMNS,
    )


def _deduplicate_edges(
    edges: np.ndarray, first_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct edges, and a step from each duplicate to its first occurrence."""
    is_first = first_indices == np.arange(len(first_indices))
    duplicates = np.flatnonzero(~is_first)
    steps = np.concatenate(
        [
            edges[1:3, duplicates],
            edges[1:3, first_indices[duplicates]],
            edges[3:, duplicates],
        ]
    )
    return edges.compress(is_first, 1), steps


def _resolve_steps(parcels: pa.Table) -> np.ndarray:
    """Sort an address's steps and apply one round of pointer jumping: a -> b -> c becomes a -> c."""
    steps = _unpack_messages(parcels, _STEP_COLUMNS)
    steps = steps[:, np.lexsort((steps[1], steps[0]))]
    doc, position, source, node, _ = steps
    _, (doc_rank, source_rank) = np.unique([doc, source], return_inverse=True)
    from_keys = doc_rank << 32 | position
    to_keys = source_rank << 32 | node
    next_step = np.searchsorted(from_keys, to_keys)
    steps[2:4] = steps[
        2:4, np.where(from_keys[next_step] == to_keys, next_step, np.arange(len(doc)))
    ]
    return steps


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each value."""
    order = np.argsort(values)
    starts = find_run_starts(values[order])
    first_indices = np.empty_like(order)
    first_indices[order] = np.repeat(
        np.minimum.reduceat(order, starts), np.diff(starts, append=len(order))
    )
    return first_indices


def _build_messages(level: int, payloads: Iterable[tuple[int, np.ndarray]]) -> pa.Table:
    rows = [
        {"level": level, "address": address, "packed": _pack_records(records)}
        for address, records in payloads
    ]
    return pa.Table.from_pylist(rows, _MESSAGE_ARROW_SCHEMA)


def _pack_records(records: np.ndarray) -> bytes:
    """Compress integer columns. Delta encoding and splitting into byte planes yields mostly zeros."""
    deltas = np.ascontiguousarray(np.diff(records, prepend=0))
    planes = deltas.view(np.uint8).reshape(len(records), -1, 8).transpose(0, 2, 1)
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def _unpack_messages(parcels: pa.Table, columns: tuple[str, ...]) -> np.ndarray:
    def unpack(packed: bytes) -> np.ndarray:
        planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
            len(columns), 8, -1
        )
        deltas = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)
        return deltas[:, :, 0].cumsum(axis=1)

    return np.concatenate(
        [unpack(packed.as_py()) for packed in parcels["packed"]], axis=1
    )

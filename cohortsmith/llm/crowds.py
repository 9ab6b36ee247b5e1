"""Exact Jaccard links within clusters of near-duplicates, without all-pairs text comparison.

A *consensus* shingle set is built by majority vote over a sample of each cluster, and each member
is stored as its symmetric difference from that set. Two members differ in exactly the differences
that they do not share, so these are enough to determine every link. The choice of consensus affects
only performance.

* Differences unique to one member (*private* ones) are reduced to a count. Members with the same
  shared differences and private count have the same *shape*, and are linked to the same members.
* Shapes with so few differences that any two are linked form the *core*, whose links are counted
  by aggregation.
* Only pairs involving a non-core shape are compared, by tiled matrix multiplication over their few
  shared differences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortsmith.functions.sql import aggregate, with_expressions, double_literal
from cohortsmith.llm.components import find, union_pairs
from cohortsmith.llm.documents import settle
from cohortsmith.llm.minhash import JoinSettings, compute_shingle_sets
from cohortsmith.llm.tiling import collect_members, assign_tiles
from cohortsmith.llm.words import frugal
from cohortsmith.operators.grouping import (
    top_n_per_group,
    join_skewed,
    checkpoint_and_measure,
)

_CONSENSUS_SAMPLE_SIZE = 15
_DIFFERENCES_CHUNK_SIZE = 2048
_SHAPE_COLUMNS = ["on_right", "shape", "weight", "size", "n_differences", "shared"]

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class CandidateClusters:
    """Near-duplicate clusters. ``members`` has each ``node``, its cluster ``centre`` and its shape."""

    members: DataFrame
    settings: JoinSettings

    @classmethod
    def of(cls, candidates: DataFrame, settings: JoinSettings) -> CandidateClusters:
        """Build from materialised nodes with ``text``, ``copies``, ``load`` and proposed ``centre``.

        Nodes with more differences from the consensus than shingles in common with it are excluded.
        """
        sampled = top_n_per_group(
            candidates, ["centre"], "xxhash64(node)", _CONSENSUS_SAMPLE_SIZE
        )
        capped_sample = sampled.filter(
            f"(position - 1) * load <= {settings.block_bytes}"
        )
        sample_texts = collect_members(capped_sample, ["centre"], ["text"])
        consensus = sample_texts.mapInArrow(
            partial(_compute_consensus_shingles, settings),
            "centre long, consensus binary",
        )
        block_counts = checkpoint_and_measure(
            aggregate(candidates, ["centre"], blocks=settings.blocks("sum(load)"))
        )
        with_block_counts = join_skewed(candidates, block_counts, ["centre"])
        salted = with_expressions(
            with_block_counts, block="pmod(xxhash64(node), blocks)"
        )
        explode_blocks_sql = "explode(sequence(0, blocks - 1))"
        replicated_consensus = with_expressions(
            consensus.join(block_counts.frame, "centre"), block=explode_blocks_sql
        )
        blocks = collect_members(
            salted, ["centre", "block"], ["node", "copies", "text"]
        )
        blocks_with_consensus = blocks.join(
            replicated_consensus.hint("shuffle_hash"), ["centre", "block"]
        )
        schema = (
            "node long, centre long, copies long, size long, differences array<long>"
        )
        members = settle(
            blocks_with_consensus.mapInArrow(
                partial(_diff_against_consensus, settings), schema
            )
        )
        return cls(settle(_compute_member_shapes(members)), settings)

    def links(self) -> DataFrame:
        """Return ``node, root, links``: edges spanning each connected component, with link counts.

        Summing ``links`` by node gives the number of other members' documents that it is linked to.
        """
        shapes = self.shapes()
        tiles = self.tiles(shapes)
        schema = "shape long, root long, links long"
        tile_links = settle(
            tiles.mapInArrow(partial(_compare_shapes, self.settings.threshold), schema)
        )
        tile_link_counts = aggregate(tile_links, ["shape"], in_tiles="sum(links)")
        same_shape_similarity = "(size - n_private) / (size + n_private)"
        shape_link_counts = shapes.join(tile_link_counts, "shape", "left").selectExpr(
            "digest",
            "IF(is_core, core_root, shape) AS root",
            "nvl(in_tiles, 0) + IF(is_core, core_weight - weight, 0) AS in_others",
            f"IF({same_shape_similarity} >= {double_literal(self.settings.threshold)}, weight, NULL) AS in_own",
        )
        members = self.members.select("node", "copies", "digest")
        nodes = join_skewed(
            members, checkpoint_and_measure(shape_link_counts), ["digest"]
        )
        node_links = nodes.selectExpr(
            "node", "root", "in_others + nvl(in_own - copies, 0) AS links"
        )
        return node_links.filter("links > 0").union(
            tile_links.selectExpr("shape", "root", "0L")
        )

    def shapes(self) -> DataFrame:
        """Return one row per ``shape`` (its smallest node), with its document count as ``weight``."""
        threshold = double_literal(self.settings.threshold)
        block_count_sql = self.settings.blocks
        group_keys = ["digest", "centre", "size", "n_private", "shared"]
        grouped = aggregate(
            self.members, group_keys, shape="min(node)", weight="sum(copies)"
        )
        shapes = with_expressions(grouped, n_differences="n_private + size(shared)")
        is_core = f"n_differences * (1 + {threshold}) < size * (1 - {threshold}) - 1e-6"
        load = self.settings.load("8 * size(shared)")
        shapes = settle(with_expressions(shapes, is_core=is_core, load=load))
        cluster_stats = aggregate(
            shapes,
            ["centre"],
            core_root="min(IF(is_core, shape, NULL))",
            core_weight="sum(IF(is_core, weight, 0))",
            inside=block_count_sql("sum(IF(is_core, load, 0))"),
            outside=block_count_sql("sum(IF(is_core, 0, load))"),
        )
        return join_skewed(shapes, checkpoint_and_measure(cluster_stats), ["centre"])

    def tiles(self, shapes: DataFrame) -> DataFrame:
        """Return tiles covering every pair of :meth:`shapes` with at least one outside the core."""
        tile_assignments = assign_tiles(
            shapes.filter("outside > 0"), "shape", "is_core"
        )
        return collect_members(
            tile_assignments, ["centre", "low", "high"], _SHAPE_COLUMNS
        )


def _compute_member_shapes(members: DataFrame) -> DataFrame:
    """Compute each member's ``shared`` differences, private difference count and shape digest."""
    exploded = members.selectExpr("centre", "node", "explode(differences) AS shingle")
    shingle_counts = aggregate(
        exploded, ["centre", "shingle"], holders="count(*)", node="min(node)"
    )
    private_diffs = aggregate(
        shingle_counts.filter("holders = 1"), ["node"], private="collect_list(shingle)"
    )
    member_shapes = members.join(private_diffs, "node", "left").selectExpr(
        *("node", "centre", "copies", "size"),
        "nvl2(private, size(private), 0) AS n_private",
        "nvl(array_except(differences, private), differences) AS shared",
    )
    return with_expressions(
        member_shapes,
        digest="unhex(md5(to_json(struct(centre, size, n_private, shared))))",
    )


@frugal
def _compute_consensus_shingles(settings: JoinSettings, batches: Batches) -> Batches:
    """Yield the shingles that occur in more than half of each cluster's sampled members."""
    for batch in batches:
        consensus_sets = []
        for sample in batch["members"]:
            shingle_sets = compute_shingle_sets(
                sample.values.field("text"), settings.width
            )
            shingles, counts = np.unique(
                np.concatenate(shingle_sets), return_counts=True
            )
            consensus_sets.append(shingles[2 * counts > len(shingle_sets)].tobytes())
        columns = [batch["centre"], pa.array(consensus_sets, pa.binary())]
        yield pa.record_batch(columns, ["centre", "consensus"])


@frugal
def _diff_against_consensus(settings: JoinSettings, batches: Batches) -> Batches:
    for batch in batches:
        for centre, block, consensus_bytes in zip(
            batch["centre"], batch["members"], batch["consensus"]
        ):
            nodes, copies, texts = block.values.flatten()
            shingle_sets = compute_shingle_sets(texts, settings.width)
            consensus = np.frombuffer(consensus_bytes.as_py(), np.uint64)
            diffs = [
                np.setxor1d(shingles, consensus, assume_unique=True).view(np.int64)
                for shingles in shingle_sets
            ]
            sizes, diff_counts = (
                np.array(list(map(len, arrays))) for arrays in (shingle_sets, diffs)
            )
            columns = {
                "node": nodes,
                "centre": pa.repeat(centre, len(nodes)),
                "copies": copies,
            }
            columns |= {
                "size": sizes,
                "differences": pa.array(diffs, pa.list_(pa.int64())),
            }
            intersection_sizes = (sizes + len(consensus) - diff_counts) // 2
            yield pa.record_batch(columns).filter(diff_counts <= intersection_sizes)


@frugal
def _compare_shapes(threshold: float, batches: Batches) -> Batches:
    """Yield each linked shape's component root and the total weight of its neighbours, per tile."""
    for batch in batches:
        for low, high, tile in zip(batch["low"], batch["high"], batch["members"]):
            *columns, shared_diffs = tile.values.flatten()
            on_right, shape_ids, weights, sizes, diff_counts = (
                np.asarray(column) for column in columns
            )
            left = np.flatnonzero(~on_right)
            right = left if low == high else np.flatnonzero(on_right)
            distances = np.add.outer(diff_counts[left], diff_counts[right])
            distances -= 2 * _count_overlaps(shared_diffs, left, right)
            size_sums = np.add.outer(sizes[left], sizes[right])
            is_linked = (
                (size_sums - distances) / (size_sums + distances) >= threshold
            ) & np.less.outer(left, right)
            link_counts = np.zeros(len(shape_ids), np.int64)
            parent = np.arange(len(shape_ids))
            link_counts[left] += is_linked @ weights[right]
            link_counts[right] += weights[left] @ is_linked
            sorted_ids, ranks = np.unique(shape_ids, return_inverse=True)
            left_matches, right_matches = np.nonzero(is_linked)
            union_pairs(parent, ranks[left][left_matches], ranks[right][right_matches])
            result = {
                "shape": shape_ids,
                "root": sorted_ids[find(parent, ranks)],
                "links": link_counts,
            }
            yield pa.record_batch(result).filter(link_counts > 0)


def _count_overlaps(lists: pa.Array, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the values shared by each ``left`` and ``right`` list. Self-pairs may be undercounted."""
    _, value_ids, value_counts = np.unique(
        lists.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = value_counts[value_ids] > 1
    row_indices = pc.list_parent_indices(lists).to_numpy()[is_shared]
    shared_ids, col_indices = np.unique(value_ids[is_shared], return_inverse=True)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for chunk_start in range(0, len(shared_ids), _DIFFERENCES_CHUNK_SIZE):
        indicator_matrix = np.zeros(
            (len(lists), min(_DIFFERENCES_CHUNK_SIZE, len(shared_ids) - chunk_start)),
            np.float32,
        )
        in_chunk = (col_indices >= chunk_start) & (
            col_indices < chunk_start + _DIFFERENCES_CHUNK_SIZE
        )
        indicator_matrix[row_indices[in_chunk], col_indices[in_chunk] - chunk_start] = 1
        overlaps += (indicator_matrix[left] @ indicator_matrix[right].T).astype(
            np.int64
        )
    return overlaps

"""A Jaccard self-join on word shingles, with Bayesian pruning (Satuluri and Parthasarathy, 2012).

1. Documents with identical shingle sets are deduplicated into a single node.
2. Nodes that share an LSH band of their MinHash signatures are candidates. An oversized bucket is
   split into blocks, and each pair of blocks forms a tile that any task can process. Bucket sizes
   are never capped.
3. Within a tile, signatures are compared incrementally, and a pair is pruned as soon as the
   posterior probability that it meets the threshold falls below the tolerance.
4. Texts are joined in only for nodes with a surviving pair, which is then verified exactly.

Candidate pairs are never materialized as rows. When computing duplicate classes, neither are the
verified pairs (links): each task emits only link counts and a spanning forest.

Dense clusters of near duplicates, where pruning would have no effect, are not compared pairwise.
Nodes in oversized buckets are stored as :class:`CandidateClusters`, which count the links among
their members exactly. Only pairs that do not share a cluster are processed in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortsmith.functions.sql import aggregate, with_expressions
from cohortsmith.llm.components import find_component_roots, find, union_pairs
from cohortsmith.llm.crowds import CandidateClusters
from cohortsmith.llm.documents import (
    get_deduplicated_texts,
    deduplicate_by_id,
    settle,
    pack_row_struct,
)
from cohortsmith.llm.minhash import (
    BAND_BYTES,
    JoinSettings,
    generate_candidate_pairs,
    compute_signatures,
    generate_verified_pairs,
)
from cohortsmith.llm.tiling import collect_members, assign_tiles
from cohortsmith.llm.words import frugal, batch_slices_by_bytes
from cohortsmith.operators.bloom import bloom_join
from cohortsmith.operators.grouping import SizedTable, join_skewed, broadcast_if_small

_BUCKET_KEYS = ["band", "key"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]
_MEMBER_COLUMNS = ["on_right", "node", "centre", "copies", "signature"]

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class JaccardJoin:
    """A similarity self-join of a corpus, exposed as duplicate classes or as similar pairs.

    Texts are lowercased and split on whitespace. A text shorter than the shingle width is a single
    shingle, so null, empty and blank texts are duplicates of each other. The threshold is
    inclusive. Rows with a null id are dropped, rows that share an id are deduplicated to the text
    that sorts last, and other columns are ignored. A very long text is compared in full, using
    about twenty times its size in memory. Empty input produces empty results.
    """

    texts: DataFrame
    signed: DataFrame
    nodes: DataFrame
    buckets: DataFrame
    settings: JoinSettings

    @classmethod
    def of(
        cls, docs: DataFrame, settings: JoinSettings = JoinSettings()
    ) -> JaccardJoin:
        """Compute MinHash signatures and find the LSH buckets that contain multiple nodes."""
        texts = get_deduplicated_texts(docs)
        schema = "doc_id long, bytes long, digest binary, signature binary"
        signatures = settle(
            texts.mapInArrow(partial(_compute_signature_batches, settings), schema)
        )
        agg_exprs = {
            "node": "min(doc_id)",
            "copies": "count(*)",
            "load": settings.load("max(bytes)"),
        }
        nodes = settle(aggregate(signatures, ["digest", "signature"], **agg_exprs))
        agg_exprs = {"size": "count(*)", "leader": "min(node)", "load": "sum(load)"}
        buckets = settle(
            aggregate(
                _explode_band_keys(nodes, settings), _BUCKET_KEYS, **agg_exprs
            ).filter("size > 1")
        )
        return cls(texts.toDF("node", "text"), signatures, nodes, buckets, settings)

    def representatives(self) -> DataFrame:
        """Map each ``doc_id`` to its ``representative``, the smallest id with the same shingles."""
        return self._members(self.nodes).selectExpr("doc_id", "node AS representative")

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives as ``left_id < right_id`` and ``similarity``."""
        schema = "left_id long, right_id long, similarity double"
        return self.tiles(None).mapInArrow(
            partial(_find_similar_pairs, self.settings), schema
        )

    def classes(self) -> DataFrame:
        """Return each ``doc_id`` with its ``class_id`` and ``n_links``.

        ``class_id`` is the smallest id in the document's connected component. ``n_links`` counts
        the other documents that meet the threshold with this one, including exact duplicates.
        """
        forests = self._forests()
        link_counts = aggregate(forests, ["node"], links="sum(links)")
        members = self._members(
            self._with_class(forests).join(link_counts, "node", "left")
        )
        return members.selectExpr(
            "doc_id", "class_id", "copies - 1 + nvl(links, 0) AS n_links"
        )

    def class_ids(self) -> DataFrame:
        """Return :meth:`classes` without the link counts."""
        return self._members(self._with_class(self._forests())).select(
            "doc_id", "class_id"
        )

    def crowds(self) -> CandidateClusters | None:
        """Cluster the nodes of oversized buckets, if any, by the smallest node in those buckets."""
        oversized_buckets = self.buckets.filter(
            f"load > {self.settings.block_bytes}"
        ).drop("load")
        if oversized_buckets.isEmpty():
            return None
        bucket_members = _explode_band_keys(self.nodes, self.settings).join(
            broadcast_if_small(oversized_buckets), _BUCKET_KEYS
        )
        clustered_nodes = aggregate(
            bucket_members, ["node", "copies", "load"], centre="min(leader)"
        )
        return CandidateClusters.of(
            settle(self._with_texts(clustered_nodes)), self.settings
        )

    def tiles(self, clusters: CandidateClusters | None) -> DataFrame:
        """Return each tile's ``members`` that survive pruning, with their texts.

        Pairs within the same cluster are skipped. A tile has at most two blocks of members, with
        the left block listed first.
        """
        assignments = self._seats(clusters)
        unpruned_tiles = collect_members(assignments, _TILE_KEYS, _MEMBER_COLUMNS)
        candidates = unpruned_tiles.mapInArrow(
            partial(_filter_candidate_members, self.settings), assignments.schema
        )
        return collect_members(
            self._with_texts(candidates), _TILE_KEYS, [*_MEMBER_COLUMNS, "text"]
        )

    def _seats(self, clusters: CandidateClusters | None) -> DataFrame:
        """Assign nodes to tiles, with one row per node and tile in which it has candidates.

        A bucket's largest (``main``) cluster goes in the ``inside`` blocks, which are not compared
        with each other, so a bucket containing only that cluster produces no tiles.
        """
        nodes = with_expressions(self.nodes, centre="node")
        buckets = with_expressions(self.buckets, main="bigint(NULL)", main_load="0L")
        if clusters:
            nodes = self.nodes.join(
                broadcast_if_small(clusters.members.select("node", "centre")),
                "node",
                "left",
            )
            cluster_members = _explode_band_keys(
                nodes.filter("centre IS NOT NULL"), self.settings
            )
            cluster_loads = aggregate(
                cluster_members, [*_BUCKET_KEYS, "centre"], load="sum(load)"
            )
            agg_exprs = {
                "main": "max_by(centre, struct(load, centre))",
                "main_load": "max(load)",
            }
            buckets_with_main = self.buckets.join(
                aggregate(cluster_loads, _BUCKET_KEYS, **agg_exprs),
                _BUCKET_KEYS,
                "left",
            )
            buckets = settle(
                with_expressions(
                    buckets_with_main, main_load="nvl(main_load, 0)"
                ).filter("load > main_load")
            )
            nodes = with_expressions(nodes, centre="nvl(centre, node)")
        inside_blocks, outside_blocks = map(
            self.settings.blocks, ["main_load", "load - main_load"]
        )
        layouts = buckets.selectExpr(
            *_BUCKET_KEYS,
            "main",
            f"{inside_blocks} inside",
            f"{outside_blocks} outside",
        )
        band_keys = _explode_band_keys(self.nodes, self.settings).select(
            "node", *_BUCKET_KEYS
        )
        node_layouts = band_keys.join(layouts.hint("shuffle_hash"), _BUCKET_KEYS)
        bucket_members = node_layouts.join(nodes.hint("shuffle_hash"), "node")
        return assign_tiles(bucket_members, "node", "centre <=> main").select(
            *_TILE_KEYS, *_MEMBER_COLUMNS
        )

    def _with_texts(self, nodes: DataFrame) -> DataFrame:
        return bloom_join(self.texts, settle(nodes), ["node"], "xxhash64(node)")

    def _forests(self) -> DataFrame:
        """Return spanning forest edges ``node, root``, with partial ``links`` counts to sum per node."""
        clusters = self.crowds()
        schema = "node long, root long, links long"
        forests = settle(
            self.tiles(clusters).mapInArrow(partial(_forests, self.settings), schema)
        )
        return forests.union(settle(clusters.links())) if clusters else forests

    def _with_class(self, forests: DataFrame) -> DataFrame:
        nodes_with_root = self.nodes.join(
            find_component_roots(forests.filter("root < node")), "node", "left"
        )
        return with_expressions(nodes_with_root, class_id="coalesce(root, node)")

    def _members(self, nodes: DataFrame) -> DataFrame:
        """Join each document to its node, splitting skewed groups of exact duplicates across tasks."""
        node_table = SizedTable(nodes.hint("shuffle_hash"), is_small=False)
        return join_skewed(
            self.signed.select("doc_id", "digest"), node_table, ["digest"]
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each :class:`JaccardJoin` class, with all its columns."""
    duplicates = JaccardJoin.of(docs, settings).class_ids().filter("doc_id != class_id")
    packed_docs = deduplicate_by_id(docs).select(
        "doc_id", pack_row_struct(docs).alias("row")
    )
    return packed_docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    ).select("row.*")


def _explode_band_keys(nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per node and LSH ``band``, with the bucket ``key`` for that band."""
    node_bands = with_expressions(
        nodes, band=f"explode(sequence(0, {settings.bands - 1}))"
    )
    return with_expressions(
        node_bands, key=f"substring(signature, band * {BAND_BYTES} + 1, {BAND_BYTES})"
    )


@frugal
def _compute_signature_batches(settings: JoinSettings, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in batch_slices_by_bytes(batch["text"]):
            texts = batch["text"][row_slice]
            columns = [
                batch["doc_id"][row_slice],
                pc.binary_length(texts).cast(pa.int64()),
            ]
            names = ["doc_id", "bytes", "digest", "signature"]
            yield pa.record_batch(
                [*columns, *compute_signatures(texts, settings)], names
            )


@frugal
def _filter_candidate_members(settings: JoinSettings, batches: Batches) -> Batches:
    for tiles in batches:
        members = tiles["members"].flatten()
        is_candidate = np.zeros(len(members), bool)
        for _, left, right in generate_candidate_pairs(tiles, settings):
            is_candidate[left] = is_candidate[right] = True
        tile_keys = tiles.select(_TILE_KEYS).take(
            pc.list_parent_indices(tiles["members"]).filter(is_candidate)
        )
        yield pa.record_batch(
            tile_keys.columns + members.filter(is_candidate).flatten(),
            _TILE_KEYS + _MEMBER_COLUMNS,
        )


@frugal
def _find_similar_pairs(settings: JoinSettings, batches: Batches) -> Batches:
    for tiles in batches:
        node_ids = tiles["members"].flatten().field("node").to_numpy()
        for left, right, similarity in generate_verified_pairs(tiles, settings):
            pair_ids = [
                np.minimum(node_ids[left], node_ids[right]),
                np.maximum(node_ids[left], node_ids[right]),
            ]
            yield pa.record_batch(
                [*pair_ids, similarity], ["left_id", "right_id", "similarity"]
            )


@frugal
def _forests(settings: JoinSettings, batches: Batches) -> Batches:
    """Run union-find on each batch of tiles, yielding each linked node's root and link count.

    The root is the smallest node in the connected component within that batch.
    """
    for tiles in batches:
        members = tiles["members"].flatten()
        copies = members.field("copies").to_numpy()
        node_ids, node_index = np.unique(
            members.field("node").to_numpy(), return_inverse=True
        )
        link_counts = np.zeros(len(node_ids), np.int64)
        parents = np.arange(len(node_ids))
        for left, right, _ in generate_verified_pairs(tiles, settings):
            np.add.at(link_counts, node_index[left], copies[right])
            np.add.at(link_counts, node_index[right], copies[left])
            union_pairs(parents, node_index[left], node_index[right])
        linked_indices = np.flatnonzero(link_counts)
        columns = [
            node_ids[linked_indices],
            node_ids[find(parents, linked_indices)],
            link_counts[linked_indices],
        ]
        yield pa.record_batch(columns, ["node", "root", "links"])

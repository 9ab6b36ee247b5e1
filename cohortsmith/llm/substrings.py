"""Remove passages duplicated from an earlier document, using a compacted De Bruijn graph.

The repeated edges of a source document form a linear chain, and the graph branches only at the
nodes where a walk enters or leaves that chain. All edges between two such junctions are compacted
into one path. Joins then express each walk as visits to whole paths, and a visit is accepted only
if its words match those at the path's position in the source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, regexp_extract_all

from cohortsmith.functions.sql import (
    ROWS_THROUGH_CURRENT,
    aggregate,
    with_expressions,
    over,
)
from cohortsmith.llm.arrays import with_columns_evaluated_once
from cohortsmith.llm.documents import get_deduplicated_texts, settle
from cohortsmith.llm.kmers import CHUNK_BYTES, MAX_FAN_OUT, find_repeated_walks
from cohortsmith.operators.grouping import broadcast_if_small
from cohortsmith.session import get_max_rows_per_task

WINDOW_WORDS = 13

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class RepeatGraph:
    """The subgraph of a corpus's De Bruijn graph that is shared by more than one document.

    Words are split on whitespace and compared exactly. Rows with a null id are dropped, duplicate
    ids are deduplicated by keeping the maximum text, and other columns are ignored. A very long
    text is processed as its own chunk, which needs about twenty times its size in memory.
    """

    texts: DataFrame
    walks: DataFrame
    junctions: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        k: int = WINDOW_WORDS,
        chunk_bytes: int = CHUNK_BYTES,
        max_fan_out: int = MAX_FAN_OUT,
    ) -> RepeatGraph:
        """Build the graph with ``k``-word edges. The other settings only affect partitioning."""
        if k < 1 or max_fan_out < 2:
            raise ValueError("An edge needs a word, and a relay two ways on")
        texts = get_deduplicated_texts(docs)
        walks = settle(find_repeated_walks(texts, k, chunk_bytes, max_fan_out))
        endpoints = walks.selectExpr(
            "source", "stack(2, first_node, 1, last_node, -1) AS (node, joins)"
        )
        node_window = over(["source"], "node")
        junctions = with_expressions(
            aggregate(endpoints, ["source", "node"], joins="sum(joins)"),
            path=f"row_number() {node_window}",
            n_words=f"int(lead(node) {node_window} - node + {k - 1})",
            n_visits=f"sum(joins) {over(['source'], 'node', ROWS_THROUGH_CURRENT)}",
        )
        return cls(texts, walks, settle(junctions.drop("joins")))

    def paths(self) -> DataFrame:
        """Return each non-branching repeated ``path`` of a ``source``, with its ``passage``.

        A path spans ``n_words`` from word ``node``, and later documents repeat it ``n_visits`` times.
        """
        paths_expr = "collect_list(struct(path, node, n_words, n_visits))"
        paths_by_source = aggregate(
            self.junctions.filter("n_visits > 0"), ["source"], paths=paths_expr
        )
        sources = self._with_words(
            paths_by_source.withColumnRenamed("source", "doc_id"), "inner"
        )
        passages_expr = """transform(paths, p -> struct(
            p.path AS path, p.node AS node, p.n_words AS n_words, p.n_visits AS n_visits,
            array_join(slice(words, int(p.node) + 1, p.n_words), ' ') AS passage))"""
        return sources.selectExpr("doc_id AS source", f"inline({passages_expr})")

    def visits(self) -> DataFrame:
        """Return each repeat of a path: ``doc_id``, ``start``, ``n_words`` and the passage hash.

        To avoid join skew, a heavily repeated source has its walks salted and its paths replicated.
        """
        salt_count_expr = (
            f"ceil(count(*) / {get_max_rows_per_task(self.walks.sparkSession)})"
        )
        hot_keys = broadcast_if_small(
            aggregate(self.walks, ["source"], salts=salt_count_expr).filter("salts > 1")
        )

        def add_salt(
            df: DataFrame, salt_expr: str = "explode(sequence(0, salts - 1))"
        ) -> DataFrame:
            joined = with_expressions(
                df.join(hot_keys, "source", "left"), salts="nvl(salts, 1)"
            )
            return with_expressions(joined, salt=salt_expr).drop("salts")

        walks = add_salt(self.walks, "pmod(xxhash64(doc_id), salts)")
        for endpoint in ("first", "last"):
            columns = ["source", f"{endpoint}_node", f"{endpoint}_path"]
            path_ids = add_salt(
                self.junctions.select("source", "node", "path").toDF(*columns)
            )
            walks = walks.join(path_ids.hint("shuffle_hash"), [*columns[:2], "salt"])
        path_expr = "explode(sequence(first_path, last_path - 1)) AS path"
        visits = walks.selectExpr(
            "doc_id", "start - first_node shift", "source", "salt", path_expr
        )
        paths = add_salt(
            with_expressions(self.paths(), digest="xxhash64(passage)")
        ).hint("shuffle_hash")
        return visits.join(paths, ["source", "path", "salt"]).selectExpr(
            "doc_id", "int(node + shift) AS start", "n_words", "digest"
        )

    def deduplicated(self) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text`` per document.

        A word is removed if it is part of a ``k``-gram that also occurs in a document with a smaller
        id, so every occurrence of a passage in its first document is kept. The remaining words are
        joined with single spaces. A null text has no words, a text shorter than ``k`` words keeps
        all of them, and empty input returns no rows.
        """
        visits_expr = (
            "sort_array(collect_list(struct(start, start + n_words AS stop, digest)))"
        )
        visits_by_doc = aggregate(
            self.visits().repartition("doc_id"), ["doc_id"], visits=visits_expr
        )
        passage_expr = "array_join(slice(words, v.start + 1, v.stop - v.start), ' ')"
        verified_expr = f"filter(coalesce(visits, array()), v -> xxhash64({passage_expr}) = v.digest)"
        spans = with_columns_evaluated_once(
            self._with_words(visits_by_doc, "left"), spans=expr(verified_expr)
        )
        remaining_words_expr = """flatten(zip_with(
            array_prepend(spans.stop, 0), array_append(spans.start, size(words)),
            (start, stop) -> slice(words, start + 1, greatest(stop - start, 0))))"""
        return with_expressions(spans, kept=remaining_words_expr).selectExpr(
            "doc_id",
            "bigint(size(words)) AS n_words",
            "bigint(size(words) - size(kept)) AS n_removed",
            "array_join(kept, ' ') AS text",
        )

    def _with_words(self, df: DataFrame, how: str) -> DataFrame:
        joined = self.texts.join(df.hint("shuffle_hash"), "doc_id", how)
        return with_columns_evaluated_once(
            joined, words=regexp_extract_all("text", lit(_WORD_PATTERN), 0)
        )

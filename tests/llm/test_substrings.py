"""Test repeated-passage deduplication against a brute-force reference."""

import hashlib
import random
from dataclasses import replace

import pyarrow as pa
import pytest

from cohortsmith.llm import RepeatGraph, jobs
from cohortsmith.llm.kmers import CHUNK_BYTES, MAX_FAN_OUT, ShuffleNetwork, send_edges
from tests.llm import plain
from tests.llm.corpora import (
    get_texts_by_id,
    make_edge_case_rows,
    generate_text,
    read_texts_by_id,
    table,
)


def collect_by_doc_id(df):
    return {row.doc_id: row[1:] for row in df.collect()}


def test_repeated_passages_job_matches_reference(spark, medium_dir):
    assert collect_by_doc_id(jobs.repeated_passages(spark, medium_dir)) == {
        doc_id: (*counts, hashlib.sha256(deduped_text.encode()).hexdigest())
        for doc_id, (*counts, deduped_text) in plain.remove_repeated_passages(
            read_texts_by_id(medium_dir)
        ).items()
    }


def test_edge_case_rows_match_reference(odd_docs):
    expected = plain.remove_repeated_passages(get_texts_by_id(make_edge_case_rows()))
    assert collect_by_doc_id(RepeatGraph.of(odd_docs).deduplicated()) == expected


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("chunk_bytes", "fan_out"), [(100, 99), (10**6, 99), (100, 9), (100, 3)]
)
def test_graph_with_branches_and_cycles_matches_reference(spark, chunk_bytes, fan_out):
    rng = random.Random(0)
    doc_ids = rng.sample(range(-500, 500), 150)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(40))))
        for doc_id in doc_ids
    ]
    deduped_df = RepeatGraph.of(
        table(spark, rows), 8, chunk_bytes, fan_out
    ).deduplicated()
    assert collect_by_doc_id(deduped_df) == plain.remove_repeated_passages(
        dict(rows), 8
    )


@pytest.mark.parametrize(
    ("corpus_bytes", "hops"), [(3 * 10**10, 1), (10**14, 2), (10**17, 3)]
)
def test_shuffle_fan_out_per_chunk_is_bounded(corpus_bytes, hops):
    network = ShuffleNetwork.reaching(corpus_bytes // CHUNK_BYTES)
    chunk = pa.record_batch({"doc_id": [1], "text": [generate_text("chunk", 40_000)]})
    n_messages = sum(map(len, send_edges(13, network, CHUNK_BYTES, [chunk])))
    assert network.hops == hops and n_messages <= MAX_FAN_OUT + 1


def test_paths_end_at_branches_and_are_verified_against_source(spark):
    rows = [(1, "x a b c d e f y"), (2, "a b c d e f"), (3, "z c d e f")]
    graph = RepeatGraph.of(table(spark, rows), k=3)
    paths_df = graph.paths().select("source", "node", "n_visits", "passage")
    assert sorted(paths_df.collect()) == [(1, 1, 1, "a b c d"), (1, 3, 2, "c d e f")]

    mismatched_df = table(spark, [*rows[:2], (3, "z c d e other")]).select(
        "doc_id", "text"
    )
    deduped = collect_by_doc_id(replace(graph, texts=mismatched_df).deduplicated())
    assert (deduped[2], deduped[3]) == ((6, 6, ""), (5, 0, "z c d e other"))


def test_empty_input_returns_no_rows(no_docs):
    assert RepeatGraph.of(no_docs).deduplicated().collect() == []

"""Test the Jaccard similarity join and connected components against brute-force references."""

import numpy as np
import pyarrow as pa
import pytest

from cohortsmith.llm import JaccardJoin, JoinSettings, jobs
from cohortsmith.llm.components import find_component_roots
from cohortsmith.llm.minhash import (
    generate_candidate_pairs,
    compute_posteriors,
    compute_signatures,
)
from tests.llm import plain
from tests.llm.corpora import (
    mutate_text,
    get_texts_by_id,
    make_edge_case_rows,
    generate_text,
    read_texts_by_id,
    table,
)
from tests.support import collect_as_dict, frame


def collect_duplicate_classes(df):
    return {row.doc_id: (row.class_id, row.n_links) for row in df.collect()}


def test_near_duplicate_job_matches_reference(spark, small_dir):
    actual = collect_duplicate_classes(jobs.near_duplicate_classes(spark, small_dir))
    assert actual == plain.classes(read_texts_by_id(small_dir))


def test_handles_edge_cases_and_a_cluster_split_across_tiles(spark):
    base = generate_text("crowd", 150)
    words = generate_text("tie", 14).split()
    rows = make_edge_case_rows() + [
        (100 + i, mutate_text(base, i, i % 5)) for i in range(120)
    ]
    rows += [
        (50, " ".join(words)),
        (51, " ".join(words[:12])),
        (52, " ".join(words).upper()),
    ]
    join = JaccardJoin.of(table(spark, rows), JoinSettings(block_rows=16))
    texts = get_texts_by_id(rows)
    assert collect_duplicate_classes(join.classes()) == plain.classes(texts)
    assert join.tiles(None).selectExpr("max(size(members))").first()[0] < 60

    representatives = set(
        collect_as_dict(join.representatives(), "doc_id", "representative").values()
    )
    links = [
        (*pair, similarity)
        for pair, similarity in plain.links(texts).items()
        if set(pair) <= representatives
    ]
    assert (
        sorted(map(tuple, join.pairs().collect())) == links and (50, 51, 0.8) in links
    )


def test_overlapping_clusters_have_exact_classes_and_link_counts(spark):
    words = generate_text("drift", 260).split()
    rows = [((7 * i) % 90, " ".join(words[i : i + 150])) for i in range(90)]
    rows += [
        (200 + i, mutate_text(generate_text("apart", 200), i % 30, i % 3 * 3))
        for i in range(60)
    ]
    join = JaccardJoin.of(table(spark, rows), JoinSettings(block_rows=4))
    expected = plain.classes(dict(rows))
    assert collect_duplicate_classes(join.classes()) == expected
    assert collect_as_dict(join.class_ids(), "doc_id", "class_id") == {
        i: expected[i][0] for i in expected
    }


def test_dense_cluster_is_counted_without_pairwise_comparison(spark):
    rows = [(i, f"{generate_text('tight', 60)} copy{i}") for i in range(400)]
    join = JaccardJoin.of(table(spark, rows), JoinSettings(block_rows=16))
    clusters = join.crowds()
    assert (
        join.tiles(clusters).isEmpty() and clusters.tiles(clusters.shapes()).isEmpty()
    )
    assert collect_duplicate_classes(join.classes()) == dict.fromkeys(
        range(400), (0, 399)
    )


@pytest.mark.usefixtures("as_if_large")
def test_loose_clusters_are_counted_exactly_from_few_shapes(spark):
    """With one word changed, all long texts stay linked; short ones link only if their edits are close."""
    bases = [generate_text("short", 50), generate_text("long", 150)]
    rows = [(i, mutate_text(bases[i % 2], i, 1)) for i in range(900)]
    rows += [(-i, text) for i, text in rows[1:40]]
    join = JaccardJoin.of(table(spark, rows), JoinSettings(block_rows=16))
    clusters = join.crowds()
    expected = plain.classes(dict(rows))
    assert join.tiles(clusters).isEmpty() and clusters.shapes().count() <= 150 + 50
    assert (
        collect_duplicate_classes(join.classes()) == expected
        and len(set(expected.values())) > 20
    )


def test_empty_input_has_no_classes(no_docs):
    assert JaccardJoin.of(no_docs).classes().collect() == []


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    for matches in (5, 20, 26, 32):
        density = grid**matches * (1 - grid) ** (32 - matches)
        tail = density[grid >= 0.8].sum() / density.sum()
        assert compute_posteriors(32, 0.8)[matches] == pytest.approx(tail, rel=1e-3)


def test_pruning_keeps_only_similar_candidates():
    base = generate_text("pruned", 400)
    texts = [
        base,
        mutate_text(base, 1, 8),
        mutate_text(base, 2, 70),
        generate_text("other", 400),
    ]
    signatures = compute_signatures(pa.array(texts), JoinSettings())[1].to_pylist()
    members = [
        {"on_right": False, "centre": i, "signature": s}
        for i, s in enumerate(signatures)
    ]
    tile = pa.record_batch({"band": [0], "low": [0], "high": [0], "members": [members]})
    [(_, left, right)] = generate_candidate_pairs(tile, JoinSettings())
    assert list(zip(left, right)) == [(0, 1)]


def test_finds_component_roots_in_chain_and_hub_graphs(spark):
    chain = np.random.default_rng(0).permutation(40).tolist()
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 200))]
    edges_df = frame(
        spark, "node BIGINT, root BIGINT", [(max(e), min(e)) for e in edges]
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
    assert collect_as_dict(find_component_roots(edges_df), "node", "root") == expected

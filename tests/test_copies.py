"""Tests for copy detection and nearest-neighbor search, checked against brute force."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from cohortsmith.defaults import NUMERIC_COLUMNS
from cohortsmith.operators import copies, nearest
from cohortsmith.operators.bloom import filter_possible_matches
from cohortsmith.operators.kdtree import (
    APPROX_SEARCH,
    KdTree,
    SearchTolerance,
    partition_points,
)
from cohortsmith.operators.pair import TablePair
from cohortsmith.plans import privacy
from tests.support import collect_as_dict, frame, read_pandas, to_pandas


def load_scaled_points(data_dir):
    real = (
        read_pandas(data_dir, "patients")
        .set_index("patient_id")[list(NUMERIC_COLUMNS)]
        .fillna(0)
    )
    synthetic = read_pandas(data_dir, "synthetic_patients").set_index("row_id")[
        list(NUMERIC_COLUMNS)
    ]
    span = (real.max() - real.min()).replace(0, 1)
    return (real - real.min()) / span, (synthetic.fillna(0) - real.min()) / span


def nearest_neighbor_distances(points, queries):
    return np.linalg.norm(
        np.asarray(queries)[:, None] - np.asarray(points), axis=2
    ).min(1)


@pytest.mark.usefixtures("either_size")
def test_tolerance_is_relative_to_synthetic_value(spark):
    real = frame(
        spark, "x DOUBLE, c STRING", [(101, "a"), (0, "a"), (-50, ""), (None, None)]
    )
    cases = {
        (100, "a"): True,
        (99.99, "a"): False,
        (102.02, "a"): True,
        (102.03, "a"): False,
        (-0.0, "a"): True,
        (1e-300, "a"): False,
        (None, "a"): False,
        (-50.4, ""): True,
        (-50, None): False,
        (50, ""): False,
        (float("nan"), None): True,
    }
    rows = [(key, *case) for key, case in enumerate(cases)]
    pair = TablePair.align(real, frame(spark, "id INT, x DOUBLE, c STRING", rows))
    full_index = copies.CopyIndex.build(pair.real, pair.kinds)
    for index in (full_index, full_index.for_batches()(pair.synthetic)):
        flagged_df = index.flag(pair.synthetic, ["id"])
        assert collect_as_dict(flagged_df, "id", "is_copy") == dict(
            enumerate(cases.values())
        )


@pytest.mark.parametrize("names", [["c"], ["x"], ["x", "y", "z", "w", "c"]])
def test_identical_tables_have_full_privacy_risk(spark, names):
    df = spark.range(40).selectExpr(
        "id", "id AS x", "-id AS y", "id % 3 AS z", "id / 7 AS w", "string(id) AS c"
    )
    pair = TablePair.align(df.select(*names), df)
    risk = copies.privacy_risk(pair, ["id"], tolerance=0).first()
    assert (risk.privacy_risk, risk.status) == (100, "at risk")


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize(
    "names", ["abcd", pytest.param("a", marks=pytest.mark.exhaustive)]
)
def test_near_copies_in_overlapping_clusters_match_brute_force(spark, names):
    rng = np.random.default_rng(3)
    real = pd.DataFrame(rng.uniform(99, 101.5, (300, len(names))), columns=list(names))
    real[:60] = real[:60] / 5 + 79.25
    synthetic = pd.DataFrame(
        rng.uniform(99, 103, (400, len(names))), columns=list(names)
    )
    synthetic[:100] = synthetic[:100] / 8 + 87.6
    abs_diffs = np.abs(real.to_numpy()[:, None] - synthetic.to_numpy())
    matches = (abs_diffs <= 0.01 * synthetic.to_numpy()).all(2)
    run_ids = np.arange(400) % 90 * (np.arange(400) % 3 > 0)
    pair = TablePair.align(
        spark.createDataFrame(real.assign(person=range(300))),
        spark.createDataFrame(synthetic.assign(id=range(400), run=run_ids)),
    )
    index = copies.CopyIndex.build(pair.real, pair.kinds)
    copy_ids = to_pandas(index.copies(pair.synthetic, ["id"])).id
    assert sorted(copy_ids) == list(np.flatnonzero(matches.any(0)))
    exposures = index.exposures("person", pair.synthetic, "model", "run").collect()
    assert {row.person: (row.matching_rows, row.n_runs) for row in exposures} == {
        person: (row.sum(), len(set(run_ids[row])))
        for person, row in enumerate(matches)
        if row.any()
    }


@pytest.mark.usefixtures("as_if_large")
def test_probes_of_empty_cells_are_not_shuffled(spark, monkeypatch):
    def spy_join(left_df, *args, **kwargs):
        shuffled_counts.append(left_df.count())
        return original_join(left_df, *args, **kwargs)

    shuffled_counts = []
    original_join = copies.join_skewed
    monkeypatch.setattr(copies, "join_skewed", spy_join)
    df = spark.range(1000).selectExpr(
        "id", "id + 1 AS x", "3 * id AS y", "string(id) AS c"
    )
    pair = TablePair.align(df.where("id < 20").drop("id"), df)
    assert (
        copies.privacy_risk(pair, ["id"]).first().matched_rows
        == max(shuffled_counts)
        == 20
    )


def test_risk_estimate_is_exact_on_full_data_and_close_on_sample(spark, small_dir):
    exact_risks = collect_as_dict(
        privacy.privacy_risk(spark, small_dir), "model", "privacy_risk"
    )
    for row in privacy.privacy_risk_estimate(
        spark, small_dir, sample_rows=700
    ).collect():
        assert row.checked_rows == min(row.synthetic_rows, 700)
        tolerance = 0 if row.checked_rows == row.synthetic_rows else 2
        assert abs(row.privacy_risk - exact_risks.pop(row.model)) <= tolerance
    assert not exact_risks


@settings(deadline=None, max_examples=60, database=None)
@given(st.data(), st.integers(1, 4), st.integers(1, 150))
def test_kdtree_finds_nearest_neighbor(data, dimensions, size):
    coordinates = st.sampled_from([0.0, 0.5, 1.0]) | st.floats(-3, 3)
    points = data.draw(arrays(float, (size, dimensions), elements=coordinates))
    queries = data.draw(arrays(float, (20, dimensions), elements=coordinates))
    distances, indexes = KdTree(points.T).nearest(queries.T)
    assert np.allclose(
        distances, nearest_neighbor_distances(points, queries), rtol=1e-12, atol=0
    )
    assert np.allclose(distances, np.linalg.norm(queries - points[indexes], axis=1))


def make_ring_and_centre_points(n_points, n_queries):
    """Return points on a circle and queries so close to its centre that no leaf can be pruned."""
    angles = np.linspace(0, 2 * np.pi, n_points, endpoint=False)
    queries = np.random.default_rng(0).normal(0, 1e-9, (2, n_queries))
    return np.stack([np.cos(angles), np.sin(angles)]), queries


def test_kdtree_prunes_leaves_beyond_known_distance(monkeypatch):
    def spy_scan(tree, queries, leaves):
        leaf_counts.append(len(leaves))
        return original_scan(tree, queries, leaves)

    leaf_counts, original_scan, (points, queries) = (
        [],
        KdTree._scan,
        make_ring_and_centre_points(4000, 100),
    )
    monkeypatch.setattr(KdTree, "_scan", spy_scan)
    known_distances = np.array([np.nan, 1.5, *[0.1] * 98])
    distances, _ = KdTree(points).nearest(queries, known=known_distances)
    assert np.array_equal(
        distances[:2], nearest_neighbor_distances(points.T, queries.T[:2])
    )
    assert (distances[2:] > 0.1).all() and sum(leaf_counts) < 1000


def test_kdtree_memory_is_bounded_when_scanning_every_leaf():
    points, queries = make_ring_and_centre_points(4000, 1000)
    tree = KdTree(points)
    tracemalloc.start()
    try:
        (distances, _), (_, peak_bytes) = (
            tree.nearest(queries),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert peak_bytes < 32 * 2**20 and np.array_equal(
        distances, nearest_neighbor_distances(points.T, queries.T)
    )


def test_partitions_stay_balanced_with_tied_coordinates():
    rng = np.random.default_rng(0)
    points = rng.random((60_000, 3)) * [1, 0.01, 0.01]
    points[:, 0] = np.where(points[:, 0] < 0.66, 0.5, points[:, 0])
    splits, _ = partition_points(points[:3_000].T, depth=4)
    assert np.bincount(splits.leaf_of(points.T)).max() < 1.5 * len(points) / 16


@pytest.mark.usefixtures("either_size")
def test_nearest_records_are_exact(spark, odd_dir):
    real, synthetic = load_scaled_points(odd_dir)
    result = to_pandas(privacy.nearest_record_distance(spark, odd_dir))
    assert sorted(result.row_id) == sorted(synthetic.index)
    queries = synthetic.loc[result.row_id].to_numpy()
    assert np.allclose(
        result.distance, nearest_neighbor_distances(real, queries), rtol=1e-9, atol=0
    )
    neighbors = real.loc[result.nearest_patient_id].to_numpy()
    assert np.allclose(result.distance, np.linalg.norm(queries - neighbors, axis=1))
    assert result.is_novel.equals(result.distance > 0.1)


@pytest.mark.usefixtures("either_size")
def test_approximate_nearest_records_are_within_tolerance(spark, odd_dir):
    real, synthetic = load_scaled_points(odd_dir)
    result = to_pandas(privacy.nearest_record_approx(spark, odd_dir))
    assert sorted(result.row_id) == sorted(synthetic.index)
    queries = synthetic.loc[result.row_id].to_numpy()
    neighbors = real.loc[result.near_patient_id].to_numpy()
    assert np.allclose(result.distance, np.linalg.norm(queries - neighbors, axis=1))
    exact = nearest_neighbor_distances(real, queries)
    assert (result.distance <= np.minimum(1.1 * exact + 0.005, exact + 0.1)).all()


def test_approximate_search_is_inexact_but_within_tolerance():
    rng = np.random.default_rng(0)
    points = rng.random((3000, 3))
    queries = rng.normal(0.5, 1, (2000, 3))
    approx = KdTree(points.T).nearest(queries.T, APPROX_SEARCH)[0]
    exact = nearest_neighbor_distances(points, queries)
    assert (approx <= np.minimum(1.1 * exact + 0.005, exact + 0.1)).all()
    assert (approx > exact + 1e-9).mean() > 0.05


def test_all_rows_are_novel_when_real_table_is_empty(spark, no_real_dir):
    result_df = privacy.nearest_record_distance(spark, no_real_dir).drop(
        "row_id", "model"
    )
    assert result_df.distinct().collect() == [(None, True, None)]


def test_nearest_search_requires_numeric_column(spark):
    df = frame(spark, "c STRING", [("a",)])
    with pytest.raises(ValueError, match="number column"):
        nearest.find_nearest_records(TablePair.align(df, df), "c", "c")


def test_copula_does_not_leak_membership(spark, odd_dir):
    assert not privacy.membership_inference(spark, odd_dir).first().is_leaking


def test_membership_inference_flags_model_that_copies_records(spark, medium_dir):
    is_leaking = collect_as_dict(
        privacy.membership_by_model(spark, medium_dir), "model", "is_leaking"
    )
    assert len(is_leaking) == 3 and is_leaking["tvae"] and not is_leaking["gaussian"]


@pytest.mark.usefixtures("either_size")
def test_rows_far_outside_real_ranges_are_novel_without_search(spark, monkeypatch):
    def spy_search(points, queries, *args):
        query_counts.append(queries.count())
        return original_search(points, queries, *args)

    query_counts = []
    original_search = nearest._search
    monkeypatch.setattr(nearest, "_search", spy_search)
    rng = np.random.default_rng(0)
    real = np.vstack([[0, 0], [1, 1], rng.random((40, 2))])
    noised = rng.laplace(0.5, 1, (600, 2))
    tables = (
        pd.DataFrame(rows, columns=["x", "y"]).reset_index() for rows in (real, noised)
    )
    pair = TablePair.align(*map(spark.createDataFrame, tables), ignore=["index"])
    result = nearest.nearest_record_novelty(pair, "index", "index").first()
    assert result.novel_rows == (nearest_neighbor_distances(real, noised) > 0.1).sum()
    assert 0 < sum(query_counts) <= (np.abs(noised - 0.5) <= 0.6).all(1).sum()


def test_search_is_exact_only_within_horizon():
    rng = np.random.default_rng(0)
    points = rng.random((3000, 3))
    queries = rng.normal(0.5, 0.5, (2000, 3))
    distances = KdTree(points.T).nearest(queries.T, SearchTolerance(horizon=0.1))[0]
    exact = nearest_neighbor_distances(points, queries)
    assert np.allclose(distances[exact <= 0.1], exact[exact <= 0.1])
    assert (distances[exact > 0.1] > 0.1).all() and (
        distances > exact + 1e-9
    ).mean() > 0.05


@pytest.mark.parametrize("cells", [0, 1000, 10_000_000])
def test_bloom_filter_false_positive_rate_stays_low_as_cells_grow(spark, cells):
    probes_df = spark.range(-100_000, min(cells, 100_000))
    candidates_df = filter_possible_matches(
        probes_df, spark.range(cells), "xxhash64(id)"
    )
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id >= 0)", "count_if(id < 0)"
    ).first()
    assert (
        candidates_df.columns == ["id"]
        and true_positives == min(cells, 100_000)
        and false_positives < 1200
    )

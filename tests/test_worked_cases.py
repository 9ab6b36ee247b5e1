"""Operator tests on small tables with hand-computed expected results."""

import math

import pytest

from cohortsmith.operators import confusion, distributions, profiling, quality
from cohortsmith.operators.fairness import BiasAudit
from cohortsmith.operators.frequencies import CategoryFrequencies
from cohortsmith.operators.pair import TablePair
from tests.support import collect_as_dict, frame


@pytest.fixture(scope="module")
def real(spark):
    return frame(
        spark, "x INT, c STRING", [(0, "b"), (1, "b"), (3, "a"), (4, "a"), (None, None)]
    )


@pytest.fixture(scope="module")
def synthetic(spark):
    return frame(spark, "x DOUBLE, c STRING", [(2, "b"), (2, "b"), (4, "B"), (8, "B")])


@pytest.fixture(scope="module")
def pair(real, synthetic):
    return TablePair.align(real, synthetic)


def test_compare_describe_reports_data_type_per_dataset(real, synthetic):
    stats_df = profiling.compare_describe(real, synthetic).filter("column_name = 'x'")
    assert collect_as_dict(stats_df, "data_type", "mean") == {"int": 2, "double": 4}


def test_compare_histogram_includes_upper_edge_and_drops_outliers(pair):
    bins_df = distributions.compare_histogram(pair, bins=2)
    actual_df = bins_df.select("bin_left", "real_count", "synthetic_count")
    assert sorted(actual_df.collect()) == [(0, 2, 0), (2, 2, 3)]


def test_density_histogram_spans_input_range(synthetic):
    bins_df = distributions.density_histogram(synthetic, ["x"], bins=3)
    assert collect_as_dict(bins_df, "bin_left", "density") == {
        2: 0.25,
        4: 0.125,
        6: 0.125,
    }


def test_category_shares_cover_both_datasets_and_break_ties_by_category(pair):
    frequencies = CategoryFrequencies.of(pair)
    columns = ["category", "real_share", "synthetic_share"]
    share_rows = sorted(frequencies.shares().select(columns).collect())
    assert share_rows == [("B", 0, 0.5), ("a", 0.5, 0), ("b", 0.5, 0.5)]
    assert frequencies.commonest(1).select(columns).collect() == [("a", 0.5, 0)]


def test_fidelity_is_one_minus_jensen_shannon_distance(pair):
    # The distributions overlap by 1/2 for column c and 1/4 for column x, and are otherwise disjoint.
    expected = {"c": 1 - round(math.sqrt(0.5), 4), "x": 1 - round(math.sqrt(0.75), 4)}
    ranking_df = quality.fidelity_ranking(pair).orderBy("position")
    assert ranking_df.select("column_name", "fidelity").collect() == list(
        expected.items()
    )
    assert quality.js_quality(pair).first().overall == pytest.approx(
        sum(expected.values()) / 2
    )


def test_error_rate_disparity_uses_largest_group_as_reference(spark):
    outcomes = [
        (1, True, True),
        (1, True, False),
        *[(1, False, False)] * 3,
        (1, False, True),
    ]
    outcomes += [(2, True, False), (2, False, False), (3, True, True)]
    predictions_df = frame(spark, "id INT, predicted BOOLEAN, actual BOOLEAN", outcomes)
    people_df = frame(spark, "id INT, town STRING", [(1, "large"), (2, "small")])
    rates_df = confusion.compute_group_confusion(
        predictions_df, people_df, "id", ["town"], []
    )
    actual_df = rates_df.select("group_value", "tp", "fp", "tn", "fn", "fpr", "tpr")
    assert sorted(actual_df.collect()) == [
        ("large", 1, 1, 3, 1, 0.25, 0.5),
        ("small", 0, 1, 1, 0, 0.5, None),
    ]
    disparities_df = confusion.compute_group_disparity(rates_df, []).filter(
        "metric = 'fpr'"
    )
    assert collect_as_dict(disparities_df, "group_value", "disparity") == {
        "large": 1,
        "small": 2,
    }


def test_most_biased_group_is_reported_for_both_datasets(spark):
    def make_rows(town, n_positive, n_negative):
        return [(town, "yes")] * n_positive + [(town, "no")] * n_negative

    fair_df = frame(
        spark, "town STRING, y STRING", make_rows("a", 3, 2) + make_rows("b", 6, 4)
    )
    biased_df = frame(
        spark, "town STRING, y STRING", make_rows("a", 1, 4) + make_rows("b", 9, 1)
    )
    top_df = BiasAudit.of(
        TablePair.align(fair_df, biased_df), "y", ["town", "absent"]
    ).top_groups(1)
    assert collect_as_dict(top_df, "side", "ratio") == {"real": 1, "synthetic": 0.3}
    assert collect_as_dict(top_df, "group_key", "max_deviation") == {"town=a": 0.7}

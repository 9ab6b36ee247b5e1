"""Tests for disparate impact, checked against hand-computed values."""

import pytest

from cohortsmith.operators.fairness import BiasAudit, binarize_label, count_labels
from cohortsmith.operators.pair import TablePair
from tests.support import collect_as_dict, frame


def make_outcomes_df(spark, **groups):
    """Build a DataFrame from a ``(row count, "yes" count)`` tuple for each group."""
    rows = [
        (group, "yes" if i < n_positive else "no")
        for group, (n_rows, n_positive) in groups.items()
        for i in range(n_rows)
    ]
    return frame(spark, "g STRING, outcome STRING", rows)


def test_small_group_has_no_ratio_but_counts_toward_overall_rate(spark):
    real = make_outcomes_df(spark, a=(10, 8), b=(10, 4), c=(4, 3))
    pair = TablePair.align(real, make_outcomes_df(spark, a=(10, 7), b=(10, 5)))
    audit = BiasAudit.of(pair, "outcome", ["g"])
    assert collect_as_dict(audit.shifts(), "real_ratio", "synthetic_ratio") == {
        1.28: 1.1667,
        0.64: 0.8333,
    }
    assert audit.summary().collect() == [
        ("synthetic", "yes", "yes", 0.32, 0.1667, 47.91)
    ]


def test_binarize_label_breaks_ties_by_smallest_label(spark):
    labelled_df = binarize_label(make_outcomes_df(spark, a=(4, 2)), "outcome", ["g"])
    assert collect_as_dict(labelled_df, "outcome", "label_value") == {"no": 1, "yes": 0}


def test_sensitive_label_warns_and_missing_label_raises(spark):
    df = make_outcomes_df(spark, a=(1, 1))
    with pytest.warns(UserWarning, match="also a sensitive attribute"):
        count_labels(df, "g", ["g"], [])
    with pytest.raises(ValueError, match="absent"):
        binarize_label(df, "absent", ["g"])

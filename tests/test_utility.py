"""Tests for random forests trained on synthetic data and evaluated on a real holdout set."""

from functools import cache

import numpy as np
import pandas as pd
import pytest
from cohortsmith.plans import fairness_sql, privacy_sql, quality_sql, reports, utility
from tests.support import collect_as_dict, frame, connect_duckdb, read_pandas, to_pandas


def make_labeled_data(seed, size):
    rng = np.random.default_rng(seed)
    rows = pd.DataFrame(
        {"x": rng.normal(size=size), "group": rng.choice(["b", "c", None], size)}
    )
    return rows.assign(outcome=((rows.x > 0) | (rows.group == "c")).astype(int))


@pytest.fixture(scope="module")
def full_forests():
    """Cache the random forests across jobs, since each job would train identical models."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(utility, "_forests", cache(utility._forests))
        yield


@pytest.mark.usefixtures("full_forests")
def test_ml_utility_distinguishes_synthesis_models(spark, medium_dir):
    baseline = (
        read_pandas(medium_dir, "patients").gender.value_counts(normalize=True).max()
    )
    summary = to_pandas(utility.ml_utility_test(spark, medium_dir)).set_index("model")
    assert summary.trtr_accuracy.min() > baseline + 0.08
    assert summary.tstr_accuracy[["ctgan", "tvae"]].min() > baseline + 0.08
    assert summary.utility_gap.idxmax() == "gaussian"


@pytest.mark.usefixtures("full_forests")
def test_predictions_and_group_metrics_cover_holdout_set(spark, medium_dir):
    real = read_pandas(medium_dir, "patients")[["patient_id", "gender", "race"]].fillna(
        "Unknown"
    )
    rows = to_pandas(utility.holdout_predictions(spark, medium_dir)).merge(real)
    holdout = rows[rows.split == "test"].assign(
        right=lambda pdf: pdf.predicted == pdf.gender
    )
    assert len(rows) == 4 * len(real) and len(holdout) == 4 * -(-len(real) // 5)
    assert rows.actual.equals(rows.gender) and rows.predicted.count() == len(holdout)
    accuracy = holdout.groupby("dataset").right.mean().drop("synthetic:gaussian")
    assert accuracy.between(
        real.gender.value_counts(normalize=True).max() + 0.08, 0.9
    ).all()

    groups = to_pandas(utility.utility_by_group(spark, medium_dir)).set_index(
        ["dataset", "race"]
    )
    accuracy_by_race = holdout.groupby(["dataset", "race"]).right.mean()
    assert dict(groups.n_patients["real"]) == dict(real.race.value_counts())
    assert dict(groups.accuracy.dropna()) == pytest.approx(dict(accuracy_by_race))
    expected_gaps = accuracy_by_race.rsub(accuracy_by_race["real"], level="race")
    assert dict(groups.utility_gap.dropna()) == pytest.approx(dict(expected_gaps))


@pytest.mark.usefixtures("full_forests")
def test_leaderboard_matches_audit_metrics_and_ranks_by_quality(spark, medium_dir):
    def run_audit(query):
        return (
            connect_duckdb(medium_dir)
            .sql(query)
            .df()
            .set_index("model")
            .loc[leaderboard.index]
        )

    leaderboard = to_pandas(reports.model_leaderboard(spark, medium_dir)).set_index(
        "model"
    )
    accuracies = collect_as_dict(
        utility.ml_utility_test(spark, medium_dir), "model", "tstr_accuracy"
    )
    assert (
        leaderboard.quality_pct - 100 * run_audit(quality_sql.QUALITY_SCORES).overall
    ).abs().max() < 0.006
    assert leaderboard.privacy_risk.equals(
        run_audit(privacy_sql.COPY_RISK).privacy_risk
    )
    assert leaderboard.bias_reduction_pct.equals(
        run_audit(fairness_sql.BIAS_SCORES).bias_reduction_pct
    )
    assert dict(leaderboard.tstr_pct / 100) == pytest.approx(accuracies)
    assert list(leaderboard.sort_values("quality_pct", ascending=False).position) == [
        1,
        2,
        3,
    ]

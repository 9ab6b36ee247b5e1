"""Tests for Laplace noise: calibration, distribution and released output."""

import math

import numpy as np
import pandas as pd
import pytest

from cohortsmith.defaults import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from cohortsmith.operators.noise import LaplaceNoise, add_bounded_noise
from cohortsmith.plans import privacy
from tests.support import assert_laplace_noise, frame, read_pandas, to_pandas


def ranges(df, group_by, column):
    groups = df.groupby(group_by)[column]
    return (groups.transform("max") - groups.transform("min")).clip(lower=1)


def test_budget_is_split_across_columns(spark):
    df = frame(spark, "x DOUBLE, y INT", [(0, 10), (40, 10), (math.inf, None)])
    budget_df = LaplaceNoise.calibrate(df, ["x", "y"], epsilon=1).budget()
    assert budget_df.collect() == [("x", 40, 0.5, 1, 80), ("y", 1, 0.5, 1, 2)]


@pytest.mark.parametrize("epsilon", [0, -1, math.nan, math.inf])
def test_rejects_invalid_epsilon(spark, small_dir, epsilon):
    with pytest.raises(ValueError, match="epsilon"):
        privacy.noised_release(spark, small_dir, epsilon=epsilon)


def test_identical_rows_get_independent_unbiased_noise(spark):
    df = spark.range(40_000).selectExpr("id", "500 AS x", "0 AS y")
    bounds = {"x": (-1, 0), "y": (0, 1)}
    noised = to_pandas(
        add_bounded_noise(df, ["id"], bounds, 2, "fixed for the test", bounds)
    )
    assert noised[["x", "y"]].mean().abs().max() < 0.03
    assert np.allclose(noised[["x", "y"]].cov(), 2 * np.eye(2), atol=0.1)
    assert abs(noised.x.autocorr()) < 0.02


def test_noise_differs_across_releases_but_is_deterministic_within_one(spark):
    df = spark.range(50).selectExpr("id", "id AS x")
    mechanism = LaplaceNoise.calibrate(df, ["x"])
    first_df, second_df = (mechanism.apply(df, ["id"]) for _ in range(2))
    assert first_df.collect() == first_df.collect() != second_df.collect()


@pytest.mark.parametrize("secret", [None, "made up for the test"])
def test_noise_key_is_redacted_in_session_with_custom_regex(spark, capsys, secret):
    session = spark.newSession()
    config_key = "spark.sql.redaction.string.regex"
    session.conf.set(config_key, "private-[a-z]+")
    df = session.range(5).selectExpr("id", "id AS x", "'private-word' AS note")
    add_bounded_noise(df, ["id"], {"x": (0, 1)}, secret=secret).explain(extended=True)
    plan = capsys.readouterr().out
    assert "sha2" in plan and not any(
        text in plan for text in ("noise-key", "made up", "private-")
    )


def test_empty_column_list_leaves_data_unchanged(spark):
    df = frame(spark, "id INT, c STRING", [(1, "a")])
    mechanism = LaplaceNoise.calibrate(df, [])
    assert mechanism.apply(df, ["id"]).drop("epsilon").collect() == df.collect()
    assert mechanism.budget().isEmpty()


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_each_run_uses_its_own_epsilon_or_is_rejected(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    before = read_pandas(data_dir, "synthetic_patients").set_index("row_id")
    runs_df = spark.read.parquet(f"{data_dir}/synthesis_runs.parquet").where(
        "epsilon IS NOT NULL"
    )
    epsilon_by_run = {run.run_id: run.epsilon for run in runs_df.collect()}
    before["epsilon"] = [epsilon_by_run.get(run_id, 1.0) for run_id in before.run_id]
    accepted = before[(before.epsilon > 0) & np.isfinite(before.epsilon)].sort_index()

    noised_df = privacy.laplace_noise_by_run(spark, data_dir, output_dir=str(tmp_path))
    after = to_pandas(noised_df).set_index("row_id").sort_index()
    assert after.epsilon.equals(accepted.epsilon)
    for name in NUMERIC_COLUMNS:
        scale = 3 * ranges(accepted, "run_id", name) / accepted.epsilon
        assert_laplace_noise(accepted[name], after[name], scale)
    rejected_run_ids = pd.read_parquet(tmp_path / "refused_runs").run_id
    assert set(rejected_run_ids) == set(before.run_id) - set(accepted.run_id)


def test_noise_impact_matches_clipped_laplace_moments(spark, medium_dir):
    synthetic = read_pandas(medium_dir, "synthetic_patients")
    impacts = privacy.noise_impact(spark, medium_dir).collect()
    assert len(impacts) == 3 * len(NUMERIC_COLUMNS)
    for impact in impacts:
        x = synthetic[synthetic.model == impact.model][impact.column_name].dropna()
        b = 3 * (x.max() - x.min())
        assert impact[2:6] == pytest.approx((len(x), b, x.mean(), x.std()))
        expected_mean = (x.clip(lower=0) + b * np.exp(-x.abs() / b) / 2).mean()
        assert abs(impact.mean_after - expected_mean) < 4 * b / len(x) ** 0.5
        tail = b**2 * np.exp(-x.abs() / b)
        mean_square = (x**2 + 2 * b**2 - tail).where(x > 0, tail).mean()
        assert (
            abs(impact.std_after - (mean_square - expected_mean**2) ** 0.5)
            < 7 * b / len(x) ** 0.5
        )


def test_larger_epsilon_preserves_more_fidelity(spark, medium_dir):
    real = read_pandas(medium_dir, "patients")
    sweep = to_pandas(
        privacy.epsilon_sweep(spark, medium_dir, epsilons=[0.1, 10, 1000])
    )
    assert len(sweep) == 3 * len(NUMERIC_COLUMNS)
    for name, trials in sweep.sort_values("epsilon").groupby("column_name"):
        x = real[name].dropna()
        assert (
            trials.shape_score.is_monotonic_increasing
            and trials.fidelity.between(0, 1).all()
        )
        assert np.allclose(trials.noise_scale, 3 * (x.max() - x.min()) / trials.epsilon)
        for trial in trials.itertuples():
            tail = np.exp(-x.abs() / trial.noise_scale) / 2
            assert (
                abs(trial.zero_share - tail.where(x > 0, 1 - tail).mean())
                < 2 / len(x) ** 0.5
            )
            cdf_steps = np.append(x.quantile(np.linspace(0, 1, 500), "nearest"), 0)
            points = np.concatenate([cdf_steps, cdf_steps - 1e-6])[:, None]
            offsets = (points - x.to_numpy()) / trial.noise_scale
            noised_cdf = (
                0.5 + np.sign(offsets) * (1 - np.exp(-np.abs(offsets))) / 2
            ) * (points >= 0)
            expected_score = 1 - np.abs((noised_cdf - (offsets >= 0)).mean(1)).max()
            assert abs(trial.shape_score - expected_score) < 3 / len(x) ** 0.5

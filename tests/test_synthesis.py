"""End-to-end tests for the synthesis and audit jobs, using few training epochs."""

from dataclasses import replace
from functools import partial

import duckdb
import numpy as np
import pandas as pd
import pytest

from cohortsmith.cli import main
from cohortsmith.defaults import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, PATIENT_COLUMNS
from cohortsmith.operators.audit import AuditMethods, ReleasePlan
from cohortsmith.plans import fairness_sql, privacy_sql, quality_sql, reports
from tests import plain_audits
from tests.support import frame, read_pandas, to_pandas, tv_gap


@pytest.fixture(scope="module")
def store_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("generators"))


def list_report_names(output_dir):
    return {path.name for path in (output_dir / "reports").glob("[a-z]*")}


@pytest.mark.exhaustive
def test_cli_release_accepts_csv_without_age_column(spark, tmp_path):
    lines = (f"{'FM'[n % 2]},{'abc'[n % 3]},{n}.5\n" for n in range(300))
    (tmp_path / "export.csv").write_text(
        "Gender,Race,Healthcare_Expenses\n" + "".join(lines)
    )
    columns = ["gender", "race", "healthcare_expenses"]
    path_args = ["--input", f"{tmp_path}/export.csv", "--output", f"{tmp_path}/out"]
    main(
        ["release", *path_args, "--epochs", "2", "--rows", "50", "--columns", *columns],
        spark,
    )
    release_df = spark.read.csv(f"{tmp_path}/out/release-ctgan", header=True)
    assert (release_df.columns, release_df.count()) == (columns, 50)


def test_sampling_requests_are_served_by_all_three_generators(spark, small_dir):
    runs = read_pandas(small_dir, "synthesis_runs").fillna(
        {"epsilon": 1, "n_samples": 0}
    )
    valid_runs = runs[runs.epsilon > 0].set_index(["run_id", "model", "epsilon"])
    rows = to_pandas(reports.serve_sampling_requests(spark, small_dir, epochs=2))
    row_counts = rows.groupby(valid_runs.index.names).size()
    assert dict(row_counts) == dict(valid_runs.n_samples.replace(0, 1000))
    assert list(rows.columns[4:]) == list(PATIENT_COLUMNS) and rows.notna().all().all()


def test_samples_preserve_category_distributions_and_scale_noise_by_epsilon(
    spark, medium_dir
):
    rows = to_pandas(reports.serve_sampling_requests(spark, medium_dir, epochs=30))
    real = read_pandas(medium_dir, "patients")[list(CATEGORICAL_COLUMNS)].fillna(
        "Unknown"
    )
    assert (
        np.isfinite(rows[list(NUMERIC_COLUMNS)]).all().all()
        and (rows[list(NUMERIC_COLUMNS)] >= 0).all().all()
    )
    assert all(set(rows[col]) <= set(real[col]) for col in CATEGORICAL_COLUMNS)
    for _, sample in rows.groupby("model"):
        assert (
            np.mean([1 - tv_gap(sample[col], real[col]) for col in CATEGORICAL_COLUMNS])
            >= 0.7
        )
    assert 0.33 <= (rows.age[rows.epsilon <= 1] == 0).mean() <= 0.53
    assert 0.03 <= (rows.age[rows.epsilon >= 5] == 0).mean() <= 0.33


def audit_with_blanks(data_dir, kept, statement, unique=False):
    """Run a SQL audit in DuckDB with the patient columns not in ``kept`` masked.

    Masked columns are set to null. With ``unique``, those other than age get a distinct value
    per row instead, which makes their cardinality too high for grouping.
    """
    conn = duckdb.connect()
    for table in ("patients", "synthetic_patients"):
        rows = read_pandas(data_dir, table)
        filler = rows.index.astype(str) if unique else None
        for column in set(PATIENT_COLUMNS) - set(kept):
            rows[column] = (
                np.nan if column == "age" else pd.Series(filler, rows.index, "string")
            )
        conn.register(table, rows)
    return conn.sql(statement).df().set_index("model").sort_index()


def test_release_plan_audit_ignores_excluded_columns(spark, small_dir):
    audits = to_pandas(reports.audit_release_plans(spark, small_dir)).set_index(
        ["plan", "model"]
    )
    cases = [
        ("billing", privacy_sql.PROXIMITY_RISK, 2),
        ("no_origin", privacy_sql.COPY_RISK, 1),
    ]
    for plan_name, risk_sql, sensitive_column_count in cases:
        actual = audits.loc[plan_name].sort_index()
        run_audit = partial(
            audit_with_blanks, small_dir, reports.RELEASE_PLANS[plan_name].columns
        )
        assert actual.privacy_risk.equals(run_audit(risk_sql).privacy_risk)
        expected_bias = run_audit(fairness_sql.BIAS_SCORES, unique=True).iloc[:, -3:]
        assert actual[expected_bias.columns].equals(expected_bias)
        assert set(actual.sensitive_columns) == {sensitive_column_count}
    assert np.allclose(actual.quality, run_audit(quality_sql.MEAN_FIDELITY).overall)


def test_plan_without_label_or_numeric_columns_reports_remaining_metrics(
    spark, small_dir
):
    distance_methods = AuditMethods("js_quality", "nearest_record_novelty")
    plans = {
        "no_label": ReleasePlan(["race", "age"], distance_methods),
        "no_numbers": ReleasePlan(["gender", "race", "marital"], distance_methods),
        "billing": reports.RELEASE_PLANS["billing"],
    }
    real, synthetic = (
        read_pandas(small_dir, name) for name in ("patients", "synthetic_patients")
    )
    audits = reports.audit_release_plans(spark, small_dir, plans=plans).collect()
    assert len(audits) == 3 * len(plans)
    for row in audits:
        columns = list(plans[row.plan].columns)
        pair = real[columns], synthetic[synthetic.model == row.model][columns]
        quality_fn = (
            plain_audits.quality_report
            if row.plan == "billing"
            else plain_audits.js_quality
        )
        assert row.quality == pytest.approx(quality_fn(*pair), abs=1e-4)
        assert row.privacy_risk == pytest.approx(
            plain_audits.proximity_risk(*pair), abs=0.006
        )
        assert (row.status is None) == (row.plan == "no_numbers")
        scores = [
            plain_audits.bias_score(pdf, "gender", ["race", "gender"]) for pdf in pair
        ]
        assert [row.real_bias_score, row.synthetic_bias_score] == pytest.approx(
            scores, abs=1e-4
        )
        assert (row.bias_reduction_pct is None) == (row.plan == "no_label")

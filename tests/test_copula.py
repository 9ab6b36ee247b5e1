"""Tests that the Gaussian copula preserves marginals and dependence for any schema."""

from decimal import Decimal

import numpy as np
import pytest

from cohortsmith.defaults import PATIENT_COLUMNS
from cohortsmith.generators.copula import GaussianCopula
from tests.support import frame, ks_gap, to_pandas, tv_gap


def assert_similar_distribution(sample, real, numeric_columns):
    tolerance = 0.02 + 3 / len(sample) ** 0.5
    assert sorted(sample.sample_id) == list(range(1, len(real) + 1))
    for name in sample.columns[1:]:
        assert abs(sample[name].isna().mean() - real[name].isna().mean()) < tolerance
        values = sample[name].dropna()
        if name in numeric_columns:
            assert values.between(real[name].min(), real[name].max()).all()
            assert (
                values.equals(values.round(2))
                and ks_gap(values, real[name]) < tolerance
            )
        else:
            assert (
                set(values) <= set(real[name])
                and tv_gap(values, real[name]) < tolerance
            )
    corr_diff = sample[numeric_columns].corr("spearman") - real[numeric_columns].corr(
        "spearman"
    )
    assert corr_diff.abs().max().max() < 0.1


@pytest.mark.usefixtures("as_if_large")
def test_reloaded_model_with_edge_case_columns_samples_same_rows(spark, tmp_path):
    schema = "`a.b` DECIMAL(6, 1), flag BOOLEAN, same SHORT, none DOUBLE, blank STRING, name STRING"
    rows = [(Decimal(n) / 2, n > 150, 3, None, None, f"name {n}") for n in range(300)]
    real = frame(spark, schema, rows)
    model = GaussianCopula.fit(real)
    model.save(str(tmp_path))
    assert model.sample(0).isEmpty() and model.sample(0).dtypes[1:] == real.dtypes

    sample = to_pandas(model.sample(2000).orderBy("sample_id"))
    loaded_model = GaussianCopula.load(spark, str(tmp_path))
    assert sample.equals(to_pandas(loaded_model.sample(2000).orderBy("sample_id")))
    assert set(sample.same) == {3} and sample[["none", "blank"]].isna().all().all()
    assert sample.name.nunique() > 280
    assert np.corrcoef(sample["a.b"].astype(float), sample.flag)[0, 1] > 0.5


def test_sample_matches_source_decimal_places(spark):
    df = spark.range(1, 500).selectExpr(
        "round(sin(id), 7) AS x", "double(id || 'e-30') AS y"
    )
    sample = to_pandas(GaussianCopula.fit(df).sample(300))
    for name, decimals in (("x", 7), ("y", 30)):
        values = sample[name].tolist()
        assert all(round(x, decimals) == x for x in values)
        assert any(round(x, decimals - 1) != x for x in values)

"""Tests for per-site synthesis: settings validation and grouped copulas."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from cohortsmith import (
    GroupedCopulas,
    SiteSettings,
)
from cohortsmith.defaults import CATEGORICAL_COLUMNS, PATIENT_COLUMNS
from cohortsmith.operators.columns import infer_column_kinds
from cohortsmith.plans import reports
from tests.support import collect_as_dict, frame, ks_gap, to_pandas, tv_gap


def report(output_dir, name, key="file_path"):
    return pd.read_parquet(f"{output_dir}/reports/{name}").set_index(key)


@pytest.mark.parametrize("unusable", [{"epsilon": 0}, {"train_fraction": 1}])
def test_rejects_invalid_settings(unusable):
    with pytest.raises(ValueError):
        SiteSettings(**unusable)


def test_sharded_copulas_preserve_per_group_marginals_and_correlations(spark):
    rng = np.random.default_rng(0)
    real = pd.DataFrame({"id": range(9000), "g": ["hot", "hot", None] * 3000})
    real["x"] = rng.lognormal(size=9000).round(2)
    real["y"] = np.where(real.g.isna(), -1, 1) * np.log(real.x) + rng.normal(
        0, 0.4, 9000
    )
    real["c"] = np.where(real.x > 2, "high", real.g.fillna("other"))
    real_df = spark.createDataFrame(real)
    kinds = infer_column_kinds(real_df, ["id", "g"])
    sample_sizes = [("hot", 5001), (None, 4000)]

    def fit_and_sample(df):
        copulas = GroupedCopulas.fit(df, kinds, "g", ["id"], shard_rows=1000)
        assert (
            max(collect_as_dict(copulas.parameters, "shard", "n_rows").values()) < 1200
        )
        sample_df = copulas.sample(
            frame(spark, "g STRING, n_samples BIGINT", sample_sizes)
        )
        return to_pandas(sample_df.orderBy("g", "sample_id")).fillna({"g": "none"})

    synthetic = fit_and_sample(real_df)
    real = real.fillna({"g": "none"})
    assert synthetic.equals(
        fit_and_sample(real_df.repartition(5))
    ) and synthetic.x.equals(synthetic.x.round(2))
    for (group, sample), (_, size) in zip(synthetic.groupby("g"), sample_sizes):
        source = real[real.g == group]
        assert list(sample.sample_id) == list(range(1, size + 1))
        assert ks_gap(sample.x, source.x) < 0.04 and tv_gap(sample.c, source.c) < 0.03
        rank_correlations = [df.x.rank().corr(df.y.rank()) for df in (sample, source)]
        assert rank_correlations[0] == pytest.approx(rank_correlations[1], abs=0.03)

"""Tests for synthesizing a catalog of unrelated tables."""

from dataclasses import replace

import numpy as np
import pytest

from cohortsmith import catalog, synthesize_catalog
from cohortsmith.operators.distributions import compute_value_ranges
from cohortsmith.operators.noise import LaplaceNoise
from tests.support import frame, to_pandas


def test_empty_catalog_returns_empty_reports(spark):
    assert [report.count() for report in synthesize_catalog(spark, {})] == [0, 0, 0]


def test_value_ranges_skip_scan_without_columns(spark):
    unreadable_df = spark.range(3).selectExpr(
        "IF(id < 0, 'a', raise_error('was read')) AS model"
    )
    assert compute_value_ranges(unreadable_df, [], ["model"]).collect() == []


@pytest.mark.parametrize("model", ["a", None])
def test_single_group_noise_avoids_join_and_drops_other_groups(spark, capsys, model):
    df = frame(
        spark, "id INT, model STRING, x DOUBLE", [(1, model, 1.0), (2, "b", 2.0)]
    )
    mechanism = LaplaceNoise.calibrate(df.where("id = 1"), ["x"], 2, ["model"])
    noised_df = mechanism.apply(df, ["id"], signed=["x"])
    noised_df.explain()
    assert "Join" not in capsys.readouterr().out
    [row] = noised_df.collect()
    assert (row.id, row.model, row.epsilon) == (1, model, 2) and row.x not in (1, None)

"""Tests for publishing releases and safely overwriting previous output."""

import csv
from math import inf, nan
from pathlib import Path

import pytest
from cohortsmith.defaults import CATEGORICAL_COLUMNS
from cohortsmith.plans import files
from cohortsmith.sources import publishing
from cohortsmith.sources.publishing import DatasetPublisher
from cohortsmith.sources.tables import read_table
from cohortsmith.storage import load_table, replacing, save_table
from tests.support import frame, to_pandas


def test_failed_write_preserves_previous_output(spark, tmp_path):
    path = f"{tmp_path}/table"
    assert load_table(spark, path) is None
    save_table(spark.range(3), path)
    with pytest.raises(InterruptedError), replacing(spark, path) as staging_path:
        spark.range(9).write.parquet(staging_path)
        raise InterruptedError
    assert load_table(spark, path).count() == 3


def test_publish_is_order_independent_and_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(publishing, "MODELS_AT_ONCE", 1)
    runs_df = read_table(spark, odd_dir, "synthesis_runs").where(
        "model IN ('ctgan', 'tvae')"
    )
    synthetic_df = read_table(spark, odd_dir, "synthetic_patients")
    publisher = DatasetPublisher(spark, str(tmp_path))
    assert publisher.read().isEmpty()
    assert publisher.publish(runs_df.where("run_id IN (0, 3)"), synthetic_df) == [
        "ctgan",
        "tvae",
    ]
    assert publisher.publish(runs_df.where("run_id NOT IN (0, 3)"), synthetic_df) == [
        "ctgan"
    ]
    assert publisher.publish(runs_df, synthetic_df) == []
    published_counts_df = publisher.read().groupBy("model", "run_id").count()
    assert sorted(published_counts_df.collect()) == [("ctgan", 1, 12), ("tvae", 3, 42)]

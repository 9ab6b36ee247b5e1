"""Tests for physical query plans: pushdown, shuffles and broadcasts."""

import pytest

from cohortsmith import storage
from cohortsmith.operators.grouping import (
    join_skewed,
    broadcast_if_small,
    checkpoint_and_measure,
)
from cohortsmith.plans import (
    exploration,
    fairness,
    files,
    preparation,
    privacy,
    quality,
)


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(job):
        job(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_range_filter_is_pushed_down(plan_of):
    assert "GreaterThanOrEqual(age,65.0)" in plan_of(exploration.filter_range)


def test_numeric_scores_prune_categorical_columns(plan_of):
    assert "condition_1" not in plan_of(quality.correlation_similarity)


def test_exports_are_parsed_once_in_jvm(plan_of):
    plan = plan_of(files.csv_infer_types)
    assert "Python" not in plan and plan.count("split(record#") == 1


@pytest.mark.parametrize(
    "job",
    [
        preparation.clean_patients,
        preparation.train_test_split,
        preparation.feature_table,
        exploration.filter_values,
        fairness.binarize_label,
        privacy.laplace_noise_by_run,
    ],
)
def test_row_level_jobs_avoid_shuffles_cross_joins_and_python_udfs(plan_of, job):
    plan = plan_of(job).replace("BroadcastExchange", "")
    assert not any(
        node in plan for node in ("Exchange", "Cartesian", "NestedLoop", "Python")
    )


def test_noise_key_is_redacted_from_plans(plan_of):
    plan = plan_of(privacy.laplace_noise_by_run)
    assert "sha2" in plan and "noise-key" not in plan


def test_broadcasts_only_tables_measured_as_small(spark, capsys):
    for n_rows, is_broadcast in ((1_000, True), (1_000_000, False)):
        lookup_df = broadcast_if_small(
            spark.range(n_rows).selectExpr("id", "xxhash64(id) AS fact")
        )
        spark.range(10**9).join(lookup_df, "id").explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_large_table_with_highly_compressed_source_is_not_broadcast(spark, capsys):
    source_df = storage.materialize(spark.range(400_000))
    lookup = checkpoint_and_measure(source_df.selectExpr("id", "xxhash64(id) AS fact"))
    join_skewed(source_df, lookup, ["id"]).explain()
    assert not lookup.is_small and "Broadcast" not in capsys.readouterr().out


@pytest.mark.usefixtures("as_if_large")
def test_skewed_join_key_is_salted(spark, capsys):
    skewed_df = spark.range(0, 400, 1, 8).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS key"
    )
    joined_df = join_skewed(
        skewed_df,
        checkpoint_and_measure(spark.range(400).selectExpr("id key", "-id fact")),
        ["key"],
    )
    assert sorted(joined_df.collect()) == [
        (i, i % 2 * i, -(i % 2) * i) for i in range(400)
    ]
    joined_df.explain()
    assert "_salt" in capsys.readouterr().out


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert storage.get_shared_dir(spark) == checkpoint_dir
    assert all(
        checkpoint_dir in path
        for path in storage.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(spark)

"""ML utility jobs that compare classifiers trained on synthetic data and on real data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortsmith.defaults import LABEL_COLUMN
from cohortsmith.operators import utility
from cohortsmith.operators.utility import UtilityTest
from cohortsmith.plans.inputs import load_patient_pair, load_scored_decisions


def ml_utility_test(
    spark: SparkSession, data_dir: str, *, label: str = LABEL_COLUMN
) -> DataFrame:
    """Compare a random forest trained on each model's rows with one trained on real patients."""
    return _forests(spark, data_dir, label).summary()


def holdout_predictions(
    spark: SparkSession, data_dir: str, *, label: str = LABEL_COLUMN
) -> DataFrame:
    """Return each random forest's prediction for every patient in the holdout set."""
    return _forests(spark, data_dir, label).per_row()


def utility_by_group(
    spark: SparkSession,
    data_dir: str,
    *,
    label: str = LABEL_COLUMN,
    attribute: str = "race",
) -> DataFrame:
    """Compute the accuracy lost by training on synthetic data, per demographic group."""
    group_metrics_df = _forests(spark, data_dir, label).per_group(attribute)
    return group_metrics_df.withColumnRenamed("n_rows", "n_patients")


def utility_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's utility gap from the scores of externally trained classifiers."""
    gaps_df = utility.utility_gap(load_scored_decisions(spark, data_dir), "trained_on")
    return gaps_df.withColumnRenamed("trained_on", "model")


def _forests(spark: SparkSession, data_dir: str, label: str) -> UtilityTest:
    return UtilityTest.run(load_patient_pair(spark, data_dir), ["patient_id"], label)

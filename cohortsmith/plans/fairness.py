"""Jobs that audit real data, synthetic data and classifiers for demographic bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortsmith.defaults import LABEL_COLUMN, SENSITIVE_COLUMNS
from cohortsmith.operators import confusion, fairness
from cohortsmith.operators.fairness import BiasAudit
from cohortsmith.plans.inputs import (
    ID_COLUMNS,
    load_patient_pair,
    load_scored_decisions,
)
from cohortsmith.sources.tables import read_table
from cohortsmith.storage import new_scratch_path, save_table

_DATASET_KEYS = ["side", "model"]
_CLASSIFIER_KEYS = ["trained_on"]


def bias_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    label: str = LABEL_COLUMN,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare each model's bias score with the real data's, and write ``biased_groups``."""
    audit = BiasAudit.of(load_patient_pair(spark, data_dir), label, SENSITIVE_COLUMNS)
    save_table(
        audit.top_groups(),
        f"{output_dir or new_scratch_path(spark, 'bias')}/biased_groups",
    )
    return audit.summary()


def binarize_label(
    spark: SparkSession, data_dir: str, *, label: str = LABEL_COLUMN
) -> DataFrame:
    """Put a yes-or-no label beside the sensitive attributes of every real and synthetic row."""
    pair = load_patient_pair(spark, data_dir)
    labelled_df = fairness.binarize_label(
        pair.stacked(ID_COLUMNS), label, SENSITIVE_COLUMNS, _DATASET_KEYS
    )
    selected_df = labelled_df.select(
        *_DATASET_KEYS, "source_id", *SENSITIVE_COLUMNS, "positive_class", "label_value"
    )
    return pair.label_datasets(selected_df)


def disparate_impact(
    spark: SparkSession, data_dir: str, *, label: str = LABEL_COLUMN
) -> DataFrame:
    """Compute each group's positive rate relative to the overall rate, for every dataset."""
    pair = load_patient_pair(spark, data_dir)
    counts = fairness.count_labels(
        pair.stacked(), label, SENSITIVE_COLUMNS, _DATASET_KEYS
    )
    ratios = fairness.compute_impact_ratios(counts, SENSITIVE_COLUMNS, _DATASET_KEYS)
    return pair.label_datasets(ratios.drop("positive_class"))


def disparate_impact_shift(
    spark: SparkSession, data_dir: str, *, label: str = "marital", positive: str = "M"
) -> DataFrame:
    """Measure how each model shifts every group's impact ratio for a fixed positive class."""
    return BiasAudit.of(
        load_patient_pair(spark, data_dir), label, SENSITIVE_COLUMNS, positive
    ).shifts()


def top_biased_groups(
    spark: SparkSession, data_dir: str, *, label: str = LABEL_COLUMN, count: int = 12
) -> DataFrame:
    """List, per model, the groups furthest from parity in either the real or the synthetic data."""
    return BiasAudit.of(
        load_patient_pair(spark, data_dir), label, SENSITIVE_COLUMNS
    ).top_groups(count)


def bias_score_by_run(
    spark: SparkSession, data_dir: str, *, label: str = LABEL_COLUMN
) -> DataFrame:
    """Compute the bias score of every sampling run, to show how it varies between samples."""
    synthetic_df = read_table(spark, data_dir, "synthetic_patients")
    return fairness.compute_bias_scores(
        synthetic_df, label, SENSITIVE_COLUMNS, ["run_id"]
    )


def group_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's confusion matrix and error rates for every demographic group."""
    predictions_df = load_scored_decisions(spark, data_dir, "patient_id")
    patients_df = read_table(spark, data_dir, "patients")
    return confusion.compute_group_confusion(
        predictions_df, patients_df, "patient_id", SENSITIVE_COLUMNS, _CLASSIFIER_KEYS
    )


def group_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every group's error rates with those of the attribute's largest group."""
    return confusion.compute_group_disparity(
        group_confusion(spark, data_dir), _CLASSIFIER_KEYS
    )

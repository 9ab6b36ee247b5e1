"""Jobs that score the statistical fidelity of synthetic data against the real data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortsmith.operators import audit, quality, shapes, trends
from cohortsmith.operators.frequencies import CategoryFrequencies
from cohortsmith.plans.inputs import load_patient_pair
from cohortsmith.session import run_concurrently
from cohortsmith.storage import checkpoint, new_scratch_path, save_table


def quality_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Score each model's column shapes and column pair trends, and write the ``fidelity`` table."""
    pair, output_dir = load_patient_pair(
        spark, data_dir
    ), output_dir or new_scratch_path(spark, "quality")
    quality_audit = quality.QualityAudit.of(pair)
    report_df, _ = run_concurrently(
        spark,
        lambda: checkpoint(quality_audit.report()),
        lambda: save_table(quality_audit.fidelity(), f"{output_dir}/fidelity"),
    )
    return report_df


def js_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon distance between real and synthetic numeric column histograms."""
    return quality.js_numeric(load_patient_pair(spark, data_dir))


def js_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon distance between real and synthetic category frequencies."""
    return CategoryFrequencies.of(load_patient_pair(spark, data_dir)).js_distance()


def fidelity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's columns by fidelity and flag those that fail the quality thresholds."""
    return quality.fidelity_ranking(load_patient_pair(spark, data_dir))


def js_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model by its mean per-column fidelity, using marginal distributions only."""
    return quality.js_quality(load_patient_pair(spark, data_dir))


def ks_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov (KS) complement of each numeric column."""
    return shapes.ks_complement(load_patient_pair(spark, data_dir))


def ks_complement_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the KS complement of each numeric column in a single pass."""
    return shapes.ks_complement_approx(load_patient_pair(spark, data_dir))


def tv_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total variation complement of each categorical column.

    Also counts the categories that appear only in the real data or only in the synthetic data.
    """
    return (
        CategoryFrequencies.of(load_patient_pair(spark, data_dir))
        .tv_complement()
        .drop("n_values")
    )


def correlation_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each model preserves the correlation of every pair of numeric columns."""
    return trends.correlation_similarity(load_patient_pair(spark, data_dir))


def contingency_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model's joint distributions for column pairs that include a categorical column."""
    return trends.contingency_similarity(load_patient_pair(spark, data_dir))


def column_shapes_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the column shapes of each sampling run to detect mode collapse or broken runs."""
    return audit.summarize_shape_scores(load_patient_pair(spark, data_dir, "run_id"))


def subgroup_audit(
    spark: SparkSession, data_dir: str, *, attribute: str = "race"
) -> DataFrame:
    """Check whether small demographic groups have lower fidelity or more copies than large ones."""
    return audit.audit_subgroups(
        load_patient_pair(spark, data_dir), ["row_id"], attribute
    )

"""Streaming jobs that process all available data in a table and return the up-to-date result.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortsmith.defaults import EPSILON
from cohortsmith.sources.tables import read_stream, read_table
from cohortsmith.storage import new_scratch_path
from cohortsmith.streaming.intake import CopyQuarantine, ExportUpsert, NoisedRelease
from cohortsmith.streaming.monitors import (
    DailyConfusionMonitor,
    DailyFidelityMonitor,
    DisparateImpactMonitor,
    LossMonitor,
)


def stream_export_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert exports into a patient table, replacing each site's earlier export with its latest."""
    job = ExportUpsert(output_dir or new_scratch_path(spark, "export-upsert"))
    job.start(read_stream(spark, data_dir, "patient_files")).awaitTermination()
    return job.read(spark)


def stream_noised_release(
    spark: SparkSession,
    data_dir: str,
    *,
    epsilon: float = EPSILON,
    output_dir: str | None = None,
) -> DataFrame:
    """Release each incoming synthetic row exactly once, with noise scaled to declared bounds."""
    job = NoisedRelease(
        output_dir or new_scratch_path(spark, "noised-release"), epsilon
    )
    job.start(read_stream(spark, data_dir, "synthetic_patients")).awaitTermination()
    return job.read(spark)


def stream_copy_screen(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Match incoming synthetic rows against the real patients and quarantine the copies."""
    job = CopyQuarantine(output_dir or new_scratch_path(spark, "copy-screen"))
    synthetic_stream = read_stream(spark, data_dir, "synthetic_patients")
    job.start(
        synthetic_stream, read_table(spark, data_dir, "patients")
    ).awaitTermination()
    return job.read(spark).select("row_id", "run_id", "model", "is_copy")


def stream_daily_fidelity(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Track the daily fidelity of each model's incoming rows to the real category frequencies."""
    job = DailyFidelityMonitor(output_dir or new_scratch_path(spark, "daily-fidelity"))
    synthetic_stream = read_stream(spark, data_dir, "synthetic_patients")
    job.start(
        synthetic_stream, read_table(spark, data_dir, "patients")
    ).awaitTermination()
    return job.read(spark)


def stream_disparate_impact(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each model's disparate impact ratios as its rows arrive."""
    job = DisparateImpactMonitor(
        output_dir or new_scratch_path(spark, "impact-monitor")
    )
    job.start(read_stream(spark, data_dir, "synthetic_patients")).awaitTermination()
    return job.read(spark)


def stream_daily_confusion(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Monitor each classifier's daily error rates by race, handling duplicate and late scores."""
    job = DailyConfusionMonitor(
        output_dir or new_scratch_path(spark, "daily-confusion")
    )
    scores_stream = read_stream(spark, data_dir, "patient_scores")
    job.start(scores_stream, read_table(spark, data_dir, "patients")).awaitTermination()
    return job.read(spark)


def stream_loss_monitor(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Track each training run's progress and smoothed loss from the stream of training logs."""
    job = LossMonitor(output_dir or new_scratch_path(spark, "loss-monitor"))
    job.start(read_stream(spark, data_dir, "training_losses")).awaitTermination()
    return job.read(spark)

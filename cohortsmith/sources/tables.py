"""Schemas and batch and streaming readers for the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FILES_PER_BATCH = 1000

_NON_AGE_COLUMNS_DDL = (
    "gender STRING, race STRING, ethnicity STRING, marital STRING, "
    "healthcare_expenses DOUBLE, healthcare_coverage DOUBLE, condition_1 STRING, "
    "condition_2 STRING, condition_3 STRING, condition_4 STRING, condition_5 STRING"
)
RELEASE_SCHEMA = f"age DOUBLE, {_NON_AGE_COLUMNS_DDL}"

SCHEMAS = {
    "patient_files": "file_id BIGINT, file_path STRING, exported_at TIMESTAMP_NTZ, csv_text STRING",
    "patients": f"patient_id BIGINT, age BIGINT, {_NON_AGE_COLUMNS_DDL}, city STRING, deceased BOOLEAN",
    "synthetic_patients": (
        f"row_id BIGINT, run_id BIGINT, model STRING, sampled_at TIMESTAMP_NTZ, {RELEASE_SCHEMA}"
    ),
    "synthesis_runs": (
        "run_id BIGINT, model STRING, started_at TIMESTAMP_NTZ, n_samples BIGINT, "
        "epsilon DOUBLE, force_retrain BOOLEAN"
    ),
    "training_losses": (
        "run_id BIGINT, epoch INT, logged_at TIMESTAMP_NTZ, loss DOUBLE, critic_loss DOUBLE"
    ),
    "patient_scores": (
        "score_id BIGINT, patient_id BIGINT, trained_on STRING, scored_at TIMESTAMP_NTZ, "
        "score DOUBLE, label_value INT"
    ),
    "training_members": "patient_id BIGINT, model STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a file stream, including files added later."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The braces make the path a glob; otherwise the file source rejects a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")

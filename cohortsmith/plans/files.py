"""Jobs that read raw CSV exports and write CSV releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortsmith.defaults import CATEGORICAL_COLUMNS, PATIENT_COLUMNS
from cohortsmith.functions.sql import aggregate
from cohortsmith.plans.inputs import load_exports, synthetic_rows
from cohortsmith.session import repartition_small_input
from cohortsmith.sources import cohort
from cohortsmith.sources.csv_files import read_release, write_release
from cohortsmith.sources.mock import mock_patients
from cohortsmith.sources.publishing import DatasetPublisher
from cohortsmith.sources.tables import RELEASE_SCHEMA, read_table
from cohortsmith.storage import new_scratch_path


def csv_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Read exports with differing headers into one typed patient table.

    Invalid files and overlong records are written to the ``quarantine`` table with a reason.
    """
    output_dir = output_dir or new_scratch_path(spark, "scan")
    exports = load_exports(spark, data_dir, csv_path)
    return exports.load(f"{output_dir}/quarantine", keep=["file_id"])


def csv_column_mapping(
    spark: SparkSession, data_dir: str, *, csv_path: str | None = None
) -> DataFrame:
    """Return the mapping from each export's header fields to patient columns."""
    return load_exports(spark, data_dir, csv_path).column_mapping()


def csv_infer_types(
    spark: SparkSession, data_dir: str, *, csv_path: str | None = None
) -> DataFrame:
    """Infer the type of every column of every export from all of its values."""
    return load_exports(spark, data_dir, csv_path).column_types()


def csv_file_check(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate every export before loading, and write rejected input to ``quarantine``."""
    exports = load_exports(spark, data_dir, csv_path)
    return exports.file_check(
        f"{output_dir or new_scratch_path(spark, 'check')}/quarantine"
    )


def load_cohort(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Read the exports into a cleaned cohort with an exact 80/20 train/test split."""
    exports = load_exports(spark, data_dir, csv_path)
    return cohort.load_cohort(spark, exports, output_dir).full.drop("record_no")


def mock_cohort(
    spark: SparkSession, data_dir: str, *, rows: int | None = None
) -> DataFrame:
    """Generate seeded mock patients, by default as many as there are in the real table."""
    n_rows = read_table(spark, data_dir, "patients").count() if rows is None else rows
    return mock_patients(spark, n_rows)


def export_synthetic(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all synthetic rows to ``export`` as CSV with headers, and return the data read back."""
    path = f"{output_dir or new_scratch_path(spark, 'export')}/export"
    write_release(repartition_small_input(synthetic_rows(spark, data_dir)), path)
    return read_release(spark, path, RELEASE_SCHEMA)


def export_by_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write one compressed CSV dataset per model, and return control totals from the files."""
    path = f"{output_dir or new_scratch_path(spark, 'export')}/export"
    write_release(
        repartition_small_input(synthetic_rows(spark, data_dir, "model")),
        path,
        "model",
        compress=True,
    )
    return aggregate(
        read_release(spark, path, RELEASE_SCHEMA, "model"),
        ["model"],
        n_rows="count(*)",
        missing_cells=f"sum({' + '.join(f'int({name} IS NULL)' for name in PATIENT_COLUMNS)})",
        text_chars=f"sum(length(concat_ws('', {', '.join(CATEGORICAL_COLUMNS)})))",
        mean_age="avg(age)",
        mean_expenses="avg(healthcare_expenses)",
        mean_coverage="avg(healthcare_coverage)",
    )


def publish_latest_runs(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish each model's latest non-empty run, and return all published rows."""
    publisher = DatasetPublisher(
        spark, f"{output_dir or new_scratch_path(spark, 'shelf')}/published"
    )
    runs = read_table(spark, data_dir, "synthesis_runs")
    publisher.publish(runs, synthetic_rows(spark, data_dir, "run_id"))
    return publisher.read()

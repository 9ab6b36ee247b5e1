"""Jobs that filter, profile and compare the real and synthetic tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortsmith.defaults import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, PATIENT_COLUMNS
from cohortsmith.operators import distributions, filters, profiling
from cohortsmith.operators.columns import nullify_non_finite
from cohortsmith.operators.frequencies import CategoryFrequencies
from cohortsmith.plans.inputs import ID_COLUMNS, load_patient_pair, synthetic_rows
from cohortsmith.sources.tables import read_table
from cohortsmith.storage import materialize

_DATASET_KEYS = ["dataset"]


def search_rows(
    spark: SparkSession, data_dir: str, *, pattern: str = " ^chronic|type [12]|ödren "
) -> DataFrame:
    """Return the synthetic rows in which any column matches a case-insensitive regex."""
    synthetic_df = synthetic_rows(spark, data_dir, "row_id", "model")
    return filters.search_rows(synthetic_df, pattern, PATIENT_COLUMNS)


def filter_range(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "age",
    lo: float | None = 65,
    hi: float | None = None,
) -> DataFrame:
    """Return the synthetic rows where a numeric column lies in an inclusive range."""
    filtered_df = filters.filter_range(
        read_table(spark, data_dir, "synthetic_patients"), column, lo, hi
    )
    return nullify_non_finite(
        filtered_df.selectExpr("row_id", "model", *PATIENT_COLUMNS), NUMERIC_COLUMNS
    )


def filter_values(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "race",
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Filter synthetic rows to the given categories, by default each model's first five."""
    synthetic_df = synthetic_rows(spark, data_dir, "row_id", "model")
    return filters.filter_values(synthetic_df, column, values, ["model"])


def explore_filtered(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = "chronic",
    number: str = "age",
    lo: float | None = 40,
    hi: float | None = 80,
    category: str = "race",
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Profile each model's rows after filtering by numeric range, category regex and value list."""
    synthetic_df = synthetic_rows(spark, data_dir, "model")
    in_range_df = filters.filter_range(synthetic_df, number, lo, hi)
    matched_df = materialize(
        filters.search_rows(in_range_df, pattern, CATEGORICAL_COLUMNS)
    )
    filtered_df = filters.filter_values(matched_df, category, values, ["model"])
    return profiling.describe_subset(synthetic_df, filtered_df, ["model"])


def preview_rows(spark: SparkSession, data_dir: str, *, rows: int = 5) -> DataFrame:
    """Return the first rows, ordered by ID, of the real table and of each model's table."""
    datasets = load_patient_pair(spark, data_dir).datasets(ID_COLUMNS)
    return filters.preview(datasets, ["source_id"], _DATASET_KEYS, rows)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts, column types and missing cells for the real table and each model."""
    real_df = _read_patients(spark, data_dir).selectExpr("'real' AS dataset", "*")
    synthetic_df = synthetic_rows(
        spark, data_dir, "concat('synthetic:', model) AS dataset"
    )
    summaries = [
        profiling.summarize_table(df, _DATASET_KEYS) for df in (real_df, synthetic_df)
    ]
    return summaries[0].union(summaries[1])


def describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the real table with exact statistics."""
    return profiling.describe(_read_patients(spark, data_dir))


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the real table and each model in one pass, with approximate quartiles and counts."""
    pair = load_patient_pair(spark, data_dir)
    return pair.label_datasets(
        profiling.describe_approx(pair.stacked(), ["side", "model"])
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted distinct values of every string column, for use as filter options."""
    patients_df = _read_patients(spark, data_dir)
    string_columns = [
        name for name, data_type in patients_df.dtypes if data_type == "string"
    ]
    return profiling.list_distinct_values(patients_df, string_columns)


def detect_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the kind, null rate, bounds and decimal places of each column in the real table."""
    return profiling.detect_metadata(_read_patients(spark, data_dir))


def compare_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare column types and exact statistics between the real table and each model."""
    synthetic_df = read_table(spark, data_dir, "synthetic_patients")
    return profiling.compare_describe(
        _read_patients(spark, data_dir), synthetic_df, "model"
    )


def compare_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 20
) -> DataFrame:
    """Count real and synthetic values in equal-width bins over each numeric column's real range."""
    return distributions.compare_histogram(load_patient_pair(spark, data_dir), bins)


def density_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 30
) -> DataFrame:
    """Compute a density histogram per dataset and numeric column, over that dataset's range."""
    pair = load_patient_pair(spark, data_dir)
    histograms = distributions.density_histogram(
        pair.stacked(), NUMERIC_COLUMNS, ["side", "model"], bins
    )
    return pair.label_datasets(histograms)


def kernel_density(
    spark: SparkSession, data_dir: str, *, points: int = 200
) -> DataFrame:
    """Compute a kernel density estimate per numeric column for the real table and each model."""
    pair = load_patient_pair(spark, data_dir)
    curves = distributions.kernel_density(
        pair.stacked(), NUMERIC_COLUMNS, ["side", "model"], points
    )
    return pair.label_datasets(curves)


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of every category in the real table and in each model's rows."""
    return CategoryFrequencies.of(load_patient_pair(spark, data_dir)).shares()


def top_categories(spark: SparkSession, data_dir: str, *, count: int = 15) -> DataFrame:
    """Return each column's most frequent real categories with their share in each model's rows."""
    return CategoryFrequencies.of(load_patient_pair(spark, data_dir)).commonest(count)


def _read_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patients").drop("patient_id")

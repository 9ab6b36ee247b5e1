"""Jobs that select, clean, encode and split the patient tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortsmith.defaults import (
    CONDITION_COLUMNS,
    CORE_COLUMNS,
    LABEL_COLUMN,
    NUMERIC_COLUMNS,
    SEED,
)
from cohortsmith.operators import cleaning, columns, features, splitting
from cohortsmith.plans.inputs import ID_COLUMNS, load_patient_pair
from cohortsmith.sources.tables import read_table

_KEY_COLUMNS = ["patient_id"]


def select_patient_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the patient table's column names and select the ID, core and condition columns."""
    patients_df = columns.normalize_names(read_table(spark, data_dir, "patients"))
    base_columns = [name.upper() for name in (*_KEY_COLUMNS, *CORE_COLUMNS)]
    return columns.select_by_pattern(
        patients_df, base_columns, [name.upper() for name in CONDITION_COLUMNS]
    )


def select_by_kind(
    spark: SparkSession, data_dir: str, *, kind: str = columns.NUMERICAL
) -> DataFrame:
    """Select the patient ID and either the numeric or the categorical columns."""
    return columns.select_by_kind(
        read_table(spark, data_dir, "patients"), kind, _KEY_COLUMNS
    )


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric columns with the median and strings with a constant; drop incomplete rows."""
    return cleaning.clean(read_table(spark, data_dir, "patients"), ignore=_KEY_COLUMNS)


def complete_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop patients with any missing value, for studies that do not allow imputation."""
    return cleaning.drop_incomplete(read_table(spark, data_dir, "patients"))


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the synthetic rows with approximate per-model medians."""
    synthetic_df = read_table(spark, data_dir, "synthetic_patients").select(
        "row_id", "model", *NUMERIC_COLUMNS
    )
    return cleaning.impute_median_approx(synthetic_df, NUMERIC_COLUMNS, ["model"])


def align_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the real and synthetic rows on their common columns."""
    return load_patient_pair(spark, data_dir).stacked(ID_COLUMNS)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each category an integer code shared by the real and synthetic tables."""
    return features.category_codes(load_patient_pair(spark, data_dir))


def feature_table(
    spark: SparkSession, data_dir: str, *, label: str = LABEL_COLUMN
) -> DataFrame:
    """Build an encoded label and a feature vector for each real and synthetic patient."""
    return features.feature_table(load_patient_pair(spark, data_dir), label, ID_COLUMNS)


def train_test_split(
    spark: SparkSession, data_dir: str, *, train_share: float = 0.8, seed: int = SEED
) -> DataFrame:
    """Split the patients into reproducible random train and test sets of exact size."""
    patients_df = read_table(spark, data_dir, "patients").select(*_KEY_COLUMNS)
    return splitting.train_test_split(patients_df, _KEY_COLUMNS, train_share, seed)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    label: str = LABEL_COLUMN,
    test_share: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Hold out an exact fraction of the patients, stratified by ``label``."""
    patients_df = read_table(spark, data_dir, "patients").select(*_KEY_COLUMNS, label)
    return splitting.stratified_split(
        patients_df, _KEY_COLUMNS, label, test_share, seed
    )

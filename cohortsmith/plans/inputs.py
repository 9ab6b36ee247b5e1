"""Input loaders shared by most jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortsmith.defaults import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, PATIENT_COLUMNS
from cohortsmith.operators.cleaning import impute_constant, impute_median
from cohortsmith.operators.columns import nullify_non_finite
from cohortsmith.operators.confusion import binarize_scores
from cohortsmith.operators.pair import TablePair
from cohortsmith.sources.exports import Exports
from cohortsmith.sources.tables import read_table
from cohortsmith.storage import materialize

ID_COLUMNS = ("patient_id", "row_id")


def load_real_rows(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load ``extra_columns`` and the twelve patient columns from ``patients``, without cleaning."""
    return read_table(spark, data_dir, "patients").selectExpr(
        *extra_columns, *PATIENT_COLUMNS
    )


def load_imputed_rows(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load real rows, imputing numeric columns with the median and categoricals with a constant."""
    return impute_constant(
        impute_median(load_real_rows(spark, data_dir, *extra_columns), NUMERIC_COLUMNS),
        CATEGORICAL_COLUMNS,
    )


def synthetic_rows(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load ``extra_columns`` and the twelve patient columns from ``synthetic_patients``.

    NaN and infinite values in the numeric patient columns are replaced with null.
    """
    synthetic_df = read_table(spark, data_dir, "synthetic_patients").selectExpr(
        *extra_columns, *PATIENT_COLUMNS
    )
    return nullify_non_finite(synthetic_df, NUMERIC_COLUMNS)


def load_patient_pair(
    spark: SparkSession, data_dir: str, by: str = "model"
) -> TablePair:
    """Load the real and synthetic patients as an aligned pair, grouped by model or by run."""
    real_df = read_table(spark, data_dir, "patients")
    return TablePair.align(
        real_df, read_table(spark, data_dir, "synthetic_patients"), by
    )


def load_customer_orders(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Join orders to customers and select ``extra_columns`` plus six feature columns."""
    orders_df, customer_df = (
        read_table(spark, data_dir, name) for name in ("orders", "customer")
    )
    joined_df = orders_df.join(
        customer_df, orders_df.o_custkey == customer_df.c_custkey
    )
    numeric_exprs = ("year(o_orderdate) AS order_year", "o_totalprice", "c_acctbal")
    categorical_columns = ("o_orderstatus", "o_orderpriority", "c_mktsegment")
    return materialize(
        joined_df.selectExpr(*extra_columns, *numeric_exprs, *categorical_columns)
    )


def load_scored_decisions(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load the valid classifier scores as deduplicated binary predictions."""
    scores_df = read_table(spark, data_dir, "patient_scores")
    return binarize_scores(scores_df, ["score_id", "trained_on", *extra_columns])


def load_exports(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> Exports:
    """Load exports from the CSV files at ``csv_path`` if given, otherwise from ``patient_files``."""
    if csv_path:
        return Exports.from_path(spark, csv_path)
    return Exports.from_texts(read_table(spark, data_dir, "patient_files"))

"""Imputing and dropping missing values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from cohortsmith import defaults
from cohortsmith.functions.numeric import finite_or_null
from cohortsmith.functions.sql import (
    aggregate,
    all_of,
    with_expressions,
    double_literal,
    quote_identifier,
)
from cohortsmith.operators.columns import infer_column_kinds, nullify_non_finite
from cohortsmith.operators.grouping import join_lookup
from cohortsmith.operators.quantiles import compute_medians, approx_quantiles_expr


def fill_missing_numbers(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace null, NaN and infinite values with each column's fill value, casting to double."""
    fill_exprs = {
        name: f"coalesce({finite_or_null(quote_identifier(name))}, {double_literal(value)})"
        for name, value in fill_values.items()
    }
    return with_expressions(df, **fill_exprs)


def impute_median(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Impute missing values with the column's exact median. Columns with no values stay null."""
    medians = compute_medians(df, numeric_cols)
    return fill_missing_numbers(
        nullify_non_finite(df, set(numeric_cols) - set(medians)), medians
    )


def impute_median_approx(
    df: DataFrame, numeric_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Impute missing values with each group's approximate median, computed in a single pass.

    Adds ``filled_cells``, the number of values imputed in each row.
    """
    finite_df = nullify_non_finite(df, numeric_cols)
    median_cols = {name: f"_median_{index}" for index, name in enumerate(numeric_cols)}
    median_exprs = {
        median_col: approx_quantiles_expr(quote_identifier(name), "0.5D")
        for name, median_col in median_cols.items()
    }
    finite_df = join_lookup(finite_df, aggregate(finite_df, by, **median_exprs), by)
    imputed_flags = (
        f"int({quote_identifier(name)} IS NULL AND {median_col} IS NOT NULL)"
        for name, median_col in median_cols.items()
    )
    fill_exprs = {
        name: f"coalesce({quote_identifier(name)}, {median_col})"
        for name, median_col in median_cols.items()
    }
    return with_expressions(
        finite_df, filled_cells=" + ".join(imputed_flags), **fill_exprs
    ).drop(*median_cols.values())


def impute_constant(
    df: DataFrame, columns: Sequence[str], fill_value: str = defaults.UNKNOWN
) -> DataFrame:
    """Fill nulls in the string-typed ``columns``. Empty strings and booleans are left unchanged."""
    string_cols = [
        name for name, dtype in df.dtypes if name in columns and dtype == "string"
    ]
    fill_literal = lit(fill_value)
    return df.withColumns(
        {name: coalesce(quote_identifier(name), fill_literal) for name in string_cols}
    )


def drop_incomplete(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any column not listed in ``ignore``."""
    kinds = infer_column_kinds(df, ignore)
    value_exprs = [
        (
            finite_or_null(quote_identifier(name))
            if name in kinds.numbers
            else quote_identifier(name)
        )
        for name in kinds.names
    ]
    return df.filter(all_of(f"{expr} IS NOT NULL" for expr in value_exprs))


def clean(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Impute numbers with the median and strings with a constant, then drop incomplete rows."""
    kinds = infer_column_kinds(df, ignore)
    imputed_df = impute_constant(impute_median(df, kinds.numbers), kinds.categories)
    return drop_incomplete(imputed_df, ignore)

"""Column classification, column selection, and unpivoting to the long format most statistics use."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StringType

from cohortsmith import defaults
from cohortsmith.functions.numeric import finite_or_null
from cohortsmith.functions.sql import (
    aggregate,
    array,
    with_expressions,
    quote_identifier,
    quote_identifiers,
    text,
)

NUMERICAL = "numerical"
CATEGORICAL = "categorical"


@dataclass(frozen=True)
class ColumnKinds:
    """A table's data columns in schema order, split into numeric and categorical columns."""

    names: tuple[str, ...]
    numbers: tuple[str, ...]
    categories: tuple[str, ...]


def infer_column_kinds(df: DataFrame, ignore: Iterable[str] = ()) -> ColumnKinds:
    """Classify columns as numeric or categorical (string, boolean). Other types raise TypeError."""
    ignored_cols = set(ignore)
    fields = [field for field in df.schema if field.name not in ignored_cols]
    for field in fields:
        if not isinstance(field.dataType, NumericType | StringType | BooleanType):
            raise TypeError(
                f"Column {field.name!r} has type {field.dataType.simpleString()}; "
                "turn it into a number or a category first"
            )
    names = tuple(field.name for field in fields)
    numeric_cols = tuple(
        field.name for field in fields if isinstance(field.dataType, NumericType)
    )
    return ColumnKinds(
        names, numeric_cols, tuple(name for name in names if name not in numeric_cols)
    )


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "table"
) -> None:
    """Raise a ValueError listing any required columns that are missing from ``df``."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise ValueError(
            f"The {table_name} lacks the column(s) {missing_cols}; it has {df.columns}"
        )


def normalize_names(df: DataFrame) -> DataFrame:
    """Upper-case and trim the column names. Raises ValueError if this creates duplicates."""
    names = [name.upper().strip() for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Column names clash once normalised: {duplicates}")
    return df.toDF(*names)


def select_existing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that are missing from ``df``."""
    return df.select(*quote_identifiers(name for name in columns if name in df.columns))


def select_by_pattern(
    df: DataFrame,
    keep: Sequence[str] = (),
    target_names: Sequence[str] = defaults.CONDITION_COLUMNS,
    patterns: Sequence[str] = (
        defaults.CONDITION_PATTERN,
        defaults.CONDITION_FALLBACK_PATTERN,
    ),
) -> DataFrame:
    """Select the existing ``keep`` columns, then regex-matched columns renamed to ``target_names``.

    The first pattern that matches any column is used, and its matches are taken in schema order.
    All renames are applied in one projection, so columns may swap names.
    """
    matches = (
        [name for name in df.columns if re.search(pattern, name)]
        for pattern in patterns
    )
    matched_cols = next((names for names in matches if names), [])
    alias_exprs = [
        f"{quote_identifier(name)} AS {quote_identifier(target)}"
        for name, target in zip(matched_cols, target_names)
    ]
    return df.selectExpr(
        *quote_identifiers(name for name in keep if name in df.columns), *alias_exprs
    )


def select_by_kind(df: DataFrame, kind: str, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, then all ``"numerical"`` or all ``"categorical"`` columns."""
    if kind not in (NUMERICAL, CATEGORICAL):
        raise ValueError(f"kind must be {NUMERICAL!r} or {CATEGORICAL!r}, not {kind!r}")
    kinds = infer_column_kinds(df, ignore=keep)
    return df.select(
        *quote_identifiers(
            [*keep, *(kinds.numbers if kind == NUMERICAL else kinds.categories)]
        )
    )


def nullify_non_finite(df: DataFrame, numeric_cols: Iterable[str]) -> DataFrame:
    """Make the number columns doubles in which null is the only mark of a missing value."""
    return with_expressions(
        df, **{name: finite_or_null(quote_identifier(name)) for name in numeric_cols}
    )


def unpivot_numeric(
    df: DataFrame, numeric_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``(*by, column_name, value)`` rows, keeping missing values as nulls."""
    column_exprs = {
        name: finite_or_null(quote_identifier(name)) for name in numeric_cols
    }
    return _unpivot_columns(df, by, column_exprs, "value", "double")


def unpivot_categorical(
    df: DataFrame, categorical_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``(*by, column_name, category)`` rows, keeping missing values as nulls."""
    column_exprs = {
        name: f"string({quote_identifier(name)})" for name in categorical_cols
    }
    return _unpivot_columns(df, by, column_exprs, "category", "string")


def count_categories(
    df: DataFrame, categorical_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, column_name, category, n)`` for all columns in one pass, counting nulls too."""
    values_expr = array(
        f"string({name})" for name in quote_identifiers(categorical_cols)
    )
    explode_expr = (
        f"posexplode(CAST({values_expr} AS ARRAY<STRING>)) AS (column_name, category)"
    )
    long_df = df.selectExpr(*quote_identifiers(by), explode_expr)
    # Group by column index and look up the name afterwards, to avoid hashing a name for every value.
    counts = aggregate(long_df, long_df.columns, n="count(*)")
    return with_expressions(
        counts, column_name=f"string({array(map(text, categorical_cols))}[column_name])"
    )


def compute_column_statistics(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), /, **statistics: str
) -> DataFrame:
    """Return ``(*by, column_name, *statistics)`` from SQL aggregates with ``{x}`` as the column.

    All columns share one wide aggregation, so the group lookup runs once per row, not per value.
    """

    def build_stats_struct(name: str, column_expr: str) -> str:
        fields = (
            f"{template.replace('{x}', column_expr)} AS {alias}"
            for alias, template in statistics.items()
        )
        return f"struct({text(name)} AS column_name, {', '.join(fields)})"

    # With no columns, nothing is scanned and a placeholder struct gives the empty result its schema.
    struct_exprs = [
        build_stats_struct(name, quote_identifier(name)) for name in columns
    ] or [build_stats_struct("", "double(NULL)")]
    wide_df = aggregate(
        df if columns else df.filter("false"), by, _entries=array(struct_exprs)
    )
    return wide_df.selectExpr(
        *quote_identifiers(by), f"inline(slice(_entries, 1, {len(columns)}))"
    )


def _unpivot_columns(
    df: DataFrame,
    by: Sequence[str],
    column_exprs: dict[str, str],
    value_col: str,
    value_type: str,
) -> DataFrame:
    keys = quote_identifiers(by)
    if not column_exprs:
        null_exprs = [
            "string(NULL) AS column_name",
            f"{value_type}(NULL) AS {value_col}",
        ]
        return df.selectExpr(*keys, *null_exprs).filter("false")
    typed_df = df.selectExpr(
        *keys,
        *(f"{expr} AS {quote_identifier(name)}" for name, expr in column_exprs.items()),
    )
    return typed_df.unpivot(
        keys, quote_identifiers(column_exprs), "column_name", value_col
    )

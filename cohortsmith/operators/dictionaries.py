"""Category dictionaries: lookup tables with one ``(column_name, category, ...)`` row per entry."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, get

from cohortsmith.functions.sql import (
    literal_array,
    quote_identifier,
    quote_identifiers,
    text,
)
from cohortsmith.operators.grouping import (
    top_n_per_group,
    join_skewed,
    checkpoint_and_measure,
)
from cohortsmith.session import get_max_inline_categories


class InlineLookup(NamedTuple):
    """All categories of one column, sorted by code point, and their corresponding values."""

    categories: list[str]
    values: list[float]


def collect_inline_lookups(
    dictionary: DataFrame, columns: Sequence[str], value_column: str
) -> dict[str, InlineLookup]:
    """Collect lookups for the columns with few enough categories to inline in a query plan."""
    limit = get_max_inline_categories(dictionary.sparkSession)
    entries = top_n_per_group(dictionary, ["column_name"], "category", limit + 1)
    lookups = {name: InlineLookup([], []) for name in columns}
    for entry in sorted(entries.collect(), key=lambda row: row.position):
        lookups[entry.column_name].categories.append(entry.category)
        lookups[entry.column_name].values.append(entry[value_column])
    return {
        name: lookup for name, lookup in lookups.items() if len(lookup.values) <= limit
    }


def map_categories(
    df: DataFrame, columns: Sequence[str], dictionary: DataFrame, value_column: str
) -> DataFrame:
    """Replace each category with its ``value_column`` in the dictionary, or null if unmatched.

    Low-cardinality columns are looked up in a literal array; all others use a join.
    """
    inline_lookups = collect_inline_lookups(dictionary, columns, value_column)
    value_type = dict(dictionary.dtypes)[value_column]
    joined_df, mapped_columns = df, {}
    for index, name in enumerate(columns):
        category = expr(f"string({quote_identifier(name)})")
        if name in inline_lookups:
            position = array_position(
                literal_array(inline_lookups[name].categories), category
            ).cast("int")
            mapped_columns[name] = get(
                literal_array([None, *inline_lookups[name].values], value_type),
                position,
            )
        else:
            entries = dictionary.filter(f"column_name = {text(name)}")
            entries = entries.selectExpr(
                f"category AS _key_{index}", f"{value_column} AS _value_{index}"
            )
            keyed_df = joined_df.withColumn(f"_key_{index}", category)
            joined_df = join_skewed(
                keyed_df, checkpoint_and_measure(entries), [f"_key_{index}"], "left"
            )
            mapped_columns[name] = col(f"_value_{index}")
    return joined_df.withColumns(mapped_columns).selectExpr(
        *quote_identifiers(df.columns)
    )

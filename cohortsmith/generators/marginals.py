"""Marginal (per-column) distributions and sampling from them.

A numerical column is represented by a quantile grid. A categorical column is represented by
cumulative probability intervals that partition the range from 0 to 1. The intervals are kept in a
DataFrame rather than collected, so there is no limit on a column's cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortsmith.functions.sql import with_expressions, text
from cohortsmith.operators.columns import (
    count_categories,
    compute_column_statistics,
    nullify_non_finite,
)
from cohortsmith.operators.grouping import (
    broadcast_if_small,
    checkpoint_and_measure,
    with_range_partitioned_totals,
    with_group_totals,
)
from cohortsmith.operators.quantiles import exact_quantiles

PERCENTS = tuple(range(101))


def compute_quantile_grid(df: DataFrame, numerical_cols: Sequence[str]) -> DataFrame:
    """Compute the exact percentiles 0 to 100 of each column that has values."""
    null_rates = compute_column_statistics(
        nullify_non_finite(df, numerical_cols),
        numerical_cols,
        null_rate="avg(int({x} IS NULL))",
    )
    grid = exact_quantiles(df, numerical_cols, PERCENTS).join(null_rates, "column_name")
    return grid.selectExpr(
        "column_name", "int(percent)", "quantile", "n_values", "null_rate"
    )


def compute_category_intervals(
    df: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Compute each non-null category's ``n_rows``, ``share`` and interval, in code point order."""
    counts = count_categories(df, categorical_cols).filter("category IS NOT NULL")
    return add_weighted_intervals(counts.withColumnRenamed("n", "n_rows"), "n_rows")


def add_weighted_intervals(categories: DataFrame, weight_col: str) -> DataFrame:
    """Add ``share``, ``lower_edge`` and ``upper_edge`` in proportion to the integer ``weight_col``.

    Integer sums make adjacent edges exactly equal, so no draw can fall between two intervals.
    """
    running_totals = checkpoint_and_measure(
        with_range_partitioned_totals(
            categories, ["column_name"], ["category"], _through=weight_col
        )
    )
    return with_expressions(
        with_group_totals(running_totals, ["column_name"], _total="max(_through)"),
        share=f"{weight_col} / _total",
        lower_edge=f"(_through - {weight_col}) / _total",
        upper_edge="_through / _total",
    ).drop("_through", "_total")


def bucket_intervals(intervals: DataFrame, num_buckets: int) -> DataFrame:
    """Explode each interval into one row per bucket (``cell``) of the unit range that it overlaps.

    This turns the range lookup for a draw's interval into an equi-join. With one bucket per
    category, a draw matches two candidates on average.
    """
    overlapping_buckets = f"sequence(floor(lower_edge * {num_buckets}), floor(upper_edge * {num_buckets}))"
    return with_expressions(intervals, cell=f"explode({overlapping_buckets})")


def map_draws_to_categories(
    df: DataFrame, intervals: DataFrame, draw_cols: Mapping[str, str]
) -> DataFrame:
    """Replace each uniform draw with the category whose interval contains it.

    ``draw_cols`` maps a ``column_name`` in ``intervals`` to a column of ``df``.
    """
    for column_name, draw_col in draw_cols.items():
        column_intervals = intervals.filter(f"column_name = {text(column_name)}")
        num_buckets = column_intervals.count()
        candidates = bucket_intervals(column_intervals, num_buckets).selectExpr(
            "cell AS _cell",
            "lower_edge AS _lower",
            "upper_edge AS _upper",
            "category AS _category",
        )
        join_condition = expr(
            f"_cell = floor({draw_col} * {num_buckets}) AND _lower <= {draw_col} AND {draw_col} < _upper"
        )
        joined = df.join(broadcast_if_small(candidates), join_condition, "left")
        df = with_expressions(joined, **{draw_col: "_category"}).drop(
            *candidates.columns
        )
    return df

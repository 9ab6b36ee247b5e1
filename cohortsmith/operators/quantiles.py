"""Exact and approximate quantiles for multiple columns and groups at once.

Spark's exact ``percentile`` collects all distinct values of a group in one task. Instead, a first
pass counts values in narrow ordered buckets to find the few that contain a target rank. A second
pass sorts only the values in those buckets. The input table itself is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortsmith.functions.numeric import value_bucket, value_slice
from cohortsmith.functions.sql import (
    ROWS_THROUGH_CURRENT,
    aggregate,
    with_expressions,
    double_array,
    over,
    quote_identifiers,
)
from cohortsmith.operators.columns import unpivot_numeric
from cohortsmith.operators.grouping import (
    null_safe_join,
    broadcast_if_small,
    checkpoint_and_measure,
    with_running_totals,
)

SKETCH_ACCURACY = 2000


def compute_order_statistics(
    df: DataFrame,
    numeric_columns: Sequence[str],
    percents: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the one or two observed values around each requested quantile, with exact ranks.

    Returns ``(*by, column_name, percent, value, below, equal, n_values)``, where ``below`` and
    ``equal`` count the column's values that are smaller than and equal to ``value``.
    """
    keys = [*by, "column_name"]
    bucket_keys = [*keys, "bucket"]
    values = with_expressions(
        unpivot_numeric(df, numeric_columns, by), bucket=value_bucket("value")
    )
    histogram = with_expressions(
        aggregate(values, bucket_keys, n="count(value)").filter("n > 0"),
        before=f"sum(n) {over(keys, 'bucket', ROWS_THROUGH_CURRENT)} - n",
        n_values=f"sum(n) {over(keys)}",
    )
    bucket_percents_expr = f"filter({double_array(percents)}, percent -> {_covers_quantile_expr('before', 'n')})"
    target_buckets = broadcast_if_small(
        with_expressions(histogram, percents=bucket_percents_expr).filter(
            "size(percents) > 0"
        )
    )

    candidate_values = null_safe_join(values, target_buckets, bucket_keys, "left_semi")
    counts = checkpoint_and_measure(
        aggregate(candidate_values, [*bucket_keys, "value"], equal="count(*)")
    )
    chunk_expr = counts.chunking(bucket_keys, value_slice("value"))
    cumulative_counts = with_running_totals(
        counts.frame, bucket_keys, "value", chunk_expr, through="equal"
    )
    ranked_values = null_safe_join(
        cumulative_counts, target_buckets, bucket_keys
    ).selectExpr(
        *quote_identifiers(keys),
        "explode(percents) AS percent",
        "value",
        "before + through - equal AS below",
        "equal",
        "n_values",
    )
    return ranked_values.filter(_covers_quantile_expr("below", "equal"))


def interpolate_quantiles(
    order_statistics: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Linearly interpolate quantiles from the output of :func:`compute_order_statistics`.

    Returns ``(*by, column_name, percent, n_values, quantile)``.
    """
    weight = "(percent * (n_values - 1) / 100 % 1)"
    interpolation_expr = f"min(value) * (1 - {weight}) + max(value) * {weight}"
    keys = [*by, "column_name", "percent", "n_values"]
    return aggregate(
        order_statistics,
        keys,
        quantile=f"IF(count(*) = 1, min(value), {interpolation_expr})",
    )


def exact_quantiles(
    df: DataFrame,
    numeric_columns: Sequence[str],
    percents: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles. Columns without values produce no rows."""
    return interpolate_quantiles(
        compute_order_statistics(df, numeric_columns, percents, by), by
    )


def compute_medians(df: DataFrame, numeric_columns: Sequence[str]) -> dict[str, float]:
    """The exact median of each number column that has a value."""
    rows = exact_quantiles(df, numeric_columns, [50]).collect()
    return {row["column_name"]: row["quantile"] for row in rows}


def approx_quantiles_expr(value: str, fractions: str) -> str:
    """Build a SQL aggregate for single-pass quantiles with a rank error of at most 0.05%."""
    return f"percentile_approx({value}, {fractions}, {SKETCH_ACCURACY})"


def _covers_quantile_expr(offset: str, count: str) -> str:
    """Build a predicate: ``count`` sorted values from ``offset`` contain or border ``percent``."""
    position = "percent * (n_values - 1) / 100"
    return f"{position} > {offset} - 1 AND {position} < {offset} + {count}"

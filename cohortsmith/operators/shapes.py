"""Per-column distribution similarity between synthetic and real data.

In the helpers, ``distribution_keys`` names the columns that identify one real distribution. For a
bucket or value, ``n`` is a synthetic group's count, ``through`` its inclusive cumulative count and
``total`` its overall count. ``real_n``, ``real_through`` and ``real_total`` are the equivalent
counts for the real data.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortsmith.functions.numeric import value_bucket, value_slice
from cohortsmith.functions.sql import (
    aggregate,
    with_expressions,
    double_array,
    over,
    quote_identifier,
    quote_identifiers,
)
from cohortsmith.operators.columns import compute_column_statistics, unpivot_numeric
from cohortsmith.operators.frequencies import CategoryFrequencies
from cohortsmith.operators.grouping import (
    SizedTable,
    null_safe_join,
    checkpoint_and_measure,
    with_running_totals,
)
from cohortsmith.operators.pair import IS_REAL, IS_SYNTHETIC, TablePair
from cohortsmith.operators.quantiles import approx_quantiles_expr
from cohortsmith.session import run_concurrently

_SKETCH_POINTS = 1000


class Histogram(NamedTuple):
    """Bucketed real and synthetic numeric values in long format, with per-bucket statistics.

    ``buckets`` holds the count ``n``, minimum ``lo`` and maximum ``hi`` of each narrow ``bucket``
    by side, group and column.
    """

    real: DataFrame
    synthetic: DataFrame
    buckets: SizedTable

    @classmethod
    def of(cls, pair: TablePair, within: Sequence[str] = ()) -> Histogram:
        """Build the histogram of both sides in one pass, stratified by the ``within`` columns."""
        numeric_columns = pair.kinds.numbers
        group_keys = [pair.by, *within]
        real = _assign_buckets(
            unpivot_numeric(pair.real, numeric_columns, within), "real"
        )
        synthetic = _assign_buckets(
            unpivot_numeric(pair.synthetic, numeric_columns, group_keys), "synthetic"
        )
        buckets = aggregate(
            synthetic.unionByName(real, allowMissingColumns=True),
            ["side", *group_keys, "column_name", "bucket"],
            n="count(value)",
            lo="min(value)",
            hi="max(value)",
        )
        return cls(real, synthetic, checkpoint_and_measure(buckets))

    def ranges(self, side_filter: str, by: Sequence[str] = ()) -> DataFrame:
        """Return ``(*by, column_name, lo, hi)`` over the buckets that match ``side_filter``."""
        side_buckets = self.buckets.frame.filter(side_filter)
        return aggregate(side_buckets, [*by, "column_name"], lo="min(lo)", hi="max(hi)")


def score_column_shapes(pair: TablePair, within: Sequence[str] = ()) -> DataFrame:
    """Return ``(pair.by, *within, column_name, score)`` for each shared column not in ``within``.

    Numeric columns use :func:`ks_complement`; categorical ones use the total variation complement.
    """
    numeric_scores, categorical_scores = run_concurrently(
        pair.real.sparkSession,
        lambda: ks_complement(pair, within),
        lambda: CategoryFrequencies.of(pair, within).tv_complement(),
    )
    columns = quote_identifiers([pair.by, *within, "column_name", "score"])
    return numeric_scores.select(*columns).unionByName(
        categorical_scores.select(*columns)
    )


def ks_complement(
    pair: TablePair, within: Sequence[str] = (), histogram: Histogram | None = None
) -> DataFrame:
    """Compute one minus the exact Kolmogorov-Smirnov statistic (the maximum gap between CDFs).

    A histogram of narrow buckets gives the gap at every bucket edge and an upper bound on the gap
    inside each bucket. Only buckets whose bound exceeds the largest edge gap are rescanned and
    sorted. With ``within``, rows are compared only with real rows that match on those columns.
    """
    distribution_keys = [*within, "column_name"]
    keys = [pair.by, *distribution_keys]
    real, synthetic, buckets = histogram or Histogram.of(pair, within)
    bucket_gaps = checkpoint_and_measure(
        _compute_bucket_gaps(buckets, pair.by, distribution_keys)
    )
    value_counts = checkpoint_and_measure(
        _count_candidate_bucket_values(
            bucket_gaps, real, synthetic, pair.by, distribution_keys
        )
    )
    value_gaps = _compute_gaps_within_buckets(
        value_counts, bucket_gaps, pair.by, distribution_keys
    )
    return aggregate(
        bucket_gaps.frame.unionByName(value_gaps, allowMissingColumns=True),
        keys,
        real_values="max(real_total)",
        synthetic_values="max(total)",
        score="1 - max(gap)",
    )


def ks_complement_approx(pair: TablePair) -> DataFrame:
    """Estimate :func:`ks_complement` within 0.002 in one pass, using 1,000 quantiles per side."""
    keys = [pair.by, "column_name"]
    fractions = double_array((i + 0.5) / _SKETCH_POINTS for i in range(_SKETCH_POINTS))
    sketch_exprs = {
        "n": "count({x})",
        "points": approx_quantiles_expr("{x}", fractions),
    }
    real = compute_column_statistics(pair.real, pair.kinds.numbers, **sketch_exprs)
    synthetic = compute_column_statistics(
        pair.synthetic, pair.kinds.numbers, [pair.by], **sketch_exprs
    )
    steps_expr = (
        "concat(transform(real_points, x -> named_struct('value', x, 'step', 1)), "
        "transform(points, x -> named_struct('value', x, 'step', -1)))"
    )
    sketches = synthetic.join(
        real.toDF("column_name", "real_n", "real_points"), "column_name", "left"
    )
    cdf_steps = sketches.selectExpr(
        *quote_identifiers(keys), "n", "real_n", f"inline_outer({steps_expr})"
    )
    return aggregate(
        with_expressions(cdf_steps, lead=f"sum(step) {over(keys, 'value')}"),
        keys,
        real_values="coalesce(max(real_n), 0)",
        synthetic_values="max(n)",
        score=f"1 - max(abs(lead)) / {_SKETCH_POINTS}",
    )


def _cdf_difference_expr(synthetic_count: str, real_count: str) -> str:
    """Build SQL for the synthetic CDF minus the real CDF, given their cumulative counts."""
    return (
        f"(try_divide({synthetic_count}, total) - try_divide({real_count}, real_total))"
    )


_STEP_GAP_EXPR = (
    f"greatest(abs({_cdf_difference_expr('through', 'real_through')}), "
    f"abs({_cdf_difference_expr('through - n', 'real_through - real_n')}))"
)


def _assign_buckets(values: DataFrame, side: str) -> DataFrame:
    return with_expressions(
        values, bucket=value_bucket("value"), side=f"'{side}'", n="1L"
    )


def _count_candidate_bucket_values(
    bucket_gaps: SizedTable,
    real: DataFrame,
    synthetic: DataFrame,
    by: str,
    distribution_keys: Sequence[str],
) -> DataFrame:
    """Count each value, per side, in the buckets that may contain a larger gap.

    A bucket with at most two rows or one distinct value is fully determined by its min and max.
    That covers nearly all buckets of small groups, which keeps the list of buckets to rescan short.
    """
    real_keys = [*distribution_keys, "bucket"]
    keys = [by, *distribution_keys, "bucket"]
    candidates = bucket_gaps.frame.filter("ceiling > gap")
    is_determined = "(n <= 2 OR lo = hi)"
    inferred_counts = candidates.filter(is_determined).selectExpr(
        "side", *quote_identifiers(keys), "stack(2, lo, n - 1, hi, 1L) AS (value, n)"
    )
    real_buckets = bucket_gaps.derived_lookup(
        candidates.select(*quote_identifiers(real_keys)).distinct()
    )
    synthetic_buckets = bucket_gaps.derived_lookup(
        candidates.filter(f"NOT {is_determined}").select(*quote_identifiers(keys))
    )
    synthetic_values = inferred_counts.unionByName(
        null_safe_join(synthetic, synthetic_buckets, keys, "left_semi")
    )
    real = null_safe_join(real, real_buckets, real_keys, "left_semi")
    all_values = synthetic_values.unionByName(real, allowMissingColumns=True)
    return aggregate(all_values, ["side", *keys, "value"], n="sum(n)")


def _compute_cumulative_counts(
    counts: SizedTable,
    by: str,
    distribution_keys: Sequence[str],
    order_column: str,
    chunk_expr: str | None,
) -> DataFrame:
    """Compute both sides' cumulative counts at each ``order_column`` value in a synthetic group.

    The maximum gap lies at or just before such a value, so all groups can share one set of real
    cumulative counts.
    """
    real_counts = aggregate(
        counts.frame,
        [*distribution_keys, order_column],
        real_n=f"sum(IF({IS_REAL}, n, 0))",
    )
    real_counts = with_running_totals(
        real_counts,
        distribution_keys,
        quote_identifier(order_column),
        chunk_expr,
        real_through="real_n",
    )
    synthetic_counts = counts.frame.filter(IS_SYNTHETIC)
    synthetic_counts = with_running_totals(
        synthetic_counts,
        [by, *distribution_keys],
        quote_identifier(order_column),
        chunk_expr,
        through="n",
    )
    return null_safe_join(
        synthetic_counts, counts.beside(real_counts), [*distribution_keys, order_column]
    )


def _compute_bucket_gaps(
    histogram: SizedTable, by: str, distribution_keys: Sequence[str]
) -> DataFrame:
    """Return the buckets whose upper bound exceeds ``gap``, the column's largest gap at any edge.

    The last bucket is always retained so that every group and column appears in the result.
    """
    keys = [by, *distribution_keys]
    totals = aggregate(
        histogram.frame, distribution_keys, real_total=f"sum(IF({IS_REAL}, n, 0))"
    )
    cumulative_counts = null_safe_join(
        _compute_cumulative_counts(histogram, by, distribution_keys, "bucket", None),
        histogram.beside(totals),
        distribution_keys,
    )
    max_diff_expr = _cdf_difference_expr("through", "real_through - real_n")
    min_diff_expr = _cdf_difference_expr("through - n", "real_through")
    gaps = with_expressions(
        with_expressions(cumulative_counts, total=f"sum(n) {over(keys)}"),
        gap=f"max({_STEP_GAP_EXPR}) {over(keys)}",
        ceiling=f"greatest({max_diff_expr}, -{min_diff_expr})",
    )
    return gaps.filter("ceiling > gap OR through = total")


def _compute_gaps_within_buckets(
    value_counts: SizedTable,
    bucket_gaps: SizedTable,
    by: str,
    distribution_keys: Sequence[str],
) -> DataFrame:
    """Compute the ``gap`` at each synthetic value from its in-bucket rank and the bucket offset."""
    real_keys = [*distribution_keys, "bucket"]
    keys = [by, *distribution_keys, "bucket"]
    bucket_ranks = _compute_cumulative_counts(
        value_counts,
        by,
        real_keys,
        "value",
        value_counts.chunking(real_keys, value_slice("value")),
    )
    bucket_offsets = bucket_gaps.as_lookup(value_counts).selectExpr(
        *quote_identifiers(keys),
        "total",
        "real_total",
        "through - n AS before",
        "real_through - real_n AS real_before",
    )
    global_ranks = with_expressions(
        null_safe_join(bucket_ranks, bucket_offsets, keys),
        through="before + through",
        real_through="real_before + real_through",
    )
    return global_ranks.selectExpr(*quote_identifiers(keys), f"{_STEP_GAP_EXPR} AS gap")

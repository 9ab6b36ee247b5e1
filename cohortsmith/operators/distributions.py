"""Histograms and density curves of number columns, as tables ready to plot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortsmith.functions.numeric import bin_index
from cohortsmith.functions.sql import (
    aggregate,
    with_expressions,
    quote_identifier,
    quote_identifiers,
)
from cohortsmith.operators.columns import (
    compute_column_statistics,
    nullify_non_finite,
    unpivot_numeric,
)
from cohortsmith.operators.grouping import (
    join_lookup,
    null_safe_join,
    broadcast_if_small,
    checkpoint_and_measure,
)
from cohortsmith.operators.pair import TablePair

_CELLS_PER_BANDWIDTH = 64
_KERNEL_RADIUS = 9


def compute_bin_counts(values: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Return ``(*keys, lo, hi, counts)`` by binning each ``value`` over its range ``[lo, hi]``.

    The last bin includes its right edge. Nulls and out-of-range values are not counted.
    """
    bin_expr = (
        f"IF(value BETWEEN lo AND hi, {bin_index('value', 'lo', 'hi', bins)}, -1)"
    )
    group_keys = [*keys, "lo", "hi"]
    bin_counts = aggregate(
        with_expressions(values, bin=bin_expr), [*group_keys, "bin"], n="count(*)"
    )
    sparse_counts = aggregate(
        bin_counts, group_keys, counts="map_from_entries(collect_list((bin, n)))"
    )
    return with_expressions(
        sparse_counts,
        counts=f"transform(sequence(0, {bins - 1}), b -> coalesce(counts[b], 0))",
    )


def compare_histogram(pair: TablePair, bins: int = 20) -> DataFrame:
    """Real and synthetic counts in equal bins over the real range of each number column."""
    real = unpivot_numeric(pair.real, pair.kinds.numbers)
    synthetic = unpivot_numeric(pair.synthetic, pair.kinds.numbers, [pair.by])
    join_keys = ["column_name"]
    ranges = broadcast_if_small(_compute_plot_ranges(pair.real, pair.kinds.numbers))
    real_counts = compute_bin_counts(real.join(ranges, join_keys), join_keys, bins)
    real_counts = real_counts.selectExpr("column_name", "counts AS real_counts")
    synthetic_counts = compute_bin_counts(
        synthetic.join(ranges, join_keys), [pair.by, *join_keys], bins
    )
    joined_df = synthetic_counts.join(real_counts, join_keys)
    return joined_df.selectExpr(
        "*", "posexplode(counts) AS (bin, synthetic_count)"
    ).selectExpr(
        quote_identifier(pair.by),
        "column_name",
        "bin",
        f"lo + bin * (hi - lo) / {bins} AS bin_left",
        "real_counts[bin] AS real_count",
        "synthetic_count",
    )


def density_histogram(
    df: DataFrame,
    numeric_columns: Sequence[str],
    by: Sequence[str] = (),
    bins: int = 30,
) -> DataFrame:
    """Compute each group's histogram over its own range, normalized to unit area."""
    keys = [*by, "column_name"]
    values = unpivot_numeric(df, numeric_columns, by)
    counts = compute_bin_counts(
        join_lookup(
            values, _compute_plot_ranges(df, numeric_columns, by), keys, "inner"
        ),
        keys,
        bins,
    )
    return counts.selectExpr(
        "*",
        f"(hi - lo) / {bins} AS bin_width",
        "aggregate(counts, 0L, (total, n) -> total + n) AS total",
        "posexplode(counts) AS (bin, n_values)",
    ).selectExpr(
        *quote_identifiers(keys),
        "bin",
        "lo + bin * bin_width AS bin_left",
        "bin_width",
        "n_values",
        "try_divide(n_values, total * bin_width) AS density",
    )


def kernel_density(
    df: DataFrame,
    numeric_columns: Sequence[str],
    by: Sequence[str] = (),
    num_points: int = 200,
) -> DataFrame:
    """Evaluate a Gaussian KDE with Scott's bandwidth on an evenly spaced grid over the range.

    Values are first binned into cells 1/64 of a bandwidth wide, each represented by its mean. Each
    cell contributes to the grid points within nine bandwidths. The kernel is therefore evaluated
    per cell instead of per row, with an error below 0.2% of the peak density.
    """
    keys = [*by, "column_name"]
    values = unpivot_numeric(df, numeric_columns, by).filter("value IS NOT NULL")
    kde_params = compute_column_statistics(
        nullify_non_finite(df, numeric_columns),
        numeric_columns,
        by,
        n="count({x})",
        lo="min({x})",
        span="max({x}) - min({x})",
        bandwidth="stddev_samp({x}) * pow(count({x}), -0.2D)",
    )
    kde_params = checkpoint_and_measure(kde_params.filter("span > 0 AND bandwidth > 0"))
    cell_expr = f"floor((value - lo) / bandwidth * {_CELLS_PER_BANDWIDTH})"
    binned_df = with_expressions(
        null_safe_join(values, kde_params.as_lookup(), keys), cell=cell_expr
    )
    cells = aggregate(
        binned_df, [*keys, "cell"], weight="count(*)", centre="avg(value - lo)"
    )

    max_index = num_points - 1
    radius = f"{_KERNEL_RADIUS} * bandwidth"
    first_point = f"int(greatest(floor((centre - {radius}) * {max_index} / span), 0))"
    last_point = (
        f"int(least(ceil((centre + {radius}) * {max_index} / span), {max_index}))"
    )
    points_expr = f"explode(sequence({first_point}, {last_point}))"
    cell_points = with_expressions(
        null_safe_join(cells, kde_params.as_lookup(), keys), point=points_expr
    )
    kernel_expr = (
        f"exp(-0.5D * pow((point * span / {max_index} - centre) / bandwidth, 2))"
    )
    kernel_sums = aggregate(
        cell_points, [*keys, "point"], mass=f"sum(weight * {kernel_expr})"
    )

    grid = with_expressions(
        kde_params.frame, point=f"explode(sequence(0, {max_index}))"
    )
    return null_safe_join(grid, kernel_sums, [*keys, "point"], "left").selectExpr(
        *quote_identifiers(keys),
        "point",
        f"lo + point * span / {max_index} AS x",
        "bandwidth",
        "coalesce(mass, 0) / (n * bandwidth * sqrt(2 * pi())) AS density",
    )


def compute_value_ranges(
    df: DataFrame, numeric_columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, column_name, lo, hi)``: the finite min and max, or null if there are none."""
    return compute_column_statistics(
        nullify_non_finite(df, numeric_columns),
        numeric_columns,
        by,
        lo="min({x})",
        hi="max({x})",
    )


def _compute_plot_ranges(
    df: DataFrame, numeric_columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ranges of non-empty columns, padding zero-width ranges by 0.5 on each side."""
    ranges = compute_value_ranges(df, numeric_columns, by).filter("lo IS NOT NULL")
    return with_expressions(
        ranges, lo="IF(lo = hi, lo - 0.5D, lo)", hi="IF(lo = hi, hi + 0.5D, hi)"
    )

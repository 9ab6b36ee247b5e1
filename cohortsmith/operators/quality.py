"""Overall statistical quality scores and column fidelity based on Jensen-Shannon distance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortsmith.functions.numeric import bin_index
from cohortsmith.functions.sql import (
    aggregate,
    array,
    with_expressions,
    double_literal,
    over,
    quote_identifier,
    quote_identifiers,
    text,
)
from cohortsmith.operators.columns import unpivot_numeric
from cohortsmith.operators.distributions import compute_value_ranges
from cohortsmith.operators.frequencies import CategoryFrequencies
from cohortsmith.operators.grouping import (
    SizedTable,
    null_safe_join,
    join_skewed,
    checkpoint_and_measure,
)
from cohortsmith.operators.pair import IS_REAL, IS_SYNTHETIC, TablePair
from cohortsmith.operators.shapes import Histogram, ks_complement
from cohortsmith.operators.trends import (
    correlation_similarity,
    joint_frequencies,
    mixed_pairs,
)
from cohortsmith.session import run_concurrently

JS_BINS = 20
DENSITY_SMOOTHING = 1e-10
CLOSE_DISTANCE = 0.1
ACCEPTABLE_DISTANCE = 0.2

_MAX_DIRECT_BINNING_PARTS = 8


@dataclass(frozen=True)
class QualityAudit:
    """Precomputed counts shared by the quality scores and the per-column fidelity ranking.

    The column groups in ``joint`` are the single categorical columns, followed by the column pairs.
    """

    pair: TablePair
    histogram: Histogram
    number_shapes: DataFrame
    joint: CategoryFrequencies

    @classmethod
    def of(cls, pair: TablePair) -> QualityAudit:
        """Build the numeric histogram, then count categorical columns and mixed pairs together."""
        histogram = Histogram.of(pair)
        single_columns = [[name] for name in pair.kinds.categories]
        column_groups = [*single_columns, *mixed_pairs(pair)]
        shapes, joint = run_concurrently(
            pair.real.sparkSession,
            lambda: ks_complement(pair, histogram=histogram),
            lambda: joint_frequencies(pair, column_groups, histogram.ranges(IS_REAL)),
        )
        return cls(pair, histogram, shapes, joint)

    def report(self) -> DataFrame:
        """Return the quality scores of each synthetic dataset.

        ``shapes`` is the mean column score, ``trends`` the mean column pair score, and ``overall``
        their mean. Undefined scores are skipped, and a mean with no defined scores is null.
        """
        by = quote_identifier(self.pair.by)
        scores = with_expressions(
            self.joint.tv_complement()
            .selectExpr(by, "score", f"{self._is_single} AS is_shape")
            .union(self.number_shapes.selectExpr(by, "score", "true"))
            .union(correlation_similarity(self.pair).selectExpr(by, "score", "false")),
            shape="IF(is_shape, score, NULL)",
            trend="IF(is_shape, NULL, score)",
        )
        means = aggregate(
            scores, [self.pair.by], shapes="avg(shape)", trends="avg(trend)"
        )
        return with_expressions(
            means, overall="coalesce((shapes + trends) / 2, shapes, trends)"
        )

    def fidelity(self) -> DataFrame:
        """Compute :func:`fidelity_ranking`, reusing the precomputed counts."""
        column_name_expr = (
            f"string({array(map(text, self.pair.kinds.categories))}[column_name])"
        )

        def select_single_columns(counts: SizedTable) -> SizedTable:
            named_df = with_expressions(
                counts.frame.filter(self._is_single), column_name=column_name_expr
            )
            return counts._replace(frame=named_df)

        counts = CategoryFrequencies(
            select_single_columns(self.joint.real),
            select_single_columns(self.joint.synthetic),
            self.pair.by,
        )
        return _rank_by_fidelity(
            _union_js_distances(js_numeric(self.pair, histogram=self.histogram), counts)
        )

    @property
    def _is_single(self) -> str:
        return f"column_name < {len(self.pair.kinds.categories)}"


def quality_report(pair: TablePair) -> DataFrame:
    """Compute :meth:`QualityAudit.report` for a table pair."""
    return QualityAudit.of(pair).report()


def js_numeric(
    pair: TablePair, bins: int = JS_BINS, histogram: Histogram | None = None
) -> DataFrame:
    """The Jensen-Shannon distance between the histograms of each number column, to 4 places.

    The bins span both sides. The distance is null if a side has no values or the range is empty.

    Each part has bins of its own. With few parts, every real value is simply placed in all of them.
    With more, or if it is there already, a ``histogram`` stands in for most of the values.
    """
    binned = None if histogram else _try_bin_directly(pair, bins)
    binned = binned or _bin_from_histogram(
        histogram or Histogram.of(pair), pair.by, bins
    )
    return _js_distances_from_bins(binned, [pair.by, "column_name"], bins)


def js_distances(pair: TablePair) -> DataFrame:
    """Return ``(pair.by, column_name, js_distance)`` for every common column."""
    spark = pair.real.sparkSession
    return _union_js_distances(
        *run_concurrently(
            spark, lambda: js_numeric(pair), lambda: CategoryFrequencies.of(pair)
        )
    )


def fidelity_ranking(pair: TablePair) -> DataFrame:
    """Rank each synthetic dataset's columns by descending fidelity.

    Columns are flagged against the ``CLOSE_DISTANCE`` and ``ACCEPTABLE_DISTANCE`` thresholds.
    """
    return _rank_by_fidelity(js_distances(pair))


def js_quality(pair: TablePair) -> DataFrame:
    """Compute an overall score as the mean single-column fidelity, or 0 if none is defined."""
    return _compute_mean_fidelity(js_distances(pair), pair.by)


def js_quality_by_group(pair: TablePair, group: str) -> DataFrame:
    """Compute :func:`js_quality` for each group's synthetic rows against its own real rows."""
    keys = [group, "column_name"]
    numeric_columns = [x for x in pair.kinds.numbers if x != group]
    values = unpivot_numeric(pair.stacked(), numeric_columns, [group, "side"])
    ranges = checkpoint_and_measure(
        aggregate(values, keys, first="min(value)", last="max(value)")
    )
    binned = _assign_bins(
        join_skewed(with_expressions(values, n="1L"), ranges, keys), JS_BINS
    )
    numeric_distances = _js_distances_from_bins(binned, keys, JS_BINS)
    categorical_distances = (
        CategoryFrequencies.of(pair, [group])
        .js_distance()
        .select(*quote_identifiers(numeric_distances.columns))
    )
    return _compute_mean_fidelity(numeric_distances.union(categorical_distances), group)


def _compute_mean_fidelity(distances: DataFrame, by: str) -> DataFrame:
    mean = "coalesce(avg(1 - js_distance), 0)"
    return aggregate(
        distances, [by], scored_columns="int(count(js_distance))", overall=mean
    )


def _union_js_distances(
    numeric_distances: DataFrame, frequencies: CategoryFrequencies
) -> DataFrame:
    return numeric_distances.unionByName(frequencies.js_distance().drop("n_categories"))


def _rank_by_fidelity(distances: DataFrame) -> DataFrame:
    window = over(distances.columns[:1], "js_distance NULLS LAST, column_name")
    return with_expressions(
        distances,
        fidelity="1 - js_distance",
        is_close=f"coalesce(js_distance < {double_literal(CLOSE_DISTANCE)}, false)",
        meets_line=f"coalesce(js_distance <= {double_literal(ACCEPTABLE_DISTANCE)}, false)",
        position=f"row_number() {window}",
    )


def _try_bin_directly(pair: TablePair, bins: int) -> DataFrame | None:
    """Like :func:`_bin_from_histogram`, but from raw values; ``None`` if there are too many datasets."""
    numeric_columns = pair.kinds.numbers
    keys = [pair.by, "column_name"]
    ranges = checkpoint_and_measure(
        compute_value_ranges(pair.stacked(), numeric_columns, ["side", pair.by])
    )
    if not ranges.is_small or ranges.frame.count() > (
        _MAX_DIRECT_BINNING_PARTS + 1
    ) * len(numeric_columns):
        return None
    column_window = over(["column_name"])
    bin_ranges = with_expressions(
        ranges.frame,
        first=f"least(lo, min(IF({IS_REAL}, lo, NULL)) {column_window})",
        last=f"greatest(hi, max(IF({IS_REAL}, hi, NULL)) {column_window})",
    )
    stack_expr = (
        f"stack(2, 'real', NULL, side, {quote_identifier(pair.by)}) AS (side, _source)"
    )
    ranges_by_source = bin_ranges.filter(IS_SYNTHETIC).selectExpr(
        *quote_identifiers(keys), "first", "last", stack_expr
    )
    values = unpivot_numeric(pair.stacked(), numeric_columns, ["side", pair.by])
    values_by_source = with_expressions(
        values.withColumnRenamed(pair.by, "_source"), n="1L"
    )
    join_keys = ["side", "_source", "column_name"]
    return _assign_bins(
        null_safe_join(
            values_by_source, ranges.derived_lookup(ranges_by_source), join_keys
        ),
        bins,
    )


def _assign_bins(values: DataFrame, bins: int) -> DataFrame:
    return with_expressions(
        values, bin=bin_index("value", "first", "last", bins), span="last - first"
    )


def _bin_from_histogram(histogram: Histogram, by: str, bins: int) -> DataFrame:
    """Return partial counts ``n`` by side and ``bin`` for each synthetic dataset and column.

    A histogram bucket that falls within one bin is counted as a whole. Individual values are only
    needed for the few buckets that straddle a bin edge, so the real table is not replicated for
    each dataset.
    """
    keys, (real, synthetic, buckets) = [by, "column_name"], histogram
    real_ranges = buckets.beside(
        histogram.ranges(IS_REAL).toDF("column_name", "least", "most")
    )
    bin_ranges = histogram.ranges(IS_SYNTHETIC, [by]).join(
        real_ranges, "column_name", "left"
    )
    bound_exprs = ["least(lo, least) AS first", "greatest(hi, most) AS last"]
    bin_ranges = buckets.beside(
        bin_ranges.selectExpr(*quote_identifiers(keys), *bound_exprs)
    )
    real_buckets = (
        buckets.frame.filter(IS_REAL).drop(by).join(bin_ranges, "column_name")
    )
    all_buckets = checkpoint_and_measure(
        real_buckets.unionByName(
            null_safe_join(buckets.frame.filter(IS_SYNTHETIC), bin_ranges, keys)
        )
    )

    in_single_bin = " <=> ".join(
        bin_index(bound, "first", "last", bins) for bound in ("lo", "hi")
    )
    split_buckets = all_buckets.frame.filter(f"NOT ({in_single_bin})")
    counts = all_buckets.frame.filter(in_single_bin)
    counts = counts.withColumnRenamed("lo", "value").drop("hi")
    for values, side_filter, join_keys in (
        (real, IS_REAL, keys[1:]),
        (synthetic, IS_SYNTHETIC, keys),
    ):
        bucket_lookup = all_buckets.derived_lookup(
            split_buckets.filter(side_filter).drop("side", "n", "lo", "hi")
        )
        counts = counts.unionByName(
            null_safe_join(values, bucket_lookup, [*join_keys, "bucket"])
        )
    return _assign_bins(counts, bins)


def _js_distances_from_bins(binned: DataFrame, keys: list[str], bins: int) -> DataFrame:
    """Compute ``js_distance`` per key from counts ``n`` by ``side`` and ``bin`` over a ``span``."""
    bin_counts = aggregate(binned, [*keys, "side", "bin", "span"], n="sum(n)")
    map_entries = "collect_list(struct(concat_ws(':', side, bin), n))"
    counts = aggregate(
        bin_counts, [*keys, "span"], counts=f"map_from_entries({map_entries})"
    )
    probabilities = _with_bin_probabilities(
        _with_bin_probabilities(counts, "real", bins, "p"), "synthetic", bins, "q"
    )
    terms = "zip_with(p, q, (a, b) -> a * log2(2 * a / (a + b)) + b * log2(2 * b / (a + b)))"
    distance = f"round(sqrt(abs({_array_sum_expr(terms)}) / 2), 4) AS js_distance"
    return probabilities.selectExpr(*quote_identifiers(keys), distance)


def _with_bin_probabilities(
    counts: DataFrame, side: str, bins: int, output_column: str
) -> DataFrame:
    """Add an array of smoothed bin densities normalized to sum to 1, or all null if undefined."""
    dense_counts = (
        f"transform(sequence(0, {bins - 1}), bin -> nvl(counts['{side}:' || bin], 0))"
    )
    counts = with_expressions(
        with_expressions(counts, own=dense_counts),
        area=f"{_array_sum_expr('own')} * span / {bins}",
    )
    smoothed = f"transform(own, n -> try_divide(n, area) + {double_literal(DENSITY_SMOOTHING)})"
    normalized = f"transform(densities, d -> d / {_array_sum_expr('densities')})"
    return with_expressions(
        with_expressions(counts, densities=smoothed), **{output_column: normalized}
    )


def _array_sum_expr(values: str) -> str:
    return f"aggregate({values}, 0D, (total, term) -> total + term)"

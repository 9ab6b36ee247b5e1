"""Disparate impact: each group's positive rate relative to the overall rate.

The input is scanned once and aggregated into counts by label and sensitive attributes. All metrics
are derived from those counts, so a streaming job that maintains them can reuse the same logic.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from cohortsmith.functions.numeric import rounded_ratio, to_wide_decimal
from cohortsmith.functions.sql import (
    aggregate,
    all_of,
    with_expressions,
    double_literal,
    literal_array,
    quote_identifier,
    quote_identifiers,
)
from cohortsmith.operators.columns import (
    unpivot_categorical,
    require_columns,
    select_existing_columns,
)
from cohortsmith.operators.grouping import (
    SizedTable,
    join_lookup,
    top_n_per_group,
    null_safe_join,
    broadcast_if_small,
    checkpoint_and_measure,
)
from cohortsmith.operators.pair import IS_REAL, IS_SYNTHETIC, TablePair

MIN_GROUP_ROWS = 5
PARITY_THRESHOLD = 0.8

_FIXED_POINT_SCALE = 10**4


def count_labels(
    df: DataFrame, label: str, sensitive: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return ``(*by, label_class, *sensitive, n)``, the only aggregate of the raw rows needed."""
    require_columns(df, [label, *sensitive])
    if label in sensitive:
        warnings.warn(
            "The label column is also a sensitive attribute, so its own ratios are extreme "
            "by construction and dominate the bias score",
            stacklevel=2,
        )
    labelled_df = with_expressions(df, label_class=f"string({quote_identifier(label)})")
    return aggregate(labelled_df, [*by, "label_class", *sensitive], n="count(*)")


def binarize_label(
    df: DataFrame, label: str, sensitive: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``positive_class``, the group's most frequent label, and the 0/1 ``label_value``.

    Rows with a null sensitive attribute are dropped after the positive class has been chosen.
    """
    require_columns(df, [label, *sensitive])
    labelled_df = with_expressions(df, label_class=f"string({quote_identifier(label)})")
    positive_classes = _get_most_frequent_labels(
        with_expressions(labelled_df, _n="1"), by, "_n"
    )
    joined_df = join_lookup(
        labelled_df.filter(_all_not_null_expr(sensitive)), positive_classes, by
    )
    return with_expressions(
        joined_df, label_value="IF(label_class = positive_class, 1, 0)"
    ).drop("label_class")


def compute_impact_ratios(
    counts: DataFrame,
    sensitive: Sequence[str],
    by: Sequence[str],
    positive_class: str | None = None,
) -> DataFrame:
    """Compute each group's disparate impact per ``by`` key from the output of :func:`count_labels`.

    ``positive_class`` defaults to the most frequent label per key. Groups with fewer than five rows
    get no ratio but count toward the overall rate. Keys with no positive rows get no ratios.
    """
    return _ratios(checkpoint_and_measure(counts), sensitive, by, positive_class)


@dataclass(frozen=True)
class BiasAudit:
    """The disparate impact ratios of a real table and of each synthetic part."""

    ratios: SizedTable
    parts: DataFrame
    sensitive: tuple[str, ...]
    by: str

    @classmethod
    def of(
        cls,
        pair: TablePair,
        label: str,
        sensitive: Sequence[str],
        positive_class: str | None = None,
    ) -> BiasAudit:
        """Compute the real and synthetic ratios in one pass.

        Unless ``positive_class`` is given, each side uses its own most frequent label, so the two
        may measure opposite outcomes. Sensitive columns missing from a side are skipped.
        """
        table_keys = ["side", pair.by]
        sensitive = select_existing_columns(pair.stacked(), sensitive).columns
        counts = checkpoint_and_measure(
            count_labels(pair.stacked(), label, sensitive, table_keys)
        )
        ratios = checkpoint_and_measure(
            _ratios(counts, sensitive, table_keys, positive_class)
        )
        return cls(
            ratios,
            _resolve_positive_classes(counts, table_keys, positive_class),
            tuple(sensitive),
            pair.by,
        )

    def summary(self) -> DataFrame:
        """Return the real and synthetic bias scores and the percentage reduction for each part."""
        scores = _compute_mean_deviations(
            self.parts, self.ratios.frame, ["side", self.by]
        )
        real_score = (
            scores.filter(IS_REAL)
            .selectExpr("struct(positive_class, units, divisor)")
            .scalar()
        )
        return _compare_bias_scores(
            scores.filter(IS_SYNTHETIC).withColumn("real", real_score), self.by
        )

    def shifts(self) -> DataFrame:
        """Return each group's ratio on both sides. A negative ``deviation_change`` means fairer."""
        change_expr = f"({_parity_deviation_expr('synthetic_ratio')} - {_parity_deviation_expr('real_ratio')}) / {_FIXED_POINT_SCALE}"
        return with_expressions(self._side_by_side(), deviation_change=change_expr)

    def top_groups(self, count: int = 12) -> DataFrame:
        """Return real and synthetic ratios for the groups furthest from parity on either side."""
        max_deviation_expr = f"greatest({_parity_deviation_expr('real_ratio')}, {_parity_deviation_expr('synthetic_ratio')})"
        groups = with_expressions(
            self._side_by_side(),
            group_key="concat(attribute, '=', group_value)",
            max_deviation=f"{max_deviation_expr} / {_FIXED_POINT_SCALE}",
        )
        top_df = top_n_per_group(
            groups, [self.by], "max_deviation DESC, group_key", count
        )
        unpivot_expr = "stack(2, 'real', real_ratio, 'synthetic', synthetic_ratio) AS (side, ratio)"
        unpivoted_df = top_df.selectExpr(
            quote_identifier(self.by),
            "group_key",
            unpivot_expr,
            "max_deviation",
            "position",
        )
        return unpivoted_df.filter("ratio IS NOT NULL")

    def _side_by_side(self) -> DataFrame:
        attributes = explode(literal_array(self.sensitive)).alias("attribute")
        part_attributes = broadcast_if_small(
            self.parts.filter(IS_SYNTHETIC).select(
                quote_identifier(self.by), attributes
            )
        )
        real_ratios = (
            self.ratios.frame.filter(IS_REAL)
            .drop(self.by)
            .join(part_attributes, "attribute")
        )
        return aggregate(
            real_ratios.unionByName(self.ratios.frame.filter(IS_SYNTHETIC)),
            [self.by, "attribute", "group_value"],
            real_ratio=f"max(ratio) FILTER (WHERE {IS_REAL})",
            synthetic_ratio=f"max(ratio) FILTER (WHERE {IS_SYNTHETIC})",
        )


def compute_bias_scores(
    df: DataFrame, label: str, sensitive: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the mean deviation from parity per ``by`` key, or 0 for keys with no ratios."""
    counts = checkpoint_and_measure(count_labels(df, label, sensitive, by))
    scores = _compute_mean_deviations(
        _resolve_positive_classes(counts, by), _ratios(counts, sensitive, by), by
    )
    return scores.selectExpr(
        *quote_identifiers(by),
        "positive_class",
        "int(n_groups) AS n_groups",
        "units / divisor AS bias_score",
    )


def compute_bias_by_group(
    pair: TablePair, group_column: str, label: str, sensitive: Sequence[str]
) -> DataFrame:
    """Compute :meth:`BiasAudit.summary` for each group's synthetic rows against its own real rows.

    Within a group, each column must be fully populated or entirely null. All-null sensitive columns
    are skipped for that group, and groups with no label or no sensitive columns are omitted.
    """
    table_keys = [group_column, "side"]
    has_any_sensitive = " OR ".join(
        f"{x} IS NOT NULL" for x in quote_identifiers(sensitive)
    )
    valid_df = pair.stacked().filter(
        f"{quote_identifier(label)} IS NOT NULL AND ({has_any_sensitive})"
    )
    counts = checkpoint_and_measure(
        count_labels(valid_df, label, sensitive, table_keys)
    )
    ratios = _ratios(counts, sensitive, table_keys, required=[]).filter(
        "group_value IS NOT NULL"
    )
    score_expr = "max(struct(positive_class, units, divisor))"
    pivoted_scores = aggregate(
        _compute_mean_deviations(
            _resolve_positive_classes(counts, table_keys), ratios, table_keys
        ),
        [group_column],
        real=f"{score_expr} FILTER (WHERE {IS_REAL})",
        synthetic=f"{score_expr} FILTER (WHERE {IS_SYNTHETIC})",
    )
    return _compare_bias_scores(
        pivoted_scores.select(quote_identifier(group_column), "real", "synthetic.*"),
        group_column,
    )


def _compare_bias_scores(scores: DataFrame, by: str) -> DataFrame:
    """Compare each synthetic score from :func:`_compute_mean_deviations` to its ``real`` struct."""
    paired_scores = with_expressions(
        scores, real_units="nvl(real.units, 0)", real_divisor="nvl(real.divisor, 1)"
    )
    real_scaled = f"{to_wide_decimal('real_units')} * divisor"
    synthetic_scaled = f"{to_wide_decimal('units')} * real_divisor"
    reduction_expr = rounded_ratio(
        f"100 * ({real_scaled} - {synthetic_scaled})", real_scaled, 2
    )
    return paired_scores.selectExpr(
        quote_identifier(by),
        "real.positive_class AS real_positive",
        "positive_class AS synthetic_positive",
        f"{rounded_ratio('real_units', 'real_divisor', 4)} AS real_bias_score",
        f"{rounded_ratio('units', 'divisor', 4)} AS synthetic_bias_score",
        f"coalesce({reduction_expr}, 0) AS bias_reduction_pct",
    )


def _all_not_null_expr(columns: Sequence[str]) -> str:
    return all_of(f"{name} IS NOT NULL" for name in quote_identifiers(columns))


def _get_most_frequent_labels(
    df: DataFrame, by: Sequence[str], weight_column: str
) -> DataFrame:
    class_counts = aggregate(df, [*by, "label_class"], n=f"sum({weight_column})")
    mode_expr = "min(struct(-n, label_class)) FILTER (WHERE label_class IS NOT NULL)"
    return aggregate(class_counts, by, positive_class=f"({mode_expr}).label_class")


def _resolve_positive_classes(
    counts: SizedTable, by: Sequence[str], positive_class: str | None = None
) -> DataFrame:
    classes = _get_most_frequent_labels(counts.frame, by, "n")
    return (
        classes
        if positive_class is None
        else classes.withColumn("positive_class", lit(positive_class))
    )


def _ratios(
    counts: SizedTable,
    sensitive: Sequence[str],
    by: Sequence[str],
    positive_class: str | None = None,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Compute impact ratios over rows with no nulls in ``required`` (default: ``sensitive``)."""
    positive_classes = counts.derived_lookup(
        _resolve_positive_classes(counts, by, positive_class)
    )
    complete_counts = counts.frame.filter(
        _all_not_null_expr(sensitive if required is None else required)
    )
    outcome_counts = with_expressions(
        null_safe_join(complete_counts, positive_classes, by),
        positives="IF(label_class = positive_class, n, 0)",
    )
    overall_totals = aggregate(
        outcome_counts, by, all_rows="sum(n)", all_positives="sum(positives)"
    )
    group_totals = aggregate(
        unpivot_categorical(
            outcome_counts, sensitive, [*by, "positive_class", "n", "positives"]
        ),
        [*by, "column_name", "category", "positive_class"],
        n_rows="sum(n)",
        positive_rows="sum(positives)",
    )
    joined_df = null_safe_join(group_totals, counts.derived_lookup(overall_totals), by)
    ratio_expr = rounded_ratio(
        f"{to_wide_decimal('positive_rows')} * all_rows",
        f"{to_wide_decimal('n_rows')} * all_positives",
        4,
    )
    ratios = joined_df.filter(
        f"n_rows >= {MIN_GROUP_ROWS} AND all_positives > 0"
    ).selectExpr(
        *quote_identifiers(by),
        "column_name AS attribute",
        "category AS group_value",
        "positive_class",
        "n_rows",
        "positive_rows",
        f"{ratio_expr} AS ratio",
    )
    return with_expressions(
        ratios, below_line=f"ratio < {double_literal(PARITY_THRESHOLD)}"
    )


def _parity_deviation_expr(ratio: str) -> str:
    """Build SQL for a rounded ratio's distance from 1, as an integer number of ten-thousandths."""
    return f"abs({_FIXED_POINT_SCALE} - bigint(rint({ratio} * {_FIXED_POINT_SCALE})))"


def _compute_mean_deviations(
    positive_classes: DataFrame, ratios: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the mean deviation per ``by`` key as the exact fraction ``units / divisor``."""
    return aggregate(
        positive_classes.unionByName(ratios, allowMissingColumns=True),
        [*by, "positive_class"],
        n_groups="count(ratio)",
        units=f"coalesce(sum({_parity_deviation_expr('ratio')}), 0)",
        divisor=f"greatest(count(ratio), 1) * {_FIXED_POINT_SCALE}",
    )

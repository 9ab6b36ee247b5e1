"""Confusion matrix metrics for binary classifiers by demographic group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortsmith.functions.numeric import finite_or_null
from cohortsmith.functions.sql import (
    aggregate,
    array,
    with_expressions,
    double_literal,
    quote_identifier,
    quote_identifiers,
    text,
)
from cohortsmith.operators.columns import unpivot_categorical
from cohortsmith.operators.grouping import checkpoint_and_measure, with_group_totals

THRESHOLD = 0.5

# Confusion matrix counts and the rates derived from them.
OUTCOME_EXPRS = {
    "tp": "count_if(predicted AND actual)",
    "fp": "count_if(predicted AND NOT actual)",
    "tn": "count_if(NOT predicted AND NOT actual)",
    "fn": "count_if(NOT predicted AND actual)",
}
RATE_EXPRS = {
    "tpr": "try_divide(tp, tp + fn)",
    "fnr": "try_divide(fn, tp + fn)",
    "tnr": "try_divide(tn, tn + fp)",
    "fpr": "try_divide(fp, tn + fp)",
    "ppv": "try_divide(tp, tp + fp)",
    "fdr": "try_divide(fp, tp + fp)",
    "npv": "try_divide(tn, tn + fn)",
    "false_omission_rate": "try_divide(fn, tn + fn)",
    "prevalence": "(tp + fn) / n_scores",
    "predicted_prevalence": "(tp + fp) / n_scores",
}


def binarize_scores(
    scores_df: DataFrame,
    keep_cols: Sequence[str],
    score_col: str = "score",
    label_col: str = "label_value",
    threshold: float = THRESHOLD,
    forget: bool = False,
) -> DataFrame:
    """Return ``keep_cols`` plus boolean ``predicted`` and ``actual``, for batch or streaming input.

    Rows must have a finite score and a label of 0 or 1; others are dropped. The first column in
    ``keep_cols`` is the scoring event ID, and redelivered events are deduplicated. Streaming state
    holds only these IDs: indefinitely by default, or only within the watermark if ``forget`` is set.
    """
    valid_df = scores_df.filter(
        f"{finite_or_null(quote_identifier(score_col))} IS NOT NULL AND {quote_identifier(label_col)} IN (0, 1)"
    )
    predictions_df = valid_df.selectExpr(
        *quote_identifiers(keep_cols),
        f"{quote_identifier(score_col)} >= {double_literal(threshold)} AS predicted",
        f"{quote_identifier(label_col)} = 1 AS actual",
    )
    if not predictions_df.isStreaming:
        return predictions_df.distinct()
    deduplicate = (
        predictions_df.dropDuplicatesWithinWatermark
        if forget
        else predictions_df.dropDuplicates
    )
    return deduplicate([keep_cols[0]])


def compute_group_confusion(
    predictions_df: DataFrame,
    demographics_df: DataFrame,
    join_key: str,
    sensitive_cols: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Outcome counts and rates per classifier (``by``), sensitive attribute and group.

    Decisions are counted per person before the join, so one who is scored very often is still a
    single row. Unknown people and those who lack an attribute are left out.
    """
    person_counts = aggregate(predictions_df, [join_key, *by], **OUTCOME_EXPRS)
    joined_df = person_counts.join(
        demographics_df.select(
            *quote_identifiers([join_key, *sensitive_cols])
        ).dropna(),
        join_key,
    )
    long_df = unpivot_categorical(
        joined_df, sensitive_cols, [*by, *OUTCOME_EXPRS]
    ).withColumnsRenamed({"column_name": "attribute", "category": "group_value"})
    group_counts = aggregate(
        long_df,
        [*by, "attribute", "group_value"],
        n_scores="sum(tp + fp + tn + fn)",
        **{outcome: f"sum({outcome})" for outcome in OUTCOME_EXPRS},
    )
    totals_df = with_group_totals(
        checkpoint_and_measure(group_counts), [*by, "attribute"], flagged="sum(tp + fp)"
    )
    return with_expressions(
        totals_df, **RATE_EXPRS, positive_share="try_divide(tp + fp, flagged)"
    ).drop("flagged")


def compute_group_disparity(confusion_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Divide each :func:`compute_group_confusion` rate by that of the attribute's largest group."""
    metrics = [*RATE_EXPRS, "positive_share"]
    group_rates = checkpoint_and_measure(
        with_expressions(confusion_df, rates=array(metrics))
    )
    largest_group_expr = "min(struct(-n_scores, group_value, rates))"
    with_reference_df = with_group_totals(
        group_rates, [*by, "attribute"], largest=largest_group_expr
    )
    return with_reference_df.selectExpr(
        "*", "posexplode(rates) AS (slot, rate)"
    ).selectExpr(
        *quote_identifiers(by),
        "attribute",
        "group_value",
        f"{array(map(text, metrics))}[slot] AS metric",
        "rate",
        "largest.group_value AS reference_group",
        "try_divide(rate, largest.rates[slot]) AS disparity",
    )

"""Reports that combine the quality, privacy, utility and bias audits."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cohortsmith.functions.sql import (
    aggregate,
    array,
    with_expressions,
    quote_identifier,
    quote_identifiers,
    text,
)
from cohortsmith.operators.copies import (
    RISK_THRESHOLD,
    CopyIndex,
    privacy_risk,
    add_risk_scores,
)
from cohortsmith.operators.fairness import BiasAudit, compute_bias_by_group
from cohortsmith.operators.grouping import (
    SizedTable,
    null_safe_join,
    checkpoint_and_measure,
    with_range_partitioned_totals,
)
from cohortsmith.operators.nearest import nearest_record_novelty
from cohortsmith.operators.pair import TablePair
from cohortsmith.operators.quality import (
    QualityAudit,
    fidelity_ranking,
    js_quality,
    js_quality_by_group,
)
from cohortsmith.operators.shapes import score_column_shapes
from cohortsmith.session import run_concurrently

QUALITY_METHODS = ("quality_report", "js_quality")
PRIVACY_METHODS = ("privacy_risk", "nearest_record_novelty")

# Scorecard metrics in display order, each with a description of how to interpret it.
SCORECARD_DESCRIPTIONS = {
    "overall": "Mean of shapes and trends; 1 is indistinguishable from the real table",
    "shapes": "How well single columns keep their distribution, from 0 to 1",
    "trends": "How well pairs of columns keep their relation, from 0 to 1",
    "privacy_risk": f"Percent of rows that copy a real one; at risk from {RISK_THRESHOLD:g}",
    "tstr_accuracy": "Accuracy on real rows of a classifier that learned from synthetic ones",
    "trtr_accuracy": "Accuracy on real rows of a classifier that learned from real ones",
    "utility_gap": "Accuracy lost by learning from synthetic rows; below 0.05 is good",
    "real_bias_score": "Mean distance of the real groups from parity; 0 is even",
    "synthetic_bias_score": "Mean distance of the synthetic groups from parity; 0 is even",
    "bias_reduction_pct": "Percent by which the synthetic rows are closer to parity",
}

_BIAS_METRICS = ("real_bias_score", "synthetic_bias_score", "bias_reduction_pct")
_UTILITY_METRICS = ("tstr_accuracy", "trtr_accuracy", "utility_gap")

# Callback that takes a report name and a function that builds a DataFrame, and saves the result.
Reporter = Callable[[str, Callable[[], DataFrame]], object]


@dataclass(frozen=True)
class AuditMethods:
    """The methods used to score quality and privacy.

    ``quality_report`` scores columns and column pairs; ``js_quality`` scores only single columns.
    ``privacy_risk`` counts rows that copy a real row; ``nearest_record_novelty`` counts rows
    whose numeric values are close to those of a real row.
    """

    quality: str = QUALITY_METHODS[0]
    privacy: str = PRIVACY_METHODS[0]

    def __post_init__(self) -> None:
        for method, supported in (
            (self.quality, QUALITY_METHODS),
            (self.privacy, PRIVACY_METHODS),
        ):
            if method not in supported:
                raise ValueError(
                    f"Unknown method {method!r}; choose one of {list(supported)}"
                )

    def score_quality(
        self, pair: TablePair, reporter: Reporter | None = None
    ) -> DataFrame:
        """Return ``shapes``, ``trends`` (null if not scored) and ``overall`` per synthetic part."""
        quality_audit = (
            QualityAudit.of(pair) if self.quality == "quality_report" else None
        )
        if reporter:
            reporter(
                "fidelity",
                (
                    quality_audit.fidelity
                    if quality_audit
                    else partial(fidelity_ranking, pair)
                ),
            )
        if quality_audit:
            return quality_audit.report()
        score_exprs = ["overall AS shapes", "double(NULL) AS trends", "overall"]
        return js_quality(pair).selectExpr(quote_identifier(pair.by), *score_exprs)

    def score_privacy(self, pair: TablePair, synthetic_key: Sequence[str]) -> DataFrame:
        """Return ``synthetic_rows``, ``privacy_risk`` and ``status`` per synthetic part."""
        if self.privacy == "privacy_risk":
            risk_df = privacy_risk(pair, synthetic_key)
        else:
            id_expr = f"struct({', '.join(quote_identifiers(synthetic_key))})"
            real = with_expressions(pair.real, _id="0")
            synthetic = with_expressions(pair.synthetic, _id=id_expr)
            keyed_pair = replace(pair, real=real, synthetic=synthetic)
            risk_df = nearest_record_novelty(keyed_pair, "_id", "_id")
        return risk_df.select(
            quote_identifier(pair.by), "synthetic_rows", "privacy_risk", "status"
        )


@dataclass(frozen=True)
class ReleasePlan:
    """A candidate set of columns to release and the methods used to audit it."""

    columns: Sequence[str]
    methods: AuditMethods = AuditMethods()


def run_audits(
    pair: TablePair,
    synthetic_key: Sequence[str],
    label_col: str | None,
    sensitive_cols: Sequence[str],
    utility_fn: Callable[[], DataFrame] | None = None,
    methods: AuditMethods = AuditMethods(),
    reporter: Reporter | None = None,
) -> DataFrame:
    """Run the audits concurrently and return one row of metrics per synthetic part.

    ``utility_fn`` returns the accuracies and their gap per part, from newly trained forests or
    existing scores. ``reporter`` receives the per-column ``fidelity`` report and the top
    ``biased_groups``, which are derived from the same counts as the metrics.

    An audit with missing inputs returns nulls and does not block the others. Accuracies are null
    without ``utility_fn``, bias is null without the label or without any sensitive column, and
    nearest-record risk is null without numeric columns.
    """
    sensitive_cols = [name for name in sensitive_cols if name in pair.kinds.names]

    def audit_bias() -> SizedTable:
        audit = BiasAudit.of(pair, label_col, sensitive_cols)
        if reporter:
            reporter("biased_groups", audit.top_groups)
        return checkpoint_and_measure(audit.summary())

    audit_fns = [
        lambda: checkpoint_and_measure(methods.score_privacy(pair, synthetic_key)),
        lambda: checkpoint_and_measure(methods.score_quality(pair, reporter)),
    ]
    if sensitive_cols and label_col in pair.kinds.names:
        audit_fns.append(audit_bias)
    if utility_fn:
        audit_fns.append(
            lambda: checkpoint_and_measure(
                utility_fn().select(quote_identifier(pair.by), *_UTILITY_METRICS)
            )
        )
    metrics_df = _side_by_side(
        pair, pair.by, audit_fns, _BIAS_METRICS + _UTILITY_METRICS
    )
    method_exprs = {
        "quality_method": text(methods.quality),
        "privacy_method": text(methods.privacy),
    }
    return with_expressions(metrics_df, **method_exprs)


def audit_groups(
    pair: TablePair,
    synthetic_key: Sequence[str],
    group_col: str,
    label_col: str | None,
    sensitive_cols: Sequence[str],
) -> DataFrame:
    """Score quality, copy risk and bias of each group's synthetic rows against its real rows.

    ``group_col`` must exist in both tables. Within a group, every other column must be either
    populated or entirely null, in which case it is ignored. Bias metrics are null for groups left
    with no label or no sensitive column.
    """
    sensitive_cols = [name for name in sensitive_cols if name in pair.kinds.names]

    def audit_copies() -> SizedTable:
        index = CopyIndex.build(pair.real, pair.kinds)
        counts = index.count(pair.synthetic, synthetic_key, [group_col])
        return checkpoint_and_measure(add_risk_scores(counts, "matched_rows"))

    def audit_quality() -> SizedTable:
        return checkpoint_and_measure(
            js_quality_by_group(pair, group_col).withColumnRenamed("overall", "quality")
        )

    audit_fns = [audit_copies, audit_quality]
    if sensitive_cols and label_col in pair.kinds.names:
        audit_fns.append(
            lambda: checkpoint_and_measure(
                compute_bias_by_group(pair, group_col, label_col, sensitive_cols)
            )
        )
    return _side_by_side(pair, group_col, audit_fns, _BIAS_METRICS)


def audit_plans(
    pair: TablePair,
    synthetic_key: Sequence[str],
    plans: Mapping[str, ReleasePlan],
    label_col: str,
    sensitive_cols: Sequence[str],
) -> DataFrame:
    """Score quality, privacy risk and bias per part using only the columns in each release plan.

    Withheld columns do not affect the result. Metrics that cannot be computed from a plan's
    columns are null.
    """
    if not plans:
        raise ValueError("There is no plan to audit")

    def audit_plan(name: str, plan: ReleasePlan) -> DataFrame:
        metrics_df = run_audits(
            pair.cut_to(plan.columns),
            synthetic_key,
            label_col,
            sensitive_cols,
            methods=plan.methods,
        )
        return metrics_df.withColumn("plan", lit(name)).selectExpr(
            *("plan", quote_identifier(pair.by), "synthetic_rows"),
            *("quality_method", "overall AS quality"),
            *("privacy_method", "privacy_risk", "status"),
            f"{len(set(sensitive_cols) & set(plan.columns))} AS sensitive_columns",
            *("real_bias_score", "synthetic_bias_score", "bias_reduction_pct"),
        )

    audit_fns = (partial(audit_plan, name, plan) for name, plan in plans.items())
    return reduce(DataFrame.union, run_concurrently(pair.real.sparkSession, *audit_fns))


def build_scorecard(audits_df: DataFrame, by: str) -> DataFrame:
    """Unpivot the :func:`run_audits` metrics into ten rows per part, each with a description."""
    entries_expr = array(
        f"struct({text(metric)} AS metric, {position} AS position, "
        f"{metric} AS metric_value, {text(description)} AS interpretation)"
        for position, (metric, description) in enumerate(
            SCORECARD_DESCRIPTIONS.items(), start=1
        )
    )
    return audits_df.selectExpr(quote_identifier(by), f"inline({entries_expr})")


def build_leaderboard(audits_df: DataFrame, by: str) -> DataFrame:
    """Return the :func:`run_audits` metrics as percentages, ranked by quality and then by name."""
    metrics_df = audits_df.selectExpr(
        quote_identifier(by),
        "synthetic_rows",
        "round(100 * overall, 2) AS quality_pct",
        "privacy_risk",
        "bias_reduction_pct",
        "round(100 * tstr_accuracy, 2) AS tstr_pct",
        "round(100 * trtr_accuracy, 2) AS trtr_pct",
    )
    keyed_df = with_expressions(
        metrics_df, board="true", shortfall="coalesce(-quality_pct, 1)"
    )
    ranked_df = with_range_partitioned_totals(
        keyed_df, ["board"], ["shortfall", by], position="1"
    )
    return ranked_df.selectExpr(*quote_identifiers(metrics_df.columns), "int(position)")


def summarize_shape_scores(
    pair: TablePair, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each part's row count and the count, mean and minimum of its non-null shape scores."""
    keys = [pair.by, *group_cols]
    row_counts = aggregate(pair.synthetic, keys, n="count(*)")
    return aggregate(
        score_column_shapes(pair, group_cols).unionByName(
            row_counts, allowMissingColumns=True
        ),
        keys,
        synthetic_rows="max(n)",
        scored_columns="int(count(score))",
        shapes="avg(score)",
        worst_score="min(score)",
    )


def audit_subgroups(
    pair: TablePair, synthetic_key: Sequence[str], attribute: str
) -> DataFrame:
    """Return shape scores and copy counts for each ``attribute`` value present in both tables."""
    not_null = f"{quote_identifier(attribute)} IS NOT NULL"
    keys = [pair.by, attribute]
    pair = replace(
        pair, real=pair.real.filter(not_null), synthetic=pair.synthetic.filter(not_null)
    )
    shape_scores, copy_counts = run_concurrently(
        pair.real.sparkSession,
        lambda: summarize_shape_scores(pair, [attribute]).drop("synthetic_rows"),
        lambda: CopyIndex.build(pair.real, pair.kinds).count(
            pair.synthetic, synthetic_key, keys
        ),
    )
    real_counts = aggregate(pair.real, [attribute], real_rows="count(*)")
    return null_safe_join(
        null_safe_join(shape_scores, copy_counts, keys), real_counts, [attribute]
    ).select(
        *quote_identifiers(keys),
        "real_rows",
        "synthetic_rows",
        "shapes",
        "matched_rows",
    )


def _side_by_side(
    pair: TablePair,
    by: str,
    audit_fns: Sequence[Callable[[], SizedTable]],
    expected_metrics: Sequence[str],
) -> DataFrame:
    """Run audits concurrently and join the results. Missing ``expected_metrics`` are set to null."""
    first_result, *other_results = run_concurrently(pair.real.sparkSession, *audit_fns)
    metrics_df = first_result.frame
    for result in other_results:
        metrics_df = null_safe_join(metrics_df, result.as_lookup(), [by], "left")
    return with_expressions(
        metrics_df,
        **{
            name: "double(NULL)"
            for name in expected_metrics
            if name not in metrics_df.columns
        },
    )

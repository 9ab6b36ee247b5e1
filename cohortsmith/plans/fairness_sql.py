"""DuckDB reference queries for the fairness audits."""

from cohortsmith.plans.inputs_sql import (
    DECISIONS_CTE,
    OUTCOME_COUNTS,
    BASE_CTES,
    unpivot_sql,
    rounded_ratio_sql,
)

_SENSITIVE_ATTRIBUTES = ("race", "gender")
_RATE_NAMES = (
    "tpr, fnr, tnr, fpr, ppv, fdr, npv, false_omission_rate, prevalence, predicted_prevalence, "
    "positive_share"
)


def ratios(
    table: str, key: str, positive_condition: str = "gender = positive_class"
) -> str:
    """Build the ``classes``, ``labelled``, ``ratios`` and ``scores`` CTEs per ``key`` value."""
    ratio_expr = rounded_ratio_sql(
        "positive_rows * all_rows", "n_rows * all_positives", 4
    )
    return f"""
{BASE_CTES},
classes AS (
    SELECT {key}, first(gender ORDER BY n DESC, gender) AS positive_class
    FROM (SELECT {key}, gender, count(gender) AS n FROM {table} GROUP BY ALL) GROUP BY ALL
),
labelled AS (
    SELECT *, IF({positive_condition}, 1, 0) AS label_value FROM {table} JOIN classes USING ({key})
    WHERE race IS NOT NULL AND gender IS NOT NULL
),
counted AS (
    SELECT {key}, column_name AS attribute, group_value, positive_class, count(*) AS n_rows,
           sum(label_value)::BIGINT AS positive_rows
    FROM ({unpivot_sql("labelled", f"{key}, positive_class, label_value", _SENSITIVE_ATTRIBUTES, "group_value")})
    GROUP BY ALL
),
ratios AS (
    SELECT *, {ratio_expr} AS ratio, abs(10000 - round(ratio * 10000)::BIGINT) AS deviation
    FROM (
        SELECT *, sum(n_rows) OVER w AS all_rows, sum(positive_rows) OVER w AS all_positives
        FROM counted WINDOW w AS (PARTITION BY {key}, attribute)
    ) WHERE n_rows >= 5 AND all_positives > 0
),
scores AS (
    SELECT {key}, classes.positive_class, count(ratio) AS n_groups,
           coalesce(sum(deviation), 0) AS units, greatest(count(ratio), 1) * 10000 AS divisor
    FROM classes LEFT JOIN ratios USING ({key}) GROUP BY ALL
)"""


_RATIOS_BY_DATASET = ratios("datasets", "dataset")
_MODEL_RATIOS_JOIN = "models JOIN ratios ON dataset IN ('real', 'synthetic:' || model)"
_BIAS_REDUCTION_PCT = rounded_ratio_sql(
    "100 * (r.units * s.divisor - s.units * r.divisor)", "r.units * s.divisor", 2
)

BIAS_SCORES = f"""
WITH {_RATIOS_BY_DATASET}
SELECT model, r.positive_class AS real_positive, s.positive_class AS synthetic_positive,
       coalesce({rounded_ratio_sql("r.units", "r.divisor", 4)}, 0) AS real_bias_score,
       {rounded_ratio_sql("s.units", "s.divisor", 4)} AS synthetic_bias_score,
       coalesce({_BIAS_REDUCTION_PCT}, 0) AS bias_reduction_pct
FROM models JOIN scores s ON s.dataset = 'synthetic:' || model
LEFT JOIN scores r ON r.dataset = 'real'
"""

BINARY_LABELS = f"""
WITH {_RATIOS_BY_DATASET}
SELECT dataset, source_id, race, gender, positive_class, label_value FROM labelled
"""

IMPACT_RATIOS = f"""
WITH {_RATIOS_BY_DATASET}
SELECT dataset, attribute, group_value, n_rows, positive_rows, ratio, ratio < 0.8 AS below_line
FROM ratios
"""

IMPACT_SHIFTS = f"""
WITH {ratios("datasets", "dataset", "marital = 'M'")}
SELECT model, attribute, group_value, max(ratio) FILTER (dataset = 'real') AS real_ratio,
       max(ratio) FILTER (dataset != 'real') AS synthetic_ratio,
       round(abs(1 - synthetic_ratio) - abs(1 - real_ratio), 4) AS deviation_change
FROM {_MODEL_RATIOS_JOIN} GROUP BY model, attribute, group_value
"""

MOST_BIASED_GROUPS = f"""
WITH {_RATIOS_BY_DATASET},
sides AS (
    SELECT model, attribute || '=' || group_value AS group_key,
           IF(dataset = 'real', 'real', 'synthetic') AS side, ratio,
           max(deviation) OVER (PARTITION BY model, attribute, group_value) / 10000 AS max_deviation
    FROM {_MODEL_RATIOS_JOIN}
)
SELECT *,
       dense_rank() OVER (PARTITION BY model ORDER BY max_deviation DESC, group_key)::INT
           AS position
FROM sides QUALIFY position <= 12
"""

BIAS_SCORES_BY_RUN = f"""
WITH {ratios("synthetic_rows", "run_id")}
SELECT run_id, positive_class, n_groups::INT AS n_groups, units / divisor AS bias_score FROM scores
"""

GROUP_ERROR_RATES = f"""
WITH {DECISIONS_CTE},
known AS (
    SELECT * FROM decisions JOIN patients USING (patient_id)
    WHERE race IS NOT NULL AND gender IS NOT NULL
),
outcomes AS (
    SELECT trained_on, column_name AS attribute, group_value, count(*) AS n_scores, {OUTCOME_COUNTS}
    FROM ({unpivot_sql("known", "trained_on, predicted, actual", _SENSITIVE_ATTRIBUTES, "group_value")})
    GROUP BY ALL
)
SELECT *, tp / nullif(tp + fn, 0) AS tpr, fn / nullif(tp + fn, 0) AS fnr,
       tn / nullif(tn + fp, 0) AS tnr, fp / nullif(tn + fp, 0) AS fpr,
       tp / nullif(tp + fp, 0) AS ppv, fp / nullif(tp + fp, 0) AS fdr,
       tn / nullif(tn + fn, 0) AS npv, fn / nullif(tn + fn, 0) AS false_omission_rate,
       (tp + fn) / n_scores AS prevalence, (tp + fp) / n_scores AS predicted_prevalence,
       (tp + fp) / nullif(sum(tp + fp) OVER (PARTITION BY trained_on, attribute), 0)
           AS positive_share
FROM outcomes
"""

GROUP_DISPARITIES = f"""
SELECT trained_on, attribute, group_value, metric, rate,
       first_value(group_value) OVER w AS reference_group,
       rate / nullif(first_value(rate) OVER w, 0) AS disparity
FROM ({GROUP_ERROR_RATES}) UNPIVOT INCLUDE NULLS (rate FOR metric IN ({_RATE_NAMES}))
WINDOW w AS (PARTITION BY trained_on, attribute, metric ORDER BY n_scores DESC, group_value)
"""

"""DuckDB SQL for the utility metrics of externally trained classifiers."""

from cohortsmith.plans.inputs_sql import DECISIONS_CTE, rounded_ratio_sql

UTILITY_GAPS = f"""
WITH {DECISIONS_CTE},
tallies AS (
    SELECT trained_on, count(*) AS n, count(*) FILTER (predicted = actual) AS hits
    FROM decisions GROUP BY ALL
),
compared AS (
    SELECT s.*, r.n AS real_n, r.hits AS real_hits, r.hits * s.n - s.hits * r.n AS gap,
           r.n * s.n AS base
    FROM tallies s LEFT JOIN tallies r ON r.trained_on = 'real' WHERE s.trained_on != 'real'
)
SELECT trained_on AS model, n AS n_scores, {rounded_ratio_sql("hits", "n", 4)} AS tstr_accuracy,
       {rounded_ratio_sql("real_hits", "real_n", 4)} AS trtr_accuracy,
       {rounded_ratio_sql("gap", "base", 4)} AS utility_gap,
       CASE WHEN 20 * gap < base THEN 'high' WHEN 10 * gap < base THEN 'moderate'
            WHEN base > 0 THEN 'low' END AS verdict
FROM compared
"""

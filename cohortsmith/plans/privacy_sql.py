"""DuckDB SQL for privacy budgets and copy detection. Rows are compared by brute force."""

from cohortsmith.defaults import NUMERIC_COLUMNS
from cohortsmith.plans.inputs_sql import (
    MATCH_CTES,
    BASE_CTES,
    PATIENT_SELECT_LIST,
    unpivot_sql,
    rounded_ratio_sql,
)

_RISK_STATUS = "IF(privacy_risk < 70, 'safe', 'at risk') AS status"


def _copy_risk_sql(group_column: str) -> str:
    return f"""
WITH {BASE_CTES}, {MATCH_CTES}
SELECT *, 1 - matched_rows / synthetic_rows AS novelty,
       {rounded_ratio_sql("100 * matched_rows", "synthetic_rows", 2)} AS privacy_risk, {_RISK_STATUS}
FROM (
    SELECT {group_column}, count(*) AS synthetic_rows, count(*) FILTER (is_copy) AS matched_rows
    FROM screened GROUP BY ALL
)
"""


def _min_max_scale_sql(x: str) -> str:
    lo, hi = (
        f"(SELECT {agg_func}(coalesce({x}, 0)) FROM real_rows)"
        for agg_func in ("min", "max")
    )
    return f"(coalesce({x}, 0) - {lo}) / coalesce(nullif({hi} - {lo}, 0), 1) AS {x}"


NOISE_BUDGETS = f"""
WITH {BASE_CTES},
spans AS (
    SELECT run_id, column_name, greatest(max(x) - min(x), 1) AS sensitivity
    FROM ({unpivot_sql("synthetic_rows", "run_id", NUMERIC_COLUMNS, "x")}) GROUP BY ALL
)
SELECT spans.*, coalesce(epsilon, 1) / 3 AS column_epsilon, coalesce(epsilon, 1) AS total_epsilon,
       sensitivity / column_epsilon AS noise_scale
FROM spans LEFT JOIN synthesis_runs USING (run_id)
WHERE total_epsilon > 0 AND isfinite(total_epsilon)
"""

COPY_RISK = _copy_risk_sql("model")

NEW_ROWS_BY_RUN = f"""
SELECT run_id, synthetic_rows, synthetic_rows - matched_rows AS new_rows, novelty, status
FROM ({_copy_risk_sql("run_id")})
"""

ROWS_WITHOUT_COPIES = f"""
WITH {BASE_CTES}, {MATCH_CTES} SELECT row_id, model, {PATIENT_SELECT_LIST} FROM screened WHERE NOT is_copy
"""

EXPOSED_PATIENTS = f"""
WITH {BASE_CTES}, {MATCH_CTES}
SELECT patient_id, model, count(*) AS matching_rows, count(*) FILTER (is_exact) AS exact_rows,
       count(DISTINCT run_id) AS n_runs
FROM matches GROUP BY ALL
"""

PROXIMITY_RISK = f"""
WITH {BASE_CTES},
r AS MATERIALIZED (SELECT {", ".join(map(_min_max_scale_sql, NUMERIC_COLUMNS))} FROM real_rows),
s AS MATERIALIZED (SELECT row_id, model, {", ".join(map(_min_max_scale_sql, NUMERIC_COLUMNS))} FROM synthetic_rows),
novel AS (
    SELECT row_id FROM s ANTI JOIN r
    ON sqrt({" + ".join(f"(r.{x} - s.{x}) * (r.{x} - s.{x})" for x in NUMERIC_COLUMNS)}) <= 0.1
)
SELECT *, novel_rows / synthetic_rows AS novelty,
       {rounded_ratio_sql("100 * (synthetic_rows - novel_rows)", "synthetic_rows", 2)} AS privacy_risk,
       {_RISK_STATUS}
FROM (
    SELECT model, count(*) AS synthetic_rows, count(novel.row_id) AS novel_rows
    FROM s LEFT JOIN novel USING (row_id) GROUP BY ALL
)
"""

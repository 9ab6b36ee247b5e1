"""DuckDB SQL for the deterministic steps of generator fitting."""

from cohortsmith.defaults import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from cohortsmith.plans.inputs_sql import LATEST_LOSS_CTES, BASE_CTES, unpivot_sql

QUANTILE_GRID = f"""
WITH {BASE_CTES},
grids AS (
    SELECT column_name, quantile_cont(x, {[percent / 100 for percent in range(101)]}) AS grid,
           count(x) AS n_values, avg((x IS NULL)::INT) AS null_rate
    FROM ({unpivot_sql("real_rows", "patient_id", NUMERIC_COLUMNS, "x")}) GROUP BY ALL HAVING count(x) > 0
)
SELECT column_name, unnest(range(101))::INT AS "percent", unnest(grid) AS quantile, n_values,
       null_rate
FROM grids
"""

CATEGORY_INTERVALS = f"""
WITH counts AS (
    SELECT column_name, coalesce(cell, 'Unknown') AS category, count(*) AS n_rows,
           (SELECT count(*) FROM patients) AS total
    FROM ({unpivot_sql("patients", "patient_id", CATEGORICAL_COLUMNS, "cell")}) GROUP BY 1, 2
)
SELECT column_name, category, n_rows, n_rows / total AS share,
       (sum(n_rows) OVER w - n_rows) / total AS lower_edge, sum(n_rows) OVER w / total AS upper_edge
FROM counts WINDOW w AS (PARTITION BY column_name ORDER BY category)
"""

SMOOTHED_LOSSES = f"""
WITH {LATEST_LOSS_CTES},
good AS (
    SELECT *, count(*) OVER (PARTITION BY run_id) AS n,
           greatest(count(*) OVER (PARTITION BY run_id) // 10, 1)::INT AS window_size
    FROM latest WHERE loss IS NOT NULL
)
SELECT run_id, epoch, loss, window_size,
       CASE WHEN n >= 10 AND count(*) OVER w = window_size THEN avg(loss) OVER w END
           AS smoothed_loss
FROM good WINDOW w AS (PARTITION BY run_id ORDER BY epoch ROWS window_size - 1 PRECEDING)
"""

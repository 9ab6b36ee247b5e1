"""DuckDB reference queries for the expected file contents of the CSV export jobs."""

from cohortsmith.defaults import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, PATIENT_COLUMNS
from cohortsmith.plans.inputs_sql import BASE_CTES

_EXPORTED_COLUMNS = ", ".join(
    name if name in NUMERIC_COLUMNS else f"nullif({name}, '') AS {name}"
    for name in PATIENT_COLUMNS
)
_MISSING_CELL_COUNT = " + ".join(f"({name} IS NULL)::INT" for name in PATIENT_COLUMNS)
_CHARACTER_COUNT = " + ".join(
    f"coalesce(length({name}), 0)" for name in CATEGORICAL_COLUMNS
)

EXPORTED_ROWS = f"WITH {BASE_CTES} SELECT {_EXPORTED_COLUMNS} FROM synthetic_rows"

EXPORT_TOTALS = f"""
WITH {BASE_CTES}
SELECT model, count(*) AS n_rows,
       sum({_MISSING_CELL_COUNT})::BIGINT AS missing_cells,
       sum({_CHARACTER_COUNT})::BIGINT AS text_chars,
       avg(age) AS mean_age, avg(healthcare_expenses) AS mean_expenses,
       avg(healthcare_coverage) AS mean_coverage
FROM (SELECT model, {_EXPORTED_COLUMNS} FROM synthetic_rows) GROUP BY model
"""

PUBLISHED_ROWS = f"""
WITH {BASE_CTES},
newest AS (
    SELECT model, run_id FROM synthesis_runs WHERE run_id IN (SELECT run_id FROM synthetic_rows)
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT newest.model, run_id, {_EXPORTED_COLUMNS} FROM newest JOIN synthetic_rows USING (run_id)
"""

"""DuckDB SQL for the jobs that select, clean and encode the patient tables."""

from cohortsmith.defaults import (
    CATEGORICAL_COLUMNS,
    LABEL_COLUMN,
    NUMERIC_COLUMNS,
    PATIENT_COLUMNS,
)
from cohortsmith.plans.inputs_sql import BASE_CTES, PATIENT_SELECT_LIST, unpivot_sql

_STACKED_CTES = f"""
{BASE_CTES},
stacked AS (
    SELECT 'real' AS side, patient_id AS source_id, NULL::VARCHAR AS model, {PATIENT_SELECT_LIST} FROM real_rows
    UNION ALL SELECT 'synthetic', row_id, model, {PATIENT_SELECT_LIST} FROM synthetic_rows
)"""


def _filled(name: str) -> str:
    fill_value = (
        f"(SELECT median({name}) FROM real_rows)"
        if name in NUMERIC_COLUMNS
        else "'Unknown'"
    )
    return f"coalesce({name}, {fill_value})"


def _feature_sql(name: str) -> str:
    if name in NUMERIC_COLUMNS:
        return f"coalesce({_filled(name)}, 0)"
    return f"(dense_rank() OVER (ORDER BY {_filled(name)}) - 1)"


SELECTED_PATIENT_COLUMNS = f"""
SELECT {", ".join(f"{name} AS {name.upper()}" for name in ("patient_id", *PATIENT_COLUMNS))}
FROM patients
"""

NUMERICAL_COLUMNS = f"SELECT patient_id, {', '.join(NUMERIC_COLUMNS)} FROM patients"

CLEANED_PATIENTS = f"""
WITH {BASE_CTES},
filled AS (
    SELECT patient_id, {", ".join(f"{_filled(c)} AS {c}" for c in (*PATIENT_COLUMNS, "city"))},
           deceased
    FROM real_rows
)
SELECT * FROM filled WHERE COLUMNS(*) IS NOT NULL
"""

COMPLETE_PATIENTS = f"""
WITH {BASE_CTES}, complete AS (SELECT * FROM real_rows WHERE COLUMNS(*) IS NOT NULL)
SELECT * FROM patients SEMI JOIN complete USING (patient_id)
"""

ALIGNED_PAIR = f"WITH {_STACKED_CTES} SELECT * FROM stacked"

CATEGORY_CODES = f"""
WITH {_STACKED_CTES},
held AS (
    SELECT column_name, coalesce(cell, 'Unknown') AS category,
           bool_or(side = 'real') AS in_real, bool_or(side = 'synthetic') AS in_synthetic
    FROM ({unpivot_sql("stacked", "side", CATEGORICAL_COLUMNS, "cell")}) GROUP BY ALL
)
SELECT column_name, category,
       (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code,
       in_real, in_synthetic
FROM held
"""

FEATURE_TABLE = f"""
WITH {_STACKED_CTES}
SELECT side, source_id, {_feature_sql(LABEL_COLUMN)}::INT AS label,
       [{", ".join(_feature_sql(name) for name in PATIENT_COLUMNS if name != LABEL_COLUMN)}] AS features
FROM stacked
"""

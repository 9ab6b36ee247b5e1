"""Shared DuckDB SQL for the ``*_sql`` modules. Each table is exposed as a view of the same name."""

from cohortsmith.defaults import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, PATIENT_COLUMNS


def finite_or_null_sql(name: str) -> str:
    """Build SQL that casts a column to double, replacing NaN and infinite values with null."""
    return f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"


def rounded_ratio_sql(numerator: str, denominator: str, decimal_places: int) -> str:
    """Build SQL for a ratio of integers, rounded half away from zero using exact arithmetic."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    scale = 10**decimal_places
    return f"(sign({dividend}) * ((2 * {scale} * abs({dividend}) + {divisor}) // (2 * {divisor})) / {scale})"


def unpivot_sql(
    table: str, keys: str, columns: tuple[str, ...], value_column: str
) -> str:
    """Build SQL that unpivots ``columns`` to long format, with one row per value, including nulls."""
    return " UNION ALL ".join(
        f"SELECT {keys}, '{name}' AS column_name, {name} AS {value_column} FROM {table}"
        for name in columns
    )


PATIENT_SELECT_LIST = ", ".join(PATIENT_COLUMNS)
CLEAN_PATIENT_SELECT_LIST = ", ".join(
    f"{finite_or_null_sql(name)} AS {name}" if name in NUMERIC_COLUMNS else name
    for name in PATIENT_COLUMNS
)

BASE_CTES = f"""
real_rows AS (SELECT patient_id, {CLEAN_PATIENT_SELECT_LIST}, city, deceased FROM patients),
synthetic_rows AS (
    SELECT row_id, run_id, model, sampled_at, {CLEAN_PATIENT_SELECT_LIST} FROM synthetic_patients
),
models AS (SELECT DISTINCT model FROM synthetic_patients),
datasets AS (
    SELECT 'real' AS dataset, patient_id AS source_id, {PATIENT_SELECT_LIST} FROM real_rows
    UNION ALL SELECT 'synthetic:' || model, row_id, {PATIENT_SELECT_LIST} FROM synthetic_rows
)"""


def build_pair_ctes(group_expr: str, join_condition: str = "true") -> str:
    """Build CTEs that pair each synthetic group with the real rows matching ``join_condition``.

    The CTEs expose the paired rows, their unpivoted values and their category frequencies.
    """
    return f"""
{BASE_CTES},
parts AS (SELECT DISTINCT {group_expr} AS part FROM synthetic_rows),
paired AS (
    SELECT part, true AS is_real, {PATIENT_SELECT_LIST} FROM parts JOIN real_rows ON {join_condition}
    UNION ALL SELECT {group_expr}, false, {PATIENT_SELECT_LIST} FROM synthetic_rows
),
numbers AS ({unpivot_sql("paired", "part, is_real", NUMERIC_COLUMNS, "x")}),
categories AS ({unpivot_sql("paired", "part, is_real", CATEGORICAL_COLUMNS, "category")}),
frequencies AS (
    SELECT *, r / nullif(sum(r) OVER w, 0) AS p, s / nullif(sum(s) OVER w, 0) AS q
    FROM (
        SELECT part, column_name, category, count(category) FILTER (is_real) AS r,
               count(category) FILTER (NOT is_real) AS s
        FROM categories GROUP BY ALL
    ) WINDOW w AS (PARTITION BY part, column_name)
)"""


MODEL_PAIR_CTES = build_pair_ctes("model")

_SAME_CATEGORIES = " AND ".join(
    f"r.{c} IS NOT DISTINCT FROM s.{c}" for c in CATEGORICAL_COLUMNS
)
_CLOSE_NUMBERS = " AND ".join(
    f"coalesce(abs(r.{x} - s.{x}) <= 0.01 * abs(s.{x}), r.{x} IS NULL AND s.{x} IS NULL)"
    for x in NUMERIC_COLUMNS
)
_SAME_NUMBERS = " AND ".join(
    f"r.{x} IS NOT DISTINCT FROM s.{x}" for x in NUMERIC_COLUMNS
)

MATCH_CTES = f"""
matches AS (
    SELECT patient_id, row_id, run_id, model, {_SAME_NUMBERS} AS is_exact
    FROM synthetic_rows s JOIN real_rows r ON {_SAME_CATEGORIES} AND {_CLOSE_NUMBERS}
),
screened AS (SELECT *, row_id IN (SELECT row_id FROM matches) AS is_copy FROM synthetic_rows)"""

DECISIONS_CTE = """
decisions AS (
    SELECT DISTINCT score_id, patient_id, trained_on, scored_at,
           score >= 0.5 AS predicted, label_value = 1 AS actual
    FROM patient_scores WHERE isfinite(score) AND label_value IN (0, 1)
)"""

OUTCOME_COUNTS = """
count(*) FILTER (predicted AND actual) AS tp,
count(*) FILTER (predicted AND NOT actual) AS fp,
count(*) FILTER (NOT predicted AND NOT actual) AS tn,
count(*) FILTER (NOT predicted AND actual) AS fn
"""

LATEST_LOSS_CTES = f"""
latest AS (
    SELECT run_id, epoch, {finite_or_null_sql("loss")} AS loss FROM training_losses
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1
)"""

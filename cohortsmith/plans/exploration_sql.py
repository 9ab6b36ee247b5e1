"""DuckDB reference queries for the jobs that filter, profile and compare tables."""

from cohortsmith.defaults import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, PATIENT_COLUMNS
from cohortsmith.plans.inputs_sql import (
    MODEL_PAIR_CTES,
    BASE_CTES,
    PATIENT_SELECT_LIST,
    unpivot_sql,
)

_PATIENT_CATEGORIES = (*CATEGORICAL_COLUMNS, "city", "deceased")
_REAL_DATASET = "(SELECT 'real' AS dataset, * REPLACE (deceased::VARCHAR AS deceased) FROM real_rows)"
_SYNTHETIC_QUERY = (
    f"WITH {BASE_CTES} SELECT row_id, model, {PATIENT_SELECT_LIST} FROM synthetic_rows"
)
_FIRST_FIVE_RACES_FILTER = """
count(race) OVER (PARTITION BY model) = 0
OR race IS NOT NULL AND dense_rank() OVER (PARTITION BY model ORDER BY race NULLS LAST) <= 5
"""
_PLOT_RANGE = """
min(x) - IF(min(x) = max(x), 0.5, 0) AS lo, max(x) + IF(min(x) = max(x), 0.5, 0) AS hi
"""
_DATASET_VALUES = f"""
{BASE_CTES}, present AS (FROM ({unpivot_sql("datasets", "dataset", NUMERIC_COLUMNS, "x")}) WHERE x IS NOT NULL)
"""


def _describe_sql(
    table: str, key: str, categorical_columns: tuple[str, ...] = CATEGORICAL_COLUMNS
) -> str:
    return f"""
SELECT {key}, column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS minimum, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS maximum
FROM ({unpivot_sql(table, key, NUMERIC_COLUMNS, "x")}) GROUP BY ALL
UNION ALL BY NAME
SELECT {key}, column_name, sum(n)::BIGINT AS n_values, count(category) AS n_unique,
       first(category ORDER BY n DESC, category) AS top_value, nullif(max(n), 0) AS top_count
FROM (
    SELECT {key}, column_name, category, count(category) AS n
    FROM ({unpivot_sql(table, key, categorical_columns, "category")}) GROUP BY ALL
) GROUP BY ALL
"""


def _table_summary_sql(table: str, categorical_columns: tuple[str, ...]) -> str:
    null_count_expr = " + ".join(
        f"({name} IS NULL)::INT" for name in NUMERIC_COLUMNS + categorical_columns
    )
    return f"""
SELECT dataset, count(*) AS n_rows, {len(NUMERIC_COLUMNS + categorical_columns)} AS n_columns,
       '{",".join(NUMERIC_COLUMNS)}' AS numeric_columns, '{",".join(categorical_columns)}' AS category_columns,
       sum({null_count_expr})::BIGINT AS missing_cells, count(*) FILTER ({null_count_expr} > 0) AS incomplete_rows
FROM {table} GROUP BY dataset
"""


def _column_metadata_sql(position: int, name: str) -> str:
    value_expr = name if name in NUMERIC_COLUMNS else "NULL::DOUBLE"
    decimal_cases = (
        f"WHEN bool_and(printf('%.{k}f', {value_expr})::DOUBLE = {value_expr}) THEN {k}"
        for k in range(7)
    )
    return f"""
SELECT '{name}' AS column_name, {position} AS position,
       '{"numerical" if name in NUMERIC_COLUMNS else "categorical"}' AS kind,
       avg(({name} IS NULL)::INT) AS null_rate, min({value_expr}) AS minimum, max({value_expr}) AS maximum,
       CASE {" ".join(decimal_cases)} END AS decimal_places
FROM real_rows
"""


def _any_column_matches_sql(columns: tuple[str, ...], pattern: str) -> str:
    return " OR ".join(
        f"regexp_matches({name}::VARCHAR, '{pattern}', 'i')" for name in columns
    )


SEARCHED_ROWS = f"{_SYNTHETIC_QUERY} WHERE {_any_column_matches_sql(PATIENT_COLUMNS, '^chronic|type [12]|ödren')}"

ROWS_IN_RANGE = f"{_SYNTHETIC_QUERY} WHERE age >= 65"

ROWS_WITH_LISTED_VALUES = f"{_SYNTHETIC_QUERY} QUALIFY {_FIRST_FIVE_RACES_FILTER}"

FILTERED_PROFILE = f"""
WITH {BASE_CTES},
kept AS (
    SELECT * FROM synthetic_rows
    WHERE ({_any_column_matches_sql(CATEGORICAL_COLUMNS, "chronic")}) AND age BETWEEN 40 AND 80
    QUALIFY {_FIRST_FIVE_RACES_FILTER}
),
padded AS (SELECT * FROM kept UNION ALL BY NAME SELECT model FROM models)
SELECT model, column_name,
       (SELECT count(*) FROM synthetic_rows s WHERE s.model = d.model) AS total_rows,
       (SELECT count(*) FROM kept k WHERE k.model = d.model) AS kept_rows,
       * EXCLUDE (model, column_name)
FROM ({_describe_sql("padded", "model")}) d
"""

FIRST_ROWS = f"""
WITH {BASE_CTES}
SELECT * FROM datasets QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY source_id) <= 5
"""

TABLE_SUMMARIES = f"""
WITH {BASE_CTES} {_table_summary_sql(_REAL_DATASET, _PATIENT_CATEGORIES)}
UNION ALL {_table_summary_sql("(FROM datasets WHERE dataset != 'real')", CATEGORICAL_COLUMNS)}
"""

REAL_PROFILE = f"""
WITH {BASE_CTES}, padded AS (FROM {_REAL_DATASET} UNION ALL BY NAME SELECT 'real' AS dataset)
SELECT * EXCLUDE (dataset) FROM ({_describe_sql("padded", "dataset", _PATIENT_CATEGORIES)})
"""

DISTINCT_VALUES = f"""
SELECT DISTINCT column_name, category,
       dense_rank() OVER (PARTITION BY column_name ORDER BY category) AS position
FROM ({unpivot_sql("patients", "patient_id", (*CATEGORICAL_COLUMNS, "city"), "category")})
WHERE category IS NOT NULL
"""

COLUMN_METADATA = f"WITH {BASE_CTES}" + " UNION ALL ".join(
    _column_metadata_sql(position, name)
    for position, name in enumerate((*PATIENT_COLUMNS, "city", "deceased"), start=1)
)

COMPARED_PROFILES = f"""
WITH {BASE_CTES}
SELECT dataset, column_name,
       CASE WHEN n_unique IS NOT NULL THEN 'string'
            WHEN dataset = 'real' AND column_name = 'age' THEN 'bigint'
            ELSE 'double' END AS data_type,
       * EXCLUDE (dataset, column_name)
FROM ({_describe_sql("datasets", "dataset")})
"""

COMPARED_HISTOGRAMS = f"""
WITH {MODEL_PAIR_CTES},
ranges AS (
    SELECT part, column_name, {_PLOT_RANGE}
    FROM numbers WHERE is_real AND x IS NOT NULL GROUP BY ALL
),
binned AS (
    SELECT part, column_name, is_real, least(19, floor((x - lo) * 20 / (hi - lo))) AS bin
    FROM numbers JOIN ranges USING (part, column_name) WHERE x BETWEEN lo AND hi
)
SELECT part AS model, column_name, grid.bin::INT AS bin, lo + grid.bin * (hi - lo) / 20 AS bin_left,
       count(*) FILTER (is_real) AS real_count, count(*) FILTER (NOT is_real) AS synthetic_count
FROM (SELECT *, unnest(range(20)) AS bin FROM ranges) grid
LEFT JOIN binned USING (part, column_name, bin) GROUP BY ALL
"""

DENSITY_HISTOGRAMS = f"""
WITH {_DATASET_VALUES},
ranges AS (SELECT dataset, column_name, count(*) AS n, {_PLOT_RANGE} FROM present GROUP BY ALL),
binned AS (
    SELECT dataset, column_name, least(29, floor((x - lo) * 30 / (hi - lo))) AS bin, count(*) AS k
    FROM present JOIN ranges USING (dataset, column_name) GROUP BY ALL
)
SELECT dataset, column_name, grid.bin::INT AS bin, lo + grid.bin * ((hi - lo) / 30) AS bin_left,
       (hi - lo) / 30 AS bin_width, coalesce(k, 0) AS n_values,
       n_values / (n * bin_width) AS density
FROM (SELECT *, unnest(range(30)) AS bin FROM ranges) grid
LEFT JOIN binned USING (dataset, column_name, bin)
"""

CATEGORY_SHARES = f"""
WITH {MODEL_PAIR_CTES}
SELECT part AS model, column_name, category, coalesce(p, 0) AS real_share,
       coalesce(q, 0) AS synthetic_share
FROM frequencies WHERE category IS NOT NULL
"""

TOP_CATEGORIES = f"""
SELECT model, column_name,
       row_number() OVER (PARTITION BY model, column_name ORDER BY real_share DESC, category)::INT
           AS position,
       category, real_share, synthetic_share
FROM ({CATEGORY_SHARES}) QUALIFY position <= 15
"""

"""DuckDB SQL for the quality metrics, implemented directly from their definitions."""

from itertools import combinations

from cohortsmith.defaults import NUMERIC_COLUMNS, PATIENT_COLUMNS
from cohortsmith.plans.inputs_sql import MODEL_PAIR_CTES, MATCH_CTES, build_pair_ctes

COLUMN_SCORE_CTES = """
ks AS (
    SELECT part, column_name, sum(r)::BIGINT AS real_values, sum(s)::BIGINT AS synthetic_values,
           1 - max(gap) AS score
    FROM (
        SELECT *, abs(sum(r) OVER (w ORDER BY x) / nullif(sum(r) OVER w, 0)
                    - sum(s) OVER (w ORDER BY x) / nullif(sum(s) OVER w, 0)) AS gap
        FROM (
            SELECT part, column_name, x, count(x) FILTER (is_real) AS r,
                   count(x) FILTER (NOT is_real) AS s
            FROM numbers GROUP BY ALL
        ) WINDOW w AS (PARTITION BY part, column_name)
    ) GROUP BY ALL
),
tv AS (
    SELECT part, column_name, sum(s)::BIGINT AS n_values, 1 - sum(abs(p - q)) / 2 AS score,
           count(*) FILTER (r > 0 AND s = 0) AS lost_categories,
           count(*) FILTER (s > 0 AND r = 0) AS invented_categories
    FROM frequencies GROUP BY ALL
),
column_scores AS (
    SELECT part, column_name, score FROM ks UNION ALL SELECT part, column_name, score FROM tv
)"""

_JS_DISTANCE_CTES = """
ranges AS (
    SELECT part, column_name, min(x) AS lo, nullif(max(x) - min(x), 0) AS span,
           count(x) FILTER (is_real) AS all_r, count(x) FILTER (NOT is_real) AS all_s
    FROM numbers GROUP BY ALL
),
binned AS (
    SELECT part, column_name, is_real, least(19, floor((x - lo) * 20 / span)) AS bin
    FROM numbers JOIN ranges USING (part, column_name) WHERE x IS NOT NULL
),
entries AS (
    SELECT part, column_name, NULL AS category,
           count(*) FILTER (is_real) / (nullif(all_r, 0) * span / 20) + 1e-10 AS a,
           count(*) FILTER (NOT is_real) / (nullif(all_s, 0) * span / 20) + 1e-10 AS b
    FROM (SELECT *, unnest(range(20)) AS bin FROM ranges)
    LEFT JOIN binned USING (part, column_name, bin)
    GROUP BY part, column_name, bin, all_r, all_s, span
    UNION ALL
    SELECT part, column_name, category, r + 1e-10 + 0 * p, s + 1e-10 + 0 * q FROM frequencies
),
js AS (
    SELECT part AS model, column_name, count(category) AS n_categories,
           round(sqrt(abs(sum(p * log2(2 * p / (p + q)) + q * log2(2 * q / (p + q)))) / 2), 4)
               AS js_distance
    FROM (
        SELECT *, a / sum(a) OVER w AS p, b / sum(b) OVER w AS q
        FROM entries WINDOW w AS (PARTITION BY part, column_name)
    ) GROUP BY ALL
)"""


def _correlation_sql(column_a: str, column_b: str) -> str:
    real_corr, synthetic_corr = (
        f"nullif(corr({column_a}, {column_b}) FILTER ({predicate}), 'nan')"
        for predicate in ("is_real", "NOT is_real")
    )
    return f"""
SELECT part AS model, '{column_a}' AS column_a, '{column_b}' AS column_b, {real_corr} AS real_correlation,
       {synthetic_corr} AS synthetic_correlation,
       1 - abs(real_correlation - synthetic_correlation) / 2 AS score
FROM paired GROUP BY part
"""


def _discretize_sql(name: str) -> str:
    if name not in NUMERIC_COLUMNS:
        return name
    lo, hi = (
        f"(SELECT {agg_func}({name}) FROM real_rows)" for agg_func in ("min", "max")
    )
    bin_expr = f"least(greatest(floor(({name} - {lo}) * 10 / ({hi} - {lo})), 0), 9)"
    return f"CASE WHEN {name} IS NULL THEN NULL WHEN {hi} > {lo} THEN {bin_expr} ELSE 0 END AS {name}"


def _contingency_sql(column_a: str, column_b: str) -> str:
    return f"""
SELECT part, '{column_a}' AS column_a, '{column_b}' AS column_b, count(*) FILTER (is_real) AS r,
       count(*) FILTER (NOT is_real) AS s
FROM levels GROUP BY part, {column_a}, {column_b}
"""


_MIXED_PAIRS = [
    pair
    for pair in combinations(sorted(PATIENT_COLUMNS), 2)
    if set(pair) - set(NUMERIC_COLUMNS)
]

_CORRELATION_CTE = f"""
correlations AS ({" UNION ALL ".join(_correlation_sql(*pair) for pair in combinations(sorted(NUMERIC_COLUMNS), 2))})
"""

_CONTINGENCY_CTES = f"""
levels AS MATERIALIZED (
    SELECT part, is_real, {", ".join(map(_discretize_sql, PATIENT_COLUMNS))} FROM paired
),
contingencies AS (
    SELECT part AS model, column_a, column_b, 1 - sum(gap) / 2 AS score
    FROM (
        SELECT *, abs(r / nullif(sum(r) OVER w, 0) - s / sum(s) OVER w) AS gap
        FROM ({" UNION ALL ".join(_contingency_sql(*pair) for pair in _MIXED_PAIRS)})
        WINDOW w AS (PARTITION BY part, column_a, column_b)
    ) GROUP BY ALL
)"""

QUALITY_SCORES = f"""
WITH {MODEL_PAIR_CTES}, {COLUMN_SCORE_CTES}, {_CORRELATION_CTE}, {_CONTINGENCY_CTES}
SELECT model, shapes, trends, list_avg([shapes, trends]) AS overall
FROM (SELECT part AS model, avg(score) AS shapes FROM column_scores GROUP BY ALL)
JOIN (
    SELECT model, avg(score) AS trends
    FROM (SELECT model, score FROM correlations UNION ALL SELECT model, score FROM contingencies)
    GROUP BY ALL
) USING (model)
"""

NUMERIC_JS_DISTANCES = f"""
WITH {MODEL_PAIR_CTES}, {_JS_DISTANCE_CTES}
SELECT * EXCLUDE (n_categories) FROM js WHERE column_name IN {NUMERIC_COLUMNS}
"""

CATEGORICAL_JS_DISTANCES = f"""
WITH {MODEL_PAIR_CTES}, {_JS_DISTANCE_CTES} SELECT * FROM js WHERE column_name NOT IN {NUMERIC_COLUMNS}
"""

FIDELITY_RANKING = f"""
WITH {MODEL_PAIR_CTES}, {_JS_DISTANCE_CTES}
SELECT model, column_name, js_distance, 1 - js_distance AS fidelity,
       coalesce(js_distance < 0.1, false) AS is_close,
       coalesce(js_distance <= 0.2, false) AS meets_line,
       row_number() OVER (PARTITION BY model ORDER BY js_distance NULLS LAST, column_name)::INT
           AS position
FROM js
"""

MEAN_FIDELITY = f"""
WITH {MODEL_PAIR_CTES}, {_JS_DISTANCE_CTES}
SELECT model, count(js_distance)::INT AS scored_columns,
       coalesce(avg(1 - js_distance), 0) AS overall
FROM js GROUP BY model
"""

KS_COMPLEMENTS = f"""
WITH {MODEL_PAIR_CTES}, {COLUMN_SCORE_CTES} SELECT part AS model, * EXCLUDE (part) FROM ks
"""

TV_COMPLEMENTS = f"""
WITH {MODEL_PAIR_CTES}, {COLUMN_SCORE_CTES} SELECT part AS model, * EXCLUDE (part, n_values) FROM tv
"""

CORRELATION_SIMILARITIES = (
    f"WITH {MODEL_PAIR_CTES}, {_CORRELATION_CTE} SELECT * FROM correlations"
)

CONTINGENCY_SIMILARITIES = (
    f"WITH {MODEL_PAIR_CTES}, {_CONTINGENCY_CTES} SELECT * FROM contingencies"
)

SHAPES_BY_RUN = f"""
WITH {build_pair_ctes("run_id")}, {COLUMN_SCORE_CTES}
SELECT run_id, n AS synthetic_rows, count(score)::INT AS scored_columns, avg(score) AS shapes,
       min(score) AS worst_score
FROM column_scores
JOIN (SELECT run_id, count(*) AS n FROM synthetic_rows GROUP BY ALL) ON run_id = part
GROUP BY ALL
"""

SUBGROUP_SCORES = f"""
WITH {build_pair_ctes("struct_pack(model, race)", "part.race = real_rows.race")}, {COLUMN_SCORE_CTES}, {MATCH_CTES}
SELECT model, race, n_real AS real_rows, n_synthetic AS synthetic_rows, shapes, matched_rows
FROM (
    SELECT part.model AS model, part.race AS race, avg(score) AS shapes
    FROM column_scores WHERE column_name != 'race' GROUP BY ALL
)
JOIN (SELECT race, count(*) AS n_real FROM real_rows GROUP BY ALL) USING (race)
JOIN (
    SELECT model, race, count(*) AS n_synthetic, count(*) FILTER (is_copy) AS matched_rows
    FROM screened GROUP BY ALL
) USING (model, race)
"""

"""DuckDB SQL for the scorecard, composed from the four audit queries."""

from cohortsmith.operators.audit import SCORECARD_DESCRIPTIONS
from cohortsmith.plans.fairness_sql import BIAS_SCORES
from cohortsmith.plans.privacy_sql import COPY_RISK
from cohortsmith.plans.quality_sql import QUALITY_SCORES
from cohortsmith.plans.utility_sql import UTILITY_GAPS

_SCORECARD_METRICS_UNION = " UNION ALL ".join(
    f"SELECT model, '{metric}' AS metric, {position} AS position, {metric} AS metric_value, "
    f"'{description}' AS interpretation FROM audits"
    for position, (metric, description) in enumerate(
        SCORECARD_DESCRIPTIONS.items(), start=1
    )
)

SCORECARD_ROWS = f"""
WITH audits AS MATERIALIZED (
    SELECT * FROM ({QUALITY_SCORES}) JOIN ({COPY_RISK}) USING (model)
    JOIN ({BIAS_SCORES}) USING (model) LEFT JOIN ({UTILITY_GAPS}) USING (model)
)
{_SCORECARD_METRICS_UNION}
"""

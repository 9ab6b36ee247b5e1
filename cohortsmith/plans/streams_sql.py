"""DuckDB SQL for the expected output of each streaming job once all input is processed."""

from cohortsmith.plans.fairness_sql import ratios
from cohortsmith.plans.inputs_sql import (
    DECISIONS_CTE,
    LATEST_LOSS_CTES,
    MATCH_CTES,
    OUTCOME_COUNTS,
    BASE_CTES,
    build_pair_ctes,
)
from cohortsmith.plans.quality_sql import COLUMN_SCORE_CTES

SCREENED_ROWS = f"WITH {BASE_CTES}, {MATCH_CTES} SELECT row_id, run_id, model, is_copy FROM screened"

DAILY_FIDELITY = f"""
WITH {build_pair_ctes("struct_pack(model, sample_day := sampled_at::DATE)")}, {COLUMN_SCORE_CTES}
SELECT part.model AS model, part.sample_day AS sample_day, column_name, n_values, score FROM tv
"""

CURRENT_IMPACT_RATIOS = f"""
WITH {ratios("synthetic_rows", "model")}
SELECT model, attribute, group_value, positive_class, n_rows, ratio, ratio < 0.8 AS below_line
FROM ratios
"""

DAILY_ERROR_RATES = f"""
WITH {DECISIONS_CTE}
SELECT scored_at::DATE AS score_day, trained_on, race, {OUTCOME_COUNTS},
       fp / nullif(fp + tn, 0) AS fpr, fn / nullif(fn + tp, 0) AS fnr
FROM decisions JOIN patients USING (patient_id) WHERE race IS NOT NULL GROUP BY 1, 2, 3
"""

RUN_PROGRESS = f"""
WITH {LATEST_LOSS_CTES}
SELECT run_id, count(loss) AS good_epochs, count(*) - count(loss) AS bad_epochs,
       max(epoch) FILTER (loss IS NOT NULL) AS last_epoch, arg_max(loss, epoch) AS last_loss,
       list_avg((list(loss ORDER BY epoch DESC) FILTER (loss IS NOT NULL))[1 : count(loss) // 10])
           AS smoothed_loss
FROM latest GROUP BY run_id
"""

"""Expected results of the streaming queries after all input is processed, in DuckDB SQL."""

from keepline.plans import quality_sql, scoring_sql
from keepline.plans.inputs_sql import MATCHED_CTE, SCORES_CTE, level

STREAM_CLEAN_SUBSCRIBERS = quality_sql.PREPROCESS_SUBSCRIBERS

STREAM_SCORE_BATCHES = scoring_sql.SCORE_BATCH_STORED_LOGISTIC

STREAM_MONITOR_ACCURACY = f"""
WITH {MATCHED_CTE}
SELECT run_id, score_month, count(*) AS num_predictions, sum(correct)::BIGINT AS correct_count,
       sum(correct) / count(*) AS accuracy, 5 * sum(correct) < 4 * count(*) AS below_target
FROM matched WHERE run_id IS NOT NULL GROUP BY run_id, score_month"""

STREAM_DAILY_RISK_COUNTS = f"""
WITH {SCORES_CTE}
SELECT scored_at::DATE AS score_date, {level("churn_probability")} AS risk_level, count(*) AS num_predictions,
       avg(churn_probability) AS mean_probability
FROM scores GROUP BY 1, 2"""

STREAM_RETENTION_TARGETS = f"""
SELECT customer_id, prediction_id, scored_at, churn_probability, risk_level
FROM ({scoring_sql.UPSERT_CURRENT_SCORES}) WHERE churn_probability >= 0.5"""

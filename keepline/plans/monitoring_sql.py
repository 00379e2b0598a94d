"""DuckDB SQL equivalents of the monitoring and retraining queries."""

from keepline.plans.inputs_sql import (
    BATCHES_CTE,
    CATEGORICAL_COLUMNS,
    DERIVED_CTE,
    MATCHED_CTE,
    MODEL_ORDER_SQL,
    FINANCIAL_METRICS_SQL,
    RESOLVED_OUTCOMES_CTE,
    render_per_column,
)

MONITOR_ACCURACY = f"""
WITH {MATCHED_CTE},
months AS (
    SELECT coalesce(model_name, 'unknown') AS model_name, score_month, count(*) AS n, sum(correct) AS c
    FROM matched LEFT JOIN model_runs USING (run_id) GROUP BY 1, 2)
SELECT model_name, score_month, n AS num_predictions, c / n AS accuracy, lag(c / n) OVER w AS previous_accuracy,
       coalesce(20 * (lag(c) OVER w * n - c * lag(n) OVER w) > n * lag(n) OVER w, false) AS alert
FROM months WINDOW w AS (PARTITION BY model_name ORDER BY score_month)"""

MONTHLY_CAMPAIGN_ROI = f"""
WITH {MATCHED_CTE}
SELECT *, {FINANCIAL_METRICS_SQL}
FROM (SELECT score_month, count(*) FILTER (contacted AND actual = 1) AS tp,
             count(*) FILTER (contacted AND actual = 0) AS fp, count(*) FILTER (NOT contacted AND actual = 1) AS fn
      FROM (SELECT customer_id, score_month, actual, bool_or(prediction = 1) AS contacted FROM matched GROUP BY ALL)
      GROUP BY score_month)"""

OUTCOME_COVERAGE = f"""
WITH {MATCHED_CTE}
SELECT score_month, count(scored + actual) AS matched_count, count(*) - count(actual) AS scored_only_count,
       count(*) - count(scored) AS reported_only_count, count(scored + actual) / nullif(count(scored), 0) AS coverage
FROM (SELECT DISTINCT customer_id, score_month, 1 AS scored FROM decisions)
FULL JOIN settled USING (customer_id, score_month)
GROUP BY score_month"""

COMPARE_MODEL_VERSIONS = f"""
WITH {MATCHED_CTE},
verdicts AS (
    SELECT * FROM matched
    QUALIFY row_number() OVER (
        PARTITION BY run_id, customer_id, score_month ORDER BY scored_at DESC, prediction_id DESC) = 1)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared_cases, avg(a.correct) AS accuracy_a,
       avg(b.correct) AS accuracy_b, count(*) FILTER (a.correct > b.correct) AS only_a_right,
       count(*) FILTER (a.correct < b.correct) AS only_b_right
FROM verdicts AS a JOIN verdicts AS b USING (customer_id, score_month) WHERE a.run_id < b.run_id GROUP BY 1, 2"""

_BINS = f"""unnest({["monthly_charges", *CATEGORICAL_COLUMNS]}) AS column_name,
    unnest([floor(monthly_charges / 10)::BIGINT::VARCHAR, {render_per_column("@", CATEGORICAL_COLUMNS)}]) AS bin"""

FEATURE_DRIFT = f"""
WITH {DERIVED_CTE}, {BATCHES_CTE},
actual AS (
    SELECT batch_date, column_name, bin, count(*) / sum(count(*)) OVER (PARTITION BY batch_date, column_name) AS a
    FROM (SELECT batch_date, {_BINS} FROM batches) GROUP BY batch_date, column_name, bin),
baseline AS (
    SELECT column_name, bin, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS e
    FROM (SELECT {_BINS} FROM derived) GROUP BY column_name, bin),
expected AS (SELECT * FROM baseline JOIN (SELECT DISTINCT batch_date, column_name FROM actual) USING (column_name))
SELECT batch_date, column_name, count(*) AS bin_count,
       sum((greatest(a, 0.0001) - greatest(e, 0.0001)) * ln(greatest(a, 0.0001) / greatest(e, 0.0001))) AS psi
FROM actual FULL JOIN expected USING (batch_date, column_name, bin)
WHERE EXISTS (SELECT 1 FROM baseline) GROUP BY batch_date, column_name"""

BEST_MODEL_USAGE = f"""
WITH periods AS (
    SELECT trained_at AS valid_from, lead(trained_at) OVER (ORDER BY trained_at) AS valid_to
    FROM (SELECT DISTINCT trained_at FROM model_runs)),
current_runs AS (
    SELECT valid_from, valid_to, run_id AS best_run_id, model_name, coalesce(if(isnan(auc), NULL, auc), 0) AS auc
    FROM periods JOIN model_runs ON trained_at <= valid_from
    QUALIFY row_number() OVER (PARTITION BY valid_from, model_name ORDER BY trained_at DESC, run_id DESC) = 1),
best AS (
    SELECT * FROM current_runs
    QUALIFY row_number() OVER (PARTITION BY valid_from ORDER BY auc DESC, {MODEL_ORDER_SQL}) = 1)
SELECT valid_from, valid_to, best_run_id, model_name, auc, count(DISTINCT prediction_id) AS num_predictions,
       count(DISTINCT prediction_id) FILTER (run_id = best_run_id) AS by_best_count
FROM best LEFT JOIN prediction_log ON scored_at >= valid_from AND scored_at < coalesce(valid_to, 'infinity')
GROUP BY ALL"""

RETRAIN_DUE = f"""
WITH {MATCHED_CTE},
current_runs AS (
    SELECT model_name, run_id,
           ((epoch_us(TIMESTAMP '2026-01-05 02:00:00') - epoch_us(trained_at)) // 86400000000)::INT
               AS days_since_training
    FROM model_runs WHERE trained_at <= TIMESTAMP '2026-01-05 02:00:00'
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY trained_at DESC, run_id DESC) = 1)
SELECT *, days_since_training >= 30 AS due_by_age, coalesce(live_accuracy < 0.8, false) AS due_by_accuracy,
       due_by_age OR due_by_accuracy AS is_due
FROM (SELECT model_name, run_id, days_since_training, count(correct) AS num_predictions, avg(correct) AS live_accuracy
      FROM current_runs LEFT JOIN matched USING (run_id) GROUP BY ALL)"""

UPSERT_OUTCOMES = f"""
WITH {RESOLVED_OUTCOMES_CTE} SELECT customer_id, score_month AS outcome_month, actual, reported_at, was_disputed FROM settled"""

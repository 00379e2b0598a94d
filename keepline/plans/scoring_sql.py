"""The stored-model scoring and risk queries in DuckDB SQL."""

from keepline.plans.inputs_sql import (
    BATCHES_CTE,
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    SCORES_CTE,
    render_per_column,
    level,
)

_TERMS = f"""{BATCHES_CTE},
attributes (row_id, source_column, number, text) AS (
    {render_per_column("SELECT row_id, '@', TRY_CAST(@ AS DOUBLE), @::VARCHAR FROM batches", NUMERIC_COLUMNS + CATEGORICAL_COLUMNS, " UNION ALL ")}),
terms AS (
    SELECT row_id, source_column,
           sum(coalesce(weight * CASE WHEN category IS NULL THEN number ELSE (text = category)::INT END
                        / nullif(divisor, 0), 0)) AS term
    FROM attributes JOIN model_slots USING (source_column) WHERE slot >= 0 GROUP BY row_id, source_column)"""

SCORE_BATCH_STORED_LOGISTIC = f"""
WITH {_TERMS}
SELECT row_id, batch_date, customer_id, churn_probability, (churn_probability > 0.5)::DOUBLE AS predicted_churn,
       {level("churn_probability")} AS risk_level
FROM batches JOIN (
    SELECT row_id, 1 / (1 + exp(-sum(term) - (SELECT weight FROM model_slots WHERE slot = -1))) AS churn_probability
    FROM terms GROUP BY row_id) USING (row_id)"""

EXPLAIN_BATCH_SCORES = f"""
WITH {_TERMS}
SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY contribution DESC, source_column)::INT AS driver_rank,
       source_column, contribution
FROM (SELECT *, term - avg(term) OVER (PARTITION BY source_column) AS contribution FROM terms)
QUALIFY driver_rank <= 3"""

_LEVELS = f"""{SCORES_CTE},
levels AS (
    SELECT *, {level("churn_probability")} AS risk_level FROM scores WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, score_month ORDER BY scored_at DESC, prediction_id DESC) = 1
)"""

RISK_TIER_SUMMARY = f"""
WITH {_LEVELS}
SELECT score_month, risk_level, count(*) AS customer_count,
       count(*) / sum(count(*)) OVER (PARTITION BY score_month) AS month_share,
       sum(churn_probability) AS expected_leavers
FROM levels GROUP BY score_month, risk_level"""

RISK_TIER_MIGRATION = f"""
WITH {_LEVELS}
SELECT this.score_month, coalesce(previous.risk_level, 'Unscored') AS from_level, this.risk_level AS to_level,
       count(*) AS customer_count
FROM levels AS this LEFT JOIN levels AS previous
  ON previous.customer_id = this.customer_id AND previous.score_month + INTERVAL 1 MONTH = this.score_month
GROUP BY ALL"""

UPSERT_CURRENT_SCORES = f"""
WITH {SCORES_CTE}
SELECT customer_id, prediction_id, run_id, scored_at, churn_probability, {level("churn_probability")} AS risk_level,
       min(scored_at) OVER (PARTITION BY customer_id) AS first_scored_at
FROM scores WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, prediction_id DESC) = 1"""

_CHARGES = """(
    SELECT trim(customer_id, ' ') AS customer_id, max(monthly_charges) AS monthly_charges
    FROM subscribers WHERE NOT isnan(monthly_charges) GROUP BY 1)"""

REVENUE_AT_RISK = f"""
SELECT risk_level, count(*) AS customer_count, count(monthly_charges) AS billed_count,
       coalesce(sum(monthly_charges), 0) AS monthly_revenue,
       coalesce(sum(monthly_charges * churn_probability), 0) AS expected_monthly_loss
FROM ({UPSERT_CURRENT_SCORES}) LEFT JOIN {_CHARGES} USING (customer_id) GROUP BY risk_level"""

RETENTION_TARGETS = f"""
SELECT customer_id, row_number() OVER (ORDER BY churn_probability DESC, customer_id) AS call_rank, scored_at,
       churn_probability, risk_level, monthly_charges,
       ['offer_discount_or_upgrade', 'assign_success_manager', 'resolve_support_tickets'] AS recommended_actions
FROM ({UPSERT_CURRENT_SCORES}) LEFT JOIN {_CHARGES} USING (customer_id)
WHERE churn_probability >= 0.5"""

"""DuckDB common table expressions (CTEs) for shared query inputs."""

from keepline.schema import RAW_TYPES, SUBSCRIBER_COLUMNS

TEXT_COLUMNS = [
    column
    for column, dtype in RAW_TYPES.items()
    if dtype == "string" and column != "total_charges"
]
SERVICE_COLUMNS = SUBSCRIBER_COLUMNS[6:15]
CATEGORICAL_COLUMNS = [*TEXT_COLUMNS[1:-1], "tenure_group"]
NUMERIC_COLUMNS = [
    "senior_citizen",
    "tenure",
    "monthly_charges",
    "total_charges",
    "charges_per_tenure",
    "log_monthly_charges",
    "log_total_charges",
    "total_services",
    "has_premium_services",
    "charge_ratio",
    "is_high_value",
]


def render_per_column(template: str, columns, separator: str = ", ") -> str:
    """Render the template once per column, replacing every '@' with the column name, and join the results."""
    return separator.join(template.replace("@", column) for column in columns)


def decimal(text: str) -> str:
    """Return a SQL expression that parses text as a finite DOUBLE, or NULL if it is invalid."""
    return f"""CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"""


def integer(text: str, sql_type: str = "INTEGER") -> str:
    """Return a SQL expression that parses text as an integer of `sql_type`, or NULL if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {sql_type}) END"


def level(probability: str) -> str:
    """Return a SQL expression that maps a probability to a risk level. Lower bounds are inclusive."""
    return f"CASE WHEN {probability} >= 0.7 THEN 'High' WHEN {probability} >= 0.4 THEN 'Medium' ELSE 'Low' END"


TOTAL_CHARGES_SQL = decimal(
    r"regexp_replace(total_charges, '[ \t\n\x0B\f\r]', '', 'g')"
)

FILL_SQL = f"""* REPLACE ({render_per_column("coalesce(@, 'Unknown') AS @", TEXT_COLUMNS)},
    coalesce(senior_citizen, 0) AS senior_citizen, coalesce(tenure, 0) AS tenure,
    coalesce(if(isnan(monthly_charges), NULL, monthly_charges), 0) AS monthly_charges,
    coalesce({TOTAL_CHARGES_SQL}, if(isnan(monthly_charges), NULL, monthly_charges), 0) AS total_charges)"""

TRIM_SQL = f"""* REPLACE ({render_per_column("trim(@, ' ') AS @", TEXT_COLUMNS)})"""

DERIVED_FEATURES_SQL = f"""
    CASE WHEN tenure > 0 THEN monthly_charges / tenure WHEN tenure <= 0 THEN monthly_charges END AS charges_per_tenure,
    CASE WHEN monthly_charges > -1 THEN ln(1 + monthly_charges) END AS log_monthly_charges,
    CASE WHEN total_charges > -1 THEN ln(1 + total_charges) END AS log_total_charges,
    ({render_per_column("coalesce(@ IN ('Yes', 'DSL', 'Fiber optic'), false)::INT", SERVICE_COLUMNS, " + ")})::DOUBLE AS total_services,
    CASE WHEN tenure <= 12 THEN '0-1yr' WHEN tenure <= 24 THEN '1-2yr' WHEN tenure <= 48 THEN '2-4yr'
         WHEN tenure <= 72 THEN '4-6yr' WHEN tenure > 72 THEN '6+yr' END AS tenure_group,
    coalesce('Yes' IN (online_security, online_backup, tech_support), false)::DOUBLE AS has_premium_services,
    coalesce(CASE WHEN tenure > 0 AND monthly_charges > 0 THEN total_charges / (monthly_charges * tenure) END, 1)
        AS charge_ratio,
    coalesce(monthly_charges > 70, false)::DOUBLE AS is_high_value"""

CLEANED_CTE = (
    f"cleaned AS (SELECT {TRIM_SQL} FROM (SELECT DISTINCT {FILL_SQL} FROM subscribers))"
)

DERIVED_CTE = (
    f"{CLEANED_CTE}, derived AS (SELECT *, {DERIVED_FEATURES_SQL} FROM cleaned)"
)

LABELLED_CTE = f"""{DERIVED_CTE},
labelled AS (
    SELECT *, (churn = 'Yes')::DOUBLE AS label,
           CASE WHEN ('0x' || md5('42:' || customer_id)[1:8])::BIGINT % 100 < 80 THEN 'train' ELSE 'test' END
               AS split_name
    FROM derived WHERE churn IN ('Yes', 'No')),
train AS (SELECT * FROM labelled WHERE split_name = 'train')"""

BATCHES_CTE = f"batches AS (SELECT *, {DERIVED_FEATURES_SQL} FROM (SELECT {TRIM_SQL} FROM (SELECT {FILL_SQL} FROM scoring_batches)))"

HOLDOUT_CTE = """holdout AS (
    SELECT * FROM holdout_scores
    WHERE label IN (0, 1) AND prediction IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score))"""

SCORES_CTE = """scores AS (
    SELECT DISTINCT *, date_trunc('month', scored_at)::DATE AS score_month
    FROM prediction_log WHERE churn_probability BETWEEN 0 AND 1 AND NOT isnan(churn_probability))"""

RESOLVED_OUTCOMES_CTE = """settled AS (
    SELECT customer_id, date_trunc('month', outcome_month)::DATE AS score_month, actual, reported_at,
           count(DISTINCT actual) OVER (PARTITION BY customer_id, score_month) = 2 AS was_disputed
    FROM outcomes WHERE customer_id IS NOT NULL AND outcome_month IS NOT NULL AND actual IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY customer_id, score_month ORDER BY reported_at DESC, actual DESC) = 1)"""

MATCHED_CTE = f"""{RESOLVED_OUTCOMES_CTE},
decisions AS (
    SELECT DISTINCT *, date_trunc('month', scored_at)::DATE AS score_month
    FROM prediction_log WHERE prediction IN (0, 1) AND customer_id IS NOT NULL),
matched AS (
    SELECT *, (prediction = actual)::INT AS correct FROM decisions JOIN settled USING (customer_id, score_month))"""

FINANCIAL_METRICS_SQL = """300 * tp::DOUBLE AS revenue_saved, 100 * (tp + fp)::DOUBLE AS campaign_cost,
    1000 * fn::DOUBLE AS revenue_lost, revenue_saved - campaign_cost AS net_benefit,
    coalesce(100 * net_benefit / nullif(campaign_cost, 0), 0) AS roi_percentage"""

MODEL_ORDER_SQL = """CASE model_name WHEN 'logistic_regression' THEN 1 WHEN 'random_forest' THEN 2
    WHEN 'gbt_classifier' THEN 3 ELSE 4 END, model_name"""

CSV_CELLS_CTE = """
split AS (
    SELECT *, regexp_full_match(line_text, '("([^"]|"")*"|[^,"][^,]*|)(,("([^"]|"")*"|[^,"][^,]*|))*') AS is_closed,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE coalesce(field, '') END
            FOR field IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^,]*)', 1)] AS fields
    FROM export_lines),
headers AS (SELECT file_name, line_text AS header_text, fields AS names FROM split WHERE line_no = 1),
cells AS (
    SELECT file_name, line_no, generate_subscripts(names, 1) AS column_position,
           lower(replace(unnest(names), '_', '')) AS name, nullif(unnest(fields), '') AS value
    FROM split JOIN headers USING (file_name)
    WHERE line_text NOT IN ('', header_text) AND is_closed AND len(fields) = len(names))"""

CSV_NUMERIC_EXPRS = {
    "senior_citizen": integer("trim(senior_citizen, ' ')"),
    "tenure": integer("trim(tenure, ' ')"),
    "monthly_charges": decimal("trim(monthly_charges, ' ')"),
}

ACCEPTED_CTE = f"""{CSV_CELLS_CTE},
records AS (
    SELECT file_name, line_no, {render_per_column("max(value) FILTER (name = replace('@', '_', '')) AS @", SUBSCRIBER_COLUMNS)},
           list(name) AS names
    FROM cells GROUP BY file_name, line_no),
accepted AS (
    SELECT * REPLACE ({", ".join(f"{expr} AS {column}" for column, expr in CSV_NUMERIC_EXPRS.items())})
    FROM records
    WHERE {" AND ".join(f"({column} IS NULL OR {expr} IS NOT NULL)" for column, expr in CSV_NUMERIC_EXPRS.items())})"""

"""The loading, profiling and cleaning queries in DuckDB SQL."""

from keepline.plans.inputs_sql import (
    ACCEPTED_CTE,
    TOTAL_CHARGES_SQL,
    CLEANED_CTE,
    CSV_CELLS_CTE,
    CSV_NUMERIC_EXPRS,
    TEXT_COLUMNS,
    decimal,
    render_per_column,
    integer,
)
from keepline.schema import SOURCE_NAMES, SUBSCRIBER_COLUMNS

INGEST_SUBSCRIBER_CSV = f"WITH {ACCEPTED_CTE} SELECT * EXCLUDE (names) FROM accepted"

_UNREADABLE = " ".join(
    f"WHEN {column} IS NOT NULL AND {parse_expr} IS NULL THEN 'unreadable_{column}'"
    for column, parse_expr in CSV_NUMERIC_EXPRS.items()
)

INGEST_LINE_AUDIT = f"""
WITH {ACCEPTED_CTE},
judged AS (
    SELECT file_name, line_no,
           CASE WHEN line_no = 1 THEN 'header' WHEN line_text = '' THEN 'empty_line'
                WHEN line_text = header_text THEN 'repeated_header' WHEN header_text IS NULL THEN 'no_header'
                WHEN NOT is_closed THEN 'open_quote' WHEN len(fields) <> len(headers.names) THEN 'wrong_field_count'
                {_UNREADABLE} END AS reason
    FROM split LEFT JOIN headers USING (file_name) LEFT JOIN records USING (file_name, line_no))
SELECT file_name,
       CASE WHEN reason IS NULL THEN 'accepted' WHEN reason = 'header' THEN 'header'
            WHEN reason IN ('empty_line', 'repeated_header') THEN 'skipped' ELSE 'rejected' END AS status,
       reason, count(*) AS line_count, min(line_no) AS first_line_no
FROM judged GROUP BY file_name, reason"""

_UNPADDED = "trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

INFER_CSV_SCHEMA = f"""
WITH {CSV_CELLS_CTE},
typed AS (
    SELECT file_name, column_position, count(*) AS filled_values,
           CASE count(*) WHEN count({integer("value")}) THEN 'int'
                WHEN count({integer("value", "BIGINT")}) THEN 'bigint'
                WHEN count({decimal(_UNPADDED)}) THEN 'double' END AS number_type
    FROM cells WHERE value IS NOT NULL GROUP BY file_name, column_position)
SELECT file_name, column_position::INT AS column_position, column_name, coalesce(filled_values, 0) AS filled_values,
       coalesce(number_type, 'string') AS inferred_type,
       CASE WHEN lower(replace(column_name, '_', '')) = 'customerid' THEN 'id'
            WHEN lower(replace(column_name, '_', '')) = 'churn' THEN 'target'
            WHEN number_type IS NULL THEN 'categorical' ELSE 'numeric' END AS feature_role
FROM (SELECT file_name, generate_subscripts(names, 1) AS column_position, unnest(names) AS column_name FROM headers)
LEFT JOIN typed USING (file_name, column_position)"""


def _json_text(column: str) -> str:
    key = SOURCE_NAMES[column]
    return f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN nullif(trim(doc ->> '$.{key}', ' '), '') END"


def _json_number(column: str, parse_number) -> str:
    return parse_number(f"(doc -> '$.{SOURCE_NAMES[column]}')::VARCHAR")


def _json_text_or_default(default: str, *columns: str) -> str:
    return ", ".join(
        f"coalesce({_json_text(column)}, '{default}') AS {column}" for column in columns
    )


_REQUIRED = f"""required AS (
    SELECT *, {_json_text("customer_id")} AS customer_id, {_json_number("tenure", integer)} AS tenure,
           {_json_number("monthly_charges", decimal)} AS monthly_charges
    FROM (SELECT DISTINCT request_id, received_at, TRY_CAST(body AS JSON) AS doc FROM score_requests))"""

FILL_REQUEST_DEFAULTS = f"""
WITH {_REQUIRED}
SELECT request_id, customer_id, {_json_text_or_default("Male", "gender")},
       coalesce({_json_number("senior_citizen", integer)}, 0) AS senior_citizen,
       {_json_text_or_default("No", "partner", "dependents")}, tenure, {_json_text_or_default("Yes", "phone_service")},
       {_json_text_or_default("No", "multiple_lines")}, {_json_text_or_default("DSL", "internet_service")},
       {_json_text_or_default("No", *SUBSCRIBER_COLUMNS[9:15])}, {_json_text_or_default("Month-to-month", "contract")},
       {_json_text_or_default("Yes", "paperless_billing")}, {_json_text_or_default("Electronic check", "payment_method")}, monthly_charges,
       coalesce({_json_number("total_charges", decimal)}, tenure * monthly_charges) AS total_charges
FROM required WHERE customer_id IS NOT NULL AND tenure IS NOT NULL AND monthly_charges IS NOT NULL"""

REQUEST_ERROR_RATES = f"""
WITH {_REQUIRED}
SELECT received_at::DATE AS request_date,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'the body is not one JSON object'
            WHEN customer_id IS NULL THEN 'customerID is missing or invalid'
            WHEN tenure IS NULL THEN 'tenure is missing or invalid'
            WHEN monthly_charges IS NULL THEN 'MonthlyCharges is missing or invalid' END AS error,
       count(*) AS request_count, count(*) / sum(count(*)) OVER (PARTITION BY request_date) AS day_share
FROM required GROUP BY 1, 2"""

PREPROCESS_SUBSCRIBERS = f"WITH {CLEANED_CTE} SELECT * FROM cleaned"

_TEXT_GAPS = r"""SELECT '@', count(*) - count(@), count(*) FILTER (regexp_full_match(@, '[ \t\n\x0B\f\r]*')), count(*)
    FROM subscribers"""
_NUMBER_GAPS = "SELECT '@', count(*) FILTER (@ IS NULL OR isnan(@::DOUBLE)), 0, count(*) FROM subscribers"

MISSING_VALUE_PROFILE = f"""
WITH gaps (column_name, missing_count, blank_count, row_count) AS (
    {render_per_column(_TEXT_GAPS, [*TEXT_COLUMNS, "total_charges"], " UNION ALL ")}
    UNION ALL {render_per_column(_NUMBER_GAPS, ["senior_citizen", "tenure", "monthly_charges"], " UNION ALL ")})
SELECT column_name, missing_count, blank_count, 100 * missing_count / row_count AS missing_pct
FROM gaps WHERE missing_count + blank_count > 0"""

CLASS_DISTRIBUTION = """
SELECT churn, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share FROM subscribers GROUP BY churn"""

NUMERIC_SUMMARY = f"WITH {CLEANED_CTE} " + render_per_column(
    """SELECT '@' AS column_name, count(*) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
              min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
              quantile_cont(x, 0.75) AS q3, max(x) AS max_value
       FROM (SELECT @::DOUBLE AS x FROM cleaned)""",
    ["tenure", "monthly_charges", "total_charges"],
    " UNION ALL ",
)

VALIDATION_REPORT = f"""
WITH {CLEANED_CTE}
SELECT count(*) AS row_count, coalesce(list(DISTINCT churn ORDER BY churn), []) AS target_values,
       count(*) FILTER (churn NOT IN ('Yes', 'No')) AS unlabelled_rows,
       count(*) FILTER (monthly_charges < 0) AS negative_charge_rows,
       min(tenure) AS min_tenure, max(tenure) AS max_tenure
FROM cleaned"""

DUPLICATE_REPORT = f"""
WITH {CLEANED_CTE}
SELECT (SELECT count(*) FROM subscribers) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM subscribers)) AS distinct_raw_rows,
       (SELECT count(*) FROM cleaned) AS cleaned_rows,
       (SELECT count(*) FROM subscribers) - (SELECT count(*) FROM cleaned) AS removed_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned)) AS distinct_trimmed_rows"""

CONFLICTING_CUSTOMER_IDS = f"""
WITH {CLEANED_CTE}
SELECT customer_id, count(*) AS row_count, count(DISTINCT cleaned) AS version_count,
       [name FOR name IN [{render_per_column("CASE WHEN count(DISTINCT @) > 1 THEN '@' END", sorted(SUBSCRIBER_COLUMNS))}]
        IF name IS NOT NULL] AS differing_columns,
       bool_or(churn = 'Yes') AND bool_or(churn = 'No') AS label_conflict
FROM cleaned WHERE customer_id <> 'Unknown' GROUP BY customer_id HAVING version_count > 1"""

_NUMBERS = ["senior_citizen", "tenure", "monthly_charges", "total_charges"]
_OR_MEDIAN = "coalesce(@, (SELECT list(@ ORDER BY @ NULLS LAST)[(count(@) + 1) // 2] FROM numbers), 0) AS @"

IMPUTE_MEDIAN = f"""
WITH numbers AS (
    SELECT customer_id, senior_citizen, tenure, if(isnan(monthly_charges), NULL, monthly_charges) AS monthly_charges,
           {TOTAL_CHARGES_SQL} AS total_charges
    FROM subscribers)
SELECT customer_id,
       {render_per_column(_OR_MEDIAN, _NUMBERS)},
       {render_per_column("(numbers.@ IS NULL)::INT", _NUMBERS, " + ")} AS imputed_count
FROM numbers"""

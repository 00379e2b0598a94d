"""Subscriber column definitions and input table schemas."""

from collections.abc import Mapping

ID_COLUMN = "customer_id"
TARGET_COLUMN = "churn"

# Subscriber fields as (column name, source name in CSV headers and JSON requests, raw SQL type).
SUBSCRIBER_FIELDS = (
    ("customer_id", "customerID", "string"),
    ("gender", "gender", "string"),
    ("senior_citizen", "SeniorCitizen", "int"),
    ("partner", "Partner", "string"),
    ("dependents", "Dependents", "string"),
    ("tenure", "tenure", "int"),
    ("phone_service", "PhoneService", "string"),
    ("multiple_lines", "MultipleLines", "string"),
    ("internet_service", "InternetService", "string"),
    ("online_security", "OnlineSecurity", "string"),
    ("online_backup", "OnlineBackup", "string"),
    ("device_protection", "DeviceProtection", "string"),
    ("tech_support", "TechSupport", "string"),
    ("streaming_tv", "StreamingTV", "string"),
    ("streaming_movies", "StreamingMovies", "string"),
    ("contract", "Contract", "string"),
    ("paperless_billing", "PaperlessBilling", "string"),
    ("payment_method", "PaymentMethod", "string"),
    ("monthly_charges", "MonthlyCharges", "double"),
    ("total_charges", "TotalCharges", "string"),
    ("churn", "Churn", "string"),
)

SUBSCRIBER_COLUMNS = tuple(column for column, _, _ in SUBSCRIBER_FIELDS)
SOURCE_NAMES = {column: source_name for column, source_name, _ in SUBSCRIBER_FIELDS}
RAW_TYPES = {column: sql_type for column, _, sql_type in SUBSCRIBER_FIELDS}
CLEAN_TYPES = {**RAW_TYPES, "total_charges": "double"}
BATCH_TYPES = {"row_id": "bigint", "batch_date": "date", **RAW_TYPES}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(
        f"{column} {sql_type}" for column, sql_type in column_types.items()
    )


VECTOR_SCHEMA = "row_id bigint, features array<double>, label double, churn string"

TABLE_SCHEMAS = {
    "subscribers": to_ddl(RAW_TYPES),
    "export_lines": "file_name string, line_no bigint, line_text string",
    "scoring_batches": to_ddl(BATCH_TYPES),
    "score_requests": "request_id bigint, received_at timestamp_ntz, body string",
    "prediction_log": (
        "prediction_id bigint, customer_id string, run_id bigint, scored_at timestamp_ntz, "
        "churn_probability double, prediction double"
    ),
    "outcomes": "customer_id string, outcome_month date, actual int, reported_at timestamp_ntz",
    "holdout_scores": "customer_id string, model_name string, label double, score double, prediction double",
    "train_vectors": VECTOR_SCHEMA,
    "test_vectors": VECTOR_SCHEMA,
    "model_runs": (
        "run_id bigint, model_name string, trained_at timestamp_ntz, training_time_sec double, "
        "accuracy double, auc double"
    ),
    "model_slots": "slot bigint, source_column string, category string, divisor double, weight double",
    "retention_contacts": (
        "contact_id bigint, customer_id string, contacted_at timestamp_ntz, action string, is_control boolean"
    ),
    "customer": "c_custkey bigint",
    "orders": "o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
}

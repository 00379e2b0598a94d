"""Resolve late and corrected reports into one ground-truth outcome per customer and month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from keepline.functions.scores import is_binary
from keepline.functions.times import truncate_to_month
from keepline.schema import ID_COLUMN

CASE_KEY = (ID_COLUMN, "score_month")
RESOLVED_OUTCOME_SCHEMA = "customer_id string, outcome_month date, actual int, reported_at timestamp_ntz, was_disputed boolean"


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Keep reports with a customer ID, a month and a binary outcome, truncating the month to its first day."""
    is_valid = (
        col(ID_COLUMN).isNotNull()
        & col("outcome_month").isNotNull()
        & is_binary("actual")
    )
    return reports.where(is_valid).withColumn(
        "outcome_month", truncate_to_month("outcome_month")
    )


def latest_actual() -> Column:
    """Aggregate to the latest reported `actual`, preferring 1 on ties. The fixed-size buffer allows hash aggregation."""
    last_churn_reported_at = F.max(when(col("actual") == 1, col("reported_at")))
    return when(
        F.max("reported_at").isNotNull(),
        last_churn_reported_at.eqNullSafe(F.max("reported_at")).cast("int"),
    )


def build_outcome_updates(reports: DataFrame) -> DataFrame:
    """Convert a batch of reports into rows for the resolved outcomes table."""
    return combine_outcomes(
        filter_valid_reports(reports).withColumn("was_disputed", lit(False))
    )


def combine_outcomes(outcomes: DataFrame) -> DataFrame:
    """Merge outcomes per customer and month, keeping the latest and flagging any conflicting reports."""
    return outcomes.groupBy(ID_COLUMN, "outcome_month").agg(
        latest_actual().alias("actual"),
        F.max("reported_at").alias("reported_at"),
        (bool_or("was_disputed") | (F.min("actual") != F.max("actual"))).alias(
            "was_disputed"
        ),
    )


def resolve_case_outcomes(reports: DataFrame) -> DataFrame:
    """Return the `actual` outcome of each case, keyed by customer and `score_month`."""
    return build_outcome_updates(reports).select(
        ID_COLUMN, col("outcome_month").alias("score_month"), "actual"
    )

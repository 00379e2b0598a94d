"""Derive customer risk levels and the retention call list from the prediction log.

Each customer's latest prediction is selected with an aggregation rather than a window function. Map-side
partial aggregation avoids skew from customers with many predictions, and duplicates do not affect the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    isnan,
    lag,
    lit,
    struct,
    trim,
    when,
)

from keepline.functions.scores import is_probability, risk_level
from keepline.functions.times import truncate_to_month
from keepline.operators.ordering import add_row_number
from keepline.schema import ID_COLUMN
from keepline.settings import DECISION_THRESHOLD, RETENTION_ACTIONS

CURRENT_SCORE_SCHEMA = (
    "customer_id string, prediction_id bigint, run_id bigint, scored_at timestamp_ntz, churn_probability double, "
    "risk_level string, first_scored_at timestamp_ntz"
)


def filter_customer_scores(prediction_log: DataFrame) -> DataFrame:
    """Keep predictions with a customer ID and a valid probability."""
    return prediction_log.where(
        col(ID_COLUMN).isNotNull() & is_probability("churn_probability")
    )


def latest_prediction(*columns: str) -> Column:
    """Aggregate to a struct of the latest prediction's timestamp, ID and the given columns."""
    return F.max(struct("scored_at", "prediction_id", *columns))


def build_score_updates(prediction_log: DataFrame) -> DataFrame:
    """Convert a batch of predictions into rows for the current scores table."""
    return combine_scores(
        filter_customer_scores(prediction_log).withColumn(
            "first_scored_at", col("scored_at")
        )
    )


def combine_scores(scores: DataFrame) -> DataFrame:
    """Merge scores per customer, keeping the latest prediction and the earliest `first_scored_at`."""
    return (
        scores.groupBy(ID_COLUMN)
        .agg(
            latest_prediction("run_id", "churn_probability").alias("latest"),
            F.min("first_scored_at").alias("first"),
        )
        .select(
            ID_COLUMN,
            "latest.prediction_id",
            "latest.run_id",
            "latest.scored_at",
            "latest.churn_probability",
            risk_level(col("latest.churn_probability")).alias("risk_level"),
            col("first").alias("first_scored_at"),
        )
    )


def compute_monthly_risk_levels(prediction_log: DataFrame) -> DataFrame:
    """Return the probability and risk level of the latest prediction per customer and month."""
    return (
        filter_customer_scores(prediction_log)
        .groupBy(ID_COLUMN, truncate_to_month("scored_at").alias("score_month"))
        .agg(
            latest_prediction("churn_probability")["churn_probability"].alias(
                "churn_probability"
            )
        )
        .withColumn("risk_level", risk_level(col("churn_probability")))
    )


def summarize_risk_levels(risk_levels: DataFrame) -> DataFrame:
    """Return the customer count, share of the monthly total and expected churners per month and risk level."""
    month_total = F.sum(count("*")).over(Window.partitionBy("score_month"))
    return risk_levels.groupBy("score_month", "risk_level").agg(
        count("*").alias("customer_count"),
        (count("*") / month_total).alias("month_share"),
        F.sum("churn_probability").alias("expected_leavers"),
    )


def count_risk_transitions(risk_levels: DataFrame) -> DataFrame:
    """Count customers by month-over-month risk transition. Each window partition has only one row per month."""
    window = Window.partitionBy(ID_COLUMN).orderBy("score_month")
    is_consecutive = lag("score_month").over(window) == add_months("score_month", -1)
    return (
        risk_levels.withColumn(
            "from_level",
            when(is_consecutive, lag("risk_level").over(window)).otherwise("Unscored"),
        )
        .groupBy("score_month", "from_level", col("risk_level").alias("to_level"))
        .agg(count("*").alias("customer_count"))
    )


def needs_retention() -> Column:
    """Return whether `churn_probability` meets the decision threshold for the call list."""
    return col("churn_probability") >= DECISION_THRESHOLD


def latest_scores(scores: DataFrame) -> DataFrame:
    """Return each customer's latest prediction and its risk level."""
    return (
        scores.groupBy(ID_COLUMN)
        .agg(latest_prediction("churn_probability").alias("latest"))
        .select(
            ID_COLUMN,
            "latest.prediction_id",
            "latest.scored_at",
            "latest.churn_probability",
        )
        .withColumn("risk_level", risk_level(col("churn_probability")))
    )


def _get_max_monthly_charges(subscribers: DataFrame) -> DataFrame:
    non_nan_df = subscribers.where(~isnan("monthly_charges"))
    return non_nan_df.groupBy(trim(ID_COLUMN).alias(ID_COLUMN)).agg(
        F.max("monthly_charges").alias("monthly_charges")
    )


def compute_revenue_by_risk_level(
    prediction_log: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Return the customer count, monthly revenue and expected monthly loss per current risk level."""
    charges = coalesce("monthly_charges", lit(0.0))
    return (
        latest_scores(filter_customer_scores(prediction_log))
        .join(_get_max_monthly_charges(subscribers), ID_COLUMN, "left")
        .groupBy("risk_level")
        .agg(
            count("*").alias("customer_count"),
            count("monthly_charges").alias("billed_count"),
            F.sum(charges).alias("monthly_revenue"),
            F.sum(charges * col("churn_probability")).alias("expected_monthly_loss"),
        )
    )


def build_call_list(prediction_log: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Rank customers whose latest score meets the decision threshold by descending risk, with their monthly charges."""
    at_risk = latest_scores(filter_customer_scores(prediction_log)).where(
        needs_retention()
    )
    return (
        add_row_number(
            at_risk, "call_rank", [col("churn_probability").desc(), ID_COLUMN]
        )
        .join(_get_max_monthly_charges(subscribers), ID_COLUMN, "left")
        .select(
            ID_COLUMN,
            "call_rank",
            "scored_at",
            "churn_probability",
            "risk_level",
            "monthly_charges",
            lit(list(RETENTION_ACTIONS)).alias("recommended_actions"),
        )
    )

"""Churn and model quality broken down by customer attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log1p,
    try_divide,
    when,
)

from keepline.operators.cleaning import UNKNOWN, clean_records
from keepline.operators.evaluation import compute_all_metrics
from keepline.operators.joins import join_lookup
from keepline.operators.ordering import add_running_totals
from keepline.schema import ID_COLUMN
from keepline.sources.scratch import materialize

SEGMENT_COLUMNS = (
    "contract",
    "tenure_group",
    "is_high_value",
    "internet_service",
    "payment_method",
)


def compute_churn_by_segment(
    labelled_df: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute the churn rate per value of each column and its lift over the overall rate. Booleans appear as 0 and 1."""
    dtypes = dict(labelled_df.dtypes)
    string_columns = [
        name if dtypes[name] == "string" else col(name).cast("bigint").cast("string")
        for name in columns
    ]
    segments = materialize(
        labelled_df.select("label", *string_columns)
        .unpivot("label", list(columns), "segment_column", "segment_value")
        .groupBy("segment_column", "segment_value")
        .agg(
            count("*").alias("row_count"), count_if(col("label") == 1).alias("leavers")
        )
    )
    overall_rate = segments.select(
        try_divide(F.sum("leavers"), F.sum("row_count"))
    ).scalar()
    churn_rate = col("leavers") / col("row_count")
    return segments.withColumns(
        {"churn_rate": churn_rate, "churn_lift": try_divide(churn_rate, overall_rate)}
    )


def add_customer_attribute(
    df: DataFrame, subscribers: DataFrame, column: str
) -> DataFrame:
    """Left join a cleaned string attribute from the raw subscriber export, preserving the row count.

    Conflicting records for a customer resolve to the minimum value. Unmatched customers get 'Unknown'.
    """
    lookup_df = (
        clean_records(subscribers.select(ID_COLUMN, column))
        .groupBy(ID_COLUMN)
        .agg(F.min(column).alias(column))
    )
    return join_lookup(df, lookup_df, [ID_COLUMN]).fillna({column: UNKNOWN})


def evaluate_by_segment(
    scored_df: DataFrame, subscribers: DataFrame, column: str
) -> DataFrame:
    """Compute each model's accuracy, AUC and net benefit per value of a customer attribute."""
    enriched_df = add_customer_attribute(scored_df, subscribers, column)
    return compute_all_metrics(enriched_df, ("model_name", column)).select(
        "model_name",
        column,
        (col("positives") + col("negatives")).alias("row_count"),
        "positives",
        "accuracy",
        "auc_roc",
        "net_benefit",
    )


def compute_survival_curves(labelled_df: DataFrame, column: str) -> DataFrame:
    """Estimate the survival probability per value of a column and month of tenure (Kaplan and Meier, 1958).

    Customers who have not churned are right-censored at their current tenure, so new customers
    do not bias the curve upward. Rows with a negative tenure are excluded.
    """
    tenure_counts = (
        labelled_df.where(col("tenure") >= 0)
        .groupBy(column, "tenure")
        .agg(count("*").alias("rows"), count_if(col("label") == 1).alias("leavers"))
    )
    at_risk_counts = add_running_totals(
        tenure_counts, [column], [col("tenure").desc()], {"rows": col("rows")}
    )
    hazard = col("leavers") / col("rows_so_far")
    # Compute the cumulative product of monthly survival probabilities as a sum of logs. Only the last can be 0.
    log_survival = {"log_stays": coalesce(log1p(-hazard), lit(0.0))}
    return add_running_totals(
        at_risk_counts, [column], ["tenure"], log_survival
    ).select(
        column,
        "tenure",
        col("rows_so_far").alias("at_risk"),
        "leavers",
        hazard.alias("hazard"),
        when(hazard < 1, exp("log_stays_so_far")).otherwise(0.0).alias("survival"),
    )

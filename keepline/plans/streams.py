"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from keepline.plans.inputs import ensure_subscriber_models
from keepline.settings import RANDOM_FOREST
from keepline.sources.scratch import new_scratch_path
from keepline.sources.tables import read_table, read_table_stream
from keepline.streaming import accuracy, cleaning, risk, scoring


def stream_clean_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean streaming subscriber records and deduplicate them across micro-batches."""
    output_dir = new_scratch_path(spark, "stream")
    cleaning.start_cleaning_stream(
        read_table_stream(spark, data_dir, "subscribers"), output_dir
    ).awaitTermination()
    return cleaning.read_cleaned_subscribers(spark, output_dir)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each JSON request with the saved random forest and return its probability, prediction and risk level."""
    request_stream = read_table_stream(spark, data_dir, "score_requests")
    output_dir = new_scratch_path(spark, "stream")
    model = ensure_subscriber_models(spark, data_dir, [RANDOM_FOREST]).load(
        RANDOM_FOREST
    )
    scoring.start_request_scoring(request_stream, model, output_dir).awaitTermination()
    return scoring.read_responses(spark, output_dir).drop("error")


def stream_score_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming customer batches with the stored logistic regression model."""
    batch_stream = read_table_stream(spark, data_dir, "scoring_batches")
    output_dir = new_scratch_path(spark, "stream")
    scoring.start_delivery_scoring(
        batch_stream, read_table(spark, data_dir, "model_slots"), output_dir
    ).awaitTermination()
    return scoring.read_delivery_scores(spark, output_dir)


def stream_monitor_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live accuracy per run and month from streams of predictions and late-arriving or corrected outcomes."""
    prediction_stream, outcome_stream = (
        read_table_stream(spark, data_dir, table)
        for table in ("prediction_log", "outcomes")
    )
    output_dir = new_scratch_path(spark, "stream")
    accuracy.start_live_accuracy(
        prediction_stream, outcome_stream, output_dir
    ).awaitTermination()
    return accuracy.live_accuracy(spark, output_dir).read()


def stream_daily_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the prediction log stream into counts and mean churn probability per day and risk level."""
    output_dir = new_scratch_path(spark, "stream")
    risk.start_daily_counts(
        read_table_stream(spark, data_dir, "prediction_log"), output_dir
    ).awaitTermination()
    return risk.daily_counts(spark, output_dir).read()


def stream_retention_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the retention list, adding customers whose latest score is at least 0.5 and removing those below it."""
    output_dir = new_scratch_path(spark, "stream")
    risk.start_retention_list(
        read_table_stream(spark, data_dir, "prediction_log"), output_dir
    ).awaitTermination()
    return risk.retention_list(spark, output_dir).read()

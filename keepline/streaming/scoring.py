"""Streaming scoring of requests and incoming customer records, with the same results as batch scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from keepline.functions.scores import risk_level
from keepline.jobs.predict import BATCH_SCORE_TYPES
from keepline.models.store import SavedModel
from keepline.models.stored_logistic import StoredLogistic
from keepline.operators.requests import complete_requests
from keepline.schema import ID_COLUMN, to_ddl
from keepline.streaming.runner import (
    deduplicate_stream,
    read_append_table,
    start_append_stream,
)

RESPONSES_TABLE = "answers"
DELIVERY_SCORES_TABLE = "delivery_scores"
RESPONSE_SCHEMA = (
    "request_id bigint, status string, customer_id string, will_churn boolean, churn_probability double, "
    "risk_level string, error string"
)


def build_responses(records_df: DataFrame, model: SavedModel) -> DataFrame:
    """Build a response for each record from `complete_requests`: its score, or its validation error."""
    scored_df = model.score(records_df.withColumn("is_valid", col("error").isNull()))
    is_valid = col("is_valid")
    score = col("score")
    return scored_df.select(
        "request_id",
        when(is_valid, "ok").otherwise("error").alias("status"),
        when(is_valid, col(ID_COLUMN)).alias(ID_COLUMN),
        when(is_valid, col("prediction") == 1).alias("will_churn"),
        when(is_valid, score).alias("churn_probability"),
        when(is_valid, risk_level(score, include_bounds=False)).alias("risk_level"),
        when(~is_valid, col("error")).alias("error"),
    )


def start_request_scoring(
    requests_df: DataFrame,
    model: SavedModel,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one response per request_id using a preloaded model. Invalid requests never fail the query."""
    records_df = deduplicate_stream(complete_requests(requests_df), "request_id")
    return start_append_stream(
        build_responses(records_df, model),
        output_dir,
        RESPONSES_TABLE,
        trigger_interval,
    )


def read_responses(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the responses committed so far."""
    return read_append_table(spark, output_dir, RESPONSES_TABLE, RESPONSE_SCHEMA)


def start_delivery_scoring(
    deliveries_df: DataFrame,
    model_slots_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the stored logistic model's score for each incoming customer. The query is stateless and has no shuffle."""
    scores_df = (
        StoredLogistic(model_slots_df).score(deliveries_df).select(*BATCH_SCORE_TYPES)
    )
    return start_append_stream(
        scores_df, output_dir, DELIVERY_SCORES_TABLE, trigger_interval
    )


def read_delivery_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the customer scores committed so far."""
    return read_append_table(
        spark, output_dir, DELIVERY_SCORES_TABLE, to_ddl(BATCH_SCORE_TYPES)
    )

"""Live views of the prediction log: daily counts per risk level, and the retention list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by
from pyspark.sql.streaming import StreamingQuery

from keepline.functions.scores import is_probability, risk_level
from keepline.functions.times import truncate_to_day
from keepline.operators.risk import (
    filter_customer_scores,
    latest_scores,
    needs_retention,
)
from keepline.sources import storage
from keepline.sources.keyed_table import KeyedTable
from keepline.streaming.runner import deduplicate_stream, start_merge_stream

DAILY_COUNTS_TABLE = "daily_risk_counts"
RETENTION_LIST_TABLE = "retention_list"
_DAILY_COUNTS_SCHEMA = "score_date date, risk_level string, num_predictions bigint, mean_probability double"
_RETENTION_LIST_SCHEMA = "customer_id string, prediction_id bigint, scored_at timestamp_ntz, churn_probability double, risk_level string"


def daily_counts(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of counts per day and risk level. Counts only increase, so the largest is the latest."""

    def get_latest_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("score_date", "risk_level").agg(
            F.max("num_predictions").alias("num_predictions"),
            max_by("mean_probability", "num_predictions").alias("mean_probability"),
        )

    return KeyedTable(
        spark,
        storage.join(folder, DAILY_COUNTS_TABLE),
        _DAILY_COUNTS_SCHEMA,
        get_latest_counts,
        max_pending=0,
    )


def start_daily_counts(
    log_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Count deduplicated predictions per scoring date and risk level, however late they arrive."""
    predictions_df = log_df.where(is_probability("churn_probability")).select(
        "prediction_id",
        truncate_to_day("scored_at").alias("score_date"),
        "churn_probability",
    )
    counts_df = (
        deduplicate_stream(predictions_df, "prediction_id")
        .groupBy("score_date", risk_level(col("churn_probability")).alias("risk_level"))
        .agg(
            count("*").alias("num_predictions"),
            avg("churn_probability").alias("mean_probability"),
        )
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        daily_counts(batch_df.sparkSession, folder).merge(batch_df)

    return start_merge_stream(
        counts_df, upsert_batch, folder, DAILY_COUNTS_TABLE, trigger_interval
    )


def retention_list(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of customers whose latest score qualifies them for retention actions."""
    return KeyedTable(
        spark,
        storage.join(folder, RETENTION_LIST_TABLE),
        _RETENTION_LIST_SCHEMA,
        latest_scores,
        needs_retention(),
    )


def start_retention_list(
    log_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert and delete customers in the retention list as their latest score changes.

    The state store also keeps the latest score of removed customers, so a stale high score that
    arrives late does not reinsert them.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        retention_list(batch_df.sparkSession, folder).merge(batch_df)

    return start_merge_stream(
        latest_scores(filter_customer_scores(log_df)),
        upsert_batch,
        folder,
        RETENTION_LIST_TABLE,
        trigger_interval,
    )

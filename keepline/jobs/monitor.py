"""Accuracy monitoring: log each model's monthly accuracy and raise an alert when it drops."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, max_by

from keepline.functions.times import timestamp_literal, utc_now
from keepline.operators.monitoring import compute_monthly_accuracy
from keepline.settings import MAX_ACCURACY_DROP
from keepline.sources import storage
from keepline.sources.scratch import materialize
from keepline.sources.tables import small_table

log = logging.getLogger(__name__)

METRICS_LOG_TABLE = "metrics_log"
ALERTS_TABLE = "alerts"
_KEY_COLUMNS = ["model_name", "score_month"]
_SCHEMAS = {
    METRICS_LOG_TABLE: (
        "model_name string, score_month date, num_predictions bigint, accuracy double, checked_at timestamp_ntz"
    ),
    ALERTS_TABLE: "model_name string, score_month date, message string, checked_at timestamp_ntz",
}


def run(
    predictions_df: DataFrame,
    outcomes_df: DataFrame,
    runs_df: DataFrame,
    output_dir: str,
    checked_at: datetime | None = None,
    max_drop: float = MAX_ACCURACY_DROP,
) -> DataFrame:
    """Return the accuracy per model and month, and append new entries to the metrics log and alerts tables.

    A month is logged again only if late-arriving outcomes changed its metrics, and alerts at most once per model.
    Reruns are therefore idempotent: even after a partial failure, only missing entries are appended.
    """
    spark = predictions_df.sparkSession
    accuracy_df = materialize(
        compute_monthly_accuracy(predictions_df, outcomes_df, runs_df, max_drop)
    )
    current_df = accuracy_df.withColumn(
        "checked_at", timestamp_literal(checked_at or utc_now())
    )

    metric_columns = ["num_predictions", "accuracy"]
    latest_metrics = [
        max_by(column, "checked_at").alias(column) for column in metric_columns
    ]
    logged_df = (
        read_log(spark, output_dir, METRICS_LOG_TABLE)
        .groupBy(*_KEY_COLUMNS)
        .agg(*latest_metrics)
    )
    _append_to_log(
        current_df.join(logged_df, [*_KEY_COLUMNS, *metric_columns], "left_anti"),
        output_dir,
        METRICS_LOG_TABLE,
    )

    message = format_string(
        "Accuracy of %s fell from %.2f%% to %.2f%% in the month from %s",
        "model_name",
        100 * col("previous_accuracy"),
        100 * col("accuracy"),
        col("score_month").cast("string"),
    )
    new_alerts_df = current_df.where("alert").join(
        read_log(spark, output_dir, ALERTS_TABLE), _KEY_COLUMNS, "left_anti"
    )
    if alert_count := _append_to_log(
        new_alerts_df.withColumn("message", message), output_dir, ALERTS_TABLE
    ):
        log.warning(
            "Raised %d accuracy alerts in %s",
            alert_count,
            storage.join(output_dir, ALERTS_TABLE),
        )
    return accuracy_df


def read_log(spark: SparkSession, output_dir: str, table_name: str) -> DataFrame:
    """Read `METRICS_LOG_TABLE` or `ALERTS_TABLE`, returning an empty DataFrame if it does not exist yet."""
    path = storage.join(output_dir, table_name)
    if not storage.exists(spark, path):
        return small_table(spark, [], _SCHEMAS[table_name])
    return spark.read.schema(_SCHEMAS[table_name]).parquet(path)


def _append_to_log(entries_df: DataFrame, output_dir: str, table_name: str) -> int:
    entries_df = materialize(
        entries_df.select(
            *read_log(entries_df.sparkSession, output_dir, table_name).columns
        )
    )
    if row_count := entries_df.count():
        entries_df.write.mode("append").parquet(storage.join(output_dir, table_name))
    return row_count

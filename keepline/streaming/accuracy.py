"""Live accuracy per model run, computed from streams of predictions and late or corrected outcomes.

A stream-stream join could not retract a result when an outcome is corrected, and would buffer all
predictions of a high-volume account under one hot key. Instead, both streams are aggregated into a ledger
that holds, per customer and month, one row of prediction counts for each run and one row for the outcome.
Each micro-batch updates the metrics by the difference in the affected keys' counts before and after it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide
from pyspark.sql.streaming import StreamingQuery

from keepline.operators.joins import join_lookup
from keepline.operators.monitoring import (
    correct_prediction_count,
    filter_valid_predictions,
)
from keepline.operators.outcomes import CASE_KEY, latest_actual, filter_valid_reports
from keepline.settings import TARGET_ACCURACY
from keepline.sources import storage
from keepline.sources.keyed_table import KeyedTable
from keepline.sources.scratch import materialize
from keepline.streaming.runner import deduplicate_stream, start_merge_stream

LIVE_ACCURACY_TABLE = "live_accuracy"
LEDGER_TABLE = "live_accuracy_ledger"
_METRIC_SCHEMA = (
    "run_id bigint, score_month date, num_predictions bigint, correct_count bigint, accuracy double, "
    "below_target boolean"
)
_LEDGER_SCHEMA = (
    "customer_id string, score_month date, run_id bigint, said_leaves bigint, said_stays bigint, actual int, "
    "reported_at timestamp_ntz"
)


def live_accuracy(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of accuracy metrics per run and month."""
    return KeyedTable(
        spark,
        storage.join(folder, LIVE_ACCURACY_TABLE),
        _METRIC_SCHEMA,
        _aggregate_accuracy_deltas,
        max_pending=0,
    )


def start_live_accuracy(
    log_df: DataFrame,
    reports_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the query that updates the accuracy table. Either stream may lag the other by any amount."""
    predictions_df = (
        filter_valid_predictions(log_df)
        .dropna(subset="run_id")
        .select("prediction_id", *CASE_KEY, "run_id", "prediction")
    )
    predicted_churn = col("prediction").cast("bigint")
    counts_df = deduplicate_stream(predictions_df, "prediction_id").select(
        *CASE_KEY,
        "run_id",
        predicted_churn.alias("said_leaves"),
        (1 - predicted_churn).alias("said_stays")
    )
    outcomes_df = filter_valid_reports(reports_df).withColumnRenamed(
        "outcome_month", "score_month"
    )

    def upsert_batch(entries: DataFrame, batch_id: int) -> None:
        merge_micro_batch(entries, batch_id, folder)

    entries_df = counts_df.unionByName(outcomes_df, allowMissingColumns=True)
    return start_merge_stream(
        entries_df, upsert_batch, folder, LIVE_ACCURACY_TABLE, trigger_interval
    )


def merge_micro_batch(entries: DataFrame, batch_id: int, folder: str) -> None:
    """Merge a micro-batch into the metrics and the ledger exactly once, even if it is replayed after a restart.

    The metrics are committed before the ledger, so whenever the metrics update is still pending, the ledger
    holds the state from before the batch.
    """
    spark = entries.sparkSession
    metrics = live_accuracy(spark, folder)
    ledger = KeyedTable(
        spark,
        storage.join(folder, LEDGER_TABLE),
        _LEDGER_SCHEMA,
        _aggregate_ledger_entries,
        partition="score_month",
    )
    changes_df = materialize(_aggregate_ledger_entries(entries))
    if not metrics.has_merged(batch_id):
        keys_df = changes_df.select(*CASE_KEY)
        before_df = materialize(
            ledger.read_keys(
                keys_df,
                lambda ledger_df: join_lookup(
                    ledger_df, keys_df, CASE_KEY, "left_semi"
                ),
            )
        )
        after_df = _aggregate_ledger_entries(before_df.unionByName(changes_df))
        metrics.merge(
            _aggregate_accuracy_deltas(
                _compute_accuracy_deltas(after_df, +1).unionByName(
                    _compute_accuracy_deltas(before_df, -1)
                )
            ),
            batch_id,
        )
    ledger.merge(changes_df, batch_id)


def _aggregate_ledger_entries(entries: DataFrame) -> DataFrame:
    """Aggregate ledger entries per customer, month and run. The outcome is stored in the row with a null run_id."""
    return entries.groupBy(*CASE_KEY, "run_id").agg(
        F.sum("said_leaves").alias("said_leaves"),
        F.sum("said_stays").alias("said_stays"),
        latest_actual().alias("actual"),
        F.max("reported_at").alias("reported_at"),
    )


def _compute_accuracy_deltas(ledger_df: DataFrame, sign: int) -> DataFrame:
    return (
        ledger_df.withColumn(
            "actual", F.max("actual").over(Window.partitionBy(*CASE_KEY))
        )
        .dropna(subset=["run_id", "actual"])
        .select(
            "run_id",
            "score_month",
            (sign * (col("said_leaves") + col("said_stays"))).alias("num_predictions"),
            (sign * correct_prediction_count()).alias("correct_count"),
        )
    )


def _aggregate_accuracy_deltas(verdicts: DataFrame) -> DataFrame:
    accuracy = try_divide(F.sum("correct_count"), F.sum("num_predictions"))
    return verdicts.groupBy("run_id", "score_month").agg(
        F.sum("num_predictions").alias("num_predictions"),
        F.sum("correct_count").alias("correct_count"),
        accuracy.alias("accuracy"),
        (accuracy < TARGET_ACCURACY).alias("below_target"),
    )

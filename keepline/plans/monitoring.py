"""Queries that monitor deployed models and determine when to retrain them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keepline.jobs import monitor, retrain, upsert
from keepline.models.store import ModelStore
from keepline.operators import campaigns, drift, monitoring, registry
from keepline.operators.evaluation import compute_campaign_returns
from keepline.operators.features import with_derived_features
from keepline.plans.inputs import load_batch_features, load_cleaned_subscribers
from keepline.schema import SUBSCRIBER_COLUMNS
from keepline.sources import storage
from keepline.sources.scratch import new_scratch_path
from keepline.sources.tables import read_table

# Default as-of time for the nightly check in the retraining queries.
CHECK_TIME = datetime(2026, 1, 5, 2)


def _read_log_and_reports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "prediction_log"), read_table(
        spark, data_dir, "outcomes"
    )


def monitor_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and log monthly live accuracy per model, alerting on drops of more than five percentage points."""
    runs_df = read_table(spark, data_dir, "model_runs")
    return monitor.run(
        *_read_log_and_reports(spark, data_dir),
        runs_df,
        new_scratch_path(spark, "monitor")
    )


def monthly_campaign_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly cost and savings of contacting every predicted churner, based on reported outcomes."""
    return compute_campaign_returns(
        monitoring.get_contact_outcomes(*_read_log_and_reports(spark, data_dir)),
        ["score_month"],
    )


def retention_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the churn prevented by each retention action, relative to its control group."""
    return campaigns.compute_uplift(
        read_table(spark, data_dir, "retention_contacts"),
        read_table(spark, data_dir, "outcomes"),
    )


def outcome_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored customers each month who have a reported outcome and can therefore be evaluated."""
    return monitoring.compute_outcome_coverage(*_read_log_and_reports(spark, data_dir))


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deployed runs pairwise on the customers that both scored in the same month."""
    return monitoring.compare_runs_pairwise(*_read_log_and_reports(spark, data_dir))


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly scoring volume and score quantiles, to detect drift before outcomes arrive."""
    predictions_df, runs_df = (
        read_table(spark, data_dir, table) for table in ("prediction_log", "model_runs")
    )
    return monitoring.compute_score_distribution(predictions_df, runs_df)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) per scoring batch and column against the subscriber baseline."""
    baseline_df = with_derived_features(load_cleaned_subscribers(spark, data_dir))
    return drift.compute_attribute_drift(
        load_batch_features(spark, data_dir), baseline_df
    )


def best_model_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best registered model after each training run and how many subsequent predictions used it."""
    periods_df = registry.compute_best_model_periods(
        read_table(spark, data_dir, "model_runs")
    )
    return registry.add_best_model_usage(
        periods_df, read_table(spark, data_dir, "prediction_log")
    )


def retrain_due(
    spark: SparkSession, data_dir: str, checked_at: datetime = CHECK_TIME
) -> DataFrame:
    """Flag each model for retraining if it is at least 30 days old or its live accuracy is below 0.80."""
    runs_df = read_table(spark, data_dir, "model_runs")
    return registry.check_retraining_due(
        runs_df, *_read_log_and_reports(spark, data_dir), checked_at
    )


def retrain_when_due(
    spark: SparkSession, data_dir: str, checked_at: datetime = CHECK_TIME
) -> DataFrame:
    """Run the nightly check, retrain on subscribers plus scoring batches if due, and return the model registry."""
    runs_df, batches_df = (
        read_table(spark, data_dir, table)
        for table in ("model_runs", "scoring_batches")
    )
    export_df = read_table(spark, data_dir, "subscribers").unionByName(
        batches_df.select(*SUBSCRIBER_COLUMNS)
    )
    output_dir = new_scratch_path(spark, "retrain")
    store = ModelStore(spark, storage.join(output_dir, "models"))
    registry_df = retrain.run(
        runs_df,
        *_read_log_and_reports(spark, data_dir),
        export_df,
        output_dir,
        store,
        checked_at
    )
    is_new = col("train_records").isNotNull().alias("is_new")
    return registry_df.select(
        "run_id", "model_name", "trained_at", is_new, "train_records", "accuracy", "auc"
    )


def upsert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the resolved outcomes table, upserting all late, duplicate and corrected reports."""
    batches = upsert.split_backfill_batches(
        read_table(spark, data_dir, "outcomes"), "reported_at"
    )
    return upsert.merge_outcomes(
        spark, batches, new_scratch_path(spark, "upsert")
    ).read()

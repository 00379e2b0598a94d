"""Daily retraining check: if any model is stale or underperforming, retrain and register all models."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from keepline.functions.times import timestamp_literal
from keepline.jobs import end_to_end
from keepline.models.store import ModelStore
from keepline.operators.registry import check_retraining_due
from keepline.schema import TABLE_SCHEMAS
from keepline.settings import DEFAULT_SETTINGS, RunSettings
from keepline.sources import storage
from keepline.sources.tables import small_table
from keepline.sources.versions import VersionStore

log = logging.getLogger(__name__)

REGISTRY = "registry"
REGISTRY_SCHEMA = f"{TABLE_SCHEMAS['model_runs']}, train_records bigint"


def run(
    runs: DataFrame,
    predictions: DataFrame,
    reports: DataFrame,
    export: DataFrame,
    folder: str,
    store: ModelStore,
    checked_at: datetime,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Retrain on the export if retraining is due, and return the resulting registry.

    The registry is published last and atomically, so no run is registered without its model. After
    a failure, rerunning with the same `checked_at` resumes training from the interrupted stage.
    """
    spark = runs.sparkSession
    registry = read_registry(runs, folder)
    is_current_run = col("model_name").isin(*settings.models) & (
        col("trained_at") == timestamp_literal(checked_at)
    )
    max_run_id, n_retrained = registry.agg(
        F.max("run_id"), count_distinct(when(is_current_run, col("model_name")))
    ).first()
    if n_retrained == len(settings.models):
        log.info("The models have already been retrained at %s", checked_at)
        return registry
    if (
        check_retraining_due(registry, predictions, reports, checked_at)
        .where("is_due")
        .isEmpty()
    ):
        log.info("No model is due for retraining at %s", checked_at)
        return registry

    work_folder = storage.join(folder, f"training-{checked_at:%Y%m%dT%H%M%S}")
    summary = end_to_end.run(export, work_folder, store, settings, resume=True)
    new_runs = [
        {
            **metadata,
            "run_id": max_run_id + offset,
            "train_records": metadata["train_rows"],
        }
        for offset, metadata in enumerate(
            end_to_end.stage_result(summary, "train"), start=1
        )
    ]
    new_runs_df = small_table(spark, new_runs, REGISTRY_SCHEMA).withColumn(
        "trained_at", timestamp_literal(checked_at)
    )
    with VersionStore(spark, storage.join(folder, REGISTRY)).publish() as path:
        registry.unionByName(new_runs_df).write.parquet(path)
    return read_registry(runs, folder)


def read_registry(runs: DataFrame, folder: str) -> DataFrame:
    """Return the latest registry stored in the folder, plus any rows of `runs` whose `run_id` is not in it."""
    spark = runs.sparkSession
    input_runs = runs.withColumn("train_records", lit(None).cast("bigint"))
    latest = VersionStore(spark, storage.join(folder, REGISTRY)).latest()
    if latest is None:
        return input_runs
    stored_runs = spark.read.schema(REGISTRY_SCHEMA).parquet(latest.path)
    return stored_runs.unionByName(input_runs.join(stored_runs, "run_id", "left_anti"))

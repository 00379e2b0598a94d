"""Shared query inputs: views of the tables in a data directory, and the models trained on them."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from keepline.jobs import end_to_end
from keepline.jobs.features import build_split_features
from keepline.models.store import ModelStore
from keepline.operators.cleaning import clean_export, clean_export_columns
from keepline.operators.evaluation import filter_valid_scores
from keepline.operators.features import build_scoring_features, with_derived_features
from keepline.operators.joins import join_lookup
from keepline.operators.splitting import TRAIN, filter_by_split
from keepline.schema import ID_COLUMN
from keepline.settings import RunSettings
from keepline.sources import storage
from keepline.sources.scratch import get_application_dir, new_scratch_path
from keepline.sources.tables import read_existing_columns, read_table, table_path

MODELS_SETTING = "spark.keepline.modelsDir"


def load_subscriber_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw subscriber export with only the columns present in the source."""
    return read_existing_columns(
        spark, table_path(data_dir, "subscribers"), "subscribers"
    )


def load_export_with_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export with each customer's retention contact count and latest contact action and time."""
    contacts_df = (
        read_table(spark, data_dir, "retention_contacts")
        .where(~col("is_control"))
        .dropna(subset=ID_COLUMN)
    )
    latest_contact = F.max(struct("contacted_at", "contact_id", "action"))
    contact_summary_df = (
        contacts_df.distinct()
        .groupBy(ID_COLUMN)
        .agg(
            count("*").alias("contact_count"),
            latest_contact["action"].alias("last_action"),
            latest_contact["contacted_at"].alias("last_contacted_at"),
        )
    )
    return join_lookup(
        load_subscriber_export(spark, data_dir), contact_summary_df, [ID_COLUMN]
    ).fillna({"contact_count": 0})


def load_cleaned_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the subscriber export, fill missing values, deduplicate rows and trim strings."""
    return clean_export(read_table(spark, data_dir, "subscribers"))


def load_cleaned_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load selected columns or derived features of the cleaned export, shuffling far less data than a full load."""
    return clean_export_columns(
        read_table(spark, data_dir, "subscribers"), columns, with_derived_features
    )


def load_train_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled subscribers in the training split, with derived features."""
    return filter_by_split(
        build_split_features(load_cleaned_subscribers(spark, data_dir)), TRAIN
    )


def load_batch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean all scoring batches and add the derived features."""
    return build_scoring_features(read_table(spark, data_dir, "scoring_batches"))


def load_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the holdout scores that are valid for evaluation."""
    return filter_valid_scores(read_table(spark, data_dir, "holdout_scores"))


def get_model_store(
    spark: SparkSession, data_dir: str, training_table: str
) -> ModelStore:
    """Return the store for models trained on a table, with a fixed 0.5 threshold to keep queries independent.

    The default directory is scoped to this Spark application and keyed by the table's path and modification time.
    If `MODELS_SETTING` is set, models in that directory are reused as is, whichever application trained them.
    """
    if models_dir := spark.conf.get(MODELS_SETTING, None):
        table_models_dir = (
            models_dir
            if training_table == "subscribers"
            else storage.join(models_dir, training_table)
        )
        return ModelStore(spark, table_models_dir, use_thresholds=False)
    path = storage.require_path(
        spark, table_path(data_dir, training_table), f"the {training_table} table"
    )
    fingerprint = hashlib.sha256(
        f"{path}@{storage.get_modification_time(spark, path)}".encode()
    ).hexdigest()[:16]
    models_dir = storage.join(
        get_application_dir(spark), f"models-{training_table}-{fingerprint}"
    )
    return ModelStore(spark, models_dir, use_thresholds=False)


def ensure_subscriber_models(
    spark: SparkSession, data_dir: str, model_names: Sequence[str]
) -> ModelStore:
    """Return the model store for the subscriber export, first training any requested models that are missing."""
    store = get_model_store(spark, data_dir, "subscribers")
    if missing_models := [name for name in model_names if not store.has(name)]:
        # Skip the final stage when training a single model, since there is nothing to compare it with.
        stages = (
            end_to_end.STAGES if len(missing_models) > 1 else end_to_end.STAGES[:-1]
        )
        export_df = load_subscriber_export(spark, data_dir)
        end_to_end.run(
            export_df,
            new_scratch_path(spark, "run"),
            store,
            RunSettings(models=missing_models),
            stages=stages,
        )
    return store

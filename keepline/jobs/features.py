"""Stage 2: turn the cleaned subscribers into labelled, encoded and scaled train and test sets."""

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from keepline.functions.vectors import structs_to_vectors_arrow
from keepline.jobs.preprocess import read_cleaned
from keepline.operators.features import select_feature_columns, with_derived_features
from keepline.operators.preparation import Preparation
from keepline.operators.splitting import (
    TEST,
    TRAIN,
    get_labelled_rows,
    filter_by_split,
    with_split,
    with_stratified_split,
)
from keepline.session import run_concurrently
from keepline.settings import DEFAULT_SETTINGS, RunSettings
from keepline.sources import storage
from keepline.sources.tables import write_table

log = logging.getLogger(__name__)

REPORT_FILE = "features_report.json"
DATASET_COLUMNS = ("customer_id", "split_name", "features", "label", "churn")


def build_split_features(
    cleaned_df: DataFrame, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the labelled rows with their train/test assignment and derived features."""
    split_fn = with_stratified_split if settings.stratify else with_split
    return with_derived_features(
        split_fn(
            get_labelled_rows(cleaned_df), settings.train_percent, settings.split_seed
        ),
        settings.rules,
    )


def run(
    spark: SparkSession, output_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> dict[str, Any]:
    """Write both splits and the `Preparation` fitted on train (with all feature names); write and return the report."""
    cleaned_df = read_cleaned(spark, output_dir)
    features_df = build_split_features(cleaned_df, settings)
    feature_columns = select_feature_columns(features_df, settings)
    preparation = Preparation.fit(
        filter_by_split(features_df, TRAIN), feature_columns, settings.rules
    )

    def write_split(split_name: str) -> tuple[int, float | None]:
        encoded_df = preparation.with_vector_parts(
            filter_by_split(features_df, split_name)
        ).select(*DATASET_COLUMNS)
        written_df = write_table(
            structs_to_vectors_arrow(encoded_df), output_dir, split_name
        )
        return written_df.agg(count("*"), 100 * avg("label")).first()

    (train_count, train_churn_pct), (test_count, test_churn_pct), cleaned_count, _ = (
        run_concurrently(
            spark,
            lambda: write_split(TRAIN),
            lambda: write_split(TEST),
            cleaned_df.count,
            lambda: preparation.save(output_dir),
        )
    )
    report = {
        "train_records": train_count,
        "test_records": test_count,
        "unlabelled_records": cleaned_count - train_count - test_count,
        "churn_pct": {TRAIN: train_churn_pct, TEST: test_churn_pct},
        "numeric_features": feature_columns.numeric,
        "categorical_features": feature_columns.categorical,
        "num_features": len(preparation.source_columns),
        "num_slots": preparation.width,
    }
    log.info(
        "Numeric features: %(numeric_features)s; categorical features: %(categorical_features)s",
        report,
    )
    log.info(
        "Prepared %(train_records)d train and %(test_records)d test rows; churn %(churn_pct)s",
        report,
    )
    storage.write_json(spark, storage.join(output_dir, REPORT_FILE), report)
    return report


def read_vectors(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read feature vectors, either written by this stage or from an external table with row IDs and dense arrays."""
    return spark.read.parquet(storage.require_path(spark, path, description))


def read_train_test_sets(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the union of the train and test sets that this stage wrote to `output_dir`."""
    train_df, test_df = (
        read_vectors(
            spark, storage.join(output_dir, split_name), f"the {split_name} set"
        )
        for split_name in (TRAIN, TEST)
    )
    return train_df.unionByName(test_df)

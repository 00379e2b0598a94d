"""Queries for feature engineering, encoding, train/test splitting and class balancing."""

from pyspark.sql import DataFrame, SparkSession

from keepline.functions.vectors import with_dense_features
from keepline.jobs import balance, features, preprocess
from keepline.operators import balancing, history
from keepline.operators.balancing import ClassCounts, filter_valid_vectors
from keepline.operators.cleaning import clean_records
from keepline.operators.drift import find_unseen_categories
from keepline.operators.features import (
    FeatureColumns,
    feature_columns,
    with_derived_features,
)
from keepline.operators.ingest import clean_present_columns, parse_lines
from keepline.operators.preparation import Preparation, fit_slots
from keepline.operators.splitting import (
    TRAIN,
    get_labelled_rows,
    filter_by_split,
    summarize_splits,
    with_split,
    with_stratified_split,
)
from keepline.plans.inputs import (
    load_batch_features,
    load_cleaned_columns,
    load_cleaned_subscribers,
    load_subscriber_export,
    load_train_subscribers,
)
from keepline.schema import ID_COLUMN, SUBSCRIBER_COLUMNS, TARGET_COLUMN
from keepline.sources.scratch import new_scratch_path
from keepline.sources.tables import read_table, write_table


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned subscribers with the eight derived features."""
    return with_derived_features(load_cleaned_subscribers(spark, data_dir))


def derive_features_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive features for each accepted CSV line, using fallbacks for columns missing from its file."""
    records_df = clean_present_columns(
        parse_lines(read_table(spark, data_dir, "export_lines"))
    )
    return with_derived_features(records_df).drop(*SUBSCRIBER_COLUMNS)


def customer_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute changes in each customer's charges, services and attributes between their consecutive batches."""
    return history.compute_customer_trends(load_batch_features(spark, data_dir))


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recency, frequency and monetary value of each customer's orders, each scored from 1 to 5."""
    return history.compute_rfm(
        read_table(spark, data_dir, "customer"), read_table(spark, data_dir, "orders")
    )


def build_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 2 on the saved output of stage 1 and return the labelled, encoded and scaled train and test sets."""
    output_dir = new_scratch_path(spark, "features")
    preprocess.save_cleaned(load_subscriber_export(spark, data_dir), output_dir)
    features.run(spark, output_dir)
    return with_dense_features(features.read_train_test_sets(spark, output_dir))


def feature_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source column, category, frequency and scaling factor of each feature vector slot."""
    return fit_slots(load_train_subscribers(spark, data_dir))


def index_batch_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode scoring batch categories with the indexes fitted on the training set; unseen values get the next index."""
    train_df = load_train_subscribers(spark, data_dir)
    columns = feature_columns(train_df).categorical
    indexed_df = Preparation.fit(train_df, FeatureColumns((), columns)).with_indexes(
        load_batch_features(spark, data_dir), columns
    )
    return indexed_df.select("row_id", *(f"{column}_idx" for column in columns))


def prepare_batch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize the scoring batches with a `Preparation` that is fitted on the training set, saved and reloaded."""
    preparation_dir = new_scratch_path(spark, "preparation")
    Preparation.fit(load_train_subscribers(spark, data_dir)).save(preparation_dir)
    vectors_df = Preparation.load(spark, preparation_dir).with_vectors(
        load_batch_features(spark, data_dir)
    )
    return with_dense_features(vectors_df.select("row_id", ID_COLUMN, "features"))


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category values in each scoring batch that are absent from the training set and so ignored by the models."""
    # Skip deduplication: duplicate rows do not change the set of distinct values.
    train_df = filter_by_split(
        features.build_split_features(
            clean_records(read_table(spark, data_dir, "subscribers"))
        ),
        TRAIN,
    )
    return find_unseen_categories(
        load_batch_features(spark, data_dir),
        train_df,
        feature_columns(train_df).categorical,
    )


def split_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, customer count and churn rate for each set of the deterministic 80/20 split."""
    return summarize_splits(
        with_split(
            get_labelled_rows(
                load_cleaned_columns(spark, data_dir, ID_COLUMN, TARGET_COLUMN)
            )
        )
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact 80/20 split stratified by label. Both sets are written with all their cleaned columns."""
    output_dir = new_scratch_path(spark, "stratified")
    labelled_df = write_table(
        get_labelled_rows(load_cleaned_subscribers(spark, data_dir)),
        output_dir,
        "labelled",
    )
    split_df = write_table(
        with_stratified_split(labelled_df),
        output_dir,
        "sets",
        partition_by=["split_name"],
    )
    return split_df.select(ID_COLUMN, "label", "split_name")


def class_weighted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's class weight as used by logistic regression, and its fully balanced weight."""
    valid_df = filter_valid_vectors(read_table(spark, data_dir, "train_vectors"))
    weighted_df = balancing.add_class_weights(valid_df, ClassCounts.of(valid_df))
    return weighted_df.select("row_id", "label", "class_weight", "balanced_weight")


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the minority class, write the balanced set and return each training row's occurrence count."""
    return balance.by_repeating(
        read_table(spark, data_dir, "train_vectors"),
        new_scratch_path(spark, "oversampled"),
    )


def smote_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic minority-class rows with SMOTE and write them with the original rows as a balanced set."""
    return balance.by_smote(
        read_table(spark, data_dir, "train_vectors"), new_scratch_path(spark, "smote")
    )

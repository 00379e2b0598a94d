"""Queries that fit, tune and inspect models."""

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keepline.jobs import end_to_end, evaluate, features, preprocess, train
from keepline.models import importance
from keepline.models.classifiers import fit_classifier, with_scores
from keepline.models.clustering import SEGMENT_COLUMNS, with_segments
from keepline.models.stacking import stack
from keepline.models.store import ModelStore
from keepline.models.training_set import TrainingSet
from keepline.operators.balancing import filter_valid_vectors
from keepline.operators.evaluation import FINANCIAL_METRICS, QUALITY_METRICS
from keepline.operators.preparation import Preparation
from keepline.operators.splitting import TRAIN
from keepline.plans.inputs import (
    load_cleaned_columns,
    load_export_with_contacts,
    load_holdout_scores,
    get_model_store,
    load_subscriber_export,
    load_train_subscribers,
)
from keepline.schema import ID_COLUMN
from keepline.session import parallel_map
from keepline.settings import (
    GBT,
    RANDOM_FOREST,
    LOGISTIC,
    METRICS,
    MODEL_NAMES,
    TREE_MODELS,
    RunSettings,
)
from keepline.sources import storage
from keepline.sources.scratch import get_application_dir, new_scratch_path
from keepline.sources.tables import read_table, small_table, table_path, write_table

KEY_DRIVERS = RunSettings(
    feature_columns=(
        "contract",
        "tenure",
        "monthly_charges",
        "internet_service",
        "payment_method",
    ),
    numeric_columns=("monthly_charges",),
    categorical_columns=("contract", "internet_service", "payment_method", "tenure"),
    metrics=("precision", "f1", "mcc", "auc_roc"),
)

_CELLS = "tn bigint, fp bigint, fn bigint, tp bigint"


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four pipeline stages on the raw export and return row counts and test metrics per model."""
    store = get_model_store(spark, data_dir, "subscribers")
    summary = end_to_end.run(
        load_subscriber_export(spark, data_dir), new_scratch_path(spark, "run"), store
    )
    counts = end_to_end.stage_result(summary, "preprocess") | end_to_end.stage_result(
        summary, "features"
    )
    return small_table(
        spark,
        (counts | metrics for metrics in end_to_end.stage_result(summary, "evaluate")),
        "model_name string, cleaned_records bigint, train_records bigint, test_records bigint, num_features int, "
        f"num_slots int, {_CELLS}, accuracy double, weighted_f1 double, auc_roc double, roi_percentage double",
    )


def run_with_settings(
    spark: SparkSession, data_dir: str, settings: RunSettings = KEY_DRIVERS
) -> DataFrame:
    """Run all four pipeline stages with the configured features and metrics, returning one row per model and metric.

    By default, the features are the five key churn drivers.
    """
    output_dir = new_scratch_path(spark, "run")
    store = ModelStore(spark, storage.join(output_dir, "models"))
    summary = end_to_end.run(
        load_subscriber_export(spark, data_dir), output_dir, store, settings
    )
    counts = end_to_end.stage_result(summary, "features")
    records = (
        counts | result | {"metric_name": name, "metric_value": result[METRICS[name]]}
        for result in end_to_end.stage_result(summary, "evaluate")
        for name in settings.metrics
    )
    counts_ddl = "num_slots int, train_records bigint, test_records bigint"
    return small_table(
        spark,
        records,
        f"model_name string, metric_name string, metric_value double, {counts_ddl}, {_CELLS}",
    )


def train_with_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression with added retention contact features and return its slots and coefficients."""
    output_dir = new_scratch_path(spark, "extra")
    schema = "slot int, source_column string, category string, divisor double"
    preprocess.save_cleaned(load_export_with_contacts(spark, data_dir), output_dir)
    features.run(spark, output_dir)
    training_set = TrainingSet.of(
        features.read_vectors(
            spark, storage.join(output_dir, TRAIN), "the training set"
        )
    )
    if not training_set.counts.has_both:
        return small_table(spark, [], f"{schema}, coefficient double")
    preparation = Preparation.load(spark, output_dir)
    store = ModelStore(spark, storage.join(output_dir, "models"))
    model = train.train_and_save(
        LOGISTIC, training_set, store, preparation=preparation
    ).classifier
    intercept_df = small_table(
        spark, [{"slot": -1, "source_column": "intercept", "divisor": 1.0}], schema
    )
    return intercept_df.union(preparation.slots.select(intercept_df.columns)).join(
        _build_coefficients_df(spark, model), "slot"
    )


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 3 on the feature vectors and return each saved model's row counts, training time, accuracy and AUC."""
    return small_table(
        spark,
        _train_on_vectors(spark, data_dir, MODEL_NAMES),
        "model_name string, train_rows bigint, test_rows bigint, training_time_sec double, accuracy double, auc double",
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 4 on the feature vectors and return quality and financial metrics for the models saved by stage 3."""
    store = get_model_store(spark, data_dir, "train_vectors")
    if missing_models := [name for name in MODEL_NAMES if not store.has(name)]:
        _train_on_vectors(spark, data_dir, missing_models)
    test_path = table_path(data_dir, "test_vectors")
    slots_df = _read_slot_names(spark, data_dir)
    results = evaluate.run(
        spark, test_path, store, new_scratch_path(spark, "evaluation"), slots=slots_df
    )
    metrics_ddl = ", ".join(
        f"{name} double"
        for name in (*QUALITY_METRICS, "auc_roc", "auc_pr", *FINANCIAL_METRICS)
    )
    schema = f"model_name string, test_rows bigint, positives bigint, {_CELLS}, {metrics_ddl}, is_best boolean"
    return small_table(spark, results, schema)


def baseline_logistic_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC curve and AUC of a plain logistic regression, the baseline for the other models."""
    paths = table_path(data_dir, "train_vectors"), table_path(data_dir, "test_vectors")
    return train.run_baseline(spark, *paths, new_scratch_path(spark, "baseline"))


def train_logistic_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a class-weighted, L2-regularized logistic regression; slot -1 is the intercept."""
    training_set = _load_training_set(spark, data_dir)
    if not training_set.counts.has_both:
        return _build_coefficients_df(spark, None)
    return _build_coefficients_df(
        spark,
        train.train_and_save(
            LOGISTIC, training_set, _get_single_model_store(spark)
        ).classifier,
    )


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, and return its predictions on the test set."""
    return _fit_and_score(spark, data_dir, RANDOM_FOREST)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a gradient-boosted tree model, and return its predictions on the test set."""
    return _fit_and_score(spark, data_dir, GBT)


def tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated AUC per logistic regression regularization setting; refit and save the best model."""
    trials_df = _tune(
        spark, data_dir, LOGISTIC, "regParam double, elasticNetParam double"
    )
    return trials_df.withColumnsRenamed(
        {"regParam": "reg_param", "elasticNetParam": "l1_ratio"}
    )


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated AUC per random forest tree count and max depth; refit and save the best model."""
    trials_df = _tune(spark, data_dir, RANDOM_FOREST, "numTrees int, maxDepth int")
    return trials_df.withColumnsRenamed(
        {"numTrees": "num_trees", "maxDepth": "max_depth"}
    )


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated AUC per GBT iteration count, max depth and step size; refit and save the best model."""
    trials_df = _tune(
        spark, data_dir, GBT, "maxIter int, maxDepth int, stepSize double"
    )
    return trials_df.withColumnsRenamed(
        {"maxIter": "num_rounds", "maxDepth": "max_depth", "stepSize": "step_size"}
    )


def top_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most important feature slots of each tree model, with their names."""
    slots_df = read_table(spark, data_dir, "model_slots")
    training_set = _load_training_set(spark, data_dir)
    models = dict(
        zip(
            TREE_MODELS,
            parallel_map(
                spark, lambda name: fit_classifier(name, training_set), TREE_MODELS
            ),
        )
    )
    return importance.get_top_features(
        importance.get_feature_importances(spark, models, slots_df), evaluate.TOP_SLOTS
    )


def importance_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank source columns by feature importance in a random forest trained on the raw export."""
    output_dir = new_scratch_path(spark, "importance")
    train_df = write_table(
        load_train_subscribers(spark, data_dir), output_dir, "train_rows"
    )
    preparation = Preparation.fit(train_df)
    # TrainingSet validates, counts and copies the vectors, so materialize them once to avoid recomputation.
    vectors_df = write_table(
        preparation.with_vectors(train_df).select(ID_COLUMN, "features", "label"),
        output_dir,
        TRAIN,
    )
    model = fit_classifier(RANDOM_FOREST, TrainingSet.of(vectors_df))
    importances_df = importance.get_feature_importances(
        spark, {RANDOM_FOREST: model}, preparation.slots
    )
    return importance.get_column_importances(importances_df).drop("model_name")


def stack_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout customers with a stacking meta-model that combines the three classifiers."""
    return stack(load_holdout_scores(spark, data_dir))


def segment_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each subscriber to a k-means segment based on tenure, monthly charges and number of services."""
    return with_segments(
        load_cleaned_columns(spark, data_dir, ID_COLUMN, *SEGMENT_COLUMNS)
    )


def _build_coefficients_df(spark: SparkSession, model: Model | None) -> DataFrame:
    coefficients = (
        [] if model is None else [model.intercept, *model.coefficients.toArray()]
    )
    records = (
        {"slot": slot, "coefficient": value}
        for slot, value in enumerate(coefficients, start=-1)
    )
    return small_table(spark, records, "slot int, coefficient double")


def _load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.of(read_table(spark, data_dir, "train_vectors"))


def _get_single_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, storage.join(get_application_dir(spark), "single-models"))


def _read_slot_names(spark: SparkSession, data_dir: str) -> DataFrame | None:
    table_exists = storage.exists(spark, table_path(data_dir, "model_slots"))
    return read_table(spark, data_dir, "model_slots") if table_exists else None


def _train_on_vectors(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> list[dict]:
    paths = table_path(data_dir, "train_vectors"), table_path(data_dir, "test_vectors")
    store = get_model_store(spark, data_dir, "train_vectors")
    return train.run(
        spark,
        *paths,
        store,
        RunSettings(models=names),
        slots=_read_slot_names(spark, data_dir),
    )


def _fit_and_score(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    test_df = filter_valid_vectors(read_table(spark, data_dir, "test_vectors"))
    model = train.train_and_save(
        name, _load_training_set(spark, data_dir), _get_single_model_store(spark)
    ).classifier
    return with_scores(model, test_df).select(
        "row_id", "label", col("score").alias("probability"), "prediction"
    )


def _tune(spark: SparkSession, data_dir: str, name: str, grid_schema: str) -> DataFrame:
    tuned_model = train.train_and_save(
        name,
        _load_training_set(spark, data_dir),
        _get_single_model_store(spark),
        RunSettings(tune=True),
    )
    return small_table(
        spark,
        tuned_model.metadata["tuning"],
        f"{grid_schema}, mean_auc double, is_best boolean",
    )

"""Stage 3: fit the classifiers in parallel, compute basic test metrics, and save each with its metadata."""

import logging
import time
from typing import Any, NamedTuple

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from keepline.jobs.features import read_vectors
from keepline.models import tuning
from keepline.models.classifiers import fit_classifier, score_test_set, with_scores
from keepline.models.importance import describe_top_features
from keepline.models.store import ModelStore
from keepline.models.training_set import TrainingSet
from keepline.operators.balancing import ClassCounts, filter_valid_vectors
from keepline.operators.curves import (
    compute_roc_curve,
    compute_curve_points,
    summarize_points,
)
from keepline.operators.evaluation import compute_all_metrics
from keepline.operators.preparation import Preparation
from keepline.session import parallel_map
from keepline.settings import DEFAULT_SETTINGS, LOGISTIC, RunSettings
from keepline.sources.tables import small_table, write_table

log = logging.getLogger(__name__)

TOP_SLOTS = 10
BASELINE_ITERATIONS = 10
BASELINE_ROC_TABLE = "baseline_roc"
_ROC_SCHEMA = "point_no bigint, threshold double, fpr double, tpr double, auc double"


class Trained(NamedTuple):
    """A fitted classifier and the metadata that was saved with it."""

    classifier: Model
    metadata: dict[str, Any]


def run(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    store: ModelStore,
    settings: RunSettings = DEFAULT_SETTINGS,
    preparation: Preparation | None = None,
    slots: DataFrame | None = None,
) -> list[dict[str, Any]]:
    """Train and save the configured models, and return their metadata.

    If given, `preparation` is saved with each model so that it can score raw customers. The names of
    the top features in the metadata come from `preparation`, falling back to the `slots` table.
    """
    train = read_vectors(spark, train_path, "the training set")
    test = filter_valid_vectors(read_vectors(spark, test_path, "the test set"))
    training = TrainingSet.of(train, settings.folds)
    if preparation and training.counts.total and preparation.width != training.width:
        raise ValueError(
            f"The preparation has {preparation.width} slots, but the vectors have {training.width}"
        )

    def train_model(name: str) -> dict[str, Any]:
        return train_and_save(
            name, training, store, settings, test, preparation, slots
        ).metadata

    return parallel_map(spark, train_model, settings.models)


def train_and_save(
    name: str,
    training: TrainingSet,
    store: ModelStore,
    settings: RunSettings = DEFAULT_SETTINGS,
    test: DataFrame | None = None,
    preparation: Preparation | None = None,
    slots: DataFrame | None = None,
) -> Trained:
    """Fit one model, evaluate it on the test set if given, and save it as the store's current version."""
    start_time = time.monotonic()
    params = settings.model_params.get(name, {})
    if settings.tune:
        classifier, trials = tuning.tune(
            name, training, settings.tuning_grids.get(name), **params
        )
    else:
        classifier, trials = fit_classifier(name, training, **params), []
    metadata = {
        "model_name": name,
        "training_time_sec": round(time.monotonic() - start_time, 2),
        "train_rows": training.counts.total,
        **(_compute_test_metrics(name, classifier, test) if test is not None else {}),
    }
    if name == LOGISTIC:
        metadata["iterations"] = classifier.summary.totalIterations
        metadata["train_accuracy"] = _compute_training_accuracy(classifier, training)
    log.info("Trained %s", metadata)
    if name != LOGISTIC:
        feature_names = preparation.slots if preparation else slots
        metadata["top_slots"] = describe_top_features(
            training.rows.sparkSession, name, classifier, feature_names, TOP_SLOTS
        )
    if trials:
        best = tuning.select_best_trial(trials)
        metadata["tuning"] = [
            {**trial.params, "mean_auc": trial.mean_auc, "is_best": trial is best}
            for trial in trials
        ]
    store.save(name, classifier, metadata, preparation)
    return Trained(classifier, metadata)


def _compute_test_metrics(
    name: str, classifier: Model, test: DataFrame
) -> dict[str, Any]:
    metrics = compute_all_metrics(score_test_set({name: classifier}, test), ()).first()
    n_rows = (metrics.positives or 0) + (metrics.negatives or 0)
    return {
        "test_rows": n_rows,
        "accuracy": metrics.accuracy if n_rows else None,
        "auc": metrics.auc_roc,
    }


def _compute_training_accuracy(classifier: Model, training: TrainingSet) -> float:
    is_correct = col("prediction") == col("label")
    return (
        classifier.transform(training.rows)
        .agg(avg(is_correct.cast("double")))
        .first()[0]
    )


def run_baseline(
    spark: SparkSession, train_path: str, test_path: str, folder: str
) -> DataFrame:
    """Fit an unregularised, unweighted logistic regression baseline, then write and return its test ROC curve.

    The curve is empty if the training or test set is missing a class.
    """
    training = TrainingSet.of(read_vectors(spark, train_path, "the training set"))
    test = filter_valid_vectors(read_vectors(spark, test_path, "the test set"))
    if not (training.counts.has_both and ClassCounts.of(test).has_both):
        return write_table(
            small_table(spark, [], _ROC_SCHEMA), folder, BASELINE_ROC_TABLE
        )
    classifier = fit_classifier(
        LOGISTIC, training, maxIter=BASELINE_ITERATIONS, regParam=0.0, weightCol=None
    )
    points = compute_curve_points(with_scores(classifier, test), ())
    auc = summarize_points(points, ()).select("auc_roc").scalar()
    return write_table(
        compute_roc_curve(points, ()).withColumn("auc", auc), folder, BASELINE_ROC_TABLE
    )

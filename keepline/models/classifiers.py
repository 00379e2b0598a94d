"""Training and scoring for the three classifiers, all of which are exposed as Spark ML models."""

from collections.abc import Mapping
from typing import Any

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegression,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from keepline.functions.scores import predict_label
from keepline.functions.vectors import as_vector
from keepline.models.training_set import TrainingSet
from keepline.models.trees.export import StandIn, to_spark_model
from keepline.models.trees.growth import MAX_BINS, grow, build_recipe
from keepline.models.trees.votes import predict_forest_probability
from keepline.settings import LOGISTIC, MODEL_PARAMS
from keepline.sources.scratch import materialize

_MAX_DENSE_SLOTS = 1024


def fit_classifier(name: str, training_set: TrainingSet, **overrides: Any) -> Model:
    """Fit the named classifier with its default hyperparameters and any Spark ML parameter overrides."""
    if not training_set.counts.total:
        raise ValueError(
            f"Cannot fit {name}: no training row has a 0/1 label and a complete vector"
        )
    params = {**MODEL_PARAMS[name], **overrides}
    if name == LOGISTIC:
        non_null_params = {
            param: value for param, value in params.items() if value is not None
        }
        return LogisticRegression(family="binomial", **non_null_params).fit(
            training_set.rows_without_constants
        )
    recipe = build_recipe(name, params, training_set.width)
    (trees,) = grow(training_set, [recipe], params.get("maxBins", MAX_BINS))
    return to_spark_model(
        training_set.rows.sparkSession, recipe, trees, training_set.width
    )


def with_scores(
    classifier: Model, rows: DataFrame, threshold: float | None = None
) -> DataFrame:
    """Add `score` (the churn probability) and a 0/1 `prediction` to a DataFrame with a `features` column."""
    if isinstance(classifier, StandIn) and classifier.is_forest:
        scored = rows.withColumn(
            "score", predict_forest_probability(classifier.nodes, rows)
        )
    else:
        scored = _apply_classifier(
            classifier.loaded if isinstance(classifier, StandIn) else classifier, rows
        )
    return scored.withColumn("prediction", predict_label(col("score"), threshold))


def score_test_set(classifiers: Mapping[str, Model], test: DataFrame) -> DataFrame:
    """Score the test set in one pass, returning `label`, `score` and `prediction` per row and `model_name`.

    The scores are materialized; otherwise every downstream stage would serialize the models into its tasks.
    """
    rows = test.select("label", "features")
    for name, classifier in classifiers.items():
        rows = (
            with_scores(classifier, rows)
            .withColumnRenamed("score", name)
            .drop("prediction")
        )
    scores = materialize(rows.drop("features")).unpivot(
        "label", list(classifiers), "model_name", "score"
    )
    return scores.withColumn("prediction", predict_label(col("score")))


def _apply_classifier(classifier: Model, rows: DataFrame) -> DataFrame:
    column_params = {
        classifier.featuresCol: "_vector",
        classifier.probabilityCol: "_probabilities",
        classifier.rawPredictionCol: "",
        classifier.predictionCol: "",
    }
    scored = classifier.transform(
        rows.withColumn("_vector", _get_input_vector(classifier, rows)), column_params
    )
    return scored.withColumn("score", vector_to_array("_probabilities")[1]).drop(
        "_vector", "_probabilities"
    )


def _get_input_vector(classifier: Model, rows: DataFrame) -> Column:
    """Return the feature vector, densifying short vectors for tree models to avoid a sparse lookup at every node."""
    is_tree_model = isinstance(
        classifier, (RandomForestClassificationModel, GBTClassificationModel)
    )
    if is_tree_model and classifier.numFeatures <= _MAX_DENSE_SLOTS:
        return array_to_vector(vector_to_array(as_vector(rows)))
    return as_vector(rows)

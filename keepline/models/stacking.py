"""Stacking meta-model that combines the held-out scores of the three base classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, log, when

from keepline.functions.scores import predict_label
from keepline.models.classifiers import fit_classifier, with_scores
from keepline.models.training_set import TrainingSet
from keepline.operators.splitting import TEST, TRAIN, filter_by_split, with_split
from keepline.schema import ID_COLUMN
from keepline.settings import LOGISTIC, MODEL_NAMES
from keepline.sources.scratch import materialize

# A random forest can predict exactly 0 or 1, where the log odds are infinite, so every score is shrunk toward
# its model's mean by this fraction. This preserves the ranking of the scores regardless of their scale.
_SHRINKAGE = 0.01


def pivot_scores_by_customer(scores_df: DataFrame) -> DataFrame:
    """Return one row per customer scored by every model, with the max label and a mean score column per model."""
    model_name_col = col("model_name")
    mean_scores = [
        avg(when(model_name_col == name, col("score"))).alias(name)
        for name in MODEL_NAMES
    ]
    return (
        scores_df.where(col(ID_COLUMN).isNotNull() & model_name_col.isin(*MODEL_NAMES))
        .groupBy(ID_COLUMN)
        .agg(F.max("label").alias("label"), *mean_scores)
        .dropna()
    )


def stack(scores_df: DataFrame) -> DataFrame:
    """Fit a logistic regression on the base models' log odds in the train split, and score the test split.

    Falls back to the unweighted mean score if the train split does not contain both classes.
    """
    customers_df = materialize(with_split(pivot_scores_by_customer(scores_df)))
    mean_scores = (
        filter_by_split(customers_df, TRAIN).agg(*map(avg, MODEL_NAMES)).first()
    )
    customers_df = customers_df.withColumn(
        "features", array(*map(_smoothed_log_odds, MODEL_NAMES, mean_scores))
    )
    training_set = TrainingSet.of(filter_by_split(customers_df, TRAIN))
    test_df = filter_by_split(customers_df, TEST)
    if training_set.counts.has_both:
        stacked_df = with_scores(
            fit_classifier(LOGISTIC, training_set, weightCol=None), test_df
        )
    else:
        stacked_df = test_df.withColumn(
            "score", sum(map(col, MODEL_NAMES)) / len(MODEL_NAMES)
        )
    score = col("score")
    return stacked_df.select(
        ID_COLUMN,
        "label",
        score.alias("stacked_score"),
        predict_label(score).alias("prediction"),
    )


def _smoothed_log_odds(score: str, mean: float | None) -> Column:
    prior = mean if mean and mean < 1 else 0.5
    return log(col(score) + _SHRINKAGE * prior) - log(
        1 - col(score) + _SHRINKAGE * (1 - prior)
    )

"""Holdout quality tests for models trained with their full hyperparameters. Run with `pytest -m slow`."""

import numpy as np
import pandas as pd
import pytest

from keepline.plans.catalog import QUERIES
from keepline.plans.quality_sql import INGEST_SUBSCRIBER_CSV
from keepline.settings import TREE_MODELS
from tests.support import pairwise_auc

pytestmark = pytest.mark.slow


@pytest.fixture
def result(spark, small_dir):
    return lambda name: QUERIES[name](spark, small_dir).toPandas()


def compute_churn_auc(pdf, score_col):
    labeled = pdf[pdf.churn.isin(["Yes", "No"])]
    return pairwise_auc(labeled.churn == "Yes", labeled[score_col])


def test_random_forest_meets_auc_threshold_on_score_requests(result, small_dir):
    subscribers = pd.read_parquet(
        f"{small_dir}/subscribers.parquet", columns=["customer_id", "churn"]
    )
    predictions = result("stream_score_requests").merge(
        subscribers.dropna().drop_duplicates()
    )
    assert compute_churn_auc(predictions, "churn_probability") >= 0.80


def test_retrained_models_meet_quality_thresholds(result):
    new_runs = result("retrain_when_due").query("is_new")
    assert (
        len(new_runs) == 3
        and new_runs.accuracy.min() >= 0.75
        and new_runs.auc.min() >= 0.82
    )


def test_models_trained_on_prepared_vectors_meet_quality_thresholds(result):
    trained = result("train_models")
    assert trained.accuracy.min() >= 0.75 and trained.auc.min() >= 0.79
    np.testing.assert_allclose(result("evaluate_saved_models").auc_roc, trained.auc)


def test_top_features_include_tenure_or_contract(result):
    top_features = result("top_feature_importance").query("importance_rank <= 5")
    for name in TREE_MODELS:
        columns = set(top_features.source_column[top_features.model_name == name])
        assert columns & {
            "tenure",
            "charges_per_tenure",
            "contract",
        } and not columns & {"gender", "partner"}


def test_contract_importance_far_exceeds_gender(result):
    importances = result("importance_by_column").set_index("source_column")
    assert importances.importance_rank["contract"] <= 5
    assert importances.importance["contract"] >= 5 * importances.importance["gender"]


@pytest.mark.parametrize(
    ("name", "points", "least"),
    [
        ("tune_logistic", 9, 0.75),
        ("tune_random_forest", 9, 0.79),
        ("tune_boosted_trees", 27, 0.75),
    ],
)
def test_cross_validates_full_parameter_grid(result, name, points, least):
    trials = result(name)
    assert len(trials) == points and trials.mean_auc.between(least, 0.92).all()
    assert (
        trials.mean_auc[trials.is_best].tolist() == [trials.mean_auc.max()]
        and trials.mean_auc.max() >= 0.83
    )

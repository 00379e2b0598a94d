"""Check that tree ensembles match Spark ML and depend only on the training data and hyperparameters."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import col

from keepline.models import tuning
from keepline.models.classifiers import fit_classifier, with_scores
from keepline.models.training_set import TrainingSet
from keepline.models.trees import growth
from keepline.plans.catalog import QUERIES
from keepline.settings import GBT, RANDOM_FOREST, MODEL_PARAMS
from keepline.sources.tables import read_table
from tests.support import pairwise_auc, session_settings

ENSEMBLE_SIZE_PARAMS = {RANDOM_FOREST: "numTrees", GBT: "maxIter"}


@pytest.fixture(scope="module")
def training(spark, tiny_dir):
    return TrainingSet.of(read_table(spark, tiny_dir, "train_vectors"))


@pytest.fixture(scope="module")
def few_values(spark):
    """Return low-cardinality features on either side of zero, so every learner has the same candidate splits."""
    rng = np.random.default_rng(4)
    vectors = np.column_stack(
        [rng.integers(low, low + 5, 3000) for low in (-2, -7, 0, 3)]
    ).astype(float)
    labels = (
        rng.logistic(size=3000)
        < vectors[:, 0] * (vectors[:, 2] - 1) / 2 + (vectors[:, 1] + vectors[:, 3]) / 2
    )
    arrow_table = pa.table(
        {
            "row_id": np.arange(3000),
            "features": list(vectors),
            "label": labels.astype(float),
        }
    )
    return TrainingSet.of(spark.createDataFrame(arrow_table))


def make_tree_config(name, training, trees, depth, held_out=-1):
    params = MODEL_PARAMS[name] | {ENSEMBLE_SIZE_PARAMS[name]: trees, "maxDepth": depth}
    return growth.build_recipe(name, params, training.width, held_out)


def ensembles_to_lists(ensembles):
    return [[tree.tolist() for tree in trees] for trees in ensembles]


def test_gbt_training_and_cross_validation_match_spark_ml(few_values):
    params = {"maxIter": 4, "maxDepth": 3, "stepSize": 0.2, "subsamplingRate": 1.0}
    custom_model = fit_classifier(GBT, few_values, **params)
    spark_model = GBTClassifier(**params).fit(few_values.rows)
    actual, expected = (
        with_scores(model, few_values.rows).select("score").toPandas()
        for model in (custom_model, spark_model)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-5)
    np.testing.assert_allclose(
        custom_model.featureImportances.toArray(),
        spark_model.featureImportances.toArray(),
        atol=1e-5,
    )

    def compute_fold_auc(fold):
        model = GBTClassifier(**params).fit(few_values.rows.where(col("fold") != fold))
        scored_df = with_scores(model, few_values.rows.where(col("fold") == fold))
        return pairwise_auc(*zip(*scored_df.select("label", "score").collect()))

    trials = tuning.cross_validate(
        GBT, few_values, {"maxIter": (4, 6), "maxDepth": (3, 2)}, **params
    )
    assert trials[0].mean_auc == pytest.approx(
        np.mean([compute_fold_auc(fold) for fold in range(5)]), abs=1e-4
    )


@pytest.mark.parametrize("name", ENSEMBLE_SIZE_PARAMS)
def test_trees_are_independent_of_partitioning_parallelism_and_other_fits(
    spark, training, monkeypatch, name
):
    standalone = growth.grow(training, [make_tree_config(name, training, 2, 3)])
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    monkeypatch.setattr(growth, "_MAX_COLLECTED_CELLS", 0)
    monkeypatch.setattr(growth, "_PARTS_PER_MERGE", 3)
    repartitioned = replace(training, rows=training.rows.repartition(5))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        batched = growth.grow(
            repartitioned,
            [
                make_tree_config(name, training, 1, 2, held_out=1),
                make_tree_config(name, training, 2, 3),
            ],
        )
    assert ensembles_to_lists(batched[1:]) == ensembles_to_lists(standalone)


@pytest.mark.parametrize("name", ENSEMBLE_SIZE_PARAMS)
def test_truncated_ensemble_matches_standalone_fit(training, name):
    configs = [
        make_tree_config(name, training, trees, depth, held_out=0)
        for trees, depth in ((2, 2), (2, 4), (4, 4))
    ]
    assert ensembles_to_lists(
        tuning.train_nested_ensembles(training, configs)
    ) == ensembles_to_lists(growth.grow(training, [config])[0] for config in configs)


def test_held_out_rows_do_not_leak_into_training(training):
    train_folds = replace(training, rows=training.rows.where("fold != 2"))
    ensembles = growth.grow(
        training, [make_tree_config(RANDOM_FOREST, training, 5, 4, held_out=2)]
    )
    assert ensembles_to_lists(ensembles) == ensembles_to_lists(
        growth.grow(train_folds, [make_tree_config(RANDOM_FOREST, training, 5, 4)])
    )


def test_grid_search_runs_one_job_per_level_of_largest_ensemble(spark, training):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "grid")
    try:
        tuning.cross_validate(
            GBT,
            training,
            {"maxIter": (2, 8), "maxDepth": (2, 3), "stepSize": (0.05, 0.1, 0.2)},
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 8 * 3 <= len(sc.statusTracker().getJobIdsForGroup("grid")) <= 8 * 3 + 20


def test_rejects_unknown_parameter(training):
    with pytest.raises(ValueError, match="no parameter stepSize"):
        fit_classifier(RANDOM_FOREST, training, stepSize=0.1)


@pytest.mark.parametrize("name", ["train_random_forest", "train_boosted_trees"])
def test_full_size_models_meet_auc_and_mean_calibration_targets(spark, small_dir, name):
    scored = QUERIES[name](spark, small_dir).toPandas()
    assert pairwise_auc(scored.label, scored.probability) >= 0.84
    assert scored.probability.mean() == pytest.approx(scored.label.mean(), abs=0.05)

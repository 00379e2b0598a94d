"""Tests for memory usage and network transfer during tree training. All data is synthetic."""

import pickle
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD, SparkContext

from keepline.models import tuning
from keepline.models.classifiers import with_scores
from keepline.models.store import ModelStore
from keepline.models.training_set import TrainingSet
from keepline.models.trees import export, growth
from keepline.settings import GBT, RANDOM_FOREST, MODEL_PARAMS

NUM_ROWS = 20_000


@pytest.fixture(scope="module")
def training(spark):
    """Return a training set with three numeric features and eight three-level one-hot categoricals."""
    rng = np.random.default_rng(5)
    vectors = np.hstack(
        [
            rng.normal(size=(NUM_ROWS, 3)),
            *(np.eye(3)[rng.integers(3, size=NUM_ROWS)] for _ in range(8)),
        ]
    )
    labels = rng.logistic(size=NUM_ROWS) < vectors[:, 0] + vectors[:, 3]
    arrow_table = pa.table(
        {
            "row_id": np.arange(NUM_ROWS),
            "features": list(vectors),
            "label": labels.astype(float),
        }
    )
    return TrainingSet.of(spark.createDataFrame(arrow_table))


def make_tree_config(name, training, held_out=-1, **params):
    return growth.build_recipe(
        name, MODEL_PARAMS[name] | params, training.width, held_out
    )


def test_cache_uses_under_32_bytes_per_row(training):
    with growth._Grower(
        training, [make_tree_config(RANDOM_FOREST, training)], growth.MAX_BINS
    ) as trainer:
        assert (
            trainer._cached[0].map(lambda state: len(pickle.dumps(state))).sum()
            < 32 * NUM_ROWS
        )


def test_trees_shared_by_grid_points_are_scored_once(training, monkeypatch):
    configs = [
        make_tree_config(GBT, training, 0, maxIter=max_iter, maxDepth=2)
        for max_iter in (1, 2, 3)
    ]
    ensembles = tuning.train_nested_ensembles(training, configs)
    expected = sorted(
        growth.score_validation_folds(training, configs[1:2], ensembles[1:2])
        .drop("fit")
        .collect()
    )
    traversal_count = SparkContext.getOrCreate().accumulator(0)
    original_leaf_values = growth.leaf_values

    def counting_leaf_values(rows, trees):
        traversal_count.add(len(rows) * len(trees))
        return original_leaf_values(rows, trees)

    monkeypatch.setattr(growth, "leaf_values", counting_leaf_values)
    assert (
        sorted(
            growth.score_validation_folds(training, configs, ensembles)
            .where("fit = 1")
            .drop("fit")
            .collect()
        )
        == expected
    )
    assert traversal_count.value == 3 * len(expected)


def test_large_forests_are_tuned_one_fold_at_a_time_with_same_auc(
    training, monkeypatch
):
    two_folds = replace(training, rows=training.rows.where("fold < 2"))
    grid = {"numTrees": (2, 3), "maxDepth": (1, 3)}
    batch_sizes = []
    expected = tuning.cross_validate(RANDOM_FOREST, two_folds, grid)

    def recording_grow(training_set, configs, max_bins):
        batch_sizes.append(len(configs))
        return growth.grow(training_set, configs, max_bins)

    monkeypatch.setattr(tuning, "grow", recording_grow)
    monkeypatch.setattr(tuning, "_MAX_NODES_PER_TURN", 50)
    monkeypatch.setattr(growth, "_MAX_OPEN_NODES", 6)
    assert tuning.cross_validate(
        RANDOM_FOREST, two_folds, grid
    ) == expected and batch_sizes == [1, 1]


@pytest.mark.parametrize(
    ("name", "size"), [(RANDOM_FOREST, "numTrees"), (GBT, "maxIter")]
)
def test_large_ensemble_saves_and_computes_importances_without_loading(
    spark, training, monkeypatch, tmp_path, name, size
):
    config = make_tree_config(name, training, maxDepth=2, **{size: 3})
    store = ModelStore(spark, tmp_path)
    (trees,) = growth.grow(training, [config])
    baseline_model = export.to_spark_model(spark, config, trees, training.width)
    monkeypatch.setattr(export, "_MAX_NODES_AT_ONCE", 10)
    large_model = export.to_spark_model(spark, config, trees, training.width)
    store.save(name, large_model, {})
    np.testing.assert_allclose(
        large_model.featureImportances.toArray(),
        baseline_model.featureImportances.toArray(),
    )
    assert isinstance(large_model, export.LargeEnsemble) and "loaded" not in vars(
        large_model
    )
    models = baseline_model, large_model, store.load(name).classifier
    scores = [
        with_scores(model, training.rows).select("score").take(200) for model in models
    ]
    assert scores[0] == scores[1] == scores[2]


def measure_collected_bytes(monkeypatch, training, configs):
    sizes, original_collect = [], RDD.collect

    def recording_collect(rdd):
        result = original_collect(rdd)
        sizes.append(len(pickle.dumps(result)))
        return result

    with monkeypatch.context() as patch:
        patch.setattr(RDD, "collect", recording_collect)
        growth.grow(training, configs)
    return sizes


def test_wide_tree_level_collects_only_splits_to_driver(training, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    repartitioned = replace(training, rows=training.rows.repartition(8))
    assert (
        measure_collected_bytes(
            monkeypatch,
            repartitioned,
            [make_tree_config(GBT, training, maxIter=1, maxDepth=8)],
        )[-1]
        < 5_000
    )

"""Check that training and scoring optimizations skip work without changing results. All data is synthetic."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import classification
from pyspark.ml.linalg import Vectors

from keepline.jobs import features
from keepline.models.classifiers import fit_classifier, with_scores
from keepline.models.store import ModelStore
from keepline.models.training_set import TrainingSet
from keepline.models.trees import blocks, growth, levels
from keepline.session import parallel_map
from keepline.settings import GBT, RANDOM_FOREST, MODEL_PARAMS
from keepline.sources.tables import read_table, write_table

NUM_ROWS = 4000


@pytest.fixture(scope="module")
def training(spark):
    """Return a training set with two numeric features, two three-level one-hot categoricals and one sparse feature."""
    rng = np.random.default_rng(6)
    one_hot_features = (np.eye(3)[rng.integers(3, size=NUM_ROWS)] for _ in range(2))
    vectors = np.column_stack(
        [
            rng.integers(-2, 3, (NUM_ROWS, 2)),
            *one_hot_features,
            np.arange(NUM_ROWS) < 10,
        ]
    )
    labels = (
        rng.logistic(size=NUM_ROWS) < vectors[:, 0] + vectors[:, 2] + 5 * vectors[:, 8]
    )
    arrow_table = pa.table(
        {
            "row_id": np.arange(NUM_ROWS),
            "features": list(vectors),
            "label": labels.astype(float),
        }
    )
    return TrainingSet.of(spark.createDataFrame(arrow_table))


@pytest.fixture(scope="module")
def forest(training):
    return fit_classifier(RANDOM_FOREST, training, numTrees=5, maxDepth=7)


def collect_scores(model, df):
    return [row.score for row in with_scores(model, df).select("score").collect()]


def test_forest_scores_match_spark_ml_without_per_task_model_copy(
    spark, training, forest, tmp_path
):
    store = ModelStore(spark, tmp_path)
    store.save(RANDOM_FOREST, forest, {})
    saved = store.load(RANDOM_FOREST)
    edge_cases = [
        (Vectors.sparse(9, {}),),
        (Vectors.sparse(9, {0: np.nan, 1: -np.inf}),),
        (Vectors.dense([np.inf] * 9),),
    ]
    df = training.rows.select("features").union(
        spark.createDataFrame(edge_cases, ["features"])
    )
    expected = collect_scores(
        classification.RandomForestClassificationModel.load(saved.classifier_path), df
    )
    for model in (forest, saved.classifier):
        assert collect_scores(model, df) == expected
        assert not {"loaded", "_java_obj"} & set(vars(model))


def test_spark_ml_forest_can_be_saved_and_loaded(spark, training, tmp_path):
    store = ModelStore(spark, tmp_path)
    model = classification.RandomForestClassifier(numTrees=2).fit(training.rows)
    store.save(RANDOM_FOREST, model, {})
    assert collect_scores(
        store.load(RANDOM_FOREST).classifier, training.rows
    ) == collect_scores(model, training.rows)


def get_optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def binned(training):
    """Return all training rows as a single block, together with its feature bins."""
    bins = growth._fit_bins(training, [-1], growth.MAX_BINS)
    ((_, block),) = blocks.read_blocks(
        training.entries().toArrow().to_batches(), bins, 5
    )
    return block, bins[-1]


def test_sparse_feature_stores_only_nonzero_entries(binned):
    block, _ = binned
    assert (
        block.common.tolist() == list(range(8)) and block.rare[1].tolist() == [8] * 10
    )


def test_saving_trees_does_not_reload_model(spark, training, tmp_path, monkeypatch):
    monkeypatch.setattr(
        classification.RandomForestClassificationModel, "load", pytest.fail
    )
    store = ModelStore(spark, tmp_path)
    model = fit_classifier(RANDOM_FOREST, training, numTrees=2, maxDepth=2)
    store.save(RANDOM_FOREST, model, {})
    assert (
        store.load(RANDOM_FOREST).classifier.featureImportances
        == model.featureImportances
    )


def make_tree_config(name, trees, depth):
    return growth.build_recipe(name, MODEL_PARAMS[name], 9)._replace(
        trees=trees, depth=depth
    )


def test_concurrent_fits_share_bins(spark, training, monkeypatch):
    training_copy = replace(training)
    calls = []
    original_fit_bins = growth._fit_bins
    monkeypatch.setattr(
        growth,
        "_fit_bins",
        lambda *args: calls.append(args[-1]) or original_fit_bins(*args),
    )
    fit_specs = (RANDOM_FOREST, 32), (GBT, 32), (GBT, 2)
    parallel_map(
        spark,
        lambda spec: growth.grow(
            training_copy, [make_tree_config(spec[0], 1, 1)], spec[1]
        ),
        fit_specs,
    )
    assert sorted(calls) == [2, 32]


def test_gbt_feature_importances_do_not_require_save_and_load(training):
    model = fit_classifier(GBT, training, maxIter=2, maxDepth=2)
    importances = model.featureImportances.toArray()
    assert not {"loaded", "_java_obj"} & set(vars(model))
    np.testing.assert_allclose(
        importances, model.loaded.featureImportances.toArray(), rtol=1e-12
    )


def test_tree_level_reads_each_candidate_feature_once_per_sampled_row(
    forest, binned, monkeypatch
):
    (block, bins), tree, config = (
        binned,
        levels.prune_to_depth(forest.nodes[0], 2),
        make_tree_config(RANDOM_FOREST, 1, 3),
    )
    routes = levels.Routes.of(tree, bins)
    read_counts = []
    binned_rows = levels.BinnedRows(block, bins, [routes])
    get_feature_bins = binned_rows._line

    class ReadCountingArray(np.ndarray):
        def take(self, indices, **kwargs):
            read_counts.append(len(indices))
            return np.asarray(self).take(indices, **kwargs)

    monkeypatch.setattr(
        binned_rows,
        "_line",
        lambda slot: get_feature_bins(slot).view(ReadCountingArray),
    )
    actual = levels.merge_histograms(*binned_rows.histograms(routes, config, 0, None))
    sampled_indices, nodes, weights = binned_rows._in_open_nodes(routes, config, 0)
    assert 0 < sum(read_counts) <= config.slots_per_split * len(sampled_indices)
    bin_indices = (
        block.dense(np.arange(9), bins)[:, sampled_indices] + bins.landmarks[0][:, None]
    )
    expected = np.zeros(routes.n_open * bins.stride, complex)
    for feature_bins in (-1, *bin_indices):
        np.add.at(
            expected,
            nodes * bins.stride + feature_bins + 1,
            weights * (1 + 1j * block.labels[sampled_indices]),
        )
    assert actual.sums.tolist() == expected[actual.keys].tolist()


def train_trees(training, config):
    return [tree.tolist() for tree in growth.grow(training, [config])[0]]


def test_gbt_sends_only_one_child_histogram_per_split(spark, training, monkeypatch):
    node_count = spark.sparkContext.accumulator(0)
    original_task_histograms = growth.task_histograms

    def counting_task_histograms(configs, bins, active_trees, states):
        for key, histogram in original_task_histograms(
            configs, bins, active_trees, states
        ):
            node_count.add(len(np.unique(np.cumsum(histogram[0]) // bins[-1].stride)))
            yield key, histogram

    monkeypatch.setattr(growth, "task_histograms", counting_task_histograms)
    trees = train_trees(training, make_tree_config(GBT, 2, 5))
    count_with_subtraction = node_count.value
    monkeypatch.setattr(growth, "_MAX_KEPT_CELLS", 0)
    assert train_trees(training, make_tree_config(GBT, 2, 5)) == trees
    assert count_with_subtraction < 0.6 * (node_count.value - count_with_subtraction)


@pytest.mark.parametrize("name", [RANDOM_FOREST, GBT])
def test_rows_with_identical_bins_are_merged_without_changing_trees(training, name):
    config = make_tree_config(name, 2, 7)
    with growth._Grower(training, [config], growth.MAX_BINS) as trainer:
        cached_blocks = [
            blocks.Block(*block) for _, block, _ in trainer._cached[0].collect()
        ]
    assert (
        sum(len(block.keys) for block in cached_blocks)
        == NUM_ROWS
        > 2 * sum(len(block.labels) for block in cached_blocks)
    )
    # Training alongside a weighted fit disables row merging.
    unmerged_trees, _ = growth.grow(
        training, [config, config._replace(is_weighted=True)]
    )
    assert train_trees(training, config) == [tree.tolist() for tree in unmerged_trees]

"""Tests for model fitting, tuning, stacking and clustering, checked against brute-force results."""

import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from keepline.models import logistic_grid
from keepline.models.classifiers import fit_classifier, with_scores
from keepline.models.clustering import SEGMENT_COLUMNS, with_segments
from keepline.models.stacking import stack
from keepline.models.store import ModelStore
from keepline.models.training_set import TrainingSet
from keepline.operators.balancing import filter_valid_vectors
from keepline.plans import training as queries
from keepline.plans.inputs import load_holdout_scores
from keepline.settings import (
    GBT,
    RANDOM_FOREST,
    LOGISTIC,
    MODEL_NAMES,
    MODEL_PARAMS,
    TREE_MODELS,
    TUNING_GRIDS,
)
from keepline.sources.tables import read_table
from tests.odd_tables import make_edge_case_tables
from tests.support import load_complete_vectors, pairwise_auc, write_tables

pytestmark = pytest.mark.usefixtures("small_ensembles")


@pytest.fixture(scope="module")
def training(spark, odd_dir):
    return TrainingSet.of(read_table(spark, odd_dir, "train_vectors"))


@pytest.fixture
def scores_of(spark, odd_dir):
    test_df = filter_valid_vectors(read_table(spark, odd_dir, "test_vectors"))
    return lambda model: [
        row.score for row in with_scores(model, test_df).orderBy("row_id").collect()
    ]


def hash_bucket(key, num_buckets):
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % num_buckets


class RegularizedLogLoss:
    """Weighted log loss with an L2 penalty on standardized coefficients. The intercept is the first coefficient."""

    def __init__(self, rows, positive_weight, reg_param):
        self.design = np.c_[np.ones(len(rows)), np.stack(rows.features)]
        self.labels = rows.label.to_numpy()
        self.weights = np.where(self.labels == 1, positive_weight, 1.0)
        self.weights /= self.weights.sum()
        self.ridge = reg_param * (
            self.weights @ (self.design - self.weights @ self.design) ** 2
        )

    def at(self, coefficients):
        margins = self.design @ coefficients
        return (
            self.weights @ (np.logaddexp(0, margins) - self.labels * margins)
            + self.ridge @ coefficients**2 / 2
        )

    def minimiser(self):
        coefficients = np.zeros(self.design.shape[1])
        for _ in range(25):
            probs = 1 / (1 + np.exp(-self.design @ coefficients))
            gradient = (
                self.design.T @ (self.weights * (probs - self.labels))
                + self.ridge * coefficients
            )
            hessian = self.design.T * (
                self.weights * probs * (1 - probs)
            ) @ self.design + np.diag(self.ridge)
            coefficients -= np.linalg.lstsq(hessian, gradient)[0]
        return coefficients


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_logistic_coefficients_minimise_regularized_log_loss(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = load_complete_vectors(data_dir, "train_vectors")
    loss = RegularizedLogLoss(rows, 0.5 / rows.label.mean(), 0.01)
    slots, coefficients = np.array(
        sorted(queries.train_logistic_weighted(spark, data_dir).collect())
    ).T
    assert slots.tolist() == list(range(-1, len(coefficients) - 1))
    assert loss.at(coefficients) - loss.at(loss.minimiser()) < 1e-4
    assert set(coefficients[1:][np.ptp(np.stack(rows.features), axis=0) == 0]) == {0.0}


def test_logistic_tuning_auc_matches_exact_solution(spark, odd_dir, monkeypatch):
    monkeypatch.setitem(
        TUNING_GRIDS, LOGISTIC, {"regParam": (0.01, 10.0), "elasticNetParam": (0.0,)}
    )
    rows = load_complete_vectors(odd_dir, "train_vectors")
    folds = rows.index.map(lambda row_id: hash_bucket(row_id, 5))

    def compute_fold_auc(reg_param, fold):
        coefficients = RegularizedLogLoss(
            rows[folds != fold], 0.5 / rows.label.mean(), reg_param
        ).minimiser()
        return pairwise_auc(
            rows.label[folds == fold],
            (np.stack(rows.features[folds == fold]) @ coefficients[1:]).round(12),
        )

    trials = queries.tune_logistic(spark, odd_dir).toPandas()
    expected = [
        np.mean([compute_fold_auc(reg_param, fold) for fold in range(5)])
        for reg_param in trials.reg_param
    ]
    assert trials.mean_auc.tolist() == pytest.approx(expected, rel=0.01)
    assert trials.index[trials.is_best].tolist() == [trials.mean_auc.idxmax()]


def test_logistic_grid_loss_matches_coordinate_descent(spark, tiny_dir):
    rows = load_complete_vectors(tiny_dir, "train_vectors")
    loss = RegularizedLogLoss(
        rows[rows.index.map(lambda row_id: hash_bucket(row_id, 5) != 0)],
        0.5 / rows.label.mean(),
        1.0,
    )
    design = loss.design
    stddev = np.sqrt(loss.ridge) * (np.ptp(loss.design, axis=0) > 0)

    def objective(coefficients, l1, l2):
        return (
            loss.at(coefficients)
            + (l2 - 1) * loss.ridge @ coefficients**2 / 2
            + l1 * stddev @ np.abs(coefficients)
        )

    def fit_coordinate_descent(l1, l2):
        means = loss.weights @ design * (stddev > 0)
        coefficients = np.zeros(design.shape[1])
        centred = design - means
        for slot in [0, *np.flatnonzero(stddev)] * 600:
            column = centred[:, slot]
            probs = 1 / (1 + np.exp(-centred @ coefficients))
            curvature = loss.weights @ column**2 / 4
            raw_update = curvature * coefficients[slot] - loss.weights * column @ (
                probs - loss.labels
            )
            coefficients[slot] = np.sign(raw_update) * max(
                abs(raw_update) - l1 * stddev[slot], 0
            )
            coefficients[slot] /= curvature + l2 * stddev[slot] ** 2
        coefficients[0] -= means @ coefficients
        return coefficients

    grid = [
        (reg_param, l1_ratio)
        for reg_param in (0.001, 0.01, 0.1)
        for l1_ratio in (0, 0.5, 1)
    ]
    fit_specs = [
        (
            MODEL_PARAMS[LOGISTIC]
            | {"regParam": reg_param, "elasticNetParam": l1_ratio},
            0,
        )
        for reg_param, l1_ratio in grid
    ]
    solutions = logistic_grid.fit_grid(
        TrainingSet.of(read_table(spark, tiny_dir, "train_vectors")), fit_specs
    )
    for (reg_param, l1_ratio), coefficients in zip(grid, solutions):
        penalties = reg_param * l1_ratio, reg_param * (1 - l1_ratio)
        expected_loss = objective(fit_coordinate_descent(*penalties), *penalties)
        assert objective(np.roll(coefficients, 1), *penalties) == pytest.approx(
            expected_loss, abs=1e-4
        )


@pytest.mark.parametrize(
    ("query", "name", "grid"),
    [
        (
            queries.tune_random_forest,
            RANDOM_FOREST,
            {"numTrees": (3, 9), "maxDepth": (0, 3)},
        ),
        (
            queries.tune_boosted_trees,
            GBT,
            {"maxIter": (1, 3), "maxDepth": (0, 2), "stepSize": (0.2,)},
        ),
    ],
)
def test_tree_tuning_prefers_nonzero_max_depth(
    spark, odd_dir, monkeypatch, query, name, grid
):
    monkeypatch.setitem(TUNING_GRIDS, name, grid)
    trials = query(spark, odd_dir).toPandas()
    assert trials.mean_auc[trials.max_depth == 0].tolist() == [0.5, 0.5]
    assert (
        trials.mean_auc[trials.max_depth > 0].min() > 0.7
        and trials.mean_auc.nunique() == 3
    )
    assert trials.index[trials.is_best].tolist() == [trials.mean_auc.idxmax()]


def test_seeded_fit_on_multiple_partitions_is_deterministic(spark, small_dir):
    first, second = (
        sorted(queries.train_random_forest(spark, small_dir).collect())
        for _ in range(2)
    )
    assert first == second


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_reloaded_model_gives_same_scores(spark, training, scores_of, tmp_path, name):
    store = ModelStore(spark, tmp_path)
    model = fit_classifier(name, training)
    store.save(name, model, {})
    assert scores_of(store.load(name).classifier) == scores_of(model)


@pytest.mark.parametrize(
    "query", [queries.train_random_forest, queries.train_boosted_trees]
)
def test_tree_models_score_every_complete_test_row(spark, odd_dir, query):
    test_vectors = load_complete_vectors(odd_dir, "test_vectors")
    result = query(spark, odd_dir).toPandas().set_index("row_id").sort_index()
    assert result.label.equals(test_vectors.label)
    assert (result.prediction == (result.probability > 0.5)).all()
    assert (
        result.probability.groupby(test_vectors.features.map(tuple)).nunique().max()
        == 1
    )
    assert pairwise_auc(result.label, result.probability) > 0.75


def test_saved_model_evaluation_matches_metrics_from_training(spark, odd_dir):
    test_vectors = load_complete_vectors(odd_dir, "test_vectors")
    trained = queries.train_models(spark, odd_dir).toPandas()
    evaluated = queries.evaluate_saved_models(spark, odd_dir).toPandas()
    assert tuple(trained.model_name) == tuple(evaluated.model_name) == MODEL_NAMES
    assert set(trained.train_rows) == {
        len(load_complete_vectors(odd_dir, "train_vectors"))
    }
    assert (
        set(trained.test_rows)
        == set(evaluated.tn + evaluated.fp + evaluated.fn + evaluated.tp)
        == {len(test_vectors)}
    )
    assert (
        set(evaluated.positives)
        == set(evaluated.tp + evaluated.fn)
        == {test_vectors.label.sum()}
    )
    np.testing.assert_allclose(
        trained[["accuracy", "auc"]], evaluated[["accuracy", "auc_roc"]]
    )
    assert evaluated.index[evaluated.is_best].tolist() == [
        evaluated.weighted_f1.idxmax()
    ]


def test_informative_feature_ranks_first_and_constant_feature_has_zero_importance(
    spark, odd_dir
):
    result = (
        queries.top_feature_importance(spark, odd_dir)
        .orderBy("importance_rank")
        .toPandas()
    )
    for name in TREE_MODELS:
        importances = result[result.model_name == name].set_index("slot")
        assert (
            importances.index[0],
            importances.source_column[0],
            importances.importance[4],
        ) == (0, "tenure", 0.0)
        assert (
            importances.importance.sum(),
            importances.shown_pct.sum(),
        ) == pytest.approx((1, 100))


def test_column_importances_cover_every_slot_once(spark, odd_dir):
    result = (
        queries.importance_by_column(spark, odd_dir)
        .orderBy("importance_rank")
        .toPandas()
    )
    assert result.importance_rank.tolist() == list(range(1, 28))
    assert (
        result.importance.is_monotonic_decreasing
        and result.importance.sum() == pytest.approx(1)
    )
    assert result.set_index("source_column").slot_count[
        ["tenure", "tenure_group"]
    ].tolist() == [1, 5]


def test_baseline_roc_curve_is_monotonic_from_zero_to_one(spark, small_dir):
    curve = (
        queries.baseline_logistic_roc(spark, small_dir).orderBy("point_no").toPandas()
    )
    assert curve[["point_no", "fpr", "tpr"]].iloc[[0, -1]].values.tolist() == [
        [0, 0, 0],
        [len(curve) - 1, 1, 1],
    ]
    assert curve.fpr.is_monotonic_increasing and curve.tpr.is_monotonic_increasing
    assert curve.auc.unique() == pytest.approx([np.trapezoid(curve.tpr, curve.fpr)])
    assert curve.auc[0] >= 0.79


def test_all_negative_labels_yield_no_roc_curve_and_no_churn_predictions(
    spark, tmp_path
):
    negatives = [
        row for row in make_edge_case_tables()["train_vectors"] if row["label"] == 0
    ]
    data_dir = write_tables(
        tmp_path, {"train_vectors": negatives, "test_vectors": negatives}
    )
    assert queries.baseline_logistic_roc(spark, data_dir).isEmpty()
    assert queries.train_logistic_weighted(spark, data_dir).isEmpty()
    assert {
        (row.accuracy, row.auc)
        for row in queries.train_models(spark, data_dir).collect()
    } == {(1.0, None)}


def load_holdout_inputs(data_dir):
    rows = pd.read_parquet(f"{data_dir}/holdout_scores.parquet")
    rows = rows[
        rows.label.isin([0, 1])
        & rows.prediction.isin([0, 1])
        & rows.score.between(0, 1)
    ]
    base_scores = rows.pivot_table("score", "customer_id", "model_name")[
        list(MODEL_NAMES)
    ].dropna()
    return base_scores[
        base_scores.index.map(lambda customer_id: hash_bucket(customer_id, 100) >= 80)
    ]


def test_stacked_model_scores_each_holdout_customer_once(spark, odd_dir):
    result = queries.stack_models(spark, odd_dir).toPandas()
    assert sorted(result.customer_id) == list(load_holdout_inputs(odd_dir).index) != []
    assert result.stacked_score.between(0, 1).all()


@pytest.mark.parametrize("scale", [1, 0.004, 1e-9])
def test_stacked_model_auc_matches_best_base_model_at_any_score_scale(
    spark, small_dir, scale
):
    stacked_df = stack(
        load_holdout_scores(spark, small_dir).withColumn("score", col("score") * scale)
    )
    result = stacked_df.toPandas().join(
        load_holdout_inputs(small_dir), on="customer_id"
    )
    best_base_auc = max(
        pairwise_auc(result.label, result[name]) for name in MODEL_NAMES
    )
    assert pairwise_auc(result.label, result.stacked_score) >= best_base_auc - 0.015


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_segmentation_converges_with_low_kmeans_cost(spark, request, folder):
    result = queries.segment_subscribers(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    points = (
        result[list(SEGMENT_COLUMNS)] / result[list(SEGMENT_COLUMNS)].std()
    ).to_numpy()

    def squared_distances(segments):
        centroids = np.array(
            [
                points[segments == segment_no].mean(axis=0)
                for segment_no in np.unique(segments)
            ]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed):
        segments = np.random.default_rng(seed).integers(0, 5, len(points))
        for _ in range(40):
            segments = squared_distances(segments).argmin(axis=1)
        return squared_distances(segments).min(axis=1).sum()

    distances = squared_distances(result.segment_no.to_numpy())
    assert set(result.segment_no) == set(range(5))
    assert (distances.argmin(axis=1) == result.segment_no).mean() >= 0.99
    assert distances[result.index, result.segment_no].sum() <= 1.25 * min(
        map(compute_kmeans_cost, range(20))
    )


@pytest.mark.parametrize(
    ("values", "segments"),
    [([], 0), ([3, 3], 1), ([1, 1, 9], 2), ([*[0] * 500, 1, 2, 3, 4], 5)],
)
def test_low_cardinality_input_gets_one_segment_per_distinct_point(
    spark, values, segments
):
    df = spark.createDataFrame([(value,) for value in values], "tenure int").coalesce(1)
    assert (
        len(
            {
                row.segment_no
                for row in with_segments(df, ["tenure"], starts=2).collect()
            }
        )
        == segments
    )

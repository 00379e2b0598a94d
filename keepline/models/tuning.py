"""Cross-validated grid search. Folds missing a class are skipped rather than scored as 0.

All folds and grid points share the same passes over the data. A tree's random sampling depends on its index, not
on the ensemble size, so the first trees of an ensemble are identical to a smaller ensemble. Likewise, the top levels
of a forest are identical to a shallower forest. Only the largest ensembles are therefore trained, and the rest are
derived by truncating them. Ensembles that do not fit in memory together are trained and evaluated in batches.
"""

import itertools
import statistics
from collections.abc import Iterator, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from keepline.models import logistic_grid
from keepline.models.classifiers import fit_classifier
from keepline.models.training_set import TrainingSet
from keepline.models.trees.growth import (
    MAX_BINS,
    Ensemble,
    grow,
    score_validation_folds,
    build_recipe,
)
from keepline.models.trees.levels import Recipe, prune_to_depth
from keepline.operators.balancing import ClassCounts
from keepline.operators.curves import compute_exact_auc
from keepline.settings import LOGISTIC, MODEL_PARAMS, TUNING_GRIDS

ParamGrid = Mapping[str, Sequence]

_MAX_NODES_PER_TURN = 2**22


class Trial(NamedTuple):
    """A parameter combination and its mean ROC AUC across folds."""

    params: dict[str, Any]
    mean_auc: float | None


def cross_validate(
    name: str, training: TrainingSet, grid: ParamGrid | None = None, **fixed_params: Any
) -> list[Trial]:
    """Evaluate every grid point and return the trials in grid order. Defaults to the classifier's tuning grid."""
    grid = grid or TUNING_GRIDS[name]
    grid_points = [
        dict(zip(grid, values)) for values in itertools.product(*grid.values())
    ]
    folds = _get_evaluable_folds(training)
    if not folds:
        return [Trial(point, None) for point in grid_points]
    fits = [
        (MODEL_PARAMS[name] | fixed_params | point, fold)
        for point in grid_points
        for fold in folds
    ]
    auc_by_fit = (
        _evaluate_logistic_fits(training, fits)
        if name == LOGISTIC
        else _evaluate_tree_fits(name, training, fits)
    )
    ordered_aucs = (auc for _, auc in sorted(auc_by_fit.items()))
    return [
        Trial(point, statistics.fmean(itertools.islice(ordered_aucs, len(folds))))
        for point in grid_points
    ]


def select_best_trial(trials: Sequence[Trial]) -> Trial | None:
    """Return the first trial with the highest mean AUC, or None if no fold could be evaluated."""
    evaluated_trials = [trial for trial in trials if trial.mean_auc is not None]
    return max(evaluated_trials, key=lambda trial: trial.mean_auc, default=None)


def tune(
    name: str, training: TrainingSet, grid: ParamGrid | None = None, **fixed_params: Any
) -> tuple[Model, list[Trial]]:
    """Cross-validate, then refit the best grid point on all rows. `fixed_params` overrides non-grid parameters."""
    trials = cross_validate(name, training, grid, **fixed_params)
    best_trial = select_best_trial(trials)
    return (
        fit_classifier(
            name, training, **(fixed_params | (best_trial.params if best_trial else {}))
        ),
        trials,
    )


def train_nested_ensembles(
    training: TrainingSet, configs: Sequence[Recipe], max_bins: int = MAX_BINS
) -> list[Ensemble]:
    """Train ensembles like `grow`, but derive those nested in a larger ensemble by truncating it."""
    largest_configs = _get_largest_per_family(configs)
    trained = dict(
        zip(largest_configs, grow(training, list(largest_configs.values()), max_bins))
    )
    family_depths = {(_get_family_key(config), config.depth) for config in configs}
    pruned = {
        (family, depth): [prune_to_depth(tree, depth) for tree in trained[family]]
        for family, depth in family_depths
    }
    return [
        pruned[_get_family_key(config), config.depth][: config.trees]
        for config in configs
    ]


def _get_family_key(config: Recipe) -> Recipe:
    return config._replace(trees=0, depth=config.depth if config.step else 0)


def _get_largest_per_family(configs: Sequence[Recipe]) -> dict[Recipe, Recipe]:
    """Return, for each family, a config large enough to derive all of the family's ensembles from."""
    largest_configs = {}
    for config in configs:
        current = largest_configs.get(_get_family_key(config), config)
        num_trees = max(current.trees, config.trees)
        depth = max(current.depth, config.depth)
        largest_configs[_get_family_key(config)] = current._replace(
            trees=num_trees, depth=depth
        )
    return largest_configs


def _batch_by_node_limit(
    configs: Mapping[int, Recipe], rows: int
) -> Iterator[dict[int, Recipe]]:
    """Batch the configs to limit the worst-case node count per batch, without splitting a family."""
    batches, batch_nodes = [[]], 0
    for family, largest_config in _get_largest_per_family(
        list(configs.values())
    ).items():
        max_nodes = largest_config.trees * 2 * min(2**largest_config.depth, rows)
        if batch_nodes and batch_nodes + max_nodes > _MAX_NODES_PER_TURN:
            batches.append([])
            batch_nodes = 0
        batches[-1].append(family)
        batch_nodes += max_nodes
    return (
        {
            idx: config
            for idx, config in configs.items()
            if _get_family_key(config) in batch
        }
        for batch in batches
    )


def _get_evaluable_folds(training: TrainingSet) -> list[int]:
    """Return the folds that contain both classes and leave some rows to train on."""
    fold_counts = sorted(
        training.rows.groupBy("fold").agg(*ClassCounts.aggregates()).collect()
    )
    return [
        fold
        for fold, *counts in fold_counts
        if min(counts) and sum(counts) < training.counts.total
    ]


def _evaluate_logistic_fits(
    training: TrainingSet, fits: list[tuple[dict, int]]
) -> dict[int, float]:
    models = logistic_grid.fit_grid(training, fits)
    return _compute_auc_by_fit(
        logistic_grid.score_held_out_folds(training, [fold for _, fold in fits], models)
    )


def _evaluate_tree_fits(
    name: str, training: TrainingSet, fits: list[tuple[dict, int]]
) -> dict[int, float]:
    auc_by_fit = {}
    for max_bins in {params.get("maxBins", MAX_BINS) for params, _ in fits}:
        matching_indices = [
            idx
            for idx, (params, _) in enumerate(fits)
            if params.get("maxBins", MAX_BINS) == max_bins
        ]
        all_configs = {
            idx: build_recipe(name, fits[idx][0], training.width, fits[idx][1])
            for idx in matching_indices
        }
        for batch in _batch_by_node_limit(all_configs, training.counts.total):
            fit_indices, configs = list(batch), list(batch.values())
            scored_df = score_validation_folds(
                training, configs, train_nested_ensembles(training, configs, max_bins)
            )
            auc_by_fit |= {
                fit_indices[position]: auc
                for position, auc in _compute_auc_by_fit(scored_df).items()
            }
    return auc_by_fit


def _compute_auc_by_fit(scored_df: DataFrame) -> dict[int, float]:
    return dict(
        compute_exact_auc(scored_df.withColumn("prediction", lit(0.0)), ["fit"])
        .select("fit", "auc_roc")
        .collect()
    )

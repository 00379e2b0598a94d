"""Batched logistic regression for grid search: all unconverged fits share each pass over the data.

Each fit minimizes Spark ML's objective, the weighted mean log loss plus an elastic-net penalty on the standardized
coefficients, using the same optimizer (OWL-QN; Andrew and Gao, 2007) and tolerance.
"""

import math
import sys
from collections import deque
from collections.abc import Generator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from keepline.models.training_set import TrainingSet
from keepline.models.workers import freeze_worker_gc

_DEFAULT_PARAMS = {
    "regParam": 0.0,
    "elasticNetParam": 0.0,
    "maxIter": 100,
    "tol": 1e-6,
    "weightCol": None,
}
_LBFGS_HISTORY_SIZE = 10
_MAX_STALLED_ITERATIONS = 20
_PARTS_PER_MERGE = 64
_MIN_DENSE_FRACTION = 1 / 16

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _LossRequest(NamedTuple):
    """A request to evaluate the loss on all rows outside the held-out fold. The last coefficient is the intercept."""

    held_out: int
    is_weighted: bool
    coefficients: np.ndarray


def fit_grid(
    training_set: TrainingSet, fit_specs: Sequence[tuple[Mapping[str, Any], int]]
) -> list[np.ndarray]:
    """Fit one model per (Spark ML params, held-out fold) pair and return each one's coefficients, intercept last."""
    if unsupported_params := {name for params, _ in fit_specs for name in params} - set(
        _DEFAULT_PARAMS
    ):
        raise ValueError(
            f"The logistic regression cannot be tuned with {', '.join(sorted(unsupported_params))}"
        )
    fold_configs = [
        (fold, params.get("weightCol") is not None) for params, fold in fit_specs
    ]
    moments = _compute_moments(training_set, sorted(set(fold_configs)))
    optimizers = [
        _minimize_loss(_DEFAULT_PARAMS | dict(params), *moments[config])
        for (params, _), config in zip(fit_specs, fold_configs)
    ]
    pending = {i: next(optimizer) for i, optimizer in enumerate(optimizers)}
    solutions = {}

    blocks = training_set.blocks(_batch_to_arrays, len(fit_specs)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    reduce_depth = math.ceil(math.log(blocks.getNumPartitions() + 1, _PARTS_PER_MERGE))
    try:
        while pending:
            requests = [
                _LossRequest(*fold_configs[i], coefficients)
                for i, coefficients in pending.items()
            ]
            sums = blocks.map(
                lambda block, requests=requests: _compute_gradients_and_losses(
                    block, requests
                )
            ).treeReduce(np.add, reduce_depth)
            for i, gradient_and_loss in zip(list(pending), sums):
                try:
                    pending[i] = optimizers[i].send(gradient_and_loss)
                except StopIteration as stop:
                    solutions[i], _ = stop.value, pending.pop(i)
    finally:
        blocks.unpersist()
    return [solutions[i] for i in range(len(fit_specs))]


def score_held_out_folds(
    training_set: TrainingSet, folds: Sequence[int], models: Sequence[np.ndarray]
) -> DataFrame:
    """Score each model on its held-out fold, returning the `fit` index, `label` and log odds as `score`."""

    def score_batches(batches):
        for block in map(_batch_to_arrays, batches):
            labels, _, row_folds, *_ = block
            for fit_index, (fold, coefficients) in enumerate(zip(folds, models)):
                # Round so that identical rows tie; a matrix product can give them different floating-point errors.
                scores = _compute_margins(block, coefficients).round(10)
                columns = {
                    "fit": np.full(len(labels), fit_index),
                    "label": labels,
                    "score": scores,
                }
                yield pa.record_batch(columns).filter(row_folds == fold)

    return training_set.entries().mapInArrow(
        score_batches, "fit bigint, label double, score double"
    )


def _compute_moments(
    training_set: TrainingSet, fold_configs: list[tuple[int, bool]]
) -> dict[tuple[int, bool], tuple]:
    """Return the total weight, slot means and inverse standard deviations per (held-out fold, is_weighted) pair."""
    summaries = []
    for fold, is_weighted in fold_configs:
        weight = when(col("fold") == fold, 0.0).otherwise(
            col("class_weight") if is_weighted else 1.0
        )
        summary = Summarizer.metrics("mean", "std", "min", "max").summary(
            col("features"), weight
        )
        summaries.append(struct(F.sum(weight), summary))
    moments = {}
    for config, (total_weight, summary) in zip(
        fold_configs, training_set.rows.select(summaries).first()
    ):
        mean, std, minimum, maximum = (vector.toArray() for vector in summary)
        moments[config] = (
            total_weight,
            mean,
            1 / np.where((minimum < maximum) & (std > 0), std, np.inf),
        )
    return moments


def _batch_to_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return labels, weights, folds, the frequently non-zero slots with their dense matrix, and the rest in COO format."""
    entries = (
        batch["values"].value_parent_indices(),
        batch["slots"].flatten(),
        batch["values"].flatten(),
    )
    rows, slots, values = (column.to_numpy() for column in entries)
    is_dense_slot = np.bincount(slots, values != 0) > _MIN_DENSE_FRACTION * len(batch)
    dense_mask = is_dense_slot[slots]
    sparse_mask = ~is_dense_slot[slots] & (values != 0)
    dense_matrix = np.zeros((is_dense_slot.sum(), len(batch)))
    dense_matrix[np.cumsum(is_dense_slot)[slots[dense_mask]] - 1, rows[dense_mask]] = (
        values[dense_mask]
    )
    row_arrays = (batch[name].to_numpy() for name in ("label", "class_weight", "fold"))
    return (
        *row_arrays,
        np.flatnonzero(is_dense_slot),
        dense_matrix,
        rows[sparse_mask],
        slots[sparse_mask],
        values[sparse_mask],
    )


def _compute_margins(block: tuple, coefficients: np.ndarray) -> np.ndarray:
    labels, _, _, dense_slots, dense_matrix, rows, slots, values = block
    sparse_margins = np.bincount(rows, values * coefficients[slots], len(labels))
    return coefficients[dense_slots] @ dense_matrix + sparse_margins + coefficients[-1]


def _compute_gradients_and_losses(
    block: tuple, requests: Sequence[_LossRequest]
) -> np.ndarray:
    """Return one row per request: the log loss gradient followed by the loss, both summed over the block."""
    freeze_worker_gc()
    labels, class_weights, folds, dense_slots, dense_matrix, rows, slots, values = block
    sums = np.zeros((len(requests), len(requests[0].coefficients) + 1))
    for request_sums, (held_out, is_weighted, coefficients) in zip(sums, requests):
        weights = (folds != held_out) * (class_weights if is_weighted else 1.0)
        margins = _compute_margins(block, coefficients)
        residuals = weights * ((1 + np.tanh(margins / 2)) / 2 - labels)
        request_sums[:] = np.bincount(
            slots, values * residuals[rows], len(request_sums)
        )
        request_sums[dense_slots] = dense_matrix @ residuals
        request_sums[-2:] = residuals.sum(), weights @ (
            np.logaddexp(0, margins) - labels * margins
        )
    return sums


def _minimize_loss(
    params: Mapping[str, Any],
    total_weight: float,
    mean: np.ndarray,
    inverse_std: np.ndarray,
) -> Generator:
    """Run OWL-QN: yield trial coefficients, receive their row of `_compute_gradients_and_losses`, and return the solution."""
    penalty = np.append(np.full(len(mean), float(params["regParam"])), 0)
    l1_penalty = penalty * params["elasticNetParam"]
    l2_penalty = penalty * (1 - params["elasticNetParam"])

    def to_original_scale(point: np.ndarray) -> np.ndarray:
        return np.append(
            point[:-1] * inverse_std, point[-1] - point[:-1] * inverse_std @ mean
        )

    def evaluate_objective(point: np.ndarray) -> Generator:
        averages = (yield to_original_scale(point)) / total_weight
        gradient = (
            np.append((averages[:-2] - averages[-2] * mean) * inverse_std, averages[-2])
            + l2_penalty * point
        )
        return (
            averages[-1] + l2_penalty @ point**2 / 2 + l1_penalty @ np.abs(point),
            gradient,
        )

    point = np.zeros(len(mean) + 1)
    loss, gradient = yield from evaluate_objective(point)
    curvature_pairs = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss_history = deque([np.inf], _MAX_STALLED_ITERATIONS)
    for _ in range(params["maxIter"]):
        subgradient_at_zero = np.sign(gradient) * np.maximum(
            np.abs(gradient) - l1_penalty, 0
        )
        pseudo_gradient = np.where(
            point == 0, subgradient_at_zero, gradient + l1_penalty * np.sign(point)
        )
        if (
            min(np.linalg.norm(pseudo_gradient), loss_history[0] - loss)
            <= params["tol"] * loss
        ):
            break
        direction = -_lbfgs_direction(pseudo_gradient, curvature_pairs)
        orthant = np.sign(np.where(point == 0, -pseudo_gradient, point))
        for n_backtracks in range(30):
            trial_point = point + direction / 2**n_backtracks
            trial_point[(l1_penalty > 0) & (np.sign(trial_point) != orthant)] = 0
            new_loss, new_gradient = yield from evaluate_objective(trial_point)
            if new_loss <= loss + 1e-4 * min(
                pseudo_gradient @ (trial_point - point), 0
            ):
                break
        # Exclude coefficients that the L1 penalty keeps at zero from the curvature estimate.
        step = trial_point - point
        gradient_delta = (new_gradient - gradient) * (trial_point != point)
        if step @ gradient_delta > 0:
            curvature_pairs.append((step, gradient_delta))
        loss_history.append(loss)
        point, loss, gradient = trial_point, new_loss, new_gradient
    return to_original_scale(point)


def _lbfgs_direction(gradient: np.ndarray, curvature_pairs: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    alphas = []
    for step, gradient_delta in reversed(curvature_pairs):
        alphas.append(step @ gradient / (step @ gradient_delta))
        gradient = gradient - alphas[-1] * gradient_delta
    if curvature_pairs:
        step, gradient_delta = curvature_pairs[-1]
        gradient = gradient * (
            step @ gradient_delta / (gradient_delta @ gradient_delta)
        )
    for step, gradient_delta in curvature_pairs:
        gradient = (
            gradient
            + (alphas.pop() - gradient_delta @ gradient / (step @ gradient_delta))
            * step
        )
    return gradient

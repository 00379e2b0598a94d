"""The Spark passes that grow ensembles: one per level for all their open trees together.

The rows are binned once and cached in blocks. A pass sums histograms by tree, node and bin. Boosted
ensembles advance round by round, and their outputs so far are cached beside the blocks.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    col,
    count_if,
    expr,
    inline,
    sign,
    when,
)

from keepline.models.training_set import TrainingSet
from keepline.models.trees.blocks import Bins, Block, to_complex_pairs, read_blocks
from keepline.models.trees.levels import (
    ALL_ROWS,
    BinnedRows,
    Histogram,
    Recipe,
    Routes,
    Splits,
    merge_histograms,
    find_best_splits,
    for_scoring,
    leaf_values,
    get_smaller_siblings,
    apply_splits,
    compute_node_values,
    select_node_histograms,
    pack_histogram,
    create_root_tree,
    task_histograms,
    unpacked,
    derive_sibling_histograms,
)
from keepline.models.workers import freeze_worker_gc
from keepline.operators.ordering import add_running_totals
from keepline.session import broadcast_by_value
from keepline.settings import GBT, RANDOM_FOREST

Ensemble = list[np.ndarray]

MAX_BINS = 32

_DEFAULTS = {
    "maxBins": MAX_BINS,
    "minInstancesPerNode": 1,
    "minInfoGain": 0.0,
    "subsamplingRate": 1.0,
    "featureSubsetStrategy": "all",
    "weightCol": None,
}
_REQUIRED = {
    RANDOM_FOREST: {"numTrees", "maxDepth", "seed"},
    GBT: {"maxIter", "maxDepth", "stepSize", "seed"},
}

_ROUNDS_PER_CHECKPOINT = 20
_PARTS_PER_MERGE = 256
_PARTS_PER_SUM = 16
# Every task returns histograms of its own, so there is one per core until it would hold more rows, over all fits.
_MAX_ROWS_PER_TASK = 2**22
# A task holds the histograms of a whole pass, so the deep levels of a large forest take several.
_MAX_OPEN_NODES = 2**18
# Histograms of at most so many cells over all tasks are collected, which saves a stage. A fit has hundreds of
# passes, so any larger ones are summed by the executors, and only the chosen splits come back.
_MAX_COLLECTED_CELLS = 2**16
# Summed histograms of at most so many cells are kept for a pass, which then measures only one child of each split.
_MAX_KEPT_CELLS = 2**14


def build_recipe(
    name: str, params: Mapping[str, Any], width: int, held_out: int = ALL_ROWS
) -> Recipe:
    """The recipe that Spark ML's parameters describe."""
    if unknown := set(params) - _REQUIRED[name] - set(_DEFAULTS):
        raise ValueError(f"{name} has no parameter {', '.join(sorted(unknown))}")
    given = _DEFAULTS | dict(params)
    subset = str(given["featureSubsetStrategy"])
    named = {
        "all": width,
        "sqrt": math.sqrt(width),
        "log2": math.log2(width or 1),
        "onethird": width / 3,
    }
    named["auto"] = named["sqrt" if name == RANDOM_FOREST else "all"]
    slots = (
        named[subset]
        if subset in named
        else int(subset) if subset.isdigit() else float(subset) * width
    )
    return Recipe(
        trees=given["numTrees" if name == RANDOM_FOREST else "maxIter"],
        depth=given["maxDepth"],
        step=given.get("stepSize"),
        row_share=given["subsamplingRate"],
        slots_per_split=max(1, math.ceil(slots)),
        min_leaf_rows=given["minInstancesPerNode"],
        min_gain=given["minInfoGain"],
        is_weighted=given["weightCol"] is not None,
        seed=given["seed"],
        held_out=held_out,
    )


def get_tree_weights(recipe: Recipe) -> list[float]:
    """What each tree counts for. A forest sums to a probability, and boosted trees to half the log odds."""
    return (
        [1.0, *[recipe.step] * (recipe.trees - 1)]
        if recipe.step
        else [1 / recipe.trees] * recipe.trees
    )


def grow(
    training: TrainingSet, recipes: Sequence[Recipe], max_bins: int = MAX_BINS
) -> list[Ensemble]:
    """Grow one ensemble per recipe. They must be all forests or all boosted."""
    with _Grower(training, recipes, max_bins) as grower:
        return grower.boost() if recipes[0].step else grower.plant()


def score_validation_folds(
    training: TrainingSet, recipes: Sequence[Recipe], ensembles: Sequence[Ensemble]
) -> DataFrame:
    """The `label` and `score` of the rows that each `fit` held out. Scores are as in `tree_weights`.

    Ensembles that were cut from the same one share their first trees, and the rows go through each tree once.
    """
    by_fold = {}
    for fit, (recipe, trees) in enumerate(zip(recipes, ensembles)):
        known = by_fold.setdefault(recipe.held_out, {})
        for weight, tree in zip(get_tree_weights(recipe), trees):
            if id(tree) not in known:
                known[id(tree)] = for_scoring(tree), []
            known[id(tree)][1].append((fit, weight))
    shared = training.rows.sparkSession.sparkContext.broadcast(by_fold)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, own in shared.value.items():
                rows, scores = batch.filter(batch["fold"].to_numpy() == fold), {}
                distinct, users = zip(*own.values())
                for values, fits in zip(leaf_values(rows, distinct), users):
                    scores |= {
                        number: scores.get(number, 0) + factor * values
                        for number, factor in fits
                    }
                for number, total in scores.items():
                    yield pa.record_batch(
                        {
                            "fit": np.full(len(rows), number),
                            "label": rows["label"],
                            "score": total,
                        }
                    )

    held_out = training.entries().where(col("fold").isin(list(by_fold)))
    return held_out.mapInArrow(score, "fit bigint, label double, score double")


class _Grower:
    """The cached blocks with their folds and margins, and the passes over them."""

    def __init__(
        self, training: TrainingSet, recipes: Sequence[Recipe], max_bins: int
    ) -> None:
        self._recipes = recipes = list(recipes)
        folds = sorted({recipe.held_out for recipe in recipes})
        self._bins = bins = training.once(
            ("bins", max_bins, *folds), lambda: _fit_bins(training, folds, max_bins)
        )
        self._spark = training.rows.sparkSession
        self._context = self._spark.sparkContext
        depth = max(recipe.depth for recipe in recipes)
        is_weighted = any(recipe.is_weighted for recipe in recipes)

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for fold, block in read_blocks(batches, bins, depth):
                boosted = (
                    at
                    for at, recipe in enumerate(recipes)
                    if recipe.step and recipe.held_out == fold
                )
                kept = block if is_weighted else block.merged()
                yield fold, tuple(kept), {
                    at: np.zeros(len(kept.labels)) for at in boosted
                }

        at_once = (
            len(recipes) if recipes[0].step else sum(recipe.trees for recipe in recipes)
        )
        blocks = training.blocks_of_tasks(read, at_once)
        cores = self._context.defaultParallelism
        tasks = cores * math.ceil(
            training.counts.total * len(recipes) / (cores * _MAX_ROWS_PER_TASK)
        )
        self._cached: list[RDD] = []
        self._parents: dict[tuple[int, int], tuple] = {}
        self._advance_to(_repartition_blocks(blocks, max(tasks, 1)))
        self._tasks = self._cached[0].getNumPartitions()
        # Pickling these functions anew would be a good part of each pass.
        self._work = broadcast_by_value(
            self._spark, _build_task_functions(recipes, bins)
        )

    def __enter__(self) -> "_Grower":
        return self

    def __exit__(self, *_) -> None:
        for state in self._cached:
            state.unpersist()

    def plant(self) -> list[Ensemble]:
        """All trees of all forests at once."""
        numbers = [
            (at, number)
            for at, recipe in enumerate(self._recipes)
            for number in range(recipe.trees)
        ]
        trees = self._grow_trees(numbers)
        return [
            [trees[at, number] for number in range(recipe.trees)]
            for at, recipe in enumerate(self._recipes)
        ]

    def boost(self) -> list[Ensemble]:
        """One more tree for every ensemble in each round."""
        ensembles = [[] for _ in self._recipes]
        weights = [get_tree_weights(recipe) for recipe in self._recipes]
        for number in range(max(recipe.trees for recipe in self._recipes)):
            going = [
                at for at, recipe in enumerate(self._recipes) if number < recipe.trees
            ]
            if number:
                self._add_to_margins(
                    [(at, weights[at][number - 1], ensembles[at][-1]) for at in going]
                )
                # The first checkpoint comes early, since until then every task carries the plan that made the blocks.
                if number % _ROUNDS_PER_CHECKPOINT == 5:
                    self._cached[-1].checkpoint()
            for (at, _), tree in self._grow_trees(
                [(at, number) for at in going]
            ).items():
                ensembles[at].append(tree)
        return ensembles

    def _add_to_margins(self, newest: list[tuple[int, float, np.ndarray]]) -> None:
        outputs = {
            at: (self._routes(at, tree), weight * compute_node_values(tree))
            for at, weight, tree in newest
        }
        work = self._work
        shared = self._context.broadcast(outputs)
        self._advance_to(
            self._cached[-1].map(
                lambda state: work.value["advance"](state, shared.value)
            )
        )

    def _routes(self, ensemble: int, tree: np.ndarray) -> tuple:
        return tuple(Routes.of(tree, self._bins[self._recipes[ensemble].held_out]))

    def _advance_to(self, state: RDD) -> None:
        self._cached.append(state.persist(StorageLevel.MEMORY_AND_DISK_DESER))

    def _grow_trees(
        self, numbers: list[tuple[int, int]]
    ) -> dict[tuple[int, int], np.ndarray]:
        trees = dict.fromkeys(numbers, create_root_tree())
        while numbers:
            passes, n_open, deeper = {}, 0, []
            for key in numbers:
                passes.setdefault(n_open // _MAX_OPEN_NODES, []).append(key)
                n_open += np.count_nonzero(
                    trees[key]["level"] == trees[key]["level"][-1]
                )
            for keys in passes.values():
                grown = self._one_pass([(*key, trees[key]) for key in keys])
                deeper += [
                    key for key, tree in zip(keys, grown) if len(tree) > len(trees[key])
                ]
                trees.update(zip(keys, grown))
            numbers = [
                key
                for key in deeper
                if trees[key]["level"][-1] < self._recipes[key[0]].depth
            ]
            while len(self._cached) > 1:
                self._cached.pop(0).unpersist()
        return trees

    def _one_pass(self, growing: list[tuple[int, int, np.ndarray]]) -> list[np.ndarray]:
        """One more level for each tree, which is given after its ensemble and its number in it."""
        work, plain, choices = self._work, [], []
        stride = max(own.stride for own in self._bins.values())
        all_routes = [
            Routes(*self._routes(ensemble, tree)) for ensemble, _, tree in growing
        ]
        is_small = (
            sum(routes.n_open for routes in all_routes) * stride <= _MAX_KEPT_CELLS
        )
        for (ensemble, number, tree), routes in zip(growing, all_routes):
            recipe = self._recipes[ensemble]
            parents = self._parents.pop((ensemble, number), None)
            measured = get_smaller_siblings(tree) if parents else None
            has_all_slots = recipe.slots_per_split >= self._bins[recipe.held_out].width
            is_kept = is_small and has_all_slots and routes.level + 1 < recipe.depth
            plain.append((ensemble, number, tuple(routes._replace(measured=measured))))
            choices.append((ensemble, measured, parents, is_kept))

        def measure(task: int, states: Iterator[tuple]) -> Iterator[tuple]:
            return (
                ((at, task // _PARTS_PER_MERGE), part)
                for at, part in work.value["measure"](plain, states)
            )

        def merge(parts: Iterator[tuple]) -> Iterator[tuple]:
            return (
                ((at, group // _PARTS_PER_MERGE), part)
                for (at, group), part in work.value["merge"](parts)
            )

        parts, n_parts = self._cached[-1].mapPartitionsWithIndex(measure), self._tasks
        if (
            n_parts * sum(Routes(*routes).n_measured for *_, routes in plain) * stride
            <= _MAX_COLLECTED_CELLS
        ):
            chosen = dict(work.value["choose"](choices, parts.collect()))
        else:
            while (n_parts := math.ceil(n_parts / _PARTS_PER_MERGE)) > 1:
                parts = parts.partitionBy(
                    min(len(growing) * n_parts, self._tasks), sum
                ).mapPartitions(merge)
            by_tree = parts.partitionBy(
                min(len(growing), self._tasks, self._context.defaultParallelism), sum
            )
            chosen = by_tree.mapPartitions(
                lambda own: work.value["choose_in_task"](choices, own)
            ).collectAsMap()
        grown = []
        for at, (ensemble, number, tree) in enumerate(growing):
            recipe, (splits, parents) = self._recipes[ensemble], chosen[at]
            grown.append(
                apply_splits(tree, Splits(*splits), self._bins[recipe.held_out], recipe)
            )
            if parents:
                self._parents[ensemble, number] = parents
        return grown


def _build_task_functions(
    recipes: Sequence[Recipe], bins: Mapping[int, Bins]
) -> dict[str, Callable]:
    """The functions that the passes run, by name."""

    def summed(parts: Iterable[tuple]) -> Iterator[tuple[Any, Histogram]]:
        waiting = {}
        for key, part in parts:
            own = waiting.setdefault(key, [])
            own.append(part)
            if len(own) > _PARTS_PER_SUM:
                own[:] = [pack_histogram(merge_histograms(*map(unpacked, own)))]
        return (
            (key, merge_histograms(*map(unpacked, own))) for key, own in waiting.items()
        )

    def merge(parts: Iterable[tuple]) -> Iterator[tuple]:
        return ((key, pack_histogram(histogram)) for key, histogram in summed(parts))

    def choose(
        choices: Sequence[tuple], parts: Iterable[tuple]
    ) -> Iterator[tuple[int, tuple]]:
        for at, histogram in summed((at, part) for (at, _), part in parts):
            ensemble, measured, parents, is_kept = choices[at]
            own_bins = bins[recipes[ensemble].held_out]
            if parents:
                histogram = derive_sibling_histograms(
                    histogram, measured, unpacked(parents), own_bins
                )
            splits = find_best_splits(histogram, own_bins, recipes[ensemble])
            kept = (
                pack_histogram(
                    select_node_histograms(histogram, splits.nodes, own_bins)
                )
                if is_kept and len(splits.nodes)
                else None
            )
            yield at, (tuple(splits), kept)

    def choose_in_task(
        choices: Sequence[tuple], parts: Iterable[tuple]
    ) -> Iterator[tuple[int, tuple]]:
        freeze_worker_gc()
        return choose(choices, parts)

    def advance(state: tuple, outputs: Mapping[int, tuple]) -> tuple:
        fold, block, margins = state
        trees = {at: Routes(*outputs[at][0]) for at in margins if at in outputs}
        rows = BinnedRows(Block(*block), bins[fold], list(trees.values()))
        return (
            fold,
            block,
            {
                at: margins[at] + outputs[at][1].take(rows.leaves(tree))
                for at, tree in trees.items()
            },
        )

    steps = {step.__name__: step for step in (merge, choose, choose_in_task, advance)}
    return steps | {"measure": partial(task_histograms, recipes, bins)}


def _repartition_blocks(blocks: RDD, tasks: int) -> RDD:
    """The blocks in at most so many even partitions. They are small, so they are moved after they have been made."""
    n_parts = blocks.getNumPartitions()
    if n_parts <= tasks:
        return blocks
    numbered = blocks.mapPartitionsWithIndex(
        lambda part, own: ((part, block) for block in own)
    )
    return numbered.partitionBy(
        math.ceil(n_parts / math.ceil(n_parts / tasks)), int
    ).values()


def _fit_bins(
    training: TrainingSet, held_out: list[int], max_bins: int
) -> dict[int, Bins]:
    """Per held-out fold, each slot's thresholds: zero, and exact quantiles of the other rows' non-zero values."""
    entries = (
        training.entries()
        .select("fold", inline(arrays_zip("slots", "values")))
        .where("values != 0")
    )
    names = {fold: f"rows_{at}" for at, fold in enumerate(held_out)}
    outside = (
        count_if(col("fold") != fold).alias(name) for fold, name in names.items()
    )
    counts = entries.groupBy("slots", "values").agg(*outside)
    amounts = {name: col(name) for name in names.values()}
    amounts |= {f"{name}_values": sign(name).cast("bigint") for name in names.values()}
    totals = add_running_totals(counts, ["slots"], ["values"], amounts)

    def is_threshold(name: str):
        before, after = (
            expr(f"({name}_so_far - {own}) * {max_bins} div {name}_total")
            for own in (name, 0)
        )
        return when(
            col(name) > 0, (col(f"{name}_values_total") <= max_bins) | (before < after)
        ).otherwise(False)

    flags = array(*map(is_threshold, names.values())).alias("flags")
    found = totals.select("slots", "values", flags).where(array_max("flags")).toArrow()
    edges = to_complex_pairs(found["slots"].to_numpy(), found["values"].to_numpy())
    chosen = (
        found["flags"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, len(held_out))
    )
    zeros = np.arange(training.width, dtype=complex)
    return {
        fold: Bins(np.union1d(edges[own], zeros), training.width)
        for fold, own in zip(held_out, chosen.T)
    }

"""Grown trees as a Spark ML model, which scores in the JVM. The way in is Spark ML's format for saved models."""

import json
from collections.abc import Iterator
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.linalg import DenseVector
from pyspark.sql import SparkSession

from keepline.models.trees.growth import Ensemble, get_tree_weights
from keepline.models.trees.levels import NODE_DTYPE, Recipe, compute_node_values
from keepline.session import run_concurrently
from keepline.sources import storage
from keepline.sources.scratch import new_scratch_path
from keepline.sources.tables import small_table

# A node's prediction, impurity and statistics. The squares of boosting's targets are not summed, hence NaN.
_FOREST_NODE = (
    "double(value > 0.5)",
    "2 * value * (1 - value)",
    "array(weight - total, total)",
)
_BOOSTED_NODE = ("value", "double('NaN')", "array(weight, total, double('NaN'))")
_NODE_DATA = """named_struct(
    'id', int(id), 'prediction', {}, 'impurity', {}, 'impurityStats', {}, 'rawCount', bigint(weight),
    'gain', if(left < 0, -1D, gain), 'leftChild', left, 'rightChild', if(left < 0, -1, left + 1),
    'split', named_struct(
        'featureIndex', slot, 'leftCategoriesOrThreshold', if(left < 0, array(), array(threshold)), 'numCategories', -1
    )) AS nodeData"""
_NODE_FIELDS = (
    "leftChild AS left",
    "split.featureIndex AS slot",
    "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
    "get(impurityStats, 0) + get(impurityStats, 1) AS weight",
    "get(impurityStats, 1) AS total",
    "if(leftChild < 0, 0D, gain) AS gain",
    "leftChild < 0 OR (rightChild = leftChild + 1 AND split.numCategories < 0) AS is_usual",
)

# Spark ML makes several objects of every node. No more nodes than this pass through its JVM at once, except to score.
_MAX_NODES_AT_ONCE = 2**19


def to_spark_model(
    spark: SparkSession, recipe: Recipe, trees: Ensemble, width: int
) -> "LargeEnsemble":
    """A stand-in for the `RandomForestClassificationModel` or `GBTClassificationModel` with these trees."""
    return LargeEnsemble(spark, recipe, trees, width)


class StandIn:
    """Stands in for a Spark ML model. Ranking slots and a forest's scores need only the trees; all else loads it."""

    loaded: Model

    def __init__(self, trees: Ensemble, width: int, is_forest: bool) -> None:
        self.nodes = trees
        self.numFeatures = width
        self.is_forest = is_forest

    def __getattr__(self, name: str) -> Any:
        return getattr(self.loaded, name)

    @property
    def featureImportances(self) -> DenseVector:
        """Each slot's share of the impurity reduction. As in Spark ML, the trees of a forest count equally."""
        sums = np.zeros(self.numFeatures)
        for tree in self.nodes:
            inner = tree[tree["left"] >= 0]
            own = np.bincount(
                inner["slot"], inner["gain"] * inner["weight"], self.numFeatures
            )
            sums += own / (own.sum() or 1) if self.is_forest else own
        return DenseVector(sums / (sums.sum() or 1))


class LargeEnsemble(StandIn):
    """Newly grown trees, which are also saved without being loaded."""

    def __init__(
        self, spark: SparkSession, recipe: Recipe, trees: Ensemble, width: int
    ) -> None:
        super().__init__(trees, width, not recipe.step)
        self._spark, self._recipe = spark, recipe

    @cached_property
    def loaded(self) -> Model:
        """The model itself."""
        folder = new_scratch_path(self._spark, "trees")
        return _write(
            self._spark, self._recipe, self.nodes, self.numFeatures, folder
        ).load(folder)

    def write(self) -> "LargeEnsemble":
        """Its own writer."""
        return self

    def save(self, path: str) -> None:
        """Write the model to a new folder, from which Spark ML can load it."""
        _write(self._spark, self._recipe, self.nodes, self.numFeatures, path)


class StoredForest(StandIn):
    """A forest that was read from a folder in Spark ML's format."""

    def __init__(self, trees: Ensemble, width: int, folder: str) -> None:
        super().__init__(trees, width, is_forest=True)
        self._folder = folder

    @cached_property
    def loaded(self) -> Model:
        """The model itself."""
        return RandomForestClassificationModel.load(self._folder)


def load_forest(spark: SparkSession, folder: str) -> Model | StoredForest:
    """A saved forest. One whose nodes are laid out otherwise than those grown here is left to Spark ML."""
    about = json.loads(spark.read.text(storage.join(folder, "metadata")).first().value)
    table = spark.read.parquet(storage.join(folder, "data")).select(
        "treeID", "nodeData.*"
    )
    found = table.selectExpr("treeID", "id", *_NODE_FIELDS).toArrow()
    found = found.sort_by([("treeID", "ascending"), ("id", "ascending")])
    if about["numClasses"] != 2 or not found["is_usual"].to_numpy().all():
        return RandomForestClassificationModel.load(folder)
    nodes = np.zeros(len(found), NODE_DTYPE)
    for name in NODE_DTYPE.names[1:]:
        nodes[name] = found[name].to_numpy()
    trees = np.split(nodes, np.flatnonzero(found["id"].to_numpy() == 0))[1:]
    if len(trees) != about["numTrees"]:
        raise ValueError(
            f"The forest at {folder} has {len(trees)} of its {about['numTrees']} trees"
        )
    for tree in trees:
        reached, level = np.zeros(1, int), 0
        while len(reached):
            tree["level"][reached], lefts = level, tree["left"][reached]
            reached = (lefts[lefts >= 0, None] + [0, 1]).ravel()
            level = level + 1
    return StoredForest(trees, about["numFeatures"], folder)


def _write(
    spark: SparkSession, recipe: Recipe, trees: Ensemble, width: int, folder: str
) -> type[Model]:
    """Save the trees in Spark ML's format, and return the class that loads them."""
    params = {
        "maxDepth": recipe.depth,
        "minInstancesPerNode": recipe.min_leaf_rows,
        "seed": recipe.seed,
    }
    if recipe.step:
        model_class, tree_class, node = (
            GBTClassificationModel,
            "regression.DecisionTreeRegressionModel",
            _BOOSTED_NODE,
        )
        params["impurity"], weights = "variance", get_tree_weights(recipe)
        own_params = {"maxIter": recipe.trees, "stepSize": float(recipe.step)}
    else:
        model_class, node = RandomForestClassificationModel, _FOREST_NODE
        tree_class = "classification.DecisionTreeClassificationModel"
        params["impurity"], weights, own_params = (
            "gini",
            [1.0] * recipe.trees,
            {"numTrees": recipe.trees},
        )

    def metadata(java_class: str, settings: dict, **more: int) -> str:
        head = {
            "class": f"org.apache.spark.ml.{java_class}",
            "uid": folder.rpartition("/")[2],
            "timestamp": 0,
        }
        return json.dumps(
            {
                **head,
                "sparkVersion": spark.version,
                "paramMap": settings,
                "defaultParamMap": {},
                **more,
            }
        )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            nodes = np.frombuffer(row["nodes"], NODE_DTYPE)
            columns = {
                name: np.ascontiguousarray(nodes[name]) for name in NODE_DTYPE.names
            }
            numbering = {
                "tree": np.full(len(nodes), row["tree"]),
                "id": np.arange(len(nodes)),
            }
            yield pa.record_batch(
                {**columns, **numbering, "value": compute_node_values(nodes)}
            )

    def write_nodes() -> None:
        fields = ", ".join(
            f"{name} {'int' if NODE_DTYPE[name].kind == 'i' else 'double'}"
            for name in NODE_DTYPE.names
        )
        portions = np.cumsum([0, *map(len, trees[:-1])]) // _MAX_NODES_AT_ONCE
        for portion in np.unique(portions):
            numbers = np.flatnonzero(portions == portion)
            whole = spark.createDataFrame(
                pa.table(
                    {"tree": numbers, "nodes": [trees[at].tobytes() for at in numbers]}
                )
            )
            table = whole.mapInArrow(
                unpack, f"{fields}, tree bigint, id bigint, value double"
            )
            data = table.selectExpr("int(tree) AS treeID", _NODE_DATA.format(*node))
            data.write.parquet(
                storage.join(folder, "data"), "append" if portion else "error"
            )

    records = (
        {"treeID": at, "metadata": metadata(tree_class, params), "weights": w}
        for at, w in enumerate(weights)
    )
    about_trees = small_table(
        spark, records, "treeID int, metadata string, weights double"
    ).coalesce(1)
    sizes = {"numFeatures": width, "numClasses": 2, "numTrees": len(trees)}
    about_model = metadata(
        f"classification.{model_class.__name__}", params | own_params, **sizes
    )
    run_concurrently(
        spark,
        write_nodes,
        lambda: about_trees.write.parquet(storage.join(folder, "treesMetadata")),
        lambda: storage.write_text(
            spark, storage.join(folder, "metadata", "part-00000"), about_model
        ),
    )
    return model_class

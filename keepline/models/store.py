"""Versioned model storage: each classifier is saved with its fitted preprocessing and metadata."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession

from keepline.functions.vectors import structs_to_vectors
from keepline.models.classifiers import with_scores
from keepline.models.trees.export import StoredForest, load_forest
from keepline.operators.preparation import Preparation
from keepline.settings import GBT, RANDOM_FOREST, LOGISTIC, MODEL_NAMES
from keepline.sources import storage
from keepline.sources.versions import VersionStore

_MODEL_CLASSES = {
    LOGISTIC: LogisticRegressionModel,
    RANDOM_FOREST: RandomForestClassificationModel,
    GBT: GBTClassificationModel,
}
_CLASSIFIER_DIR = "classifier"
_METADATA_FILE = "metadata.json"
_THRESHOLDS_DIR = "thresholds"


@dataclass(frozen=True)
class SavedModel:
    """A classifier loaded from a saved version, with its tuned decision threshold, if any."""

    name: str
    classifier: Model
    folder: str
    threshold: float | None = None

    @property
    def classifier_path(self) -> str:
        """Path to the classifier in Spark ML format."""
        return storage.join(self.folder, _CLASSIFIER_DIR)

    def score(self, raw_df: DataFrame) -> DataFrame:
        """Clean, preprocess and score a batch or streaming DataFrame of raw customers without refitting."""
        prepared_df = Preparation.load(raw_df.sparkSession, self.folder).prepare_parts(
            raw_df
        )
        if isinstance(self.classifier, StoredForest):
            # A stored forest reads the structs directly, so vectors are only built if the caller selects them.
            return structs_to_vectors(
                with_scores(self.classifier, prepared_df, self.threshold)
            )
        return with_scores(
            self.classifier, structs_to_vectors(prepared_df), self.threshold
        )


class ModelStore:
    """A directory that holds the latest version of each named model.

    Saves are atomic: a new version is published only after all its artifacts are written. A scoring job therefore
    never loads a new classifier with stale preprocessing, and a failed save leaves the previous version in use.
    If `use_thresholds` is false, models use a decision threshold of 0.5 even when a tuned one has been saved.
    """

    def __init__(
        self, spark: SparkSession, folder: str, use_thresholds: bool = True
    ) -> None:
        self._spark = spark
        self._use_thresholds = use_thresholds
        self.folder = str(folder)

    def save(
        self,
        name: str,
        classifier: Model,
        metadata: Mapping[str, Any],
        preparation: Preparation | None = None,
    ) -> None:
        """Publish the classifier as the latest version of the named model."""
        with self._versions(name).publish() as path:
            classifier.write().save(storage.join(path, _CLASSIFIER_DIR))
            if preparation:
                preparation.save(path)
            storage.write_json(
                self._spark,
                storage.join(path, _METADATA_FILE),
                {"model_name": name, **metadata},
            )

    def save_threshold(self, model: SavedModel, threshold: float) -> None:
        """Save an inclusive decision threshold for this model version. Later versions do not inherit it."""
        if not 0 <= threshold <= 1:
            raise ValueError(
                f"A threshold must lie between 0 and 1, not at {threshold}"
            )
        with VersionStore(
            self._spark, storage.join(model.folder, _THRESHOLDS_DIR)
        ).publish() as path:
            storage.write_json(self._spark, path, threshold)

    def has(self, name: str) -> bool:
        """Return whether a model with this name has been saved."""
        return self._versions(name).latest() is not None

    def load(self, name: str) -> SavedModel:
        """Load the latest version of the named model."""
        folder = self._current(name)
        threshold_version = (
            VersionStore(self._spark, storage.join(folder, _THRESHOLDS_DIR)).latest()
            if self._use_thresholds
            else None
        )
        threshold = (
            storage.read_json(self._spark, threshold_version.path)
            if threshold_version
            else None
        )
        path = storage.join(folder, _CLASSIFIER_DIR)
        classifier = (
            load_forest(self._spark, path)
            if name == RANDOM_FOREST
            else _MODEL_CLASSES[name].load(path)
        )
        return SavedModel(name, classifier, folder, threshold)

    def metadata(self, name: str) -> dict[str, Any]:
        """Return the training metadata for the latest version of the named model."""
        return storage.read_json(
            self._spark, storage.join(self._current(name), _METADATA_FILE)
        )

    def best_name(self, metric: str = "auc", names: Sequence[str] = MODEL_NAMES) -> str:
        """Return the name of the saved model with the highest recorded metric, breaking ties by order in `names`."""
        saved_names = [name for name in names if self.has(name)]
        if not saved_names:
            raise storage.MissingInputError(
                f"Cannot find any saved model at {self.folder}; train one first"
            )
        return max(saved_names, key=lambda name: self.metadata(name).get(metric) or 0.0)

    def _versions(self, name: str) -> VersionStore:
        if name not in _MODEL_CLASSES:
            raise ValueError(
                f"Unknown model '{name}'; choose from {', '.join(MODEL_NAMES)}"
            )
        return VersionStore(self._spark, storage.join(self.folder, name))

    def _current(self, name: str) -> str:
        latest = self._versions(name).latest()
        if latest is None:
            raise storage.MissingInputError(
                f"Cannot find a saved {name} model at {self.folder}; train it first"
            )
        return latest.path

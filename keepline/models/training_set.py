"""Training data that is materialized once and reused across model fits."""

import math
import pickle
import threading
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark import RDD
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, size, xxhash64

from keepline.functions.hashing import seeded_bucket
from keepline.functions.vectors import (
    as_vector,
    active_indices,
    active_values,
    vector_size,
)
from keepline.operators.balancing import (
    ClassCounts,
    filter_valid_vectors,
    add_class_weights,
)
from keepline.schema import ID_COLUMN
from keepline.settings import NUM_FOLDS
from keepline.sources.scratch import materialize

# Launching a task costs about as much as processing this many rows, so for short passes the optimal
# partition count grows with the square root of the row count.
_ROWS_PER_START = 2_500
_MAX_VALUES_PER_TASK = 2**23


@dataclass(frozen=True)
class TrainingSet:
    """Valid feature vectors with `class_weight`, `fold` and `draw_key`, a sampling hash that depends only on the row."""

    rows: DataFrame
    counts: ClassCounts
    width: int
    _known: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _lock: Any = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def of(cls, vectors_df: DataFrame, n_folds: int = NUM_FOLDS) -> "TrainingSet":
        """Build a training set from rows with `features`, `label`, and a row_id or customer_id for fold assignment."""
        valid_df = filter_valid_vectors(vectors_df)
        values = active_values(valid_df)
        size_aggs = F.max(vector_size(valid_df)), F.sum(size(values))
        *class_totals, n_features, n_values = valid_df.agg(
            *ClassCounts.aggregates(), *size_aggs
        ).first()
        counts = ClassCounts(*class_totals)
        n_partitions = math.ceil(
            max(
                1,
                math.sqrt(counts.total / _ROWS_PER_START),
                (n_values or 0) / _MAX_VALUES_PER_TASK,
            )
        )

        feature_hash = xxhash64(active_indices(valid_df), values)
        key_columns = [
            col(key).cast("string")
            for key in ("row_id", ID_COLUMN)
            if key in vectors_df.columns
        ]
        training_df = add_class_weights(valid_df, counts).select(
            as_vector(valid_df).alias("features"),
            "label",
            "class_weight",
            seeded_bucket(
                coalesce(*key_columns, feature_hash.cast("string")), n_folds
            ).alias("fold"),
            xxhash64(*key_columns, feature_hash, "label").alias("draw_key"),
        )
        return cls(
            materialize(training_df.repartition(n_partitions)), counts, n_features or 0
        )

    def once(self, key: Hashable, compute: Callable[[], Any]) -> Any:
        """Return the result of `compute`, memoized by key. Fits using the same key share one call, even if concurrent."""
        with self._lock:
            if key not in self._known:
                self._known[key] = compute()
            return self._known[key]

    def entries(self) -> DataFrame:
        """Return the rows with each feature vector split into two array columns, `slots` and `values`."""
        array_columns = active_indices(self.rows).alias("slots"), active_values(
            self.rows
        ).alias("values")
        return self.rows.select(
            "draw_key", "label", "class_weight", "fold", *array_columns
        )

    def blocks(
        self, convert_batch: Callable[[pa.RecordBatch], tuple], n_fits: int = 1
    ) -> RDD:
        """Apply `convert_batch` to each batch of `entries`, returning an RDD for `n_fits` fits to cache and iterate over.

        The RDD API is used because there are hundreds of passes, and query planning would take longer than execution.
        """
        return self.blocks_of_tasks(lambda batches: map(convert_batch, batches), n_fits)

    def blocks_of_tasks(
        self,
        convert_partition: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
        n_fits: int = 1,
    ) -> RDD:
        """Like `blocks`, but `convert_partition` receives all batches of a partition and chooses the block boundaries."""

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"block": [pickle.dumps(block)]})
                for block in convert_partition(batches)
            )

        entries_df = self.entries()
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = min(
            n_cores,
            math.ceil(
                math.sqrt(self.counts.total * math.sqrt(n_fits) / _ROWS_PER_START)
            ),
        )
        entries_df = (
            entries_df.repartition(n_partitions)
            if n_partitions > self.rows.rdd.getNumPartitions()
            else entries_df
        )
        return entries_df.mapInArrow(serialize_blocks, "block binary").rdd.map(
            lambda row: pickle.loads(row.block)
        )

    @cached_property
    def rows_without_constants(self) -> DataFrame:
        """The rows with constant feature slots set to 0.

        With row weights, floating-point error can give a constant slot a small non-zero variance,
        and a linear model that standardizes by it gets a meaningless coefficient.
        """
        minimum, maximum = self.rows.select(
            Summarizer.metrics("min", "max").summary(col("features"))
        ).first()[0]
        is_non_constant = minimum.toArray() < maximum.toArray()
        if not minimum.toArray()[~is_non_constant].any():
            return self.rows
        mask = ElementwiseProduct(
            scalingVec=is_non_constant.astype(float),
            inputCol="unmasked",
            outputCol="features",
        )
        return mask.transform(self.rows.withColumnRenamed("features", "unmasked"))

"""Vectorized batch prediction of random forest probabilities.

Spark ML gives every task its own copy of the forest, with several objects per node, and traverses all trees one row
at a time. Here a node takes 32 bytes, and each tree stays in the CPU cache while it scores a whole batch.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from keepline.functions.vectors import active_indices, active_values, vector_size
from keepline.models.trees.blocks import to_complex_pairs
from keepline.models.trees.growth import Ensemble
from keepline.models.trees.levels import for_scoring, predict_leaf_indices


def predict_forest_probability(trees: Ensemble, df: DataFrame) -> Column:
    """Return the probability of label 1 given the `features` column. The result is bit-identical to Spark ML's."""
    broadcast_forest = df.sparkSession.sparkContext.broadcast(
        (list(map(for_scoring, trees)), list(map(_compute_class_probabilities, trees)))
    )
    max_slot = max(int(tree["slot"].max()) for tree in trees)

    @arrow_udf("double")
    def forest_votes(
        vector_sizes: pa.Array, slots: pa.Array, values: pa.Array
    ) -> pa.Array:
        if (vector_sizes.to_numpy() <= max_slot).any():
            raise ValueError(
                f"The forest reads slot {max_slot}, which a vector does not have"
            )
        # Replace NaN with infinity to match Spark ML, where NaN goes right at every split.
        filled_values = np.fmin(values.values.to_numpy(), np.inf)
        batch = pa.record_batch(
            {
                "slots": slots,
                "values": pa.ListArray.from_arrays(values.offsets, filled_values),
            }
        )
        (scoring_trees, class_probs), sums = broadcast_forest.value, np.zeros(
            len(batch), complex
        )
        for tree_probs, leaves in zip(
            class_probs, predict_leaf_indices(batch, scoring_trees)
        ):
            sums += tree_probs.take(leaves)
        return pa.array(sums.imag / (sums.real + sums.imag))

    return forest_votes(
        vector_size(df), active_indices(df), active_values(df).cast("array<double>")
    )


def _compute_class_probabilities(tree: np.ndarray) -> np.ndarray:
    """Return P(label 0) + P(label 1) * 1j for each node. A tree with no sampled rows contributes zero."""
    weights = np.where(tree["weight"] > 0, tree["weight"], 1)
    return to_complex_pairs(
        (tree["weight"] - tree["total"]) / weights, tree["total"] / weights
    )

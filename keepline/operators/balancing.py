"""Class imbalance handling: class weights, random oversampling and SMOTE."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_if,
    floor,
    get,
    lit,
    when,
    zip_with,
)

from keepline.functions.hashing import seeded_uniform
from keepline.functions.scores import is_binary
from keepline.functions.vectors import active_values
from keepline.operators.joins import join_lookup
from keepline.operators.layout import repeat_rows
from keepline.operators.neighbours import find_nearest_neighbours
from keepline.operators.splitting import flag_stratified_sample
from keepline.settings import SEED
from keepline.sources.scratch import materialize
from keepline.sources.tables import small_table

SYNTHETIC_SCHEMA = "base_row_id bigint, copy_no int, neighbour_row_id bigint, gap double, label double, features array<double>"


class ClassCounts(NamedTuple):
    """Row counts for label 0 (non-churners) and label 1 (churners)."""

    stayers: int
    leavers: int

    @staticmethod
    def aggregates() -> list[Column]:
        """Return the aggregate expressions that count each class."""
        return [count_if(col("label") == label) for label in (0, 1)]

    @classmethod
    def of(cls, df: DataFrame) -> "ClassCounts":
        """Count both classes in one pass."""
        return cls(*df.agg(*cls.aggregates()).first())

    @property
    def total(self) -> int:
        """The total row count."""
        return self.stayers + self.leavers

    @property
    def has_both(self) -> bool:
        """Whether both classes are present."""
        return min(self) > 0

    @property
    def rarer_label(self) -> float:
        """The label of the minority class."""
        return float(self.leavers <= self.stayers)


def filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    """Keep rows with a binary label and no null or NaN feature values."""
    # array_contains returns null, not false, for an array containing a null, so this drops both nulls and NaNs.
    return vectors_df.where(
        is_binary("label") & ~array_contains(active_values(vectors_df), math.nan)
    )


def add_class_weights(df: DataFrame, counts: ClassCounts) -> DataFrame:
    """Add `balanced_weight`, which gives both classes equal total weight, and the milder `class_weight`.

    `class_weight` is the balanced weight for churners and 1 for non-churners.
    """
    negative_weight, positive_weight = (
        counts.total / (2 * max(size, 1)) for size in counts
    )
    is_positive = col("label") == 1
    return df.withColumns(
        {
            "class_weight": when(is_positive, positive_weight).otherwise(1.0),
            "balanced_weight": when(is_positive, positive_weight).otherwise(
                negative_weight
            ),
        }
    )


def add_oversampling_counts(
    df: DataFrame, counts: ClassCounts, seed: int = SEED
) -> DataFrame:
    """Add `copies`, the number of times each row must appear to balance the classes exactly."""
    single_copy = lit(1).cast("bigint")
    if not counts.has_both:
        return df.withColumn("copies", single_copy)
    base_copies, remainder = divmod(max(counts), min(counts))
    is_minority = col("label") == counts.rarer_label
    minority_df = flag_stratified_sample(
        df.where(is_minority), col("row_id"), lambda *_: remainder, seed
    )
    minority_df = minority_df.withColumn(
        "copies", base_copies + col("drawn").cast("bigint")
    ).drop("drawn")
    return (
        df.where(~is_minority)
        .withColumn("copies", single_copy)
        .unionByName(minority_df)
    )


def expand_copies(df: DataFrame, counts: ClassCounts) -> DataFrame:
    """Explode each row into one row per copy, indexed by `copy_no`."""
    return repeat_rows(df, max(counts) // min(counts) + 1 if counts.has_both else 1)


def generate_smote_samples(
    df: DataFrame, counts: ClassCounts, num_neighbours: int = 5, seed: int = SEED
) -> DataFrame:
    """Generate the synthetic rows that balance the classes, using SMOTE (Chawla et al., 2002).

    Each sample is a random interpolation between a minority-class row and one of its nearest neighbours.
    """
    if min(counts) < 2 or min(counts) == max(counts):
        return small_table(df.sparkSession, [], SYNTHETIC_SCHEMA)
    minority_df = df.where(col("label") == counts.rarer_label).select(
        "row_id", "label", "features"
    )
    base_df = add_oversampling_counts(minority_df, counts, seed).withColumn(
        "copies", col("copies") - 1
    )
    neighbours_df = materialize(
        find_nearest_neighbours(
            minority_df, min(counts), num_neighbours, seed=seed
        ).neighbours
    )
    samples_df = expand_copies(base_df.join(neighbours_df, "row_id"), counts)

    sample_key = (col("row_id"), col("copy_no"))
    neighbour_idx = floor(
        seeded_uniform("neighbour", *sample_key, seed=seed) * F.size("neighbours")
    ).cast("int")
    samples_df = samples_df.withColumns(
        {
            "neighbour_row_id": get("neighbours", neighbour_idx),
            "gap": seeded_uniform("gap", *sample_key, seed=seed),
        }
    )
    targets_df = minority_df.select(
        col("row_id").alias("neighbour_row_id"), col("features").alias("target")
    )
    return join_lookup(samples_df, targets_df, ["neighbour_row_id"], "inner").select(
        col("row_id").alias("base_row_id"),
        col("copy_no").cast("int"),
        "neighbour_row_id",
        "gap",
        "label",
        zip_with(
            "features", "target", lambda start, end: start + col("gap") * (end - start)
        ).alias("features"),
    )

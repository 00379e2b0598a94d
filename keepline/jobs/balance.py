"""Write a class-balanced training set that stage 3 can train on directly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from keepline.functions.vectors import with_dense_features
from keepline.operators.balancing import (
    ClassCounts,
    expand_copies,
    generate_smote_samples,
    filter_valid_vectors,
    add_oversampling_counts,
)
from keepline.operators.ordering import add_row_number
from keepline.settings import SEED
from keepline.sources.scratch import materialize
from keepline.sources.tables import write_table

BALANCED_DATASET = "balanced"


def by_repeating(vectors: DataFrame, folder: str, seed: int = SEED) -> DataFrame:
    """Oversample the minority class by duplicating rows, and return the number of `copies` written for each row."""
    valid_df = _valid_rows_with_ids(vectors)
    class_counts = ClassCounts.of(valid_df)
    balanced_df = write_table(
        expand_copies(
            add_oversampling_counts(valid_df, class_counts, seed), class_counts
        ),
        folder,
        BALANCED_DATASET,
    )
    return balanced_df.where(col("copy_no") == 1).select("row_id", "label", "copies")


def by_smote(vectors: DataFrame, folder: str, seed: int = SEED) -> DataFrame:
    """Oversample the minority class with SMOTE, and return the synthetic rows.

    Each synthetic row is written with its base row's row_id, so cross-validation keeps both in the same fold.
    """
    valid_df = _valid_rows_with_ids(vectors)
    synthetic_df = generate_smote_samples(valid_df, ClassCounts.of(valid_df), seed=seed)
    balanced_df = valid_df.unionByName(
        synthetic_df.withColumn("row_id", col("base_row_id")), allowMissingColumns=True
    )
    return (
        write_table(balanced_df, folder, BALANCED_DATASET)
        .where(col("base_row_id").isNotNull())
        .select(*synthetic_df.columns)
    )


def _valid_rows_with_ids(vectors: DataFrame) -> DataFrame:
    """Return the valid rows with a row_id. IDs are generated if any are missing, as in stage 2 output."""
    valid_df = with_dense_features(filter_valid_vectors(vectors))
    if (
        "row_id" not in valid_df.columns
        or not valid_df.where(col("row_id").isNull()).isEmpty()
    ):
        valid_df = materialize(
            add_row_number(
                valid_df.select("features", "label"),
                "row_id",
                [xxhash64("features", "label")],
            )
        )
    return valid_df.select("row_id", "features", "label")

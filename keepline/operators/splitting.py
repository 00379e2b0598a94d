"""Labelling and deterministic, key-based train/test splits that are independent of partitioning."""

from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lit,
    substring,
    when,
    xxhash64,
)

from keepline.functions.hashing import seeded_bucket, seeded_digest
from keepline.operators.ordering import add_row_number
from keepline.schema import ID_COLUMN, TARGET_COLUMN
from keepline.settings import SEED, TRAIN_PERCENT
from keepline.sources.scratch import materialize

TRAIN, TEST = "train", "test"
_PREFIX_DIGITS = 3


def get_labelled_rows(rows: DataFrame) -> DataFrame:
    """Keep rows with a known outcome and add `label`: 1 for churned and 0 for retained, regardless of class frequency."""
    return rows.where(col(TARGET_COLUMN).isin("Yes", "No")).withColumn(
        "label", (col(TARGET_COLUMN) == "Yes").cast("double")
    )


def with_split(
    rows: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add `split_name` by hashing the customer ID, so a customer's rows share a split that is stable as data is added."""
    is_train = seeded_bucket(col(ID_COLUMN), 100, seed) < train_percent
    return rows.withColumn("split_name", when(is_train, TRAIN).otherwise(TEST))


def filter_by_split(rows: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split."""
    return rows.where(col("split_name") == split_name)


def summarize_splits(rows: DataFrame) -> DataFrame:
    """Return the row count, customer count and churn rate of each split."""
    return rows.groupBy("split_name").agg(
        F.count("*").alias("row_count"),
        count_distinct(ID_COLUMN).alias("customer_count"),
        count_if(col("label") == 1).alias("positives"),
        (100.0 * count_if(col("label") == 1) / F.count("*")).alias("churn_pct"),
    )


def flag_stratified_sample(
    rows: DataFrame,
    key: Column,
    quota_fn: Callable[[float, int], int],
    seed: int = SEED,
) -> DataFrame:
    """Add `drawn`, true for exactly the `quota_fn(label, label_count)` rows of each label with the lowest digests.

    Row counts per digest prefix (at most 4096 per label) identify the cutoff prefix where the quota is reached.
    Only rows with that prefix are ranked; the rest are flagged without a shuffle. `rows` is scanned three times.
    """
    digest = seeded_digest(key, seed)
    prefix = substring(digest, 1, _PREFIX_DIGITS)
    counts = sorted(rows.groupBy("label", prefix).count().collect())
    cutoff_prefix = lit("")
    remaining_quota = lit(0)
    for label, group in groupby(counts, key=lambda row: row.label):
        prefix_counts = [(prefix_value, count) for _, prefix_value, count in group]
        cutoff, remaining = _find_quota_cutoff(
            prefix_counts, quota_fn(label, sum(count for _, count in prefix_counts))
        )
        cutoff_prefix = when(col("label") == label, cutoff).otherwise(cutoff_prefix)
        remaining_quota = when(col("label") == label, remaining).otherwise(
            remaining_quota
        )

    flagged_df = rows.where(prefix != cutoff_prefix).withColumn(
        "drawn", prefix < cutoff_prefix
    )
    boundary_df = add_row_number(
        rows.where(prefix == cutoff_prefix),
        "_place",
        [digest, xxhash64(*rows.columns)],
        ["label"],
    )
    # Materialize before the union; otherwise Catalyst would derive 2**n equivalent forms of the n-column hash.
    return flagged_df.unionByName(
        materialize(
            boundary_df.withColumn("drawn", col("_place") <= remaining_quota).drop(
                "_place"
            )
        )
    )


def _find_quota_cutoff(
    prefix_counts: list[tuple[str, int]], quota: int
) -> tuple[str, int]:
    for prefix, count in prefix_counts[:-1]:
        if quota <= count:
            return prefix, quota
        quota -= count
    return prefix_counts[-1][0], quota


def with_stratified_split(
    rows: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add `split_name`, assigning exactly `train_percent` percent of each label (rounded down) to the training set."""
    flagged_df = flag_stratified_sample(
        rows, col(ID_COLUMN), lambda _, count: count * train_percent // 100, seed
    )
    return flagged_df.withColumn(
        "split_name", when(col("drawn"), TRAIN).otherwise(TEST)
    ).drop("drawn")

"""Data drift detection between new customer batches and the training data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, greatest, lit, log, when

from keepline.operators.features import feature_columns
from keepline.operators.joins import join_lookup
from keepline.operators.preparation import category_counts
from keepline.sources.scratch import materialize

MIN_SHARE = 0.0001
CHARGE_BIN_WIDTH = 10


def _compute_batch_distributions(
    batches_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the row count (`rows`) and batch fraction (`share`) per batch_date, source_column and category."""
    counts_df = materialize(category_counts(batches_df, columns, ("batch_date",)))
    totals_df = counts_df.groupBy("batch_date", "source_column").agg(
        F.sum("rows").alias("size")
    )
    return join_lookup(
        counts_df, totals_df, ["batch_date", "source_column"]
    ).withColumn("share", col("rows") / col("size"))


def find_unseen_categories(
    batches_df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the categories in each batch that are absent from the training data, with their frequencies."""
    return (
        _compute_batch_distributions(batches_df, columns)
        .join(
            category_counts(train_df, columns),
            ["source_column", "category"],
            "left_anti",
        )
        .select(
            "batch_date",
            col("source_column").alias("column_name"),
            "category",
            col("rows").alias("row_count"),
            col("share").alias("batch_share"),
        )
    )


def compute_attribute_drift(batches_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Run `compute_psi` on every categorical column and on binned monthly charges."""
    charge_bin = floor(col("monthly_charges") / CHARGE_BIN_WIDTH)
    columns = ["monthly_charges", *feature_columns(baseline_df).categorical]
    return compute_psi(
        *(
            df.withColumn("monthly_charges", charge_bin)
            for df in (batches_df, baseline_df)
        ),
        columns
    )


def compute_psi(
    batches_df: DataFrame, baseline_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the population stability index (PSI) per batch and column, treating each distinct value as a bin.

    A bin missing from a batch contributes a term that depends only on the baseline. These terms are summed
    once per column, and each batch subtracts the terms for the bins it contains. This avoids cross joining
    the baseline bins, which may have high cardinality, with every batch.
    """

    def psi_term(actual: Column, expected: Column) -> Column:
        actual = greatest(actual, lit(MIN_SHARE))
        expected = greatest(expected, lit(MIN_SHARE))
        return (actual - expected) * log(actual / expected)

    counts_df = materialize(category_counts(baseline_df, columns))
    # Safe to broadcast: one row per column, regardless of data volume.
    totals_df = broadcast(
        counts_df.groupBy("source_column").agg(F.sum("rows").alias("size"))
    )
    expected_df = counts_df.join(totals_df, "source_column").select(
        "source_column", "category", (col("rows") / col("size")).alias("expected")
    )
    missing_bin_term = psi_term(lit(0.0), col("expected"))
    per_column_df = expected_df.groupBy("source_column").agg(
        count("*").alias("baseline_bins"),
        F.sum(missing_bin_term).alias("if_all_lacking"),
    )
    per_batch_df = (
        _compute_batch_distributions(batches_df, columns)
        .join(expected_df, ["source_column", "category"], "left")
        .groupBy("batch_date", "source_column")
        .agg(
            count("*").alias("own_bins"),
            count("expected").alias("shared_bins"),
            F.sum(psi_term(col("share"), col("expected"))).alias("own_terms"),
            F.sum(missing_bin_term).alias("if_own_lacking"),
        )
    )
    missing_bin_count = col("baseline_bins") - col("shared_bins")
    missing_bins_psi = greatest(
        when(missing_bin_count > 0, col("if_all_lacking") - col("if_own_lacking")),
        lit(0.0),
    )
    return per_batch_df.join(broadcast(per_column_df), "source_column").select(
        "batch_date",
        col("source_column").alias("column_name"),
        (col("own_bins") + missing_bin_count).alias("bin_count"),
        (col("own_terms") + missing_bins_psi).alias("psi"),
    )

"""Impurity-based feature importances of tree models, by vector slot and by source column."""

from collections.abc import Mapping
from typing import Any

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, try_divide

from keepline.sources.tables import small_table

_SLOT_METADATA_SCHEMA = "slot int, source_column string, category string"


def get_feature_importances(
    spark: SparkSession, classifiers: Mapping[str, Model], slots_df: DataFrame | None
) -> DataFrame:
    """Return one row per tree model and slot, joined with the slot metadata in `slots_df` if provided."""
    importances = (
        {"model_name": name, "slot": slot, "importance": importance}
        for name, classifier in classifiers.items()
        for slot, importance in enumerate(classifier.featureImportances.toArray())
    )
    metadata_df = (
        small_table(spark, [], _SLOT_METADATA_SCHEMA)
        if slots_df is None
        else slots_df.select("slot", "source_column", "category")
    )
    return small_table(
        spark, importances, "model_name string, slot int, importance double"
    ).join(metadata_df, "slot", "left")


def get_top_features(importances_df: DataFrame, top_n: int) -> DataFrame:
    """Return each model's `top_n` slots by importance, with each one's percentage of the top-N total."""
    model_window = Window.partitionBy("model_name")
    rank = (
        row_number()
        .over(model_window.orderBy(col("importance").desc(), "slot"))
        .alias("importance_rank")
    )
    return (
        importances_df.select(
            "model_name", rank, "slot", "source_column", "category", "importance"
        )
        .where(col("importance_rank") <= top_n)
        .withColumn(
            "shown_pct",
            try_divide(100 * col("importance"), F.sum("importance").over(model_window)),
        )
    )


def describe_top_features(
    spark: SparkSession,
    model_name: str,
    classifier: Model,
    slots_df: DataFrame | None,
    top_n: int,
) -> list[dict[str, Any]]:
    """Collect the `get_top_features` result for one model as a list of dicts for reporting."""
    top_df = get_top_features(
        get_feature_importances(spark, {model_name: classifier}, slots_df), top_n
    ).drop("model_name")
    return [row.asDict() for row in sorted(top_df.collect())]


def get_column_importances(importances_df: DataFrame) -> DataFrame:
    """Sum slot importances by source column and rank the columns within each model."""
    rank_window = Window.partitionBy("model_name").orderBy(
        col("importance").desc(), "source_column"
    )
    return (
        importances_df.groupBy("model_name", "source_column")
        .agg(
            count("*").cast("int").alias("slot_count"),
            F.sum("importance").alias("importance"),
        )
        .withColumn("importance_rank", row_number().over(rank_window))
    )

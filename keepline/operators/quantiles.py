"""Exact order statistics that avoid Spark's `percentile`, which collects every distinct value in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, isnan, sqrt, try_divide, when

from keepline.operators.ordering import add_running_totals
from keepline.sources.tables import small_table


def _compute_cumulative_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column and distinct value with its inclusive cumulative count, ignoring null and NaN."""
    values = df.select(*(col(column).cast("double") for column in columns))
    value_counts = (
        values.unpivot([], list(columns), "column_name", "value")
        .where(col("value").isNotNull() & ~isnan("value"))
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
    )
    measures = {"rows": col("rows"), "sum": col("rows") * col("value")}
    return add_running_totals(value_counts, ["column_name"], ["value"], measures)


def _value_at(position: Column) -> Column:
    """Aggregate to the value at a zero-based position in the sorted column."""
    return F.min(when(col("rows_so_far") > position, col("value")))


def _quantile(probability: float) -> Column:
    position = probability * (col("rows_total") - 1)
    lower = _value_at(floor(position))
    upper = _value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def compute_exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the lower median of each column, omitting columns with no values."""
    median_position = floor((col("rows_total") - 1) / 2)
    return dict(
        _compute_cumulative_counts(df, columns)
        .groupBy("column_name")
        .agg(_value_at(median_position))
        .collect()
    )


def describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and interpolated quartiles, one row per column."""
    deviation = col("value") - col("sum_total") / col("rows_total")
    statistics = (
        _compute_cumulative_counts(df, columns)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("value_count"),
            (F.max("sum_total") / F.sum("rows")).alias("mean_value"),
            sqrt(
                try_divide(
                    F.sum(col("rows") * deviation * deviation), F.sum("rows") - 1
                )
            ).alias("std_value"),
            F.min("value").alias("min_value"),
            _quantile(0.25).alias("q1"),
            _quantile(0.5).alias("q2"),
            _quantile(0.75).alias("q3"),
            F.max("value").alias("max_value"),
        )
    )
    column_names_df = small_table(
        df.sparkSession,
        [{"column_name": column} for column in columns],
        "column_name string",
    )
    return column_names_df.join(statistics, "column_name", "left").fillna(
        {"value_count": 0}
    )

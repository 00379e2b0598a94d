"""Cleaning steps for subscriber records.

Each step operates on whichever columns are present and leaves the lineage columns unchanged.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnan, lit, trim, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from keepline.functions.hashing import row_fingerprint
from keepline.functions.parsing import parse_amount
from keepline.operators.quantiles import compute_exact_medians
from keepline.schema import RAW_TYPES

UNKNOWN = "Unknown"
LINEAGE_COLUMNS = ("file_name", "line_no", "row_id", "request_id", "batch_date")
NUMERIC_COLUMNS = ("senior_citizen", "tenure", "monthly_charges", "total_charges")


def is_missing(field: StructField) -> Column:
    """Return a condition that is true where the field is null or NaN."""
    value = col(field.name)
    return (
        value.isNull() | isnan(value)
        if isinstance(field.dataType, (DoubleType, FloatType))
        else value.isNull()
    )


def add_missing_subscriber_columns(df: DataFrame) -> DataFrame:
    """Add any missing subscriber columns as typed nulls."""
    missing_cols = {
        column: lit(None).cast(dtype)
        for column, dtype in RAW_TYPES.items()
        if column not in df.columns
    }
    return df.withColumns(missing_cols) if missing_cols else df


def parse_total_charges(df: DataFrame) -> DataFrame:
    """Parse total_charges, which billing exports as a string, to a number. Unparseable values become null."""
    if dict(df.dtypes).get("total_charges") != "string":
        return df
    return df.withColumn("total_charges", parse_amount(col("total_charges")))


def fill_missing(df: DataFrame) -> DataFrame:
    """Fill missing values in numeric and string columns.

    A customer without a parseable total has been billed for at most one month, so the total defaults to
    the monthly charge. Other missing numbers become 0, and null strings become 'Unknown'.
    """
    df = parse_total_charges(df)
    if {"total_charges", "monthly_charges"} <= set(df.columns):
        df = df.withColumn(
            "total_charges", coalesce("total_charges", "monthly_charges")
        )
    filled_df = df.fillna(UNKNOWN, _get_columns_by_type(df, StringType)).fillna(
        0, _get_columns_by_type(df, NumericType)
    )
    # Adding zero normalizes -0.0 to 0.0; the two would otherwise be written and hashed differently.
    return filled_df.withColumns(
        {column: col(column) + 0.0 for column in _get_columns_by_type(df, DoubleType)}
    )


def trim_text(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from string columns. Case, tabs and other whitespace are preserved."""
    return df.withColumns(
        {column: trim(column) for column in _get_columns_by_type(df, StringType)}
    )


def _get_columns_by_type(df: DataFrame, dtype: type[DataType]) -> list[str]:
    matching_cols = (
        field.name for field in df.schema if isinstance(field.dataType, dtype)
    )
    return [column for column in matching_cols if column not in LINEAGE_COLUMNS]


def clean_records(df: DataFrame) -> DataFrame:
    """Fill missing values and trim strings, keeping every row as scoring requires."""
    return trim_text(fill_missing(df))


def clean_export(df: DataFrame, trim_first: bool = False) -> DataFrame:
    """Fill missing values, deduplicate, then trim. With `trim_first`, rows differing only in padding are duplicates too."""
    return (
        clean_records(df).distinct()
        if trim_first
        else trim_text(fill_missing(df).distinct())
    )


def clean_export_columns(
    df: DataFrame,
    columns: Sequence[str],
    derive: Callable[[DataFrame], DataFrame] = lambda cleaned_df: cleaned_df,
) -> DataFrame:
    """Return selected columns of the `clean_export` result, including any added by the row-wise `derive` transform.

    Only the selected columns and a fingerprint of the full record are shuffled.
    """
    fingerprint_cols = row_fingerprint(df.columns)
    derived_df = derive(trim_text(fill_missing(df).withColumns(fingerprint_cols)))
    return (
        derived_df.select(*fingerprint_cols, *columns)
        .distinct()
        .drop(*fingerprint_cols)
    )


def impute_medians(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Impute missing numbers with the exact column median, and record the count per row in `imputed_count`."""
    df = parse_total_charges(df)
    medians = compute_exact_medians(df, columns)
    fields = [df.schema[column] for column in columns]
    imputed_cols = {
        field.name: when(
            is_missing(field), lit(medians.get(field.name, 0.0)).cast(field.dataType)
        ).otherwise(col(field.name))
        for field in fields
    }
    return df.withColumns(
        {
            **imputed_cols,
            "imputed_count": sum(is_missing(field).cast("int") for field in fields),
        }
    )

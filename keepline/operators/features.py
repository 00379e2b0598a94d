"""Feature engineering from subscriber attributes, and selection of numeric and categorical feature columns."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, log1p, when
from pyspark.sql.types import NumericType, StringType

from keepline.operators.cleaning import (
    LINEAGE_COLUMNS,
    clean_records,
    add_missing_subscriber_columns,
)
from keepline.schema import CLEAN_TYPES, ID_COLUMN, TARGET_COLUMN
from keepline.settings import DEFAULT_FEATURE_RULES, FeatureRules, RunSettings

# One column per service, followed by the values that indicate a subscription.
SERVICE_COLUMNS = (
    "phone_service",
    "multiple_lines",
    "internet_service",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)
SUBSCRIBED_VALUES = ("Yes", "DSL", "Fiber optic")
PREMIUM_COLUMNS = ("online_security", "online_backup", "tech_support")

NON_FEATURE_COLUMNS = (
    ID_COLUMN,
    TARGET_COLUMN,
    "label",
    "split_name",
    *LINEAGE_COLUMNS,
)


class FeatureColumns(NamedTuple):
    """Names of the numeric and categorical feature columns, and of columns with unsupported types."""

    numeric: Sequence[str]
    categorical: Sequence[str]
    unusable: Sequence[str] = ()


def with_derived_features(
    rows: DataFrame, rules: FeatureRules = DEFAULT_FEATURE_RULES
) -> DataFrame:
    """Add the eight derived features to cleaned rows.

    Cleaning leaves no nulls, so a null here means that the column is missing from the source. In that case,
    flags and counts default to 0, charge_ratio defaults to 1, and the other features are null.
    """

    def col_or_null(column: str) -> Column:
        return (
            col(column)
            if column in rows.columns
            else lit(None).cast(CLEAN_TYPES[column])
        )

    def to_flag(condition: Column) -> Column:
        return when(condition, 1.0).otherwise(0.0)

    tenure = col_or_null("tenure")
    monthly = col_or_null("monthly_charges")
    total = col_or_null("total_charges")
    tenure_buckets = [
        when(tenure <= max_tenure, name) for max_tenure, name in rules.tenure_groups
    ]
    charge_ratio = when((tenure > 0) & (monthly > 0), total / (monthly * tenure))
    return rows.withColumns(
        {
            "charges_per_tenure": when(
                tenure.isNotNull(), monthly / greatest(tenure, lit(1))
            ),
            "log_monthly_charges": log1p(monthly),
            "log_total_charges": log1p(total),
            "total_services": sum(
                to_flag(col_or_null(column).isin(*SUBSCRIBED_VALUES))
                for column in SERVICE_COLUMNS
            ),
            "tenure_group": coalesce(
                *tenure_buckets, when(tenure.isNotNull(), rules.longest_tenure_group)
            ),
            "has_premium_services": to_flag(
                lit("Yes").isin(*map(col_or_null, PREMIUM_COLUMNS))
            ),
            "charge_ratio": coalesce(charge_ratio, lit(1.0)),
            "is_high_value": to_flag(monthly > rules.high_value_above),
        }
    )


def build_scoring_features(
    raw_df: DataFrame, rules: FeatureRules = DEFAULT_FEATURE_RULES
) -> DataFrame:
    """Clean raw customer records and derive the same features as in training, keeping every row."""
    return with_derived_features(
        clean_records(add_missing_subscriber_columns(raw_df)), rules
    )


def feature_columns(
    rows: DataFrame, exclude: Sequence[str] = NON_FEATURE_COLUMNS
) -> FeatureColumns:
    """Group the columns by data type in schema order, excluding keys and the label by default."""
    cols_by_type = FeatureColumns([], [], [])
    for field in rows.schema:
        if field.name in exclude:
            continue
        if isinstance(field.dataType, NumericType):
            cols_by_type.numeric.append(field.name)
        elif isinstance(field.dataType, StringType):
            cols_by_type.categorical.append(field.name)
        else:
            cols_by_type.unusable.append(field.name)
    return cols_by_type


def select_feature_columns(rows: DataFrame, settings: RunSettings) -> FeatureColumns:
    """Return the feature columns selected by the run settings, in schema order."""
    column_lists = (
        settings.feature_columns,
        settings.numeric_columns,
        settings.categorical_columns,
    )
    requested_cols = {
        column for column_list in column_lists for column in column_list or ()
    }
    if unknown_cols := {*requested_cols, *settings.ignored_columns} - set(rows.columns):
        raise ValueError(
            f"The settings name columns that do not exist: {', '.join(sorted(unknown_cols))}"
        )
    if reserved_cols := requested_cols & set(NON_FEATURE_COLUMNS):
        raise ValueError(
            f"Keys and the target cannot be features: {', '.join(sorted(reserved_cols))}"
        )
    allowed_cols = set(
        rows.columns if settings.feature_columns is None else settings.feature_columns
    )
    allowed_cols -= {*NON_FEATURE_COLUMNS, *settings.ignored_columns}
    explicitly_typed_cols = {
        *(settings.numeric_columns or ()),
        *(settings.categorical_columns or ()),
    }
    cols_by_type = feature_columns(
        rows,
        [
            column
            for column in rows.columns
            if column not in allowed_cols - explicitly_typed_cols
        ],
    )

    def resolve_columns(
        configured: Sequence[str] | None, inferred: Sequence[str]
    ) -> Sequence[str]:
        return (
            inferred
            if configured is None
            else [
                column
                for column in rows.columns
                if column in allowed_cols & set(configured)
            ]
        )

    numeric_cols = resolve_columns(settings.numeric_columns, cols_by_type.numeric)
    categorical_cols = resolve_columns(
        settings.categorical_columns, cols_by_type.categorical
    )
    if not numeric_cols and not categorical_cols:
        raise ValueError("The settings leave no column as a feature")
    return FeatureColumns(numeric_cols, categorical_cols, cols_by_type.unusable)

"""Expressions for churn score validation, predicted labels, risk levels and model ranking."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    nullif,
    struct,
    when,
)

from keepline.settings import (
    DECISION_THRESHOLD,
    HIGH_RISK_THRESHOLD,
    MEDIUM_RISK_THRESHOLD,
    MODEL_NAMES,
)


def is_probability(column: str) -> Column:
    """Check whether the value is in [0, 1]. Null and NaN do not pass."""
    return col(column).between(0.0, 1.0)


def is_binary(column: str) -> Column:
    """Check whether the value is 0 or 1."""
    return col(column).isin(0, 1)


def predict_label(probability: Column, threshold: float | None = None) -> Column:
    """Return 1.0 for predicted churn, else 0.0. An explicit threshold is inclusive; the default is exclusive."""
    return (
        probability > DECISION_THRESHOLD
        if threshold is None
        else probability >= threshold
    ).cast("double")


def risk_level(probability: Column, include_bounds: bool = True) -> Column:
    """Return 'High', 'Medium' or 'Low'. Bounds are inclusive for batch reports and exclusive for on-demand scoring."""

    def meets_threshold(threshold: float) -> Column:
        return probability >= threshold if include_bounds else probability > threshold

    return (
        when(meets_threshold(HIGH_RISK_THRESHOLD), "High")
        .when(meets_threshold(MEDIUM_RISK_THRESHOLD), "Medium")
        .when(probability.isNotNull(), "Low")
    )


def model_sort_key(metric: Column) -> Column:
    """Return a key that sorts the best model first: by descending metric, then `MODEL_NAMES` order, then name."""
    name = col("model_name")
    position = nullif(array_position(lit(list(MODEL_NAMES)), name), lit(0))
    return struct(
        (-metric).alias("shortfall"),
        coalesce(position, lit(len(MODEL_NAMES) + 1)).alias("place"),
        name,
    )

"""Logistic regression stored as a table of slot weights and evaluated with native column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from keepline.functions.metrics import safe_divide
from keepline.functions.scores import predict_label, risk_level
from keepline.operators.features import build_scoring_features
from keepline.operators.layout import add_codegen_barrier
from keepline.operators.slots import MAX_INLINE_SLOTS, SlotTable

INTERCEPT_SLOT = -1
_INTERCEPT_NAME = "(intercept)"


class StoredLogistic:
    """A logistic model built from rows of slot, source_column, category, divisor and weight. Slot -1 is the intercept."""

    def __init__(self, slots: DataFrame, inline: int = MAX_INLINE_SLOTS) -> None:
        is_intercept = col("slot") == INTERCEPT_SLOT
        derived_columns = {
            "source_column": when(is_intercept, _INTERCEPT_NAME).otherwise(
                col("source_column")
            ),
            "category": when(~is_intercept, col("category")),
            "unit_term": safe_divide(col("weight"), col("divisor")),
        }
        self._table = SlotTable(slots.withColumns(derived_columns), inline)
        self._numeric = dict(self._table.numeric)
        if _INTERCEPT_NAME not in self._numeric:
            raise ValueError(
                f"The stored logistic model has no intercept (slot {INTERCEPT_SLOT})"
            )
        self._intercept = self._numeric.pop(_INTERCEPT_NAME).weight

    def score(self, raw_df: DataFrame) -> DataFrame:
        """Clean batch or streaming customer data and add churn_probability, predicted_churn and risk_level."""
        features_df, terms = self._terms(raw_df)
        log_odds = sum(terms.values(), lit(self._intercept))
        probability = col("churn_probability")
        scored_df = features_df.select(
            *raw_df.columns, (1 / (1 + exp(-log_odds))).alias("churn_probability")
        )
        return scored_df.withColumns(
            {
                "predicted_churn": predict_label(probability),
                "risk_level": risk_level(probability),
            }
        )

    def top_contributions(
        self, raw_df: DataFrame, key_column: str = "row_id", top_n: int = 3
    ) -> DataFrame:
        """Return the `top_n` columns that raise each customer's log odds the most relative to the mean over `raw_df`."""
        df, terms = self._terms(raw_df)
        df = add_codegen_barrier(
            df.select(
                key_column, *(term.alias(column) for column, term in terms.items())
            )
        )
        means = df.agg(*map(_clamped_mean, terms)).first()
        candidates = [
            struct(
                ((mean or 0.0) - col(column)).alias("shortfall"),
                lit(column).alias("source_column"),
            )
            for column, mean in zip(terms, means)
        ]
        top_drivers = posexplode(
            F.slice(sort_array(array(*candidates)), 1, top_n)
        ).alias("index", "leading")
        return df.select(key_column, top_drivers).select(
            key_column,
            (col("index") + 1).alias("driver_rank"),
            "leading.source_column",
            (0.0 - col("leading.shortfall")).alias("contribution"),
        )

    def _terms(self, raw_df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Return the customer features and an expression for each source column's log-odds term."""
        features_df, categorical_terms = self._table.match(
            add_codegen_barrier(build_scoring_features(raw_df)),
            "unit_term",
            self._table.category_counts,
        )
        terms = {}
        for column, slot in self._numeric.items():
            value = coalesce(col(column).try_cast("double"), lit(0.0))
            terms[column] = (
                slot.weight * value / slot.divisor if slot.divisor else lit(0.0)
            )
        for column, term in categorical_terms.items():
            terms[column] = terms.get(column, 0.0) + coalesce(term, lit(0.0))
        return features_df, terms


def _clamped_mean(column: str) -> Column:
    """Return the mean clamped to the column's range, so a constant column contributes exactly 0, not rounding error."""
    return least(
        greatest(try_divide(F.sum(column), count("*")), F.min(column)), F.max(column)
    )

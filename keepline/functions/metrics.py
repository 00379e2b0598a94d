"""Classification and financial metrics as expressions over the confusion matrix counts tn, fp, fn and tp."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, sqrt, try_divide

from keepline.settings import DEFAULT_ECONOMICS, CampaignEconomics

# (label, prediction) for each cell of the confusion matrix.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


class ClassMetrics(NamedTuple):
    """Classification metrics for a single class."""

    support: Column
    predicted: Column
    precision: Column
    recall: Column
    f1: Column


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def cell_counts() -> list[Column]:
    """Return aggregates that count the four confusion matrix cells from the `label` and `prediction` columns."""
    return [
        count_if((col("label") == label) & (col("prediction") == prediction)).alias(
            cell
        )
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]


def class_metrics(label: int) -> ClassMetrics:
    """Return precision, recall and F1 for the churned (1) or retained (0) class."""
    true_pos, false_neg, false_pos = map(
        col, ("tp", "fn", "fp") if label else ("tn", "fp", "fn")
    )
    support = true_pos + false_neg
    predicted = true_pos + false_pos
    return ClassMetrics(
        support,
        predicted,
        safe_divide(true_pos, predicted),
        safe_divide(true_pos, support),
        safe_divide(2 * true_pos, support + predicted),
    )


def classification_metrics() -> dict[str, Column]:
    """Return accuracy, support-weighted metrics, sensitivity, specificity and the Matthews correlation coefficient."""
    # Cast to double because the product in the MCC denominator overflows 64 bits from about 100,000 rows.
    tn, fp, fn, tp = (col(cell).cast("double") for cell in CONFUSION_CELLS)
    retained = class_metrics(0)
    churned = class_metrics(1)
    total = retained.support + churned.support

    def weighted_average(retained_metric: Column, churned_metric: Column) -> Column:
        return safe_divide(
            retained_metric * retained.support + churned_metric * churned.support, total
        )

    return {
        "accuracy": safe_divide(tn + tp, total),
        "weighted_precision": weighted_average(retained.precision, churned.precision),
        "weighted_recall": safe_divide(tn + tp, total),
        "weighted_f1": weighted_average(retained.f1, churned.f1),
        "sensitivity": churned.recall,
        "specificity": retained.recall,
        "mcc": safe_divide(
            tp * tn - fp * fn, sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
        ),
    }


def campaign_metrics(
    economics: CampaignEconomics = DEFAULT_ECONOMICS,
) -> dict[str, Column]:
    """Return ROI metrics for contacting every predicted churner. False negative losses are reported but not deducted."""
    revenue_saved = col("tp") * float(economics.customer_value * economics.success_rate)
    cost = (col("tp") + col("fp")) * float(economics.contact_cost)
    return {
        "revenue_saved": revenue_saved,
        "campaign_cost": cost,
        "revenue_lost": col("fn") * float(economics.customer_value),
        "net_benefit": revenue_saved - cost,
        "roi_percentage": safe_divide(100 * (revenue_saved - cost), cost),
    }

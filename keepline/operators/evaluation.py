"""Model evaluation: classification metrics, calibration, campaign returns and model comparison.

The input has `label`, `score` and `prediction` columns. All models are evaluated in the same pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    min_by,
    nullif,
    rint,
    row_number,
    sequence,
    struct,
    try_element_at,
    when,
)

from keepline.functions.metrics import (
    CONFUSION_CELLS,
    campaign_metrics,
    cell_counts,
    class_metrics,
    classification_metrics,
)
from keepline.functions.scores import is_binary, is_probability, model_sort_key
from keepline.operators.curves import BY_MODEL, compute_curve_points, summarize_points
from keepline.settings import DEFAULT_ECONOMICS, CampaignEconomics
from keepline.sources.scratch import materialize

QUALITY_METRICS = (
    "accuracy",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
    "sensitivity",
    "specificity",
    "mcc",
)
FINANCIAL_METRICS = (
    "revenue_saved",
    "campaign_cost",
    "revenue_lost",
    "net_benefit",
    "roi_percentage",
)
ALL_METRICS = (
    *CONFUSION_CELLS,
    *QUALITY_METRICS,
    "auc_roc",
    "auc_pr",
    *FINANCIAL_METRICS,
)
HEADLINE_METRICS = (
    "accuracy",
    "weighted_f1",
    "auc_roc",
    "auc_pr",
    "mcc",
    "roi_percentage",
)

# Clip probabilities so that a fully confident wrong prediction does not produce infinite log loss.
_LOG_LOSS_EPSILON = 1e-15


def filter_valid_scores(scored_df: DataFrame) -> DataFrame:
    """Keep rows with a binary label, a binary prediction and a score that is a valid probability."""
    return scored_df.where(
        is_binary("label") & is_binary("prediction") & is_probability("score")
    )


def compute_confusion_counts(
    scored_df: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Count tn, fp, fn and tp per group."""
    return scored_df.groupBy(*group_cols).agg(*cell_counts())


def build_classification_report(
    scored_df: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return precision, recall and F1, with one row per group and class."""
    field_names = (
        "class_label",
        "support",
        "predicted_count",
        "class_precision",
        "class_recall",
        "class_f1",
    )

    def build_class_row(label: int) -> Column:
        return struct(
            *(
                value.alias(name)
                for name, value in zip(field_names, (lit(label), *class_metrics(label)))
            )
        )

    return compute_confusion_counts(scored_df, group_cols).select(
        *group_cols, inline(array(build_class_row(0), build_class_row(1)))
    )


def compute_campaign_returns(
    scored_df: DataFrame,
    group_cols: Sequence[str] = BY_MODEL,
    economics: CampaignEconomics = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Compute the cost and savings of contacting every predicted churner."""
    return (
        compute_confusion_counts(scored_df, group_cols)
        .select(*group_cols, "tp", "fp", "fn")
        .withColumns(campaign_metrics(economics))
    )


def compute_returns_by_threshold(
    scored_df: DataFrame,
    group_cols: Sequence[str] = BY_MODEL,
    economics: CampaignEconomics = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Compute campaign returns at each whole-percent threshold. `is_best` flags the highest that maximizes net benefit.

    Each row is counted once, at the highest threshold it meets. The 101 counts are then accumulated in descending order.
    """
    score = col("score")
    threshold_pct = col("threshold_pct")
    # In floating point, 100 * 0.29 is just below 29, so round first and then compare with the threshold itself.
    nearest_pct = rint(score * 100).cast("int")
    floor_pct = nearest_pct - (score < nearest_pct / 100).cast("int")
    counts_df = (
        scored_df.groupBy(*group_cols, floor_pct.alias("threshold_pct"))
        .agg(
            array(count_if(col("label") == 0), count_if(col("label") == 1)).alias(
                "per_label"
            )
        )
        .groupBy(*group_cols)
        .agg(
            map_from_entries(collect_list(struct("threshold_pct", "per_label"))).alias(
                "counts"
            )
        )
        .withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
    )
    negatives, positives = (
        coalesce(try_element_at("counts", threshold_pct)[label], lit(0))
        for label in (0, 1)
    )
    group_window = Window.partitionBy(*group_cols)
    desc_window = group_window.orderBy(threshold_pct.desc())
    return (
        counts_df.select(
            *group_cols,
            threshold_pct,
            F.sum(positives).over(desc_window).alias("tp"),
            F.sum(negatives).over(desc_window).alias("fp"),
            (
                F.sum(positives).over(group_window) - F.sum(positives).over(desc_window)
            ).alias("fn"),
        )
        .withColumns(campaign_metrics(economics))
        .withColumn(
            "is_best",
            row_number().over(
                group_window.orderBy(col("net_benefit").desc(), threshold_pct.desc())
            )
            == 1,
        )
    )


def calibration(
    scored_df: DataFrame, group_cols: Sequence[str] = BY_MODEL, num_bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed churn rate in equal-width score bins."""
    return scored_df.groupBy(*group_cols, _score_bin(num_bins)).agg(
        count("*").alias("row_count"),
        avg("score").alias("mean_score"),
        avg("label").alias("churn_rate"),
    )


def compute_calibration_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = BY_MODEL, num_bins: int = 10
) -> DataFrame:
    """Compute the Brier score, log loss, bias and expected calibration error over the `calibration` bins.

    `bias` is positive when a model overpredicts churn, as models trained with class weights do.
    """
    error = col("score") - col("label")
    true_class_prob = when(col("label") == 1, col("score")).otherwise(1 - col("score"))
    log_loss = -log(greatest(true_class_prob, lit(_LOG_LOSS_EPSILON)))
    bins_df = scored_df.groupBy(*group_cols, _score_bin(num_bins)).agg(
        count("*").alias("rows"),
        F.sum(error).alias("gap"),
        F.sum(error * error).alias("squared_gap"),
        F.sum(log_loss).alias("surprise"),
    )
    bin_sums = {
        "brier_score": "squared_gap",
        "log_loss": "surprise",
        "bias": "gap",
        "calibration_error": F.abs("gap"),
    }
    mean_exprs = [
        (F.sum(bin_sum) / F.sum("rows")).alias(name)
        for name, bin_sum in bin_sums.items()
    ]
    return bins_df.groupBy(*group_cols).agg(
        F.sum("rows").alias("row_count"), *mean_exprs
    )


def _score_bin(num_bins: int) -> Column:
    return (
        least(floor(col("score") * num_bins), lit(num_bins - 1))
        .cast("int")
        .alias("bin_no")
    )


def compute_all_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str] = BY_MODEL,
    economics: CampaignEconomics = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Compute class counts and `ALL_METRICS` per group in one pass over the scored rows."""
    summary_df = summarize_points(
        compute_curve_points(scored_df, group_cols), group_cols
    )
    return summary_df.withColumns(
        {**classification_metrics(), **campaign_metrics(economics)}
    )


def build_model_comparison(
    scored_df: DataFrame, economics: CampaignEconomics = DEFAULT_ECONOMICS
) -> DataFrame:
    """Return the headline metrics per model, flagging the best model by weighted F1 and by AUC."""
    metrics_df = materialize(
        compute_all_metrics(scored_df, economics=economics).select(
            "model_name", *HEADLINE_METRICS
        )
    )

    def is_best(metric: Column) -> Column:
        best_model_df = metrics_df.where(metric.isNotNull()).select(
            min_by("model_name", model_sort_key(metric))
        )
        return col("model_name").eqNullSafe(best_model_df.scalar())

    nonzero_f1 = nullif(col("weighted_f1"), lit(0.0))
    return metrics_df.withColumns(
        {"best_by_f1": is_best(nonzero_f1), "best_by_auc": is_best(col("auc_roc"))}
    )


def unpivot_metrics(
    metrics_df: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Unpivot the output of `compute_all_metrics` to one row per metric, rounded to six decimal places."""
    rounded_df = metrics_df.select(
        *group_cols,
        *(F.round(col(name).cast("double"), 6).alias(name) for name in ALL_METRICS),
    )
    return rounded_df.unpivot(
        list(group_cols), list(ALL_METRICS), "metric_name", "metric_value"
    )

"""Model evaluation queries on holdout scores, and churn analysis by customer segment."""

from pyspark.sql import DataFrame, SparkSession

from keepline.functions.metrics import classification_metrics
from keepline.jobs.evaluate import export_metrics
from keepline.operators import curves, evaluation, segments
from keepline.operators.splitting import get_labelled_rows
from keepline.plans.inputs import load_cleaned_columns, load_holdout_scores
from keepline.schema import TARGET_COLUMN
from keepline.sources.scratch import new_scratch_path
from keepline.sources.tables import read_table


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, weighted precision, recall and F1, and Matthews correlation."""
    return evaluation.compute_confusion_counts(
        load_holdout_scores(spark, data_dir)
    ).withColumns(classification_metrics())


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for churners and non-churners, whose differences weighted averages hide."""
    return evaluation.build_classification_report(load_holdout_scores(spark, data_dir))


def curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact areas under the ROC and precision-recall curves."""
    return curves.compute_exact_auc(load_holdout_scores(spark, data_dir))


def curve_areas_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and PR AUC to within 0.005 without sorting the scores."""
    return curves.compute_approximate_auc(load_holdout_scores(spark, data_dir))


def auc_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC and 95% confidence interval, to help tell real differences from sampling noise."""
    return curves.compute_auc_confidence_intervals(
        curves.compute_curve_points(load_holdout_scores(spark, data_dir))
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each model's ROC curve."""
    return curves.compute_roc_curve(
        curves.compute_curve_points(load_holdout_scores(spark, data_dir))
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each model's precision-recall curve."""
    return curves.compute_pr_curve(
        curves.compute_curve_points(load_holdout_scores(spark, data_dir))
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximizes each model's churn-class F1, with the F1 at 0.5 for comparison."""
    return curves.find_best_f1_thresholds(
        curves.compute_curve_points(load_holdout_scores(spark, data_dir))
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with the observed churn rate in ten score bins per model."""
    return evaluation.calibration(load_holdout_scores(spark, data_dir))


def calibration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Brier score, log loss, bias and calibration error to check if a model's scores work as probabilities."""
    return evaluation.compute_calibration_metrics(load_holdout_scores(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models on six key metrics and flag the best by F1 and by AUC."""
    return evaluation.build_model_comparison(load_holdout_scores(spark, data_dir))


def export_evaluation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all 18 metrics for each model to JSON and return them in long format."""
    return export_metrics(
        load_holdout_scores(spark, data_dir), new_scratch_path(spark, "metrics")
    )


def campaign_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost and ROI of a retention campaign that contacts every predicted churner."""
    return evaluation.compute_campaign_returns(load_holdout_scores(spark, data_dir))


def roi_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's campaign ROI at every threshold from 0 to 100% and flag the most profitable one."""
    return evaluation.compute_returns_by_threshold(load_holdout_scores(spark, data_dir))


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative churners reached, lift and net benefit by descending risk decile, for campaign sizing."""
    return curves.compute_cumulative_gains(
        curves.compute_curve_points(load_holdout_scores(spark, data_dir))
    )


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and lift by contract, tenure group, high-value flag, internet service and payment method."""
    return segments.compute_churn_by_segment(
        get_labelled_rows(
            load_cleaned_columns(
                spark, data_dir, TARGET_COLUMN, *segments.SEGMENT_COLUMNS
            )
        )
    )


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a survival curve per contract type: the share of customers retained after each month of tenure."""
    return segments.compute_survival_curves(
        get_labelled_rows(
            load_cleaned_columns(spark, data_dir, TARGET_COLUMN, "contract", "tenure")
        ),
        "contract",
    )


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, AUC and net benefit per contract type."""
    return segments.evaluate_by_segment(
        load_holdout_scores(spark, data_dir),
        read_table(spark, data_dir, "subscribers"),
        "contract",
    )

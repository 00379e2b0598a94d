"""Ranking metrics: ROC and precision-recall curves, AUC and threshold selection.

The input has `label`, `score` and `prediction` columns. Rows are first counted per distinct score, and the
counts are accumulated with distributed running totals, so the results are exact at any scale.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from keepline.functions.metrics import (
    CONFUSION_CELLS,
    campaign_metrics,
    cell_counts,
    safe_divide,
)
from keepline.operators.joins import join_lookup
from keepline.operators.ordering import add_running_totals
from keepline.settings import DECISION_THRESHOLD, DEFAULT_ECONOMICS, CampaignEconomics
from keepline.sources.scratch import materialize

BY_MODEL = ("model_name",)
AREA_TOLERANCE = 0.005

_BINS_PER_LOGIT = 256
_MAX_LOGIT = 40.0


def compute_curve_points(
    scored_df: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return one row per group and distinct score, with class counts at that score and cumulative counts at or above it."""
    counts_df = (
        scored_df.groupBy(*group_cols, "score")
        .agg(*cell_counts())
        .withColumns(
            {"leavers": col("tp") + col("fn"), "stayers": col("tn") + col("fp")}
        )
    )
    sum_exprs = {"points": lit(1), "leavers": col("leavers"), "stayers": col("stayers")}
    return add_running_totals(counts_df, group_cols, [col("score").desc()], sum_exprs)


def _auc_aggregates() -> list[Column]:
    """Return aggregates over curve points for the class counts and the trapezoidal ROC and PR AUC.

    The previous point is derived by subtracting the current point's own counts, so no lag is needed.
    """
    positives = col("leavers")
    negatives = col("stayers")
    tp = col("leavers_so_far")
    predicted_pos = col("leavers_so_far") + col("stayers_so_far")
    precision = tp / predicted_pos
    previous_precision = coalesce(
        try_divide(tp - positives, predicted_pos - positives - negatives), precision
    )
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return [
        F.sum(positives).alias("positives"),
        F.sum(negatives).alias("negatives"),
        try_divide(F.sum(negatives * (tp - positives / 2)), pair_count).alias(
            "auc_roc"
        ),
        try_divide(
            F.sum(positives * (precision + previous_precision) / 2), F.sum(positives)
        ).alias("auc_pr"),
    ]


def summarize_points(
    points_df: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Aggregate curve points per group into positives, negatives, auc_roc, auc_pr and the confusion matrix counts."""
    return points_df.groupBy(*group_cols).agg(
        *_auc_aggregates(), *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS)
    )


def compute_exact_auc(
    scored_df: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute the exact ROC and PR AUC. Each is null if a class it requires is missing."""
    return summarize_points(
        compute_curve_points(scored_df, group_cols), group_cols
    ).drop(*CONFUSION_CELLS)


def compute_approximate_auc(
    scored_df: DataFrame,
    group_cols: Sequence[str] = BY_MODEL,
    tolerance: float = AREA_TOLERANCE,
) -> DataFrame:
    """Estimate ROC and PR AUC to within `tolerance`, in one pass that shuffles only a bounded-size histogram.

    Bins have equal width in log odds, so they are narrow near 0 and 1. The histogram also bounds the error from
    the unknown row order within each bin; groups whose bound exceeds the tolerance fall back to the exact AUC.
    """
    score = col("score")
    log_odds = coalesce(log(score) - log1p(-score), signum(score - 0.5) * _MAX_LOGIT)
    score_bin = floor(greatest(log_odds, lit(-_MAX_LOGIT)) * _BINS_PER_LOGIT)
    desc_window = Window.partitionBy(*group_cols).orderBy(col("bin").desc())
    histogram_df = (
        scored_df.groupBy(*group_cols, score_bin.alias("bin"))
        .agg(
            count_if(col("label") == 1).alias("leavers"),
            count_if(col("label") == 0).alias("stayers"),
            (F.min(score) < F.max(score)).alias("is_mixed"),
        )
        .withColumns(
            {
                f"{name}_so_far": F.sum(name).over(desc_window)
                for name in ("leavers", "stayers")
            }
        )
    )
    estimates_df = materialize(
        histogram_df.groupBy(*group_cols).agg(
            *_auc_aggregates(), (_auc_error_bound() <= tolerance).alias("is_close")
        )
    )
    within_tolerance_df = estimates_df.where("is_close").drop("is_close")
    fallback_groups_df = estimates_df.where(~col("is_close")).select(*group_cols)
    if fallback_groups_df.isEmpty():
        return within_tolerance_df
    return within_tolerance_df.unionByName(
        compute_exact_auc(
            join_lookup(scored_df, fallback_groups_df, group_cols, "left_semi"),
            group_cols,
        )
    )


def _auc_error_bound() -> Column:
    """Return an aggregate over bins that bounds the error of both the binned ROC AUC and the binned PR AUC."""
    positives = col("leavers").cast("double")
    negatives = col("stayers").cast("double")
    tp = col("leavers_so_far")
    predicted_pos = col("leavers_so_far") + col("stayers_so_far")
    max_precision = coalesce(try_divide(tp, predicted_pos - negatives), lit(0.0))
    min_precision = coalesce(
        try_divide(tp - positives, predicted_pos - positives), lit(1.0)
    )
    unordered_positives = when(col("is_mixed"), positives).otherwise(0.0)
    return greatest(
        safe_divide(
            F.sum(unordered_positives * negatives) / 2,
            F.sum(positives) * F.sum(negatives),
        ),
        safe_divide(
            F.sum(unordered_positives * (max_precision - min_precision)),
            F.sum(positives),
        ),
    )


def compute_roc_curve(
    points_df: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Build the ROC curve from the output of `compute_curve_points`, with the origin as point 0."""

    def make_point(
        point_no: Column, threshold: Column, fpr: Column, tpr: Column
    ) -> Column:
        return struct(
            point_no.alias("point_no"),
            threshold.alias("threshold"),
            fpr.alias("fpr"),
            tpr.alias("tpr"),
        )

    origin = make_point(
        lit(0).cast("bigint"), lit(None).cast("double"), lit(0.0), lit(0.0)
    )
    point = make_point(
        col("points_so_far"),
        col("score"),
        _predicted_positive_rate("stayers"),
        _predicted_positive_rate("leavers"),
    )
    with_origin = when(col("points_so_far") == 1, array(origin, point)).otherwise(
        array(point)
    )
    return points_df.select(*group_cols, inline(with_origin))


def compute_pr_curve(
    points_df: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Build the precision-recall curve from the output of `compute_curve_points`."""
    predicted_pos = col("leavers_so_far") + col("stayers_so_far")
    return points_df.select(
        *group_cols,
        col("points_so_far").alias("point_no"),
        col("score").alias("threshold"),
        predicted_pos.alias("flagged_count"),
        (col("leavers_so_far") / predicted_pos).alias("precision_value"),
        _predicted_positive_rate("leavers").alias("recall_value"),
    )


def _predicted_positive_rate(class_col: str) -> Column:
    return safe_divide(col(f"{class_col}_so_far"), col(f"{class_col}_total"))


def find_best_f1_thresholds(
    points_df: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return the highest threshold that maximizes F1 for churners, along with the F1 at the default threshold."""

    def f1(
        true_positives: Column, false_positives: Column, actual_positives: Column
    ) -> Column:
        return safe_divide(
            2 * true_positives, true_positives + false_positives + actual_positives
        )

    def count_flagged_at_default(class_col: str) -> Column:
        return F.sum(
            when(col("score") >= DECISION_THRESHOLD, col(class_col)).otherwise(0)
        )

    tp = col("leavers_so_far")
    fp = col("stayers_so_far")
    positives = col("leavers_total")
    candidate = struct(
        f1(tp, fp, positives).alias("f1"),
        col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        (positives - tp).alias("fn"),
    )
    default_f1 = f1(
        count_flagged_at_default("leavers"),
        count_flagged_at_default("stayers"),
        F.sum("leavers"),
    )
    return (
        points_df.groupBy(*group_cols)
        .agg(F.max(candidate).alias("best"), default_f1.alias("default_f1"))
        .select(
            *group_cols,
            "best.threshold",
            "best.tp",
            "best.fp",
            "best.fn",
            "best.f1",
            "default_f1",
        )
    )


def compute_auc_confidence_intervals(
    points_df: DataFrame, group_cols: Sequence[str] = BY_MODEL, confidence: float = 0.95
) -> DataFrame:
    """Compute ROC AUC with its standard error and confidence interval (DeLong et al., 1988).

    The standard error comes from the within-class variance of the placement values: for each row, the fraction
    of the other class that scores higher. It is null unless both classes have at least two rows.
    """

    def fraction_above(class_col: str) -> Column:
        return try_divide(
            col(f"{class_col}_so_far") - col(class_col) / 2, col(f"{class_col}_total")
        )

    def weighted_mean(class_col: str, value: Column) -> Column:
        return try_divide(F.sum(col(class_col) * value), F.sum(class_col))

    def variance_of_mean(class_col: str, value: Column) -> Column:
        population_variance = F.abs(
            weighted_mean(class_col, value * value)
            - weighted_mean(class_col, value) ** 2
        )
        return try_divide(population_variance, F.sum(class_col) - 1)

    variance = variance_of_mean(
        "leavers", fraction_above("stayers")
    ) + variance_of_mean("stayers", fraction_above("leavers"))
    auc_df = points_df.groupBy(*group_cols).agg(
        weighted_mean("stayers", fraction_above("leavers")).alias("auc_roc"),
        sqrt(variance).alias("std_error"),
    )
    auc = col("auc_roc")
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * col("std_error")
    bounds = {
        "auc_low": greatest(auc - margin, lit(0.0)),
        "auc_high": least(auc + margin, lit(1.0)),
    }
    return auc_df.withColumns(
        {name: when(margin.isNotNull(), bound) for name, bound in bounds.items()}
    )


def compute_cumulative_gains(
    points_df: DataFrame,
    group_cols: Sequence[str] = BY_MODEL,
    economics: CampaignEconomics = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Compute the cumulative gain, lift and net benefit of contacting customers by decile, highest risk first.

    Scores tied at a decile boundary are counted pro rata, which is the expected result of random tie-breaking.
    """
    tied_count = col("leavers") + col("stayers")
    count_above = col("leavers_so_far") + col("stayers_so_far") - tied_count
    total_count = col("leavers_total") + col("stayers_total")

    def count_through_decile(decile: int) -> Column:
        fraction = least(
            greatest((total_count * decile / 10 - count_above) / tied_count, lit(0.0)),
            lit(1.0),
        )
        tp, fp = (
            F.sum(fraction * col(class_col)) for class_col in ("leavers", "stayers")
        )
        return struct(lit(decile).alias("decile"), tp.alias("tp"), fp.alias("fp"))

    gain = try_divide("tp", "positives")
    return (
        points_df.groupBy(*group_cols)
        .agg(
            F.sum("leavers").alias("positives"),
            array(*map(count_through_decile, range(1, 11))).alias("cuts"),
        )
        .select(*group_cols, "positives", inline("cuts"))
        .select(
            *group_cols,
            "decile",
            (col("tp") + col("fp")).alias("contacted"),
            col("tp").alias("leavers_reached"),
            gain.alias("gain"),
            (10 * gain / col("decile")).alias("lift"),
            campaign_metrics(economics)["net_benefit"].alias("net_benefit"),
        )
    )

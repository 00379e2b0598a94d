"""Monitor the performance of deployed models against reported outcomes.

Predictions are aggregated to a few rows per case (customer and month) before they are joined to outcomes,
so the join has no hot key regardless of how often one account is scored.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lag,
    lit,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from keepline.functions.scores import is_binary, is_probability
from keepline.functions.times import truncate_to_month
from keepline.operators.joins import join_lookup
from keepline.operators.outcomes import (
    CASE_KEY,
    resolve_case_outcomes,
    filter_valid_reports,
)
from keepline.operators.profiling import QUANTILE_ACCURACY
from keepline.operators.risk import latest_prediction
from keepline.schema import ID_COLUMN
from keepline.settings import MAX_ACCURACY_DROP

# 2**14 registers give a standard error of 0.8 % for distinct counts.
_SKETCH_BITS = 14


def filter_valid_predictions(log_df: DataFrame) -> DataFrame:
    """Keep binary predictions that have a customer ID, and add score_month. Duplicates are not removed."""
    return log_df.where(
        col(ID_COLUMN).isNotNull() & is_binary("prediction")
    ).withColumn("score_month", truncate_to_month("scored_at"))


def add_model_name(df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Add the model_name of each row's run, defaulting to 'unknown' for unregistered runs."""
    return join_lookup(df, runs_df.select("run_id", "model_name"), ["run_id"]).fillna(
        {"model_name": "unknown"}
    )


def count_predictions_by_case(distinct_predictions_df: DataFrame) -> DataFrame:
    """Count positive (`said_leaves`) and negative (`said_stays`) predictions per case and run."""
    return distinct_predictions_df.groupBy(*CASE_KEY, "run_id").agg(
        count_if(col("prediction") == 1).alias("said_leaves"),
        count_if(col("prediction") == 0).alias("said_stays"),
    )


def correct_prediction_count() -> Column:
    """Return the number of predictions that match `actual` in a row of per-case counts."""
    return when(col("actual") == 1, col("said_leaves")).otherwise(col("said_stays"))


def compute_run_results(log_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Count the predictions that have an outcome, and how many were correct, per run and month."""
    counts_df = count_predictions_by_case(
        filter_valid_predictions(log_df)
        .select("prediction_id", *CASE_KEY, "run_id", "prediction")
        .distinct()
    )
    return (
        counts_df.join(resolve_case_outcomes(reports_df), list(CASE_KEY))
        .groupBy("run_id", "score_month")
        .agg(
            F.sum(col("said_leaves") + col("said_stays")).alias("num_predictions"),
            F.sum(correct_prediction_count()).alias("correct_count"),
        )
    )


def compute_monthly_accuracy(
    log_df: DataFrame,
    reports_df: DataFrame,
    runs_df: DataFrame,
    max_drop: float = MAX_ACCURACY_DROP,
) -> DataFrame:
    """Compute accuracy per model and month, with an alert where it fell by more than `max_drop`."""
    monthly_df = (
        add_model_name(compute_run_results(log_df, reports_df), runs_df)
        .groupBy("model_name", "score_month")
        .agg(
            F.sum("num_predictions").alias("num_predictions"),
            F.sum("correct_count").alias("correct_count"),
        )
    )
    model_window = Window.partitionBy("model_name").orderBy("score_month")
    # Cross-multiply in exact decimals: in floating point, 0.80 - 0.75 is greater than 0.05.
    correct, total = (
        col(name).cast("decimal(16,0)") for name in ("correct_count", "num_predictions")
    )
    prev_correct = lag(correct).over(model_window)
    prev_total = lag(total).over(model_window)
    threshold = Fraction(str(max_drop))
    exceeds_max_drop = (
        prev_correct * total - correct * prev_total
    ) * threshold.denominator > total * prev_total * threshold.numerator
    accuracy = col("correct_count") / col("num_predictions")
    return monthly_df.select(
        "model_name",
        "score_month",
        "num_predictions",
        accuracy.alias("accuracy"),
        lag(accuracy).over(model_window).alias("previous_accuracy"),
        coalesce(exceeds_max_drop, lit(False)).alias("alert"),
    )


def get_contact_outcomes(log_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Return scored cases with their outcome as `label`, and `prediction` 1 if any run flagged the customer."""
    case_predictions_df = (
        filter_valid_predictions(log_df)
        .groupBy(*CASE_KEY)
        .agg(F.max("prediction").alias("prediction"))
    )
    return case_predictions_df.join(
        resolve_case_outcomes(reports_df), list(CASE_KEY)
    ).withColumnRenamed("actual", "label")


def compute_outcome_coverage(log_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Count the customers per month who have only a prediction, only a reported outcome, or both."""
    scored_df = filter_valid_predictions(log_df).select(
        *CASE_KEY, lit(True).alias("is_score")
    )
    reported_df = filter_valid_reports(reports_df).select(
        ID_COLUMN, "outcome_month", lit(False)
    )
    was_scored = col("was_scored")
    was_reported = col("was_reported")
    return (
        scored_df.union(reported_df)
        .groupBy(*CASE_KEY)
        .agg(
            bool_or("is_score").alias("was_scored"),
            bool_or(~col("is_score")).alias("was_reported"),
        )
        .groupBy("score_month")
        .agg(
            count_if(was_scored & was_reported).alias("matched_count"),
            count_if(~was_reported).alias("scored_only_count"),
            count_if(~was_scored).alias("reported_only_count"),
            try_divide(count_if(was_scored & was_reported), count_if(was_scored)).alias(
                "coverage"
            ),
        )
    )


def compare_runs_pairwise(log_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Compare each pair of runs on the cases that both scored, using each run's latest prediction.

    Each case is reduced to an array with one correctness flag per run, regardless of how often it was scored.
    Identical arrays are aggregated first, so run pairs are generated per distinct array rather than per case.
    """
    result_patterns_df = (
        filter_valid_predictions(log_df)
        .where(col("run_id").isNotNull())
        .groupBy(*CASE_KEY, "run_id")
        .agg(latest_prediction("prediction")["prediction"].alias("prediction"))
        .join(resolve_case_outcomes(reports_df), list(CASE_KEY))
        .withColumn("right", col("prediction") == col("actual"))
        .groupBy(*CASE_KEY)
        .agg(sort_array(collect_list(struct("run_id", "right"))).alias("verdicts"))
        .where(size("verdicts") > 1)
        .groupBy("verdicts")
        .agg(count("*").alias("cases"))
    )
    remaining_runs = F.slice("verdicts", col("place") + 2, size("verdicts"))
    a_correct = col("a.right")
    b_correct = col("b.right")

    def count_cases(condition: Column) -> Column:
        return F.sum(when(condition, col("cases")).otherwise(0))

    return (
        result_patterns_df.select("*", posexplode("verdicts").alias("place", "a"))
        .select("cases", "a", explode(remaining_runs).alias("b"))
        .groupBy(col("a.run_id").alias("run_a"), col("b.run_id").alias("run_b"))
        .agg(
            F.sum("cases").alias("shared_cases"),
            (count_cases(a_correct) / F.sum("cases")).alias("accuracy_a"),
            (count_cases(b_correct) / F.sum("cases")).alias("accuracy_b"),
            count_cases(a_correct & ~b_correct).alias("only_a_right"),
            count_cases(b_correct & ~a_correct).alias("only_b_right"),
        )
    )


def compute_score_distribution(log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Compute the exact prediction count, and approximate distinct customers and score quantiles, per model and month."""
    predictions_df = (
        log_df.where(is_probability("churn_probability"))
        .select(
            "prediction_id",
            "run_id",
            truncate_to_month("scored_at").alias("score_month"),
            when(col(ID_COLUMN).isNotNull(), xxhash64(ID_COLUMN)).alias("customer"),
            "churn_probability",
        )
        .distinct()
    )
    quantiles = percentile_approx(
        "churn_probability", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        add_model_name(predictions_df, runs_df)
        .groupBy("model_name", "score_month")
        .agg(
            count("*").alias("num_predictions"),
            hll_sketch_estimate(hll_sketch_agg("customer", _SKETCH_BITS)).alias(
                "approx_customers"
            ),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )

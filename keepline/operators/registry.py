"""Queries on the training run registry: the best model over time, and which models are due for retraining."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    extract,
    lead,
    least,
    lit,
    max_by,
    min_by,
    nanvl,
    sequence,
    struct,
)

from keepline.functions.scores import model_sort_key
from keepline.functions.times import (
    truncate_to_day,
    timestamp_literal,
    truncate_to_month,
)
from keepline.operators.joins import join_lookup
from keepline.operators.monitoring import compute_run_results
from keepline.operators.ordering import add_row_number
from keepline.settings import MAX_MODEL_AGE_DAYS, TARGET_ACCURACY
from keepline.sources.scratch import materialize


def check_retraining_due(
    runs: DataFrame,
    prediction_log: DataFrame,
    reports: DataFrame,
    checked_at: datetime,
    max_age_days: int = MAX_MODEL_AGE_DAYS,
    target_accuracy: float = TARGET_ACCURACY,
) -> DataFrame:
    """Return each model's latest run as of `checked_at`, and whether its age or live accuracy requires retraining."""
    as_of = timestamp_literal(checked_at)
    latest_runs = materialize(
        runs.where(col("trained_at") <= as_of)
        .groupBy("model_name")
        .agg(F.max(struct("trained_at", "run_id")).alias("latest"))
        .select("model_name", "latest.*")
    )
    live_metrics = (
        _get_results_for_runs(latest_runs.select("run_id"), prediction_log, reports)
        .groupBy("run_id")
        .agg(
            F.sum("num_predictions").alias("num_predictions"),
            (F.sum("correct_count") / F.sum("num_predictions")).alias("live_accuracy"),
        )
    )
    age_days = extract(lit("DAY"), as_of - col("trained_at"))
    is_stale = age_days >= max_age_days
    is_below_target = coalesce(col("live_accuracy") < target_accuracy, lit(False))
    return latest_runs.join(live_metrics, "run_id", "left").select(
        "model_name",
        "run_id",
        age_days.alias("days_since_training"),
        coalesce("num_predictions", lit(0)).alias("num_predictions"),
        "live_accuracy",
        is_stale.alias("due_by_age"),
        is_below_target.alias("due_by_accuracy"),
        (is_stale | is_below_target).alias("is_due"),
    )


def _get_results_for_runs(
    run_ids: DataFrame, prediction_log: DataFrame, reports: DataFrame
) -> DataFrame:
    """Apply `compute_run_results` to a few recent runs. Run ID and month filters let both scans skip older data."""
    min_run_id, max_run_id = run_ids.agg(F.min("run_id"), F.max("run_id")).first()
    recent_predictions = prediction_log.where(
        col("run_id").between(lit(min_run_id), lit(max_run_id))
    )
    first_month = lit(
        recent_predictions.agg(F.min(truncate_to_month("scored_at"))).first()[0]
    )
    run_predictions = join_lookup(recent_predictions, run_ids, ["run_id"], "left_semi")
    return compute_run_results(
        run_predictions, reports.where(col("outcome_month") >= first_month)
    )


def compute_best_model_periods(runs: DataFrame) -> DataFrame:
    """Return the periods between training runs, each with the highest-AUC run among the models' latest at the time."""
    period_starts = materialize(
        add_row_number(runs.select("trained_at").distinct(), "period", ["trained_at"])
    )
    auc = coalesce(nanvl("auc", lit(0.0)), lit(0.0))
    next_run_period = lead("period").over(
        Window.partitionBy("model_name").orderBy("period")
    )
    best_runs = (
        runs.groupBy("model_name", "trained_at")
        .agg(F.max("run_id").alias("best_run_id"), max_by(auc, "run_id").alias("auc"))
        .join(period_starts, "trained_at")
        .withColumn(
            "last_period", coalesce(next_run_period - 1, lit(period_starts.count()))
        )
        .withColumn("period", explode(sequence("period", "last_period")))
        .groupBy("period")
        .agg(
            min_by(
                struct("best_run_id", "model_name", "auc"), model_sort_key(col("auc"))
            ).alias("best")
        )
    )
    period_ends = period_starts.select(
        (col("period") - 1).alias("period"), col("trained_at").alias("valid_to")
    )
    return (
        period_starts.join(period_ends, "period", "left")
        .join(best_runs, "period")
        .select(col("trained_at").alias("valid_from"), "valid_to", "best.*")
    )


def add_best_model_usage(periods: DataFrame, prediction_log: DataFrame) -> DataFrame:
    """Add each period's prediction count, and how many of those predictions came from its best run.

    Periods are exploded to one row per day they overlap, which turns the range join into an equi-join.
    The open-ended last period only has a row for its first day, so later predictions' join key is clamped to that day.
    """
    periods = materialize(periods)
    last_day = lit(periods.agg(F.max(truncate_to_day("valid_from"))).first()[0]).cast(
        "date"
    )
    days = sequence(
        truncate_to_day("valid_from"), coalesce(truncate_to_day("valid_to"), last_day)
    )
    periods_by_day = periods.select(
        "valid_from", "valid_to", "best_run_id", explode(days).alias("day")
    )
    join_day = least(truncate_to_day("scored_at"), last_day)
    predictions = prediction_log.select(
        "prediction_id", "run_id", "scored_at", join_day.alias("day")
    )
    scored_at = col("scored_at")
    usage = (
        join_lookup(predictions, periods_by_day, ["day"], "inner")
        .where(
            (scored_at >= col("valid_from"))
            & (col("valid_to").isNull() | (scored_at < col("valid_to")))
        )
        .select(
            "valid_from",
            "prediction_id",
            (col("run_id") == col("best_run_id")).alias("by_best"),
        )
        .distinct()
        .groupBy("valid_from")
        .agg(
            count("*").alias("num_predictions"),
            count_if("by_best").alias("by_best_count"),
        )
    )
    return periods.join(usage, "valid_from", "left").fillna(
        {"num_predictions": 0, "by_best_count": 0}
    )

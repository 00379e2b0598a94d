"""Tests for the accuracy monitoring and retraining jobs."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from keepline.jobs import monitor, retrain
from keepline.models.store import ModelStore
from keepline.operators.registry import check_retraining_due
from keepline.plans.monitoring import CHECK_TIME, retrain_when_due
from keepline.schema import TABLE_SCHEMAS
from keepline.settings import LOGISTIC, MODEL_NAMES
from keepline.sources.tables import read_table, small_table
from tests.support import FAST_RUN_SETTINGS

TRAINED_AT = datetime(2025, 1, 1)


def make_accuracy_history(spark, *monthly_correct_counts):
    """Build the prediction log, outcomes and registry for one run, given its correct predictions out of 20 per month."""
    predictions = [
        {
            "prediction_id": 100 * month + i,
            "customer_id": f"C{i}",
            "run_id": 1,
            "scored_at": datetime(2025, month, 9),
            "prediction": 1.0,
            "outcome_month": date(2025, month, 1),
            "actual": int(i < num_correct),
            "reported_at": datetime(2025, 12, 1),
        }
        for month, num_correct in enumerate(monthly_correct_counts, start=1)
        for i in range(20)
    ]
    run = {"run_id": 1, "model_name": LOGISTIC, "trained_at": TRAINED_AT}
    tables = {
        "prediction_log": predictions,
        "outcomes": predictions,
        "model_runs": [run],
    }
    return [
        small_table(spark, records, TABLE_SCHEMAS[table])
        for table, records in tables.items()
    ]


def test_alerts_once_and_only_when_accuracy_drops_more_than_five_points(
    spark, tmp_path
):
    def read_log_entries(name):
        return sorted(monitor.read_log(spark, tmp_path, name).collect())

    for _ in range(2):
        monthly_df = monitor.run(*make_accuracy_history(spark, 16, 15, 13), tmp_path)
    assert [row.alert for row in sorted(monthly_df.collect())] == [False, False, True]
    assert [
        entry.accuracy for entry in read_log_entries(monitor.METRICS_LOG_TABLE)
    ] == [0.8, 0.75, 0.65]

    monitor.run(*make_accuracy_history(spark, 16, 15, 12), tmp_path)
    assert [
        entry.accuracy for entry in read_log_entries(monitor.METRICS_LOG_TABLE)
    ] == [0.8, 0.75, 0.6, 0.65]
    assert [alert.message for alert in read_log_entries(monitor.ALERTS_TABLE)] == [
        "Accuracy of logistic_regression fell from 75.00% to 65.00% in the month from 2025-03-01"
    ]


@pytest.mark.parametrize(
    ("age", "right", "due"),
    [
        (timedelta(days=30, microseconds=-1), 16, (False, False)),
        (timedelta(days=30), 15, (True, True)),
    ],
)
def test_retraining_is_due_at_thirty_days_or_below_eighty_percent_accuracy(
    spark, age, right, due
):
    predictions_df, outcomes_df, runs_df = make_accuracy_history(spark, right)
    (status,) = check_retraining_due(
        runs_df, predictions_df, outcomes_df, TRAINED_AT + age
    ).collect()
    assert (status.due_by_age, status.due_by_accuracy) == due


def test_new_runs_are_appended_to_registry(spark, odd_dir, small_ensembles):
    registry = retrain_when_due(spark, odd_dir).orderBy("run_id").collect()
    assert [(run.run_id, run.is_new) for run in registry] == [
        (run_id, run_id > 12) for run_id in range(1, 16)
    ]
    assert [(run.model_name, run.trained_at) for run in registry[12:]] == [
        (name, CHECK_TIME) for name in MODEL_NAMES
    ]


def test_run_is_registered_once_when_due_and_after_model_is_saved(
    spark, odd_dir, tmp_path, monkeypatch
):
    predictions_df, outcomes_df, runs_df = make_accuracy_history(spark, 20)
    subscribers_df = read_table(spark, odd_dir, "subscribers")
    store = ModelStore(spark, tmp_path / "models")

    def retrain_and_count_runs(days):
        check_time = TRAINED_AT + timedelta(days)
        settings = replace(FAST_RUN_SETTINGS, models=[LOGISTIC])
        return retrain.run(
            runs_df,
            predictions_df,
            outcomes_df,
            subscribers_df,
            tmp_path,
            store,
            check_time,
            settings,
        ).count()

    def raise_interrupted(*_):
        raise InterruptedError

    assert retrain_and_count_runs(days=29) == 1 and not store.has(LOGISTIC)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retrain, "small_table", raise_interrupted)
        retrain_and_count_runs(days=30)
    assert retrain.read_registry(runs_df, tmp_path).count() == 1

    model_dir_before_retry = store.load(LOGISTIC).folder
    assert (
        retrain_and_count_runs(days=30),
        retrain_and_count_runs(days=30),
        retrain_and_count_runs(days=31),
    ) == (2, 2, 2)
    assert store.load(LOGISTIC).folder == model_dir_before_retry

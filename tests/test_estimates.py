"""Tests that approximate queries stay within their stated error bounds of the exact results."""

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from keepline.functions.metrics import classification_metrics
from keepline.operators.curves import compute_approximate_auc
from keepline.operators.evaluation import compute_all_metrics
from keepline.plans.evaluation import curve_areas_approx
from keepline.plans.evaluation_sql import CURVE_AREAS
from keepline.plans.inputs import load_holdout_scores
from keepline.plans.inputs_sql import TOTAL_CHARGES_SQL, SCORES_CTE
from keepline.plans.monitoring import score_quantiles_approx
from keepline.plans.quality import median_charges_approx
from tests.support import run_sql


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_approx_quantile(estimate, values, quantile):
    ranks = 1 + np.flatnonzero(np.sort(values) == estimate)
    assert np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1


def test_approx_median_of_total_charges(spark, data_dir):
    amounts = [
        amount
        for (amount,) in run_sql(
            data_dir, f"SELECT {TOTAL_CHARGES_SQL} FROM subscribers"
        )
    ]
    valid_amounts = [amount for amount in amounts if amount is not None]
    (result,) = median_charges_approx(spark, data_dir).collect()
    assert result[:2] == (len(valid_amounts), len(amounts) - len(valid_amounts))
    if valid_amounts:
        assert_approx_quantile(result.approx_median, valid_amounts, 0.5)
    else:
        assert result.approx_median is None


def test_approx_auc_is_close_to_exact(spark, data_dir):
    actual = sorted(curve_areas_approx(spark, data_dir).collect())
    expected = sorted(run_sql(data_dir, CURVE_AREAS))
    assert [tuple(row) for row in actual] == [
        pytest.approx(row, abs=0.005) for row in expected
    ]


def test_scores_in_same_bin_are_ranked_exactly(spark):
    scored_df = spark.range(1000).selectExpr(
        "'m' AS model_name", "double(id >= 700) AS label", "0.3 + id / 1e12 AS score"
    )
    result = compute_approximate_auc(
        scored_df.selectExpr("*", "0D AS prediction")
    ).first()
    assert (result.auc_roc, result.auc_pr) == (1.0, 1.0)


def test_approx_score_quantiles_and_distinct_customers(spark, data_dir):
    exact_sql = f"""WITH {SCORES_CTE}
        SELECT coalesce(model_name, 'unknown'), score_month, count(DISTINCT customer_id), list(churn_probability)
        FROM scores LEFT JOIN model_runs USING (run_id) GROUP BY 1, 2"""
    actual = sorted(score_quantiles_approx(spark, data_dir).collect())
    for row, (name, month, customer_count, scores) in zip(
        actual, sorted(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert row[:3] == (name, month, len(scores))
        assert row.approx_customers == pytest.approx(customer_count, rel=0.05, abs=2)
        for quantile, estimate in zip((0.5, 0.9, 0.99), (row.p50, row.p90, row.p99)):
            assert_approx_quantile(estimate, scores, quantile)


def test_metrics_match_spark_ml_evaluators(spark, tiny_dir):
    scored_df = load_holdout_scores(spark, tiny_dir).where(
        "model_name = 'random_forest'"
    )
    metrics = compute_all_metrics(scored_df).first()
    for column, spark_metric in {
        "auc_roc": "areaUnderROC",
        "auc_pr": "areaUnderPR",
    }.items():
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", metricName=spark_metric, numBins=0
        )
        assert metrics[column] == pytest.approx(evaluator.evaluate(scored_df))
    for column, spark_metric in {
        "weighted_f1": "f1",
        "weighted_precision": "weightedPrecision",
    }.items():
        assert metrics[column] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=spark_metric).evaluate(
                scored_df
            )
        )


def test_metrics_do_not_overflow_for_trillions_of_rows(spark):
    confusion_counts = [(6, 1, 1, 2), tuple(count * 10**12 for count in (6, 1, 1, 2))]
    counts_df = spark.createDataFrame(
        confusion_counts, "tn bigint, fp bigint, fn bigint, tp bigint"
    )
    small_metrics, large_metrics = counts_df.select(
        *classification_metrics().values()
    ).collect()
    assert tuple(large_metrics) == pytest.approx(tuple(small_metrics))

"""Test queries against hand-calculated results on small synthetic datasets."""

import hashlib
import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.types import StructType
from keepline.plans.catalog import QUERIES
from keepline.schema import TABLE_SCHEMAS
from keepline.sources.tables import read_table
from tests.support import assert_same_rows, write_tables

JAN = date(2025, 1, 1)
FEB = date(2025, 2, 1)
APR = date(2025, 4, 1)
# Two churners scored 0.9 and 0.4, and three non-churners scored 0.6, 0.4 and 0.1.
SCORES = [
    ("c", "m", label, score, 0.0)
    for label, score in ((1, 0.9), (0, 0.6), (1, 0.4), (0, 0.4), (0, 0.1))
]


def at(month, day=1):
    return datetime(2025, month, day, 12)


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on tables whose rows are dicts or tuples in schema order."""

    def run_query(query_name, *columns, **tables):
        for table, rows in tables.items():
            column_names = StructType.fromDDL(TABLE_SCHEMAS[table]).names
            tables[table] = [
                row if isinstance(row, dict) else dict(zip(column_names, row))
                for row in rows
            ]
        return (
            QUERIES[query_name](spark, write_tables(tmp_path, tables))
            .select(*columns or "*")
            .collect()
        )

    return run_query


def test_best_f1_threshold_breaks_ties_by_highest_threshold(result):
    # F1 is 2/3 at a threshold of 0.9 and 4/6 at a threshold of 0.4.
    assert_same_rows(
        result("best_f1_threshold", holdout_scores=SCORES),
        [("m", 0.9, 1, 0, 1, 2 / 3, 0.5)],
    )


def test_roi_breaks_net_benefit_ties_by_highest_threshold(result):
    rows = sorted(
        result(
            "roi_by_threshold",
            "threshold_pct",
            "net_benefit",
            "is_best",
            holdout_scores=SCORES,
        )
    )
    assert [row.net_benefit for row in rows] == [100] * 11 + [200] * 30 + [100] * 20 + [
        200
    ] * 30 + [0] * 10
    assert [row.threshold_pct for row in rows if row.is_best] == [90]


def test_auc_standard_error_uses_placement_values_of_both_classes(result):
    # DeLong placement values: 1 and 1/2 for churners (variance 1/8); 1/2, 3/4 and 1 for non-churners (variance 1/16).
    std_error = math.sqrt(1 / 8 / 2 + 1 / 16 / 3)
    expected = [("m", 0.75, std_error, 0.75 - 1.959963985 * std_error, 1.0)]
    assert_same_rows(result("auc_intervals", holdout_scores=SCORES), expected)


def test_calibration_errors(result):
    log_loss = -math.log(0.9 * 0.4 * 0.4 * 0.6 * 0.9) / 5
    assert_same_rows(
        result("calibration_summary", holdout_scores=SCORES),
        [("m", 5, 0.18, log_loss, 0.08, 0.2)],
    )


def test_gains_count_tied_customers_pro_rata(result):
    rows = sorted(
        result(
            "gains_by_decile",
            "decile",
            "leavers_reached",
            "lift",
            "net_benefit",
            holdout_scores=SCORES,
        )
    )
    assert [row.leavers_reached for row in rows] == pytest.approx(
        [0.5, 1, 1, 1, 1.25, 1.5, 1.75, 2, 2, 2]
    )
    assert rows[5][2:] == pytest.approx((1.25, 150))


def test_retention_curve_treats_non_churners_as_censored(result):
    samples = [
        (1, "Yes"),
        (1, "No"),
        (2, "No"),
        (3, "Yes"),
        (5, "No"),
        (-1, "Yes"),
        (4, "Pending"),
    ]
    rows = [{"tenure": tenure, "churn": churn} for tenure, churn in samples]
    actual = result(
        "retention_curve", "tenure", "at_risk", "survival", subscribers=rows
    )
    assert_same_rows(actual, [(1, 5, 0.8), (2, 3, 0.8), (3, 2, 0.4), (5, 1, 0.4)])


def test_model_versions_are_compared_on_cases_scored_by_both(result):
    preds = [
        ("A", 1, 0),
        ("A", 1, 1),
        ("A", 2, 0),
        ("B", 1, 0),
        ("B", 2, 0),
        ("C", 1, 1),
        ("D", 2, 1),
        ("D", 3, 1),
    ]
    log = [
        (i, customer_id, run_id, at(1), 0.5, pred)
        for i, (customer_id, run_id, pred) in enumerate(preds)
    ]
    outcomes = [
        ("A", JAN, 1, at(2)),
        ("B", JAN, 1, at(2)),
        ("B", JAN, 0, at(3)),
        ("C", JAN, 0, at(2)),
    ]
    assert result("compare_model_versions", prediction_log=log, outcomes=outcomes) == [
        (1, 2, 2, 1.0, 0.5, 1, 0)
    ]


def test_best_model_changes_when_its_latest_run_regresses(result):
    runs = [
        (1, "a", at(1), 1.0, 0.8, 0.9),
        (2, "b", at(1), 1.0, 0.8, 0.8),
        (3, "a", at(3), 1.0, 0.8, 0.7),
    ]
    log = [
        (1, "A", 1, at(1)),
        (1, "A", 1, at(1)),
        (2, "A", 2, at(2)),
        (3, "A", 1, at(3)),
    ]
    actual = result("best_model_usage", model_runs=runs, prediction_log=log)
    assert_same_rows(
        actual, [(at(1), at(3), 1, "a", 0.9, 2, 1), (at(3), None, 2, "b", 0.8, 1, 0)]
    )


def test_feature_drift_psi_for_shift_from_50_to_75_percent(result):
    baseline = [{"gender": gender} for gender in ("Female", "Male")]
    batch = [
        {"row_id": row_id, "batch_date": JAN, "gender": "Male" if row_id else "Female"}
        for row_id in range(4)
    ]
    drift = dict(
        result(
            "feature_drift",
            "column_name",
            "psi",
            subscribers=baseline,
            scoring_batches=batch,
        )
    )
    assert (
        drift.pop("gender") == pytest.approx(0.25 * math.log(3))
        and list(drift.values()) == [0] * 16
    )


def test_ingest_audit_classifies_every_export_line(result):
    lines = ["customerID,tenure", "A,1", "", "B,two", "C", "customerID,tenure", "D,4"]
    actual = result(
        "ingest_line_audit",
        export_lines=[("f", line_no, line) for line_no, line in enumerate(lines, 1)],
    )
    expected = {
        "header": (1, 1),
        None: (2, 2),
        "empty_line": (1, 3),
        "unreadable_tenure": (1, 4),
    }
    expected |= {"wrong_field_count": (1, 5), "repeated_header": (1, 6)}
    assert {row.reason: row[-2:] for row in actual} == expected


def test_daily_error_rates_deduplicate_rejected_requests(result):
    valid = '{"customerID": "A", "tenure": 1, "MonthlyCharges": 9}'
    invalid = '{"customerID": "A", "MonthlyCharges": 9}'
    requests = [
        (1, at(1), valid),
        (2, at(1), valid),
        (3, at(1), invalid),
        (3, at(1), invalid),
        (4, at(2), valid),
    ]
    expected = [
        (JAN, None, 2, 2 / 3),
        (JAN, "tenure is missing or invalid", 1, 1 / 3),
        (FEB, None, 1, 1.0),
    ]
    assert_same_rows(result("request_error_rates", score_requests=requests), expected)


def test_uplift_uses_first_group_assignment_per_case(result):
    arms = [
        ("A", False),
        ("A", True),
        ("B", False),
        ("C", False),
        ("D", False),
        ("E", True),
        ("F", True),
        ("G", True),
    ]
    contacts = [
        (i, customer_id, at(1), "call", is_control)
        for i, (customer_id, is_control) in enumerate(arms)
    ]
    contacts += [
        (8, "A", at(2), None, False),
        (9, None, at(1), "call", True),
        (10, "H", at(1), "call", None),
    ]
    outcomes = [
        (customer_id, JAN, int(customer_id in "AE"), at(2)) for customer_id in "ABCDEF"
    ]
    effect = (4, 1, 2, 1, 0.25, math.sqrt(3 / 64 + 1 / 8), 0.5, 600.0)
    expected = [
        (False, "call", 1, *effect),
        (False, "Unknown", 1, 0, 0, 0, 0, *[None] * 4),
        (True, "all", 2, *effect),
    ]
    assert_same_rows(
        result("retention_uplift", retention_contacts=contacts * 2, outcomes=outcomes),
        expected,
    )
    assert result("retention_uplift", retention_contacts=[], outcomes=[]) == [
        (True, "all", *[0] * 5, *[None] * 4)
    ]


def test_trend_features_across_customer_snapshots(result):
    samples = [
        (0, " A", 99.0, "No"),
        (0, "A", 10.0, "No"),
        (10, "A", 30.0, "Yes"),
        (40, "A", 30.0, "Yes"),
        (0, None),
    ]
    columns = ("customer_id", "monthly_charges", "streaming_tv")
    rows = [
        {
            "row_id": row_id,
            "batch_date": JAN + timedelta(days),
            "total_charges": "5",
            **dict(zip(columns, values)),
        }
        for row_id, (days, *values) in enumerate(samples)
    ]
    assert [
        row[2:]
        for row in sorted(result("customer_trend_features", scoring_batches=rows))
    ] == [
        (1, None, None, None, None, None),
        (2, 10, 20.0, 1.0, ["streaming_tv", "monthly_charges"], 2.0),
        (3, 30, 0.0, 0.0, [], pytest.approx(5 / 13)),
    ]


def test_rfm_scores_are_equal_for_ties_and_null_without_valid_orders(result):
    orders = [
        (1, 1.005, at(1, 1)),
        (1, -0.125, at(1, 2)),
        (2, 0.88, at(1, 9)),
        (3, 7.0, at(1, 9)),
    ]
    orders += [
        (4, math.nan, at(5)),
        (4, 1.0, None),
        (9, 1.0, at(6)),
        (None, 1.0, at(6)),
    ]
    customers = [(key,) for key in (1, 2, 3, 4)]
    expected_buyers = [
        (1, 7, 2, 0.88, 1, 4, 1),
        (2, 0, 1, 0.88, 2, 1, 1),
        (3, 0, 1, 7.0, 2, 1, 4),
    ]
    actual = result("rfm_features", customer=customers, orders=orders)
    assert_same_rows(actual, [*expected_buyers, (4, None, 0, 0.0, *[None] * 3)])
    assert result("rfm_features", customer=customers[:1], orders=[]) == [
        (1, None, 0, 0.0, *[None] * 3)
    ]

"""Tests for scoring request validation and defaults. All bodies are synthetic, and many are deliberately malformed."""

from keepline.jobs import ingest
from keepline.operators.requests import complete_requests

REQUIRED_FIELDS_JSON = '"customerID": " A ", "tenure": 3, "MonthlyCharges": 20'


def make_requests_df(spark, bodies):
    return spark.createDataFrame(
        list(enumerate(bodies)), "request_id bigint, body string"
    )


def collect_completed_requests(spark, bodies):
    return (
        complete_requests(make_requests_df(spark, bodies))
        .orderBy("request_id")
        .collect()
    )


def test_body_must_be_single_json_object_with_required_fields(spark):
    overrides = [
        '"tenure": 3.0',
        '"tenure": 3e0',
        '"tenure": 2147483648',
        '"tenure": "3"',
        '"tenure": null',
        '"customerID": "  "',
        '"customerID": 7',
        '"MonthlyCharges": 1e999',
        '"MonthlyCharges": NaN',
        '"MonthlyCharges": true',
        "'other': 1",
        '"other": 01',
        "",
    ]
    valid = f"{{{REQUIRED_FIELDS_JSON}}}"
    malformed = [
        None,
        "",
        "null",
        f"[{valid}]",
        valid[:-1],
        f"{valid} x",
        f"{valid},{valid}",
        f"{valid},{{}}]",
        valid * 2,
    ]
    bodies = [
        *(f"{{{REQUIRED_FIELDS_JSON}, {override}}}" for override in overrides),
        *malformed,
        valid.replace("tenure", "Tenure"),
    ]
    assert [
        body
        for body, row in zip(
            bodies, collect_completed_requests(spark, bodies), strict=True
        )
        if not row.error
    ] == []


def test_optional_fields_keep_correctly_typed_values_or_use_defaults(spark):
    cases = [
        ('"other": {"gender": "Female"}', "gender", "Male"),
        ('"gender": " female\\t"', "gender", "female\t"),
        ('"gender": "\\u00e9\\n"', "gender", "é\n"),
        ('"gender": "Female", "gender": 1', "gender", "Male"),
        ('"gender": {"a": 1, "a": 2}, "Partner": "Yes"', "partner", "Yes"),
        ('"tenure": "x", "tenure": -2', "tenure", -2),
        ('"Contract": ""', "contract", "Month-to-month"),
        ('"Partner": true', "partner", "No"),
        ('"Partner": "true"', "partner", "true"),
        ('"PhoneService": ["No"]', "phone_service", "Yes"),
        ('"SeniorCitizen": 1.0', "senior_citizen", 0),
        ('"SeniorCitizen": 9', "senior_citizen", 9),
        ('"TotalCharges": "5"', "total_charges", 60.0),
        ('"TotalCharges": -1e999', "total_charges", 60.0),
        ('"TotalCharges": -1.5E2', "total_charges", -150.0),
        (f'"TotalCharges": {10**45}', "total_charges", 1e45),
        ('"_seal": 1', "customer_id", "A"),
    ]
    rows = collect_completed_requests(
        spark,
        [
            f" {{{REQUIRED_FIELDS_JSON},\n{extra_fields}}} "
            for extra_fields, _, _ in cases
        ],
    )
    assert [(row.error, row[column]) for row, (_, column, _) in zip(rows, cases)] == [
        (None, case[2]) for case in cases
    ]


def test_invalid_requests_are_quarantined_once_with_reason(spark, tmp_path):
    requests_df = make_requests_df(
        spark, [f"{{{REQUIRED_FIELDS_JSON}}}", '{"customerID": "B"}']
    )
    assert ingest.ingest_requests(requests_df.union(requests_df), tmp_path).select(
        "request_id"
    ).collect() == [(0,)]
    rejected_df = spark.read.parquet(
        str(tmp_path / ingest.REQUESTS_TABLE / "status=rejected")
    )
    assert rejected_df.select("request_id", "reason").collect() == [
        (1, "tenure is missing or invalid")
    ]

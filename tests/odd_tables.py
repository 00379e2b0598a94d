"""Small tables of edge-case rows. All customers, files and requests are synthetic and deliberately malformed.

The data is skewed: one hot key accounts for about a third of the rows of each table.
"""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta

from keepline.schema import SOURCE_NAMES, SUBSCRIBER_COLUMNS

NAN = math.nan
HOT_KEY = "0000-GUEST"
CUSTOMER_IDS = [
    *[HOT_KEY] * 14,
    *(f"{number:04d}-TEST" for number in range(1, 23)),
    " 0001-TEST",
    "",
    "Unknown",
    "é",
    None,
]
MODEL_NAMES = [
    "logistic_regression",
    "random_forest",
    "gbt_classifier",
    "Zeta",
    "alpha",
]
PROBABILITIES = [0.0, 1.0, 0.29, 0.4, 0.5, 0.7, 0.1, 1e-300, -0.1, 1.5, NAN, None]

_DEFAULT_TEXT_VALUES = [
    "Yes",
    "Yes",
    "Yes",
    "No",
    "No",
    "No",
    "No",
    " Yes ",
    "yes",
    "",
    "\tNo",
    "Ja ",
    None,
]
_VALUES_BY_COLUMN = {
    "customer_id": CUSTOMER_IDS,
    "gender": ["Female", "Male", "Male ", "\U0001f600", "～", None],
    "senior_citizen": [0, 0, 1, 9, None],
    "tenure": [-1, 0, 1, 12, 13, 24, 25, 48, 49, 72, 73, 240, None],
    "internet_service": ["DSL", "Fiber optic", "No", "fiber optic", None],
    "contract": [
        "Month-to-month",
        "Month-to-month",
        "One year",
        " Two year",
        "Unknown",
        None,
    ],
    "payment_method": [
        "Electronic check",
        'said "later", twice',
        "back\\slash",
        "note " * 400,
        None,
    ],
    "monthly_charges": [
        70.0,
        70.01,
        18.25,
        99.9,
        0.0,
        -0.0,
        -1.0,
        -0.5,
        -25.0,
        NAN,
        None,
    ],
    "total_charges": [
        "1 204.15",
        "88,10",
        "1.2E3",
        "N/A",
        " ",
        "-3",
        "+.5",
        "7.",
        "NaN",
        "1e999",
        "1d",
        "\t9\n",
        None,
    ],
    "churn": ["Yes", "Yes", "No", "No", "No", " Yes", "yes", "Pending", "", None],
}


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    subscribers = [_make_subscriber(rng) for _ in range(120)]
    padded = [
        {**row, "contract": f" {row['contract'] or 'Unknown'}"}
        for row in subscribers[:10]
    ]
    imputed = [
        {**row, "tenure": row["tenure"] or 0, "gender": row["gender"] or "Unknown"}
        for row in subscribers[:40]
    ]
    batch_dates = [date(2025, 10, 6), date(2025, 10, 13), date(2025, 12, 29)]
    batches = [
        {
            **_make_subscriber(rng),
            "row_id": 2**40 + i,
            "batch_date": rng.choice(batch_dates),
        }
        for i in range(60)
    ]
    batches[0] |= {
        "contract": "Three year",
        "partner": "line\nbreak",
        "monthly_charges": 512.0,
    }
    return {
        "subscribers": [*subscribers, *padded, *imputed, *[subscribers[3]] * 80, {}],
        "export_lines": _make_export_lines(rng),
        "scoring_batches": batches,
        "score_requests": _add_duplicates(rng, _make_requests(rng)),
        "prediction_log": _add_duplicates(
            rng, [_make_prediction(rng, i) for i in range(600)]
        ),
        "outcomes": _add_duplicates(rng, [_make_outcome(rng) for _ in range(300)]),
        "holdout_scores": _make_holdout_scores(rng),
        "train_vectors": _make_vectors(rng, 240),
        "test_vectors": _make_vectors(rng, 90),
        "model_runs": [_make_model_run(rng, run_id) for run_id in range(1, 13)],
        "model_slots": _make_model_slots(),
        "retention_contacts": _add_duplicates(
            rng, [_make_contact(rng, contact_id) for contact_id in range(150)]
        ),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = [*rows, *rows[:20], *[rows[5]] * (len(rows) // 2)]
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: random.Random) -> datetime:
    """Return one of a few timestamps around month boundaries, so that ties are common."""
    return datetime(2025, rng.choice([1, 2, 3, 6, 12]), 1) + timedelta(
        microseconds=rng.choice([-1, 0, 9 * 10**11])
    )


def _make_contact(rng: random.Random, contact_id: int) -> dict:
    values = map(
        rng.choice,
        (
            CUSTOMER_IDS,
            ["call", "call ", "Call", "all", None],
            [False, False, True, None],
        ),
    )
    fields = dict(zip(("customer_id", "action", "is_control"), values))
    return {"contact_id": contact_id, "contacted_at": _random_timestamp(rng), **fields}


def _make_subscriber(rng: random.Random) -> dict:
    return {
        column: rng.choice(_VALUES_BY_COLUMN.get(column, _DEFAULT_TEXT_VALUES))
        for column in SUBSCRIBER_COLUMNS
    }


def _make_export_lines(rng: random.Random) -> list[dict]:
    def to_csv_line(values: list) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(values)
        return buffer.getvalue().replace("\r", "").replace("\n", "")

    def make_record() -> dict:
        tenure = rng.choice([3, 40, " 7 ", "+5", "ten", "1.0", 2**31, ""])
        return {**_make_subscriber(rng), "tenure": tenure, "Notes": "a, b"}

    columns_by_file = {
        "full.csv": SUBSCRIBER_COLUMNS,
        "reordered.csv": ["Notes", *reversed(SUBSCRIBER_COLUMNS)],
        "no_monthly.csv": ["customer_id", "tenure", "total_charges", "tech_support"],
        "no_tenure.csv": ["churn", "monthly_charges", "senior_citizen"],
    }
    files = {
        "header_only.csv": ["customerID,Churn"],
        "shouting.csv": ["CUSTOMER_ID,Monthly_Charges", "A,1e2", "B, 3 "],
    }
    for name, columns in columns_by_file.items():
        header = to_csv_line([SOURCE_NAMES.get(column, column) for column in columns])
        body = [
            to_csv_line([row[column] for column in columns])
            for row in (make_record() for _ in range(25))
        ]
        commas = "," * (len(columns) - 1)
        files[name] = [
            header,
            *body,
            "",
            header,
            body[0],
            f"{body[1]},extra",
            "cut",
            f'{commas}"open',
            commas,
        ]
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    rows += [("headless.csv", 2, "A,1"), ("headless.csv", 3, "")]
    return [dict(zip(("file_name", "line_no", "line_text"), row)) for row in rows]


def _make_requests(rng: random.Random) -> list[dict]:
    def make_body() -> str:
        fields = _make_subscriber(rng) | {
            "monthly_charges": rng.choice([70, 19.5, -3.0, "70", None])
        }
        fields["total_charges"] = rng.choice([1e3, 12, "12"])
        fields[rng.choice(SUBSCRIBER_COLUMNS)] = rng.choice([True, [1], 2.5])
        payload = {
            SOURCE_NAMES[column]: value
            for column, value in fields.items()
            if rng.random() < 0.85
        }
        return json.dumps(
            {**payload, "extra": {"tenure": 5}}, indent=rng.choice([None, 1])
        )

    valid = '{"customerID": "A", "tenure": 1, "MonthlyCharges": 2}'
    bodies = [
        *(make_body() for _ in range(80)),
        valid,
        valid[:-1],
        f"[{valid}]",
        f"{valid} and more",
        "",
        "null",
        "7",
        None,
    ]
    return [
        {"request_id": i, "received_at": _random_timestamp(rng), "body": body}
        for i, body in enumerate(bodies)
    ]


def _make_prediction(rng: random.Random, index: int) -> dict:
    return {
        "prediction_id": index - 5,
        "customer_id": rng.choice(CUSTOMER_IDS),
        "run_id": rng.choice([*range(1, 13), 99, None]),
        "scored_at": _random_timestamp(rng),
        "churn_probability": rng.choice([*PROBABILITIES, rng.random()]),
        "prediction": rng.choice([0.0, 0.0, 0.0, 1.0, 1.0, 1.0, 0.5, NAN, None]),
    }


def _make_outcome(rng: random.Random) -> dict:
    return {
        "customer_id": rng.choice(CUSTOMER_IDS),
        "outcome_month": _random_timestamp(rng).date() if rng.random() < 0.95 else None,
        "actual": rng.choice([0, 0, 0, 1, 1, 1, 2, None]),
        "reported_at": _random_timestamp(rng),
    }


def _make_holdout_scores(rng: random.Random) -> list[dict]:
    def make_row(model_name: str, labels: list, scores: list) -> dict:
        values = map(
            rng.choice, (CUSTOMER_IDS, labels, scores, [0.0, 0.0, 1.0, 1.0, None])
        )
        return {
            "model_name": model_name,
            **dict(zip(("customer_id", "label", "score", "prediction"), values)),
        }

    labels = [0.0, 0.0, 0.0, 1.0, 1.0, 2.0, NAN, None]
    rows = [
        make_row(rng.choice(MODEL_NAMES), labels, [*PROBABILITIES, *[rng.random()] * 9])
        for _ in range(600)
    ]
    edge_cases = {"all_stay": [0.0], "all_leave": [1.0], "": [0.0, 1.0]}
    return _add_duplicates(rng, rows) + [
        make_row(name, classes, [0.5])
        for name, classes in edge_cases.items()
        for _ in range(9)
    ]


def _make_vectors(rng: random.Random, count: int) -> list[dict]:
    """Build labeled vectors with five features: two informative, two complementary flags and one constant."""
    rows = []
    for i in range(count):
        label, flag = float(rng.random() < 0.25), float(rng.random() < 0.5)
        features = [rng.gauss(2 * label, 1), rng.gauss(-label, 1), flag, 1 - flag, 0.3]
        features = features if i % 3 else [1.0, 0.0, 1.0, 0.0, 0.3]
        rows.append({"row_id": 3 * i - 7, "features": features, "label": label})
    invalid_overrides = [{"label": label} for label in (None, 2.0, NAN)]
    invalid_overrides += [
        {"features": [1.0, 1.0, 1.0, 1.0, missing]} for missing in (None, NAN)
    ]
    return [
        *(row | override for row, override in zip(rows, invalid_overrides)),
        *rows[len(invalid_overrides) :],
    ]


def _make_model_run(rng: random.Random, run_id: int) -> dict:
    return {
        "run_id": run_id,
        "model_name": MODEL_NAMES[run_id % len(MODEL_NAMES)],
        "trained_at": _random_timestamp(rng) if run_id < 12 else datetime(2026, 2, 1),
        "training_time_sec": 1.0,
        "accuracy": rng.choice([0.8, None]),
        "auc": rng.choice([0.85, 0.85, 0.9, NAN, None]),
    }


def _make_model_slots() -> list[dict]:
    slots = [
        ("intercept", None, 1.0, -0.7),
        ("tenure", None, 24.0, -0.61),
        ("log_monthly_charges", None, 0.6, 0.23),
        ("senior_citizen", None, 0.0, 5.0),
        ("charge_ratio", None, 30.0, 0.017),
        ("contract", "Month-to-month", 0.5, 0.43),
        ("contract", "Two year", 0.4, -0.37),
        ("gender", "Unknown", 0.1, 0.011),
        ("partner", "", 0.2, 0.053),
        ("tenure_group", "6+yr", 0.0, 1.0),
        ("tenure_group", "0-1yr", 0.45, 0.19),
    ]
    columns = ("source_column", "category", "divisor", "weight")
    return [
        {"slot": index, **dict(zip(columns, slot))}
        for index, slot in enumerate(slots, start=-1)
    ]

"""Tests for CSV export ingestion. All input lines are synthetic, and many are deliberately malformed."""

import csv
import gzip
import io
import itertools

import pytest
from pyspark.sql.functions import col

from keepline.functions.parsing import split_csv_line, parse_amount, quotes_are_closed
from keepline.jobs import ingest
from keepline.jobs.inputs import read_customers
from keepline.operators.ingest import infer_column_types, parse_lines
from keepline.schema import TABLE_SCHEMAS
from keepline.sources.storage import MissingInputError


def make_export_lines_df(spark, *lines):
    rows = [("a.csv", line_no, line) for line_no, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["export_lines"])


def test_split_csv_line_round_trips_csv_writer_output(spark):
    values = ["", "a", " a ", ",", '"', '""', 'a"b', '","', "\\", "é" * 20_000]
    cases = []
    for fields, quoting in itertools.product(
        itertools.product(values, repeat=2), (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    ):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        cases.append((buffer.getvalue(), list(fields)))
    df = spark.createDataFrame(cases, "line string, expected array<string>")
    line = col("line")
    assert df.where(
        quotes_are_closed(line) & (split_csv_line(line) == col("expected"))
    ).count() == len(cases)


def test_parse_amount_accepts_only_finite_decimals(spark):
    expected = {"1 204.15": 1204.15, "\t-1.2E3\n": -1200.0, "+.5": 0.5, "7.": 7.0}
    expected |= dict.fromkeys(
        [" ", "", "88,10", "NaN", "Infinity", "1e999", "1d", "0x10", "1 200", ".", "１"]
    )
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(df.select("text", parse_amount(col("text"))).collect()) == expected


def test_parse_lines_assigns_status_and_reason_to_each_line(spark):
    expected = [
        ("tenure,Notes,CUSTOMER_ID", "header", "header"),
        (' 7 ,"a, b","say ""hi"""', "accepted", None),
        ('"",,', "accepted", None),
        ("", "skipped", "empty_line"),
        ("tenure,Notes,CUSTOMER_ID", "skipped", "repeated_header"),
        ('1,"open,A', "rejected", "open_quote"),
        ("1,x", "rejected", "wrong_field_count"),
        ("1,x,A,", "rejected", "wrong_field_count"),
        ("2147483648,x,A", "rejected", "unreadable_tenure"),
    ]
    rows = (
        parse_lines(make_export_lines_df(spark, *(line for line, _, _ in expected)))
        .orderBy("line_no")
        .collect()
    )
    assert [(row.line_text, row.status, row.reason) for row in rows] == expected
    assert [(row.tenure, row.customer_id, row.churn) for row in rows[1:3]] == [
        (7, 'say "hi"', None),
        (None,) * 3,
    ]


def test_infers_narrowest_type_for_each_column(spark):
    lines_df = make_export_lines_df(
        spark, "customerID,a,b,c,d,e,Churn", "1,1,1,1,1,,No", "2,-2,3000000000, 2, ,,"
    )
    result = infer_column_types(lines_df).orderBy("column_position").collect()
    assert [row.inferred_type for row in result] == [
        "int",
        "int",
        "bigint",
        "double",
        "string",
        "string",
        "string",
    ]
    assert [row.feature_role for row in result] == [
        "id",
        *["numeric"] * 3,
        *["categorical"] * 2,
        "target",
    ]


def test_rejected_lines_are_quarantined_and_rerun_overwrites_output(spark, tmp_path):
    ingest.run(make_export_lines_df(spark, "tenure", "1", "2", "old"), tmp_path)
    accepted_df = ingest.run(
        make_export_lines_df(spark, "tenure", "ten", "3"), tmp_path
    )
    rejected_df = spark.read.parquet(
        str(tmp_path / ingest.LINES_TABLE / "status=rejected")
    )
    assert accepted_df.select("line_no", "tenure").collect() == [(3, 3)]
    assert rejected_df.select(
        "file_name", "line_no", "reason", "line_text"
    ).collect() == [("a.csv", 2, "unreadable_tenure", "ten")]


def test_read_customers_merges_schemas_across_csv_files(spark, tmp_path):
    (tmp_path / "one.csv").write_text("customerID,tenure\nA,1\n")
    (tmp_path / "two.csv").write_text("Contract,customerID\nOne year,B\n")
    customers_df = read_customers(spark, f"{tmp_path}/*.csv", tmp_path / "work").drop(
        "file_name", "line_no"
    )
    assert customers_df.columns == ["customer_id", "tenure", "contract"]
    assert sorted(customers_df.collect()) == [("A", 1, None), ("B", None, "One year")]


def test_read_customers_normalizes_parquet_column_names_and_types(spark, tmp_path):
    schema = "Notes string, TotalCharges double, SeniorCitizen string, tenure bigint, customerID bigint"
    spark.createDataFrame([("x", 0.1, "one", 3, 77)], schema).write.parquet(
        str(tmp_path / "export")
    )
    customer = read_customers(spark, tmp_path / "export", tmp_path).first().asDict()
    assert customer == {
        "customer_id": "77",
        "senior_citizen": None,
        "tenure": 3,
        "total_charges": "0.1",
        "notes": "x",
    }

"""Queries that load, profile and clean raw input."""

from pyspark.sql import DataFrame, SparkSession

from keepline.jobs import ingest, preprocess
from keepline.operators import profiling
from keepline.operators.cleaning import (
    NUMERIC_COLUMNS,
    clean_export_columns,
    impute_medians,
)
from keepline.operators.ingest import (
    infer_column_types,
    summarize_line_statuses,
    parse_lines,
)
from keepline.operators.layout import repartition_small_input
from keepline.operators.quantiles import describe_numeric_columns
from keepline.operators.requests import summarize_daily_requests
from keepline.plans.inputs import load_cleaned_columns, load_subscriber_export
from keepline.schema import ID_COLUMN
from keepline.sources.scratch import new_scratch_path
from keepline.sources.tables import read_table


def ingest_subscriber_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV exports into typed subscriber records using each file's header, and quarantine malformed lines."""
    return ingest.run(
        read_table(spark, data_dir, "export_lines"), new_scratch_path(spark, "ingest")
    )


def ingest_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each CSV export by parse status and reason, to identify malformed exports."""
    return summarize_line_statuses(
        parse_lines(read_table(spark, data_dir, "export_lines"))
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type and feature role of each column in each CSV export, scanning all values."""
    return infer_column_types(read_table(spark, data_dir, "export_lines"))


def fill_request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing fields of valid JSON scoring requests with defaults, and quarantine invalid ones with a reason."""
    return ingest.ingest_requests(
        read_table(spark, data_dir, "score_requests"),
        new_scratch_path(spark, "requests"),
    )


def request_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily scoring request counts and rates by validation error, to detect broken clients."""
    return summarize_daily_requests(
        repartition_small_input(read_table(spark, data_dir, "score_requests"))
    )


def preprocess_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 1 on the subscriber export (fill missing values, deduplicate, trim) and return the saved output."""
    output_dir = new_scratch_path(spark, "preprocess")
    preprocess.run(load_subscriber_export(spark, data_dir), output_dir)
    return preprocess.read_cleaned(spark, output_dir)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and blank values per column of the raw export."""
    return profiling.count_missing_values(read_table(spark, data_dir, "subscribers"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw churn value, including nonstandard spellings and nulls."""
    return profiling.compute_value_distribution(
        read_table(spark, data_dir, "subscribers")
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of the cleaned tenure and charges."""
    numeric_df = load_cleaned_columns(
        spark, data_dir, "tenure", "monthly_charges", "total_charges"
    )
    return describe_numeric_columns(numeric_df, numeric_df.columns)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row data quality report on the cleaned export: churn values, negative charges and tenure range."""
    export_df = load_subscriber_export(spark, data_dir)
    profiling.require_target(export_df.columns)
    available_columns = [
        column for column in profiling.VALIDATED_COLUMNS if column in export_df.columns
    ]
    return profiling.validate(clean_export_columns(export_df, available_columns))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows deduplication drops, and how many more it would drop if strings were trimmed first."""
    return profiling.count_duplicates(read_table(spark, data_dir, "subscribers"))


def conflicting_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with conflicting records after cleaning, and list the columns that differ."""
    return profiling.find_conflicting_records(
        read_table(spark, data_dir, "subscribers")
    )


def median_charges_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median of the parseable total charges, with a rank error of at most 0.1%."""
    return profiling.approximate_median(read_table(spark, data_dir, "subscribers"))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric columns of each raw row, imputing missing values with the column median instead of 0."""
    return impute_medians(
        read_table(spark, data_dir, "subscribers").select(ID_COLUMN, *NUMERIC_COLUMNS)
    )

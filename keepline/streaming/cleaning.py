"""Streaming cleaning of subscriber records, with the same output as the batch stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keepline.functions.hashing import row_fingerprint
from keepline.operators.cleaning import fill_missing, trim_text
from keepline.schema import CLEAN_TYPES, SUBSCRIBER_COLUMNS, to_ddl
from keepline.streaming.runner import (
    deduplicate_stream,
    read_append_table,
    start_append_stream,
)

CLEANED_TABLE = "cleaned_subscribers"


def start_cleaning_stream(
    records_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Clean, deduplicate and append records. The state store holds a 16-byte fingerprint instead of each full record."""
    fingerprint_columns = row_fingerprint(SUBSCRIBER_COLUMNS)
    cleaned_df = trim_text(
        deduplicate_stream(
            fill_missing(records_df).withColumns(fingerprint_columns),
            *fingerprint_columns
        ).drop(*fingerprint_columns)
    )
    return start_append_stream(cleaned_df, output_dir, CLEANED_TABLE, trigger_interval)


def read_cleaned_subscribers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the cleaned subscriber records committed so far."""
    return read_append_table(spark, output_dir, CLEANED_TABLE, to_ddl(CLEAN_TYPES))

"""Load raw input into typed tables and quarantine invalid records."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from keepline.operators.ingest import get_accepted_records, parse_lines
from keepline.operators.layout import repartition_small_input
from keepline.operators.requests import REQUEST_COLUMNS, complete_requests
from keepline.schema import SUBSCRIBER_COLUMNS
from keepline.sources import storage
from keepline.sources.tables import write_table

log = logging.getLogger(__name__)

LINES_TABLE = "ingested_lines"
REQUESTS_TABLE = "ingested_requests"


def run(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Parse and store the lines of CSV exports, and return the accepted records.

    The input is parsed once and written to two partitions of one table: `status=accepted` holds the
    typed records, and `status=rejected` holds the quarantined lines with their raw text and rejection reason.
    """
    is_accepted = col("status") == "accepted"
    parsed_df = (
        parse_lines(lines_df)
        .where(col("status").isin("accepted", "rejected"))
        .withColumns(
            {column: when(is_accepted, col(column)) for column in SUBSCRIBER_COLUMNS}
        )
        .withColumn("line_text", when(~is_accepted, col("line_text")))
        .drop("positions")
    )
    return get_accepted_records(_write_table(parsed_df, output_dir, LINES_TABLE))


def ingest_requests(requests_df: DataFrame, output_dir: str) -> DataFrame:
    """Parse, complete and deduplicate scoring requests, write them partitioned by status, and return the valid ones."""
    # Deduplicate after parsing so that the shuffle moves parsed records instead of large request bodies.
    parsed_df = (
        complete_requests(repartition_small_input(requests_df))
        .distinct()
        .withColumnRenamed("error", "reason")
    )
    status = when(col("reason").isNull(), "accepted").otherwise("rejected")
    written_df = _write_table(
        parsed_df.withColumn("status", status), output_dir, REQUESTS_TABLE
    )
    return written_df.where(col("status") == "accepted").select(
        "request_id", *REQUEST_COLUMNS
    )


def _write_table(df: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    written_df = write_table(df, output_dir, table_name, partition_by=["status"])
    if rejected_count := written_df.where(col("status") == "rejected").count():
        log.warning(
            "Set %d unusable inputs aside in %s",
            rejected_count,
            storage.join(output_dir, table_name, "status=rejected"),
        )
    return written_df

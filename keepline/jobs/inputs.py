"""Read raw customer records from Parquet or CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from keepline.jobs import ingest
from keepline.operators.ingest import (
    LINE_KEY,
    conform_to_schema,
    get_header_columns,
    add_extra_columns,
)
from keepline.sources import storage
from keepline.sources.csv_files import read_lines

FORMATS = ("parquet", "csv")


def read_customers(
    spark: SparkSession, path: str, output_dir: str, file_format: str | None = None
) -> DataFrame:
    """Read customer records with the subscriber columns, row keys and extra columns present in the files.

    If no format is given, a path whose last segment contains '.csv' is read as CSV. Malformed CSV
    lines are quarantined in `output_dir`.
    """
    file_format = file_format or (
        "csv"
        if ".csv" in str(path).rstrip("/").rpartition("/")[2].lower()
        else "parquet"
    )
    if file_format == "parquet":
        return conform_to_schema(
            spark.read.parquet(
                storage.require_path(spark, path, "the customers"), mergeSchema=True
            )
        )
    lines_df = read_lines(spark, path)
    return add_extra_columns(
        ingest.run(lines_df, output_dir).select(
            *LINE_KEY, *get_header_columns(lines_df)
        ),
        lines_df,
    )

"""Parquet table I/O, with batch and streaming reads that apply the declared schemas."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keepline.schema import TABLE_SCHEMAS
from keepline.sources import storage

MAX_BYTES_PER_TRIGGER = 256 * 2**30


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in `data_dir`, which may be a single Parquet file or a directory."""
    return storage.join(data_dir, f"{table_name}.parquet")


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet with the table's declared schema. Columns missing from the files are null."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        storage.require_path(spark, path, f"the {table_name} table")
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir`."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_existing_columns(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Like `read_with_schema`, but drop declared columns that are missing from the files."""
    df = read_with_schema(spark, path, table_name)
    existing_columns = {
        column.lower()
        for column in spark.read.option("mergeSchema", True).parquet(str(path)).columns
    }
    return df.select(*(column for column in df.columns if column in existing_columns))


def read_stream_with_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Stream Parquet files as they arrive. A backlog is processed in micro-batches of bounded size."""
    path = storage.require_path(spark, path, f"the {table_name} table")
    if storage.is_file(spark, path):
        # The file source only accepts a directory or a glob, so wrap a single file's name in a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
        .parquet(path)
    )


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir` as a stream."""
    return read_stream_with_schema(spark, table_path(data_dir, table_name), table_name)


def write_table(
    df: DataFrame, output_dir: str, table_name: str, partition_by: Iterable[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table in `output_dir` and return it read back from storage."""
    path = storage.join(output_dir, table_name)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def overwrite_partitions(
    df: DataFrame, output_dir: str, table_name: str, partition_by: str
) -> DataFrame:
    """Overwrite only the partitions present in `df` and return the whole table."""
    path = storage.join(output_dir, table_name)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def small_table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as model metadata or settings. Keys not in the schema are ignored."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )

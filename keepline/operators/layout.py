"""Helpers for partitioning, optimizer barriers and row replication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

COPIES_PER_CHUNK = 4096


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() * 2 > num_cores:
        return df
    return df.repartition(num_cores)


def add_column_with_pushdown_barrier(
    df: DataFrame, name: str, expr: Column
) -> DataFrame:
    """Add an expensive column and block predicate pushdown, so later filters do not recompute it.

    Catalyst pushes a filter below a projection by inlining the projected expression into every
    condition that uses it. It cannot push such a filter below a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, with their columns computed in a separate generated method.

    Spark fuses a chain of projections into one Java method, and the JVM interprets a method over 8 KB
    instead of JIT-compiling it, which is several times slower. A generator over all columns ends the method.
    """
    return df.select(inline(array(struct(*df.columns))))


def repeat_rows(df: DataFrame, max_copies: int) -> DataFrame:
    """Repeat each row `copies` times, numbering the copies from 1 in `copy_no`.

    Rows with very many copies are first split into chunks, which are distributed across tasks.
    """
    df = df.where(col("copies") > 0)
    if max_copies <= COPIES_PER_CHUNK:
        return df.withColumn("copy_no", explode(sequence(lit(1), "copies")))
    chunks_df = df.withColumn(
        "_first", explode(sequence(lit(1), "copies", lit(COPIES_PER_CHUNK)))
    )
    chunk_end = least("copies", col("_first") + (COPIES_PER_CHUNK - 1))
    chunks_df = chunks_df.repartition(get_shuffle_partitions(df))
    return chunks_df.withColumn("copy_no", explode(sequence("_first", chunk_end))).drop(
        "_first"
    )

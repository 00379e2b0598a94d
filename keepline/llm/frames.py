"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform
from pyspark.sql.types import StructType

from keepline.llm.arrays import iter_slices
from keepline.operators.joins import join_lookup
from keepline.operators.layout import get_shuffle_partitions, repartition_small_input
from keepline.sources.scratch import materialize

SLICE_BYTES = 2 * 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, which can reference it repeatedly without recomputation."""
    return transform(array(value), body)[0]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id and replacing null text with the empty string."""
    return docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).dropna(subset="doc_id")


def exclude_doc_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop rows whose `doc_id` appears in `excluded_ids`, preserving all columns."""
    keyed_rows = docs.select("doc_id", struct("*").alias("row"))
    return join_lookup(
        keyed_rows, excluded_ids.select("doc_id").distinct(), ["doc_id"], "left_anti"
    ).select("row.*")


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and release its upstream shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame captures this setting when it is created, so no other query is affected.
        df_with_cleanup = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return materialize(df_with_cleanup)


def group_without_coalescing(df: DataFrame, *keys: str) -> GroupedData:
    """Group across all shuffle partitions. The work is CPU-bound, so small partitions must not be coalesced."""
    return df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)


def map_column(
    df: DataFrame,
    passthrough_cols: list[str],
    input_col: str,
    func: Callable[[pa.Array], list[pa.Array]],
    schema: str,
) -> DataFrame:
    """Apply `func` to size-bounded slices of `input_col`, returning `passthrough_cols` and the columns in `schema`."""
    output_schema = StructType(
        [*df.select(*passthrough_cols).schema, *StructType.fromDDL(schema)]
    )
    output_cols = output_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            offset = 0
            for chunk in iter_slices(batch.columns[-1], SLICE_BYTES):
                yield pa.record_batch(
                    [*batch.slice(offset, len(chunk)).columns[:-1], *func(chunk)],
                    names=output_cols,
                )
                offset += len(chunk)
                # Workers are reused across jobs, and Arrow's pool would otherwise retain its peak allocation.
                pa.default_memory_pool().release_unused()

    return repartition_small_input(
        df.select(*passthrough_cols, col(input_col).alias("_input"))
    ).mapInArrow(process_batches, output_schema)

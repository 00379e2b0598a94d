"""Skew-tolerant joins to lookup tables of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from keepline.functions.constants import constant_array
from keepline.operators.layout import get_shuffle_partitions
from keepline.sources.scratch import materialize

BROADCAST_SETTING = "spark.keepline.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
MIN_KEY_BUCKETS = 1024
STREAM_SALT_BUCKETS = 32

# Conservative bound on the ratio of in-memory size to compressed file size for a table of mostly distinct keys.
_MAX_EXPANSION_FACTOR = 2048


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key; `how` is 'left', 'inner', 'left_semi' or 'left_anti'.

    The lookup is measured and broadcast only if it is small. Otherwise both sides are shuffled,
    with the hot keys of `df` salted. A stream cannot be counted in advance, so all its keys are salted.
    """
    return join_lookups(df, [(lookup_df, join_keys)], how)


def join_lookups(
    df: DataFrame, lookups: Sequence[tuple[DataFrame, Sequence[str]]], how: str = "left"
) -> DataFrame:
    """Join several lookups as in `join_lookup`, each on its own keys. Skew is measured in one pass for all large ones."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    join_specs = [
        (*_check_broadcastable(lookup_df, max_bytes), tuple(join_keys))
        for lookup_df, join_keys in lookups
    ]
    salt_counts = _compute_salt_counts(
        df,
        [
            join_keys
            for _, is_broadcastable, join_keys in join_specs
            if not is_broadcastable
        ],
    )
    for lookup_df, is_broadcastable, join_keys in join_specs:
        df = (
            df.join(broadcast(lookup_df), list(join_keys), how)
            if is_broadcastable
            else _salted_join(df, lookup_df, join_keys, salt_counts, how)
        )
    return df


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: tuple,
    salt_counts: dict[tuple, Column],
    how: str,
) -> DataFrame:
    # Hashing the partition ID spreads duplicate rows across salts and, unlike a random salt, is stable on task retry.
    hashable_columns = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    salt = pmod(
        xxhash64(*hashable_columns, spark_partition_id()), salt_counts[join_keys]
    ).cast("int")
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_counts[join_keys] - 1))
    )
    return (
        df.withColumn("_salt", salt)
        .join(replicated_df.hint("merge"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def _check_broadcastable(
    lookup_df: DataFrame, max_bytes: int
) -> tuple[DataFrame, bool]:
    """Return the lookup and whether it fits `max_bytes`. It is materialized and measured unless it only scans tiny files."""
    plan = lookup_df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().sizeInBytes() * _MAX_EXPANSION_FACTOR <= max_bytes
    ):
        return lookup_df, True
    materialized_df = materialize(lookup_df)
    return materialized_df, _measure_size_bytes(materialized_df) <= max_bytes


def _measure_size_bytes(df: DataFrame) -> int:
    return (
        df.agg(F.sum(sum(8 + _payload_bytes(field) for field in df.schema))).first()[0]
        or 0
    )


def _payload_bytes(field: StructField) -> Column:
    value, dtype = col(field.name), field.dataType
    if isinstance(dtype, (StringType, BinaryType)):
        size = octet_length(value)
    elif isinstance(dtype, AtomicType):
        size = lit(0)
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        size = 8 * array_size(value)
    else:
        size = 2 * octet_length(to_json(value))
    return coalesce(size, lit(0)).cast("bigint")


def _compute_salt_counts(
    df: DataFrame, key_sets: Sequence[tuple]
) -> dict[tuple, Column]:
    """Count rows per hash bucket of each join key, and compute how many salts each skewed bucket needs.

    There is one count per shuffle partition regardless of key cardinality, and no salt gets more than
    twice the average partition size. A lookup row is replicated once per salt of its bucket, which grows
    a lookup with evenly distributed keys by at most 50%.
    """
    if df.isStreaming or not key_sets:
        return dict.fromkeys(key_sets, lit(STREAM_SALT_BUCKETS))
    num_buckets = max(MIN_KEY_BUCKETS, get_shuffle_partitions(df))
    bucket_exprs = [
        pmod(xxhash64(*join_keys), lit(num_buckets)).cast("int")
        for join_keys in key_sets
    ]
    histograms = [[0] * num_buckets for _ in key_sets]
    for key_set_index, bucket, row_count in (
        df.select(posexplode(array(bucket_exprs)))
        .groupBy("pos", "col")
        .count()
        .collect()
    ):
        histograms[key_set_index][bucket] = row_count
    rows_per_salt = 2 * sum(histograms[0]) // num_buckets + 2
    return {
        join_keys: constant_array(
            [row_count // rows_per_salt + 1 for row_count in histogram], "int"
        )[bucket]
        for join_keys, histogram, bucket in zip(key_sets, histograms, bucket_exprs)
    }

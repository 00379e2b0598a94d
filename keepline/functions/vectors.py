"""Helpers for the `features` column: a dense array in external tables and a sparse Spark ML vector in our own.

Free text in a categorical column can make a vector arbitrarily wide, but each row sets only one index per column.
A vector can stay a plain struct (see `sparse_vector_struct`) until Spark ML needs it.
"""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    sequence,
    struct,
    to_json,
    unwrap_udt,
)
from pyspark.sql.types import StructField, StructType

FEATURES_COLUMN = "features"

_SPARSE_VECTOR_TYPE = 0


def sparse_vector_struct(size: int, indices: Column, values: Column) -> Column:
    """Build Spark ML's underlying struct for a sparse vector. `indices` must be in ascending order."""
    fields = {
        "type": lit(_SPARSE_VECTOR_TYPE).cast("tinyint"),
        "size": lit(size),
        "indices": indices,
        "values": values,
    }
    return struct(*(field.alias(name) for name, field in fields.items()))


def structs_to_vectors(df: DataFrame) -> DataFrame:
    """Convert `sparse_vector_struct` features to vectors. Uses JSON because only a reader creates the UDT in the JVM."""
    features_json = to_json(struct(FEATURES_COLUMN))
    return df.withColumn(
        FEATURES_COLUMN,
        from_json(features_json, StructType().add(FEATURES_COLUMN, VectorUDT()))[
            FEATURES_COLUMN
        ],
    )


def structs_to_vectors_arrow(df: DataFrame) -> DataFrame:
    """Convert structs to vectors without a JSON round trip. All columns pass through Arrow, so keep `df` narrow."""
    fields = [
        (
            StructField(FEATURES_COLUMN, VectorUDT())
            if field.name == FEATURES_COLUMN
            else field
        )
        for field in df.schema
    ]
    return df.mapInArrow(lambda batches: batches, StructType(fields))


def as_vector(df: DataFrame) -> Column:
    """Return the features as a Spark ML vector."""
    return (
        col(FEATURES_COLUMN)
        if _has_vector_udt(df)
        else array_to_vector(FEATURES_COLUMN)
    )


def with_dense_features(df: DataFrame) -> DataFrame:
    """Convert the features column to a dense array if it is a Spark ML vector."""
    return (
        df.withColumn(FEATURES_COLUMN, vector_to_array(FEATURES_COLUMN))
        if _has_vector_udt(df)
        else df
    )


def vector_size(df: DataFrame) -> Column:
    """Return the size of the feature vector."""
    num_active = F.size(active_values(df))
    return (
        coalesce(_vector_struct(df)["size"], num_active)
        if _has_vector_struct(df)
        else num_active
    )


def active_values(df: DataFrame) -> Column:
    """Return the values at `active_indices`. All other entries are 0."""
    return (
        _vector_struct(df)["values"] if _has_vector_struct(df) else col(FEATURES_COLUMN)
    )


def active_indices(df: DataFrame) -> Column:
    """Return the stored indices of a sparse vector, or all indices of a dense one."""
    num_active = F.size(active_values(df))
    dense_indices = F.slice(sequence(lit(0), num_active), 1, num_active)
    return (
        coalesce(_vector_struct(df)["indices"], dense_indices)
        if _has_vector_struct(df)
        else dense_indices
    )


def _vector_struct(df: DataFrame) -> Column:
    return unwrap_udt(FEATURES_COLUMN) if _has_vector_udt(df) else col(FEATURES_COLUMN)


def _has_vector_struct(df: DataFrame) -> bool:
    return isinstance(df.schema[FEATURES_COLUMN].dataType, (VectorUDT, StructType))


def _has_vector_udt(df: DataFrame) -> bool:
    return isinstance(df.schema[FEATURES_COLUMN].dataType, VectorUDT)

"""Helpers for comparing results with DuckDB and with brute-force computations."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keepline.plans import (
    evaluation_sql,
    features_sql,
    monitoring_sql,
    quality_sql,
    scoring_sql,
    streams_sql,
)
from keepline.plans.catalog import QUERIES
from keepline.schema import TABLE_SCHEMAS
from keepline.settings import GBT, RANDOM_FOREST, RunSettings

FAST_RUN_SETTINGS = RunSettings(
    model_params={
        RANDOM_FOREST: {"numTrees": 12, "maxDepth": 6},
        GBT: {"maxIter": 5, "maxDepth": 3},
    }
)

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in (
        quality_sql,
        features_sql,
        evaluation_sql,
        scoring_sql,
        monitoring_sql,
        streams_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
    "array<double>": "DOUBLE[]",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def write_parquet(path: Path, table: str, records: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
        ),
        path,
    )


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    for table, records in tables.items():
        write_parquet(data_dir / f"{table}.parquet", table, records)
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection.sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected_schema = [column[:2] for column in run_sql(data_dir, f"DESCRIBE {sql}")]
    assert [
        (name, DUCKDB_TYPES[dtype]) for name, dtype in result_df.dtypes
    ] == expected_schema
    assert_same_rows(result_df.collect(), run_sql(data_dir, sql))


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows are equal as multisets, comparing doubles with a tolerance of 1e-9."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(tuple(left), tuple(right)), f"{tuple(left)} != {tuple(right)}"


def _sort_key(row) -> tuple:
    values = [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]
    non_floats = [repr(value) for value in values if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.8g}") for value in values if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of positive/negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        np.mean((np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2)
    )


def load_complete_vectors(data_dir: str, table: str) -> pd.DataFrame:
    """Load the rows of a vector table that have a binary label and no missing features, indexed by row_id."""
    pdf = pd.read_parquet(Path(data_dir) / f"{table}.parquet").set_index("row_id")
    return pdf[
        pdf.label.isin([0, 1])
        & pdf.features.map(lambda vector: not np.isnan(vector).any())
    ]

"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from keepline.operators.joins import BROADCAST_SETTING
from keepline.schema import TABLE_SCHEMAS
from keepline.settings import MODEL_PARAMS
from keepline.sources.tables import read_table
from tests.odd_tables import make_edge_case_tables
from tests.support import FAST_RUN_SETTINGS, session_settings, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", os.name == "posix")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory in which every table is empty except for the stored model."""
    tables = {name: [] for name in TABLE_SCHEMAS} | {
        "model_slots": make_edge_case_tables()["model_slots"]
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def small_ensembles(monkeypatch: pytest.MonkeyPatch) -> None:
    """Shrink the models for tests of the code around training. Tests marked slow evaluate the full-size models."""
    for name, params in FAST_RUN_SETTINGS.model_params.items():
        monkeypatch.setitem(MODEL_PARAMS, name, MODEL_PARAMS[name] | params)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and broadcast joins so that small inputs exercise the large-data code paths."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_SETTING: "-1",
    }
    with session_settings(spark, settings):
        yield

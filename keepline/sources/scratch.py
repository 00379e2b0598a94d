"""Scratch space in the cluster's shared checkpoint directory, where results survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from keepline.sources import storage

_SETUP_LOCK = threading.Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory from `spark.checkpoint.dir`. Local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="keepline-"))
    return configured_dir or sc.getCheckpointDir()


def get_application_dir(spark: SparkSession) -> str:
    """Return this Spark application's subdirectory of the checkpoint root."""
    return storage.join(
        get_checkpoint_root(spark), "keepline", spark.sparkContext.applicationId
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the application directory."""
    return storage.join(get_application_dir(spark), f"{prefix}-{uuid.uuid4().hex[:12]}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()

"""Path and small-file helpers for any Hadoop file system: local, HDFS or an object store."""

import json
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


class MissingInputError(FileNotFoundError):
    """Raised when a required table, model or file does not exist."""


def join(base_path: str, *parts: str) -> str:
    """Join path components onto a base path."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or directory matches the path, which may be a glob."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return the path if it exists, otherwise raise a `MissingInputError` that includes `description`."""
    if not exists(spark, path):
        raise MissingInputError(f"Cannot find {description} at {path}")
    return str(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or directory, in milliseconds since the epoch."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Use only on paths that the caller created in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def iter_names_descending(spark: SparkSession, directory: str) -> Iterator[str]:
    """Lazily iterate over a directory's entry names in descending order. A missing directory yields nothing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, join(directory, "*"))
    return (
        status.getPath().getName()
        for status in reversed(fs.globStatus(hadoop_path) or [])
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document."""
    write_text(
        spark,
        path,
        json.dumps(document, indent=2, ensure_ascii=False, default=str) + "\n",
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    return json.loads(read_text(spark, path))


def try_read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document, or return None if it is missing or was truncated by an interrupted write."""
    try:
        return read_json(spark, path) if exists(spark, path) else None
    except ValueError:
        return None

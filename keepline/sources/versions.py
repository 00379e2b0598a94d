"""Atomic publishing of versioned outputs, so that an interrupted job leaves the previous version readable."""

import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from keepline.sources import storage

FULL = "full"

# Names of the versions published by this process, keyed by marker directory. No other versions are ever deleted.
_OWN_VERSIONS: dict[str, set[str]] = defaultdict(set)


class Version(NamedTuple):
    """A published version directory."""

    number: int
    kind: str
    path: str


class VersionStore:
    """Numbered version directories, each visible to readers only once its empty commit marker exists.

    Nothing is renamed or overwritten, so this is safe on object stores and with concurrent
    readers. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._markers = storage.join(folder, "_published")

    def newest_first(self) -> Iterator[Version]:
        """Yield committed versions in descending order of number, then of kind."""
        for name in storage.iter_names_descending(self._spark, self._markers):
            number, kind, _ = name.split("-")
            yield Version(int(number), kind, storage.join(self._folder, name))

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.newest_first(), None)

    @contextmanager
    def publish(
        self, kind: str = FULL, version_number: int | None = None
    ) -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block exits without an error."""
        if version_number is None:
            latest = self.latest()
            version_number = latest.number + 1 if latest else 0
        name = f"{version_number:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        yield storage.join(self._folder, name)
        storage.write_text(self._spark, storage.join(self._markers, name), "")
        _OWN_VERSIONS[self._markers].add(name)

    def discard_own(self, *referenced_paths: str) -> None:
        """Delete the versions published by this run, except those that contain one of `referenced_paths`."""
        own_versions = _OWN_VERSIONS[self._markers]
        for name in sorted(own_versions):
            path = storage.join(self._folder, name)
            if not any(referenced.startswith(path) for referenced in referenced_paths):
                storage.remove(self._spark, path)
                storage.remove(self._spark, storage.join(self._markers, name))
                own_versions.remove(name)

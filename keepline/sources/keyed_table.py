"""Upserts on plain Parquet."""

from collections.abc import Callable, Iterable
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, regexp_replace

from keepline.sources import storage
from keepline.sources.tables import small_table
from keepline.sources.versions import FULL, Version, VersionStore

_CHANGES = "changes"
_COMPACTED = "folded"
_MANIFEST = "manifest.json"
_PARTITION = "partition"

# Rewrite a partition only once its deltas reach this fraction of its size, which bounds write amplification.
_REWRITE_FRACTION = 0.25

# Maps each partition to its data folders: an optional base folder, followed by the deltas written since.
Manifest = dict[str, list[str]]


class KeyedTable:
    """A merge-on-read table with one row per key that supports batch upserts.

    `merge_fn` is an aggregation that reduces any rows with the table's schema to one row per key.
    A key is deleted if its merged row fails the `keep` predicate. `partition` is a SQL expression over the key
    with bounded cardinality, such as its month.

    A merge writes only the batch's rows as a delta, and `merge_fn` is applied on read. A partition with more than
    `max_pending` deltas is compacted; no other existing data is read or rewritten. The latest `retained` versions
    stay readable. Unreferenced older versions are deleted if this run wrote them; `expired` lists those of other runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        keep: Column | str = "true",
        max_pending: int = 16,
        partition: str = "'all'",
        retained: int = 4,
    ) -> None:
        self._spark = spark
        self._folder = storage.join(folder)
        self._versions = VersionStore(spark, folder)
        self._schema = schema
        self._combine = merge_fn
        self._keep = keep
        self._max_pending = max_pending
        self._partition = regexp_replace(
            concat_ws("", expr(partition)), r"[^\w-]|^$", "_"
        ).alias(_PARTITION)
        self._retained = retained

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        return self._read(self._manifest().values(), lambda df: df)

    def read_keys(
        self, keys_df: DataFrame, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read only these keys' partitions, applying `key_filter` (on key columns) before the shuffle and merge."""
        manifest = self._manifest()
        key_partitions = keys_df.select(self._partition).distinct().collect()
        return self._read(
            (manifest[name] for (name,) in key_partitions if name in manifest),
            key_filter,
        )

    def has_merged(self, batch_id: int) -> bool:
        """Return whether the batch has already been merged into the table."""
        latest = self._versions.latest()
        return latest is not None and latest.number >= batch_id

    def merge(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows atomically. If `batch_id` is given, the batch is merged at most once."""
        if batch_id is not None and self.has_merged(batch_id):
            return
        manifest = self._manifest()
        with self._versions.publish(_CHANGES, batch_id) as path:
            for name, new_folders in self._write(changes_df, path, _CHANGES).items():
                manifest[name] = [*manifest.get(name, []), *new_folders]
            to_compact = [
                name
                for name, folders in manifest.items()
                if len(_get_delta_folders(folders)) > self._max_pending
            ]
            to_rewrite = [
                name for name in to_compact if self._is_worth_rewriting(manifest[name])
            ]
            self._rewrite(manifest, to_rewrite, path)
            self._fold(
                manifest, [name for name in to_compact if name not in to_rewrite], path
            )
            storage.write_json(self._spark, storage.join(path, _MANIFEST), manifest)
        self._versions.discard_own(*self._in_use())

    def compact(self) -> None:
        """Rewrite every partition that has deltas, so that reads need no aggregation."""
        manifest = self._manifest()
        if to_rewrite := [
            name for name, folders in manifest.items() if _get_delta_folders(folders)
        ]:
            with self._versions.publish(FULL, self._versions.latest().number) as path:
                self._rewrite(manifest, to_rewrite, path)
                storage.write_json(self._spark, storage.join(path, _MANIFEST), manifest)
            self._versions.discard_own(*self._in_use())

    def expired(self) -> list[str]:
        """Return the paths of versions that are no longer referenced."""
        referenced_paths = self._in_use()
        paths = (version.path for version in self._versions.newest_first())
        return [
            path
            for path in paths
            if not any(referenced.startswith(path) for referenced in referenced_paths)
        ]

    def _manifest(self, version: Version | None = None) -> Manifest:
        version = version or self._versions.latest()
        return (
            storage.read_json(self._spark, storage.join(version.path, _MANIFEST))
            if version
            else {}
        )

    def _in_use(self) -> set[str]:
        versions = list(islice(self._versions.newest_first(), self._retained))
        data_folders = (
            folder
            for version in versions
            for folders in self._manifest(version).values()
            for folder in folders
        )
        return {storage.join(version.path, _MANIFEST) for version in versions} | set(
            self._paths(data_folders)
        )

    def _is_worth_rewriting(self, folders: list[str]) -> bool:
        sizes = dict(
            zip(
                folders,
                (storage.size(self._spark, path) for path in self._paths(folders)),
            )
        )
        return not self._max_pending or sum(
            map(sizes.get, _get_delta_folders(folders))
        ) >= _REWRITE_FRACTION * sum(sizes.values())

    def _rewrite(
        self, manifest: Manifest, partition_names: list[str], path: str
    ) -> None:
        if partition_names:
            folders = [
                folder for name in partition_names for folder in manifest.pop(name)
            ]
            manifest |= self._write(
                self._combine(self._scan(folders)).where(self._keep), path, FULL
            )

    def _fold(self, manifest: Manifest, partition_names: list[str], path: str) -> None:
        """Compact each partition's deltas into a single delta without rewriting its base data."""
        if partition_names:
            delta_folders = {
                folder
                for name in partition_names
                for folder in _get_delta_folders(manifest[name])
            }
            compacted = self._write(
                self._combine(self._scan(delta_folders)), path, _COMPACTED
            )
            for name in partition_names:
                manifest[name] = [
                    *(
                        folder
                        for folder in manifest[name]
                        if folder not in delta_folders
                    ),
                    *compacted[name],
                ]

    def _read(
        self,
        partitions: Iterable[list[str]],
        key_filter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        base_only, to_merge = [], []
        for folders in partitions:
            (to_merge if _get_delta_folders(folders) else base_only).extend(folders)
        base_df = key_filter(self._scan(base_only)) if base_only else self._scan([])
        return (
            self._combine(key_filter(self._scan(to_merge)))
            .where(self._keep)
            .unionByName(base_df)
            if to_merge
            else base_df
        )

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        if paths := self._paths(folders):
            return self._spark.read.schema(self._schema).parquet(*paths)
        return small_table(self._spark, [], self._schema)

    def _paths(self, folders: Iterable[str]) -> list[str]:
        return [storage.join(self._folder, folder) for folder in folders]

    def _write(self, df: DataFrame, version_path: str, kind: str) -> Manifest:
        path = storage.join(version_path, kind)
        df.select("*", self._partition).write.partitionBy(_PARTITION).parquet(path)
        relative_path = path.removeprefix(f"{self._folder}/")
        names = storage.iter_names_descending(self._spark, path)
        return {
            name.partition("=")[2]: [storage.join(relative_path, name)]
            for name in names
            if "=" in name
        }


def _get_delta_folders(folders: list[str]) -> list[str]:
    return [folder for folder in folders if folder.split("/")[1] != FULL]

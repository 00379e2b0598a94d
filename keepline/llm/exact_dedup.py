"""Exact deduplication against a persistent index of SHA-256 digests.

The index is a Parquet table, bucketed and sorted by digest. Each batch is reduced to one row per digest
on the map side, then anti-joined with the index by sort-merge, and the new digests are appended. The index
is never shuffled or rewritten, and no text is shuffled to find duplicates.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    first,
    sha2,
    struct,
    unhex,
)

from keepline.llm.frames import checkpoint_and_release_shuffles, text_or_empty
from keepline.operators.joins import join_lookup
from keepline.sources import storage


def compute_digests(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the binary `digest` of its raw UTF-8 text. Null text is treated as empty."""
    return docs.select(col("doc_id").cast("bigint"), _text_digest().alias("digest"))


class DigestIndex:
    """Persistent index that maps the digest of every ingested text to `keep_id`, the id of the retained document.

    `keep_id` is the largest doc_id in the first batch that contained the text; a null doc_id is retained only
    if there is no other. Adding a batch is idempotent, and a retry completes an interrupted write. The folder
    can be reopened in any later session. Concurrent writers are not supported. Exiting a `with` block drops
    the table from the session catalog but keeps its files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        """Open the index, or create it with `buckets` buckets (default: the number of shuffle partitions)."""
        self._spark = spark
        layout_path = storage.join(folder, "_layout.json")
        layout = storage.try_read_json(spark, layout_path)
        if layout is None:
            layout = {
                "buckets": buckets
                or int(spark.conf.get("spark.sql.shuffle.partitions"))
            }
            storage.write_json(spark, layout_path, layout)
        self.buckets = int(layout["buckets"])
        # Register a table because Spark only reads bucketing metadata from the catalog.
        self._table = (
            f"digest_index_{hashlib.sha256(str(folder).encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet
                CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{folder}}""",
            folder=storage.qualify_path(spark, folder),
        )
        spark.catalog.refreshTable(self._table)

    def __enter__(self) -> "DigestIndex":
        return self

    def __exit__(self, *_) -> None:
        self._spark.sql(f"DROP TABLE IF EXISTS {self._table}")

    def entries(self) -> DataFrame:
        """Return all index entries."""
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the entries that `add` would append for this output of `compute_digests`."""
        batch_entries = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        # Checkpoint so Catalyst cannot push the anti-join below the aggregation, where duplicates would cause skew.
        return self._merge_join(
            checkpoint_and_release_shuffles(batch_entries), "left_anti"
        )

    def add(self, digests: DataFrame) -> None:
        """Append a batch's new digests, writing one sorted file per bucket."""
        self.unseen(digests).write.insertInto(self._table)

    def verdicts(self, digests: DataFrame) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `digest` for each row whose digest is already indexed.

        `group_size` counts the input rows with the same digest. Repeated rows are each counted and get the same result.
        """
        groups = self._merge_join(
            digests.groupBy("digest").agg(count("*").alias("group_size")), "inner"
        )
        is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
        return join_lookup(digests, groups, ["digest"], "inner").select(
            "doc_id", "keep_id", "group_size", is_kept, "digest"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return its retained rows with all their columns. Repeated rows are returned once."""
        self.add(compute_digests(docs))
        # Include the id in the join key so that duplicates of a text do not all land in one task.
        keyed_rows = docs.select(
            _digest_id_key(_text_digest(), col("doc_id")), struct("*").alias("row")
        )
        retained_keys = self.entries().select(
            _digest_id_key(col("digest"), col("keep_id"))
        )
        unique_rows = keyed_rows.groupBy("identity").agg(first("row").alias("row"))
        return unique_rows.join(retained_keys, "identity", "left_semi").select("row.*")

    def copy_to(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index with one file per bucket, to rebucket it as it grows or compact it after many batches."""
        target_index = DigestIndex(self._spark, folder, buckets or self.buckets)
        target_index.add(self.entries().withColumnRenamed("keep_id", "doc_id"))
        return target_index

    def _merge_join(self, groups: DataFrame, how: str) -> DataFrame:
        return groups.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _digest_id_key(digest: Column, doc_id: Column) -> Column:
    return concat(digest, concat_ws("", doc_id.cast("bigint")).cast("binary")).alias(
        "identity"
    )

"""Corpus-wide aggregation by fingerprint, with the totals joined back to the documents.

A corpus has about as many fingerprints as words, too many to shuffle as rows. Documents are therefore
hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its fingerprints and shuffles them
to hash buckets as packed arrays of four-byte entries; each bucket returns the totals in request order.
This limits skew: however frequent a fingerprint is, its bucket receives it at most once per block.

Fingerprints are compared by their bucket and 32 further bits. At any corpus size, one in a few thousand
collides with another and shares its total, so the totals can guide a search but must not decide a match.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from keepline.llm.arrays import (
    pack_binary,
    find_run_starts,
    unpack_binary,
    to_contiguous_array,
)
from keepline.llm.frames import group_without_coalescing, select_keyed_texts

BLOCK_BYTES = 4 * 2**20


class Block(NamedTuple):
    """Documents sorted and deduplicated by `doc_id`, keeping the lexicographically greatest text for each id."""

    doc_ids: np.ndarray
    texts: pa.Array


class BlockFingerprints(NamedTuple):
    """A block's 64-bit fingerprints, a 32-bit value for each, and caller-defined context to pass through."""

    fingerprints: np.ndarray
    values: np.ndarray
    context: tuple


def map_blocks_with_global_totals(
    docs: DataFrame,
    fingerprint_fn: Callable[[Block], BlockFingerprints],
    combine_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    finalize_fn: Callable[[Block, BlockFingerprints, np.ndarray], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Call `finalize_fn(block, block_fingerprints, totals)` on every block.

    `totals[i]` aggregates all values of fingerprint i across the corpus.
    `combine_fn(values, starts)` reduces each run of values to one, like `reduceat`; it must be associative.
    """
    docs = select_keyed_texts(docs)
    total_bytes = docs.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )

    def pre_aggregate_block(group_key: tuple, rows: pa.Table) -> pa.Table:
        block_fingerprints = fingerprint_fn(_block(rows))
        keys = _build_bucket_keys(block_fingerprints.fingerprints, n_blocks)
        order, starts = _sort_into_runs(keys)
        keys = keys[order[starts]]
        values = combine_fn(block_fingerprints.values[order], starts).astype(np.uint32)
        buckets = (keys >> np.uint64(32)).astype(np.int64)
        offsets = np.append(find_run_starts(buckets), len(keys))
        payload = {
            "keys": pack_binary(keys.astype(np.uint32), offsets),
            "values": pack_binary(values, offsets),
        }
        return pa.table(
            {
                "bucket": buckets[offsets[:-1]],
                "sender": pa.repeat(group_key[0], len(offsets) - 1),
                **payload,
            }
        )

    def aggregate_bucket(partials: pa.Table) -> pa.Table:
        (keys, offsets), (values, _) = unpack_binary(
            partials["keys"], np.uint32
        ), unpack_binary(partials["values"], np.uint32)
        order, starts = _sort_into_runs(keys)
        totals = _scatter_totals(
            combine_fn(values[order], starts).astype(np.uint32), order, starts
        )
        return pa.table(
            {
                "sender": partials["sender"],
                "bucket": partials["bucket"],
                "totals": pack_binary(totals, offsets),
            }
        )

    def finalize_block(rows: pa.Table, bucket_totals: pa.Table) -> pa.Table:
        block = _block(rows)
        block_fingerprints = fingerprint_fn(block)
        totals, _ = unpack_binary(bucket_totals.sort_by("bucket")["totals"], np.uint32)
        return finalize_fn(
            block,
            block_fingerprints,
            _scatter_totals(
                totals,
                *_sort_into_runs(
                    _build_bucket_keys(block_fingerprints.fingerprints, n_blocks)
                )
            ),
        )

    docs_with_block = docs.withColumn("block", pmod(xxhash64("doc_id"), lit(n_blocks)))
    blocks = group_without_coalescing(docs_with_block, "block")
    partials = blocks.applyInArrow(
        pre_aggregate_block, "bucket bigint, sender bigint, keys binary, values binary"
    )
    bucket_totals = group_without_coalescing(partials, "bucket").applyInArrow(
        aggregate_bucket, "sender bigint, bucket bigint, totals binary"
    )
    return blocks.cogroup(
        group_without_coalescing(bucket_totals, "sender")
    ).applyInArrow(finalize_block, schema)


def _block(rows: pa.Table) -> Block:
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "descending")])
    doc_ids = rows["doc_id"].to_numpy()
    first_indices = find_run_starts(doc_ids)
    return Block(
        doc_ids[first_indices], to_contiguous_array(rows["text"].take(first_indices))
    )


def _build_bucket_keys(fingerprints: np.ndarray, n_buckets: int) -> np.ndarray:
    """Build 64-bit keys with the bucket id in the high 32 bits and the fingerprint's low 32 bits in the rest."""
    shift = np.uint64(32)
    buckets = (fingerprints >> shift) * np.uint64(n_buckets) >> shift
    return buckets << shift | fingerprints & np.uint64(2**32 - 1)


def _sort_into_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return order, find_run_starts(keys[order])


def _scatter_totals(
    totals: np.ndarray, order: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Scatter each run's total back to the positions its elements had before sorting."""
    scattered = np.empty(len(order), totals.dtype)
    scattered[order] = np.repeat(totals, np.diff(starts, append=len(order)))
    return scattered

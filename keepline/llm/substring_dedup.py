"""Exact substring deduplication across documents, using sharded suffix arrays.

A window is a substring of `min_bytes` bytes. A suffix array only finds duplicate windows within its own
shard, so the data is partitioned to co-locate identical windows:

1. A window's anchor is its minimizer: the smallest hash among its substrings of about half its length.
   Identical windows have the same anchor, and adjacent windows usually share one.
2. A global aggregation assigns each repeated anchor to a bucket (the `home` column), identified by one
   location where the anchor occurs. A window whose anchor occurs only once cannot be a duplicate. The rest
   are shuffled to their buckets, with adjacent windows merged into a single fragment.
3. Buckets are hash-partitioned into shards. Within a shard, suffixes with a common prefix of `min_bytes`
   are adjacent in the suffix array, and all except those with the smallest doc_id are duplicates.
4. A skewed bucket that is too large for one shard, such as a passage found in a third of all documents, is
   salted across several. The first occurrences from each of those shards are then compared by an aggregation.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from keepline.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    sliding_uint64_words,
    pack_binary,
    concat_ranges,
    find_run_starts,
    splitmix64,
    to_contiguous_array,
)
from keepline.llm.census import (
    BLOCK_BYTES,
    Block,
    BlockFingerprints,
    map_blocks_with_global_totals,
)
from keepline.llm.frames import (
    group_without_coalescing,
    select_keyed_texts,
    checkpoint_and_release_shuffles,
)
from keepline.llm.suffix_array import permuted_lcp, suffix_array
from keepline.operators.joins import join_lookup

MIN_BYTES = 50
SHARD_BYTES = 2**20

# Each segment of a document gets its own bucket, so long documents do not cause skew.
_SEGMENT_BYTES = 2**14
# Blocks are hashed in chunks small enough to fit in the CPU cache.
_PART_BYTES = 2**15
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs in a document with a smaller doc_id.

    Returns one row per document with `doc_id`, `n_bytes`, `removed` (the maximal removed spans, as UTF-8
    offsets with exclusive ends) and `kept` (the remaining bytes; a span boundary may split a character).
    Matches are computed on the original input and never cross document boundaries. Repetition within a
    single document does not count as duplication.

    Nothing is removed from null, empty or short texts, and empty input produces empty output. Rows with a null
    doc_id are dropped. Rows that share a doc_id are treated as one document, using the maximum text. Other
    columns are ignored.
    """
    duplicate_spans = find_duplicate_spans(docs, min_bytes, shard_bytes, block_bytes)
    # A document has at most one span per byte, so the collected list is bounded by the document length.
    spans = duplicate_spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    texts = (
        select_keyed_texts(docs)
        .groupBy("doc_id")
        .agg(F.max("text").cast("binary").alias("data"))
    )
    schema = f"doc_id bigint, n_bytes bigint, removed {_SPANS_TYPE}, kept binary"
    return texts.join(spans, "doc_id", "left").mapInArrow(_remove_spans, schema)


def find_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the byte ranges (`doc_id`, `start`, `end`) that `remove_duplicate_substrings` removes. They may overlap."""
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    schema = "home bigint, doc_id bigint, start bigint, data binary"
    anchor_fn = partial(_compute_anchors, min_bytes)
    fragment_fn = partial(_extract_fragments, min_bytes)
    fragments = checkpoint_and_release_shuffles(
        map_blocks_with_global_totals(
            docs, anchor_fn, _assign_buckets, fragment_fn, schema, block_bytes
        )
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        return _find_shard_duplicates(min_bytes, shard)

    shards = group_without_coalescing(
        _assign_shards(fragments, shard_bytes), "shard", "is_split"
    )
    shard_results = checkpoint_and_release_shuffles(
        shards.applyInArrow(
            search_shard, "doc_id bigint, start bigint, end bigint, undecided binary"
        )
    )
    candidates = shard_results.where(col("undecided").isNotNull())
    doc_id_ranges = candidates.groupBy("undecided").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    cross_shard_duplicates = join_lookup(
        candidates, doc_id_ranges.where("first_id < last_id"), ["undecided"], "inner"
    ).where("doc_id > first_id")
    local_duplicates = shard_results.where(col("undecided").isNull())
    return local_duplicates.select("doc_id", "start", "end").unionByName(
        cross_shard_duplicates.select("doc_id", "start", "end")
    )


def _assign_shards(fragments: DataFrame, shard_bytes: int) -> DataFrame:
    """Add `shard` and `is_split`. Small buckets share shards; large buckets are salted across dedicated shards."""
    bucket_sizes = checkpoint_and_release_shuffles(
        fragments.groupBy("home").agg(F.sum(octet_length("data")).alias("size"))
    )
    is_large = col("size") > shard_bytes // 4
    n_shards = math.ceil(
        (bucket_sizes.where(~is_large).agg(F.sum("size")).first()[0] or 1) / shard_bytes
    )
    large_buckets = bucket_sizes.where(is_large).select(
        "home", ceil(col("size") / shard_bytes).alias("parts")
    )
    salted_shard = xxhash64("home", pmod(xxhash64("doc_id", "start"), "parts"))
    shard = when(
        col("parts").isNull(), pmod(xxhash64("home"), lit(n_shards))
    ).otherwise(salted_shard)
    is_split = coalesce(col("parts") > 1, lit(False))
    joined = join_lookup(fragments, large_buckets, ["home"])
    return joined.select(
        shard.alias("shard"), is_split.alias("is_split"), "doc_id", "start", "data"
    )


def _compute_anchors(min_bytes: int, block: Block) -> BlockFingerprints:
    """Return one fingerprint per run of windows with the same anchor.

    Each value identifies the run's document segment. Its low bit is set here and cleared by `_assign_buckets`
    if the anchor repeats.
    """
    data, offsets = get_bytes_and_offsets(block.texts)
    n_windows = np.maximum(np.diff(offsets) - min_bytes + 1, 0)
    n_segments = -(-n_windows // _SEGMENT_BYTES)
    segment_starts = np.repeat(
        offsets[:-1], n_segments
    ) + _SEGMENT_BYTES * concat_ranges(0 * n_segments, n_segments)

    anchors = np.zeros(len(data) + 1, np.uint64)
    for start in range(0, len(data) - min_bytes + 1, _PART_BYTES):
        minimizers = _compute_minimizers(
            data[start : start + _PART_BYTES + min_bytes - 1], min_bytes
        )
        anchors[start : start + len(minimizers)] = minimizers
    is_boundary = np.append(True, anchors[1:] != anchors[:-1])
    is_boundary[segment_starts] = is_boundary[offsets[:-1] + n_windows] = is_boundary[
        -1
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    doc_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < offsets[doc_indices] + n_windows[doc_indices]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    doc_indices = doc_indices[in_bounds]

    segment_indices = (starts - offsets[doc_indices]) // _SEGMENT_BYTES
    segment_ids = splitmix64(block.doc_ids).astype(np.uint32)[doc_indices] + (
        2 * segment_indices
    ).astype(np.uint32) | np.uint32(1)
    return BlockFingerprints(
        splitmix64(anchors[starts]),
        segment_ids,
        (data, offsets, doc_indices, starts, ends),
    )


def _compute_minimizers(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return the minimizer hash (anchor) of every window in `data`."""
    words = sliding_uint64_words(data)[:-8] * np.uint64(0x9E3779B97F4A7C15)
    words ^= words >> np.uint64(32)
    anchor_words = max(1, min_bytes // 16)
    hashes = words
    for word_index in range(1, anchor_words):
        hashes = hashes[:-8] * np.uint64(0xBF58476D1CE4E5B9) + words[8 * word_index :]
    n_covered = 1
    hashes_per_window = min_bytes - 8 * anchor_words + 1
    while n_covered < hashes_per_window:
        step = min(n_covered, hashes_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


def _assign_buckets(places: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return each anchor's smallest segment ID, with the low bit cleared if the anchor occurs more than once."""
    is_repeated = np.diff(starts, append=len(places)) > 1
    return np.minimum.reduceat(places, starts) & ~is_repeated.astype(np.uint32)


def _extract_fragments(
    min_bytes: int, block: Block, marks: BlockFingerprints, homes: np.ndarray
) -> pa.Table:
    """Extract the bytes covered by each run of windows in the same bucket, skipping unique anchors."""
    data, offsets, doc_indices, starts, ends = marks.context
    run_bounds = np.append(
        find_run_starts(homes, doc_indices, marks.values), len(homes)
    )
    is_repeated = homes[run_bounds[:-1]] % 2 == 0
    first = run_bounds[:-1][is_repeated]
    last = run_bounds[1:][is_repeated] - 1
    lengths = ends[last] - starts[first] + min_bytes - 1
    return pa.table(
        {
            "home": homes[first].astype(np.int64),
            "doc_id": block.doc_ids[doc_indices[first]],
            "start": starts[first] - offsets[doc_indices[first]],
            "data": pack_binary(
                data[concat_ranges(starts[first], lengths)], lengths_to_offsets(lengths)
            ),
        }
    )


def _find_shard_duplicates(min_bytes: int, fragments: pa.Table) -> pa.Table:
    """Return the spans of duplicate windows in one shard.

    If the shard holds only part of a bucket, also return every remaining window with its bytes in `undecided`,
    so it can be compared across shards.
    """
    doc_ids = fragments["doc_id"].to_numpy()
    fragment_starts = fragments["start"].to_numpy()
    encoded = to_contiguous_array(fragments["data"]).dictionary_encode()
    codes = encoded.indices.to_numpy()
    data, offsets = get_bytes_and_offsets(encoded.dictionary)
    n_windows = np.diff(offsets) - min_bytes + 1

    sentinel_id = np.iinfo(np.int64).max
    fragment_min_ids = np.full(len(n_windows), sentinel_id)
    np.minimum.at(fragment_min_ids, codes, doc_ids)
    window_min_ids = np.full(len(data), sentinel_id)
    window_min_ids[concat_ranges(offsets[:-1], n_windows)] = np.repeat(
        fragment_min_ids, n_windows
    )
    suffixes = suffix_array(data)
    group_starts = np.flatnonzero((permuted_lcp(data, suffixes) < min_bytes)[suffixes])
    window_min_ids[suffixes] = np.repeat(
        np.minimum.reduceat(window_min_ids[suffixes], group_starts),
        np.diff(group_starts, append=len(data)),
    )

    windows = concat_ranges(offsets[codes], n_windows[codes])
    fragment_indices = np.repeat(np.arange(len(doc_ids)), n_windows[codes])
    is_duplicate = window_min_ids[windows] < doc_ids[fragment_indices]

    def build_spans(
        window_indices: np.ndarray, lengths: np.ndarray | int, undecided: pa.Array
    ) -> pa.Table:
        rows = fragment_indices[window_indices]
        start = fragment_starts[rows] + windows[window_indices] - offsets[codes[rows]]
        return pa.table(
            {
                "doc_id": doc_ids[rows],
                "start": start,
                "end": start + lengths,
                "undecided": undecided,
            }
        )

    run_starts = find_run_starts(is_duplicate, fragment_indices)
    lengths = (np.diff(run_starts, append=len(windows)) + min_bytes - 1)[
        is_duplicate[run_starts]
    ]
    duplicates = build_spans(
        run_starts[is_duplicate[run_starts]],
        lengths,
        pa.nulls(len(lengths), pa.binary()),
    )
    if not fragments["is_split"][0].as_py():
        return duplicates
    first_occurrences = np.flatnonzero(~is_duplicate)
    window_bytes = np.lib.stride_tricks.sliding_window_view(data, min_bytes)[
        windows[first_occurrences]
    ].ravel()
    candidates = build_spans(
        first_occurrences,
        min_bytes,
        pack_binary(window_bytes, min_bytes * np.arange(len(first_occurrences) + 1)),
    )
    return pa.concat_tables([duplicates, candidates])


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in batches:
        texts = batch["data"].to_pylist()
        removed = [_merge_spans(spans or []) for spans in batch["spans"].to_pylist()]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.array(removed, span_type),
                "kept": pa.array(
                    map(_bytes_outside_spans, texts, removed), pa.binary()
                ),
            }
        )


def _merge_spans(spans: list[dict]) -> list[dict]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _bytes_outside_spans(data: bytes, spans: list[dict]) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(data)]
    return b"".join(data[start:end] for start, end in zip(starts, ends))

"""An exact Jaccard self-join of word shingles, filtered by prefixes under several global token orders.

Two sets of similarity t or more share a token among the first n - ceil(t n) + 1 of each, under any order
of the tokens. The first order puts rare shingles first and proposes the candidates. They must also meet
under every further order (Rong and others, 2013) before their intersection is counted.

No list of pairs is ever built:

1. A census counts each shingle's documents. Most documents have a prefix of shingles that no other has,
   and are done. Of the others, only the shingles that occur elsewhere are kept.
2. Twins, documents of equal size that agree in all those shingles, relate alike to every other document.
   One stands for all, which takes care of floods of copies and of filled-in templates.
3. A prefix token's home is the smallest document that has it in its prefix. Documents meet at the homes of
   their tokens. A crowded home is cut into chunks, and two chunks that must meet are a tile of bounded size.
4. A tile filters, verifies, and reports only each document's number of links and a spanning forest.

A shingle is represented by a 64-bit hash, so two sets of a million shingles are miscounted by one with a
chance below 1 in 10**7.
"""

import hashlib
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from keepline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    splitmix64,
    unpack_binary,
    to_contiguous_array,
)
from keepline.llm.census import (
    BLOCK_BYTES,
    Block,
    BlockFingerprints,
    map_blocks_with_global_totals,
)
from keepline.llm.components import connected_components
from keepline.llm.frames import (
    group_without_coalescing,
    checkpoint_and_release_shuffles,
    exclude_doc_ids,
)
from keepline.operators.joins import join_lookup

SHINGLE_WORDS = 5
THRESHOLD = 0.8
ORDERS = 3
CHUNK_TOKENS = 2**18

# A document takes at least this much room in a chunk, which bounds the pairs of a tile as well as its tokens.
_LEAST_ROOM = 512
# The bits of a guest's kind at a home. Two guests need not meet if they have either bit in common.
_ONLY_PROBES, _WITH_HOST, _KINDS = 1, 2, 4
_HOST_CHUNK = -1
_FOREST = "home bigint, id bigint, root bigint, n_links bigint"
_PROFILE = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "twin_key": pa.binary(),
        "tokens": pa.binary(),
        "in_prefix": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "n_indexed": pa.int64(),
    }
)


def cluster_near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    orders: int = ORDERS,
    chunk_tokens: int = CHUNK_TOKENS,
    block_bytes: int = BLOCK_BYTES,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose sets of shingles have a Jaccard similarity of `threshold` or more.

    Returns per document `doc_id`, `n_shingles`, `component_id` (the smallest doc_id that links lead to,
    its own included) and `n_links`. Words are parted by ASCII white space, with A to Z in lower case.
    Without `count_links` the last column is left out, and documents that link with the first of a crowd are
    not compared with one another. A crowd of close copies then takes linear instead of quadratic time.

    A text with fewer words than a shingle has its whole sequence as one. A null, empty or blank text has
    none and links with nothing. A similarity of exactly `threshold` links. Rows without a doc_id are left
    out; rows that repeat one are one document, with the greatest of their texts. Other columns are ignored,
    and an empty table gives an empty one.
    """
    if not (0 < threshold <= 1 and 1 <= orders <= 8 and words >= 1):
        raise ValueError(
            "Expected a threshold in (0, 1], from 1 to 8 orders, and at least one word per shingle"
        )
    share = Fraction(threshold).limit_denominator(10**6)
    mark = partial(_build_shingle_sets, words)
    profile = partial(_build_doc_profiles, share, orders)
    profiles = checkpoint_and_release_shuffles(
        map_blocks_with_global_totals(
            docs,
            mark,
            _sum_counts,
            profile,
            from_arrow_schema(_PROFILE).toDDL(),
            block_bytes,
        )
    )

    payload = (
        any_value(name, True).alias(name)
        for name in profiles.drop("doc_id", "twin_key").columns
    )
    paired = profiles.where(col("twin_key").isNotNull())
    twins = checkpoint_and_release_shuffles(
        paired.groupBy("twin_key").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("copies"), *payload
        )
    )

    def searched(members: DataFrame) -> DataFrame:
        corners = {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
        tiles = group_without_coalescing(members.withColumns(corners), "home", *corners)
        return checkpoint_and_release_shuffles(
            tiles.applyInArrow(
                lambda tile: _find_tile_links(share, orders, tile), _FOREST
            )
        )

    guests = _replicate_to_buckets(twins)
    if count_links:
        forest = searched(_tiles(guests, chunk_tokens))
    else:
        stars = searched(_build_pivot_tiles(guests, chunk_tokens))
        guests = join_lookup(
            guests,
            stars.select("home", "id", lit(_WITH_HOST).alias("flag")).distinct(),
            ["home", "id"],
        )
        guests = guests.withColumn("kind", expr("kind + coalesce(flag, 0)"))
        forest = stars.union(searched(_tiles(guests, chunk_tokens)))
    roots = connected_components(
        forest.selectExpr("id AS left", "root AS right")
    ).withColumnRenamed("node", "id")
    outer_links = forest.groupBy("id").agg(F.sum("n_links").alias("outer_links"))

    common = octet_length("in_prefix").cast("bigint")
    inner_links = when(
        _meets_jaccard_threshold(share, common, 2 * col("n_shingles")),
        col("copies") - 1,
    ).otherwise(0)
    linked = (
        twins.select("twin_key", "id", inner_links.alias("inner_links"))
        .join(outer_links, "id", "left")
        .join(roots, "id", "left")
        .selectExpr(
            "twin_key",
            "coalesce(root, id) AS root",
            "inner_links + coalesce(outer_links, 0) AS n_links",
        )
        .where("n_links > 0")
    )
    groups = join_lookup(
        profiles.select("doc_id", "n_shingles", "twin_key"), linked, ["twin_key"]
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows with the smallest doc_id of each group of `similar_groups`, and those without a doc_id."""
    return exclude_doc_ids(
        docs,
        cluster_near_duplicates(docs, words, threshold, count_links=False).where(
            "component_id < doc_id"
        ),
    )


def _meets_jaccard_threshold(share: Fraction, common, both_sizes):
    """The Jaccard test in whole numbers, for arrays or columns."""
    return share.denominator * common >= share.numerator * (both_sizes - common)


def _build_shingle_sets(width: int, block: Block) -> BlockFingerprints:
    """The distinct shingle hashes of each document in ascending order, laid end to end."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(block.texts))
    words = split.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    codes = words.indices.to_numpy()
    is_word = pc.binary_length(words.dictionary).to_numpy().astype(bool)[codes]
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[codes[is_word]]
    n_words = np.bincount(
        split.value_parent_indices().to_numpy()[is_word], minlength=len(split)
    )

    # A short text is filled up to one shingle with zeros, which no word hashes to.
    starts = lengths_to_offsets(np.maximum(n_words, width))
    filled = np.zeros(starts[-1] + width, np.uint64)
    filled[concat_ranges(starts[:-1], n_words)] = hashes
    shingles = filled[:-width]
    for further in range(1, width):
        shingles = splitmix64(shingles) + filled[further : further - width]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = np.concatenate(
        [
            np.sort(shingles[start : start + count])
            for start, count in zip(starts, counts)
        ]
    )
    owners = np.repeat(np.arange(len(counts)), counts)
    distinct = find_run_starts(shingles, owners)
    bounds = lengths_to_offsets(np.bincount(owners[distinct], minlength=len(counts)))
    return BlockFingerprints(
        shingles[distinct], np.ones(len(distinct), np.uint32), (bounds,)
    )


def _sum_counts(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.minimum(np.add.reduceat(counts, starts, dtype=np.int64), 2**32 - 1)


def _build_doc_profiles(
    share: Fraction,
    orders: int,
    block: Block,
    marks: BlockFingerprints,
    counts: np.ndarray,
) -> pa.Table:
    """Every document's size and, if it can have a link, its twin key. The first twin of a block carries the tokens.

    `tokens` are its shingles that occur elsewhere. Bit k of `in_prefix` says which lie in its prefix under
    order k, and `prefix` lists those of the first order. The smaller document of a link has a common token
    even among the first `n_indexed` of them (Xiao and others, 2008).
    """
    (bounds,) = marks.context
    sizes = np.diff(bounds)
    # Every order puts the shingles that occur once first, so this many of the others are in each prefix.
    prefix_sizes, indexed_sizes = (
        np.diff(lengths_to_offsets(counts > 1)[bounds])
        + (-sizes * needed.numerator // needed.denominator)
        + 1
        for needed in (share, 2 * share / (1 + share))
    )
    rows = [
        {"doc_id": doc_id, "n_shingles": size}
        for doc_id, size in zip(block.doc_ids.tolist(), sizes.tolist())
    ]
    seen = set()
    for doc in np.flatnonzero((prefix_sizes > 0) & (sizes > 0)):
        own = slice(bounds[doc], bounds[doc + 1])
        is_shared = counts[own] > 1
        tokens, frequencies = marks.fingerprints[own][is_shared], counts[own][is_shared]
        twin_key = rows[doc]["twin_key"] = hashlib.sha256(
            sizes[doc].tobytes() + tokens.tobytes()
        ).digest()
        if twin_key not in seen:
            seen.add(twin_key)
            prefixes = [
                _sort_tokens(order, tokens, frequencies)[: prefix_sizes[doc]]
                for order in range(orders)
            ]
            in_prefix = np.zeros(len(tokens), np.uint8)
            for order, prefix in enumerate(prefixes):
                in_prefix[prefix] |= 1 << order
            rows[doc] |= {"tokens": tokens.tobytes(), "in_prefix": in_prefix.tobytes()}
            rows[doc] |= {
                "prefix": tokens[prefixes[0]].view(np.int64),
                "n_indexed": indexed_sizes[doc],
            }
    return pa.Table.from_pylist(rows, _PROFILE)


def _sort_tokens(order: int, tokens: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Order 0 goes by rising frequency and then by token. Each other is a random permutation of its own."""
    return np.argsort(
        frequencies if order == 0 else splitmix64(tokens + np.uint64(order)),
        kind="stable",
    )


def _replicate_to_buckets(twins: DataFrame) -> DataFrame:
    """A copy of each document for every `home` of its prefix tokens, with all their `homes` and its `kind` there."""
    postings = twins.select(
        "id", posexplode("prefix").alias("place", "token"), "n_indexed"
    )
    postings = postings.withColumn("indexed", col("place") < col("n_indexed"))
    is_useful = ((F.count("*") > 1) & bool_or("indexed")).alias("is_useful")
    holders = postings.groupBy("token").agg(F.min("id").alias("home"), is_useful)
    visits = join_lookup(
        postings, holders.where("is_useful").select("token", "home"), ["token"], "inner"
    )
    homes = visits.groupBy("id").agg(
        collect_list(struct("token", "home", "indexed")).alias("homes")
    )
    travellers = checkpoint_and_release_shuffles(
        twins.drop("twin_key", "prefix", "n_indexed").join(homes, "id")
    )
    is_indexed = exists(
        "homes", lambda visit: visit["indexed"] & (visit["home"] == col("home"))
    )
    guests = travellers.withColumn("home", explode(array_distinct("homes.home")))
    return guests.withColumn("kind", when(is_indexed, 0).otherwise(_ONLY_PROBES))


def _find_skewed_buckets(guests: DataFrame, chunk_tokens: int) -> DataFrame:
    """The homes that need more than one chunk: how many `parts` in all, and how many `chunks` for each kind."""
    share = greatest(octet_length("in_prefix"), lit(_LEAST_ROOM)) / chunk_tokens
    by_kind = (
        ceil(F.sum(when(col("kind") == kind, share).otherwise(0)))
        for kind in range(_KINDS)
    )
    sizes = guests.groupBy("home").agg(
        ceil(F.sum(share)).alias("parts"), array(*by_kind).alias("chunks")
    )
    return sizes.where("parts > 1")


def _build_pivot_tiles(guests: DataFrame, chunk_tokens: int) -> DataFrame:
    """Each part of a crowded home as a tile with just the document that the home is named after."""
    is_host = col("id") == col("home")
    chunk = when(is_host, _HOST_CHUNK).otherwise(pmod(xxhash64("id"), "parts"))
    others = when(is_host, sequence(lit(0), col("parts") - 1)).otherwise(
        lit([_HOST_CHUNK])
    )
    crowd = join_lookup(
        guests, _find_skewed_buckets(guests, chunk_tokens), ["home"], "inner"
    )
    return crowd.withColumn("chunk", chunk).withColumn("other", explode(others))


def _tiles(guests: DataFrame, chunk_tokens: int) -> DataFrame:
    """A copy of each guest, with its own `chunk`, for every `other` chunk of its home that it has to meet."""
    kind, chunks = col("kind"), col("chunks")

    def of_kind(other: int) -> Column:
        numbers = sequence(lit(other), _KINDS * chunks[other] - 1, lit(_KINDS))
        return when(
            (kind.bitwiseAND(other) == 0) & (chunks[other] > 0), numbers
        ).otherwise(array())

    chunk = when(chunks.isNull(), 0).otherwise(
        kind + _KINDS * pmod(xxhash64("id"), chunks[kind])
    )
    others = when(chunks.isNull(), lit([0])).otherwise(
        concat(*map(of_kind, range(_KINDS)))
    )
    placed = join_lookup(guests, _find_skewed_buckets(guests, chunk_tokens), ["home"])
    return placed.withColumn("chunk", chunk).withColumn("other", explode(others))


def _find_tile_links(share: Fraction, orders: int, tile: pa.Table) -> pa.Table:
    """Per document with links in the tile: how many documents it links with, and the smallest id they lead to."""
    tile = tile.sort_by("id")
    ids, sizes, copies, chunk = (
        tile[name].to_numpy() for name in ("id", "n_shingles", "copies", "chunk")
    )
    (tokens, bounds), (in_prefix, _) = unpack_binary(
        tile["tokens"], np.uint64
    ), unpack_binary(tile["in_prefix"], np.uint8)
    owners = np.repeat(np.arange(len(ids)), np.diff(bounds))
    visits = to_contiguous_array(tile["homes"])
    visitors = visits.value_parent_indices().to_numpy()
    here = tile["home"][0].as_py()
    first_tokens, homes, indexed = (
        field.to_numpy(zero_copy_only=False) for field in visits.flatten().flatten()
    )

    sizes_fit = share.denominator * np.minimum.outer(
        sizes, sizes
    ) >= share.numerator * np.maximum.outer(sizes, sizes)
    pairs = np.argwhere(
        np.triu(sizes_fit & (chunk[:, None] == tile["other"].to_numpy()), 1)
    )

    def meet_at(chosen: np.ndarray) -> np.ndarray:
        shared, only_probed = (
            _count_shared_tokens(visitors[part], first_tokens[part], len(ids), pairs)
            for part in (chosen, chosen & ~indexed)
        )
        return shared > only_probed

    if _HOST_CHUNK not in chunk:
        # A pair may meet at several homes. It belongs to the smallest, so that each link is counted once.
        pairs = pairs[meet_at(homes == here)]
        pairs = pairs[~meet_at(homes < here)]
    for order in range(1, orders):
        prefix = in_prefix & (1 << order) > 0
        pairs = pairs[
            _count_shared_tokens(owners[prefix], tokens[prefix], len(ids), pairs) > 0
        ]
    pairs = pairs[
        _meets_jaccard_threshold(
            share,
            _count_shared_tokens(owners, tokens, len(ids), pairs),
            sizes[pairs].sum(axis=1),
        )
    ]

    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, pairs.ravel(), copies[pairs[:, ::-1]].ravel())
    forest = pa.table(
        {
            "home": tile["home"],
            "id": ids,
            "root": ids[_find_component_roots(pairs, len(ids))],
            "n_links": n_links,
        }
    )
    return forest.filter(n_links > 0)


def _count_shared_tokens(
    owners: np.ndarray, tokens: np.ndarray, n_docs: int, pairs: np.ndarray
) -> np.ndarray:
    """How many of these tokens each pair of documents shares, by bit sets over the tokens that occur twice."""
    counts = np.zeros(len(pairs), np.int64)
    if not len(pairs) or not len(tokens):
        return counts
    codes = pa.array(tokens).dictionary_encode().indices.to_numpy()
    recurs = np.bincount(codes) > 1
    owners = owners[recurs[codes]]
    bits = (np.cumsum(recurs) - 1)[codes[recurs[codes]]]
    sets = np.zeros((n_docs, recurs.sum() // 64 + 1), np.uint64)
    np.add.at(
        sets.ravel(),
        owners * sets.shape[1] + bits // 64,
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    step = 2**17 // sets.shape[1] + 1
    for start in range(0, len(pairs), step):
        left, right = pairs[start : start + step].T
        counts[start : start + step] = np.bitwise_count(sets[left] & sets[right]).sum(
            axis=1
        )
    return counts


def _find_component_roots(pairs: np.ndarray, n_docs: int) -> np.ndarray:
    """The smallest document that the links of one tile lead to from each."""
    roots = np.arange(n_docs)
    while len(pairs):
        np.minimum.at(roots, pairs.max(axis=1), pairs.min(axis=1))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        pairs = roots[pairs]
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    return roots

"""Detect benchmark contamination in documents using only DataFrame functions.

The containment of an item in a document is the fraction of the item's shingles that occur in the document.
Jaccard similarity is a poor proxy for it, since a document may be a thousand times longer. So only the
items are sketched, and each document is probed for the sketched hashes (containment MinHash).

Items are bucketed by size into powers of two. Each bucket has its own bottom-k sketch length, which exceeds
the number of shingles its largest item may be missing. A contained item is therefore guaranteed a minimum
number of hits, which is used to select candidates. Candidates are then verified against the actual shingles.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_first,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    log2,
    min_by,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from keepline.llm.frames import (
    select_keyed_texts,
    checkpoint_and_release_shuffles,
    text_or_empty,
    exclude_doc_ids,
)
from keepline.llm.shingles import shingles
from keepline.operators.joins import join_lookup
from keepline.operators.layout import repartition_small_input

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_MIN_SKETCH_HITS = 2
# Maximum size, in 64-bit words, of the bitmap of sketched hashes that filters out most probes before the join.
_BITMAP_WORDS = 2**21


def find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return every (`doc_id`, `item_id`, `containment`) with containment >= `threshold`, with no false negatives.

    Text is tokenized into lowercase runs of letters and digits, so punctuation and formatting do not affect
    matching. A text with fewer than `shingle_size` words becomes a single shingle, so such an item only
    matches a whole document. Null, empty or wordless text matches nothing. Rows with a null id are dropped,
    and rows that share an id have their shingles merged. Other columns are ignored. If either input is
    empty, the result is empty.
    """
    if not (0 < threshold <= 1 and shingle_size >= 1):
        raise ValueError(
            "Expected a threshold in (0, 1] and at least one word per shingle"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    docs = select_keyed_texts(docs)
    items = benchmark.select("item_id", text_or_empty().alias("text")).dropna(
        subset="item_id"
    )
    item_shingles = checkpoint_and_release_shuffles(
        _explode_shingles(items, "item_id", shingles("text", shingle_size))
        .distinct()
        .withColumn("size", count("*").over(Window.partitionBy("item_id")))
    )
    candidates = checkpoint_and_release_shuffles(
        _find_candidate_pairs(
            docs,
            checkpoint_and_release_shuffles(
                _build_sketches(item_shingles, threshold_ratio)
            ),
            shingle_size,
        )
    )

    candidate_docs = join_lookup(
        docs, candidates.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    shingle_sets = item_shingles.groupBy("item_id", "size").agg(
        collect_list("shingle").alias("shingles")
    )
    candidate_shingles = join_lookup(
        candidates, shingle_sets, ["item_id"], "inner"
    ).select("doc_id", "item_id", "size", explode("shingles").alias("shingle"))
    matched_shingles = candidate_shingles.join(
        _explode_shingles(candidate_docs, "doc_id", shingles("text", shingle_size)),
        ["doc_id", "shingle"],
        "left_semi",
    )
    verified_pairs = (
        matched_shingles.groupBy("doc_id", "item_id", "size")
        .count()
        .where(col("count") >= _min_required_overlap(threshold_ratio, "size"))
    )
    return verified_pairs.select(
        "doc_id", "item_id", (col("count") / col("size")).alias("containment")
    )


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, and the best match's `item_id` and `containment` for each row.

    The best match has the highest containment, with ties broken by the smallest `item_id`. Uncontaminated
    rows have a null `item_id` and a containment of zero.
    """
    best_item_id = min_by("item_id", struct(-col("containment"), "item_id")).alias(
        "item_id"
    )
    doc_matches = find_contained_items(
        docs, benchmark, shingle_size, threshold
    ).groupBy("doc_id")
    doc_matches = doc_matches.agg(
        count("*").alias("n_items"),
        best_item_id,
        F.max("containment").alias("containment"),
    )
    report = join_lookup(docs.select("doc_id"), doc_matches, ["doc_id"]).fillna(
        0, ["n_items", "containment"]
    )
    return report.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "containment",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop rows whose `doc_id` is reported by `find_contained_items`, preserving all columns."""
    return exclude_doc_ids(
        docs, find_contained_items(docs, benchmark, shingle_size, threshold)
    )


def _explode_shingles(df: DataFrame, id_col: str, shingle_array: Column) -> DataFrame:
    return df.select(id_col, explode(array_distinct(shingle_array)).alias("shingle"))


def _min_required_overlap(threshold_ratio: Fraction, size_col: str) -> Column:
    """Return the minimum number of matching shingles for a set of the given size to reach the threshold."""
    return expr(
        f"({size_col} * {threshold_ratio.numerator} + {threshold_ratio.denominator - 1}) div {threshold_ratio.denominator}"
    )


def _build_sketches(item_shingles: DataFrame, threshold_ratio: Fraction) -> DataFrame:
    """Build each item's bottom-k sketch, with `least_hits`, the minimum hits from any document that contains it.

    Shingles shared by several items, such as those of a common instruction, are ranked last. Otherwise they
    would pair all those items with every document that quotes the instruction.
    """
    item_hashes = item_shingles.select(
        "item_id", "size", xxhash64("shingle").alias("hash")
    )
    shared_hashes = (
        item_hashes.groupBy("hash").agg(count("*").alias("items")).where("items > 1")
    )
    hash_rank = row_number().over(
        Window.partitionBy("item_id").orderBy(asc_nulls_first("items"), "hash")
    )
    sketch_size = least(
        "size",
        col("partition_size")
        - _min_required_overlap(threshold_ratio, "partition_size")
        + _MIN_SKETCH_HITS,
    )
    return (
        join_lookup(item_hashes, shared_hashes, ["hash"])
        .withColumns(
            {
                "place": hash_rank,
                "partition_size": F.pow(2, ceil(log2("size"))).cast("bigint"),
            }
        )
        .where(col("place") <= sketch_size)
        .select(
            "hash",
            "item_id",
            (
                sketch_size
                - col("size")
                + _min_required_overlap(threshold_ratio, "size")
            ).alias("least_hits"),
        )
    )


def _find_candidate_pairs(
    docs: DataFrame, sketches: DataFrame, shingle_size: int
) -> DataFrame:
    """Return the (`doc_id`, `item_id`) pairs with at least `least_hits` sketch hits."""
    word_index = pmod(shiftright("hash", 6), lit(_BITMAP_WORDS)).alias("word")
    bit_mask = expr("shiftleft(1L, int(hash & 63))")
    bitmap = sketches.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    probes = _explode_shingles(
        repartition_small_input(docs),
        "doc_id",
        shingles("text", shingle_size, xxhash64),
    ).toDF("doc_id", "hash")
    filtered_probes = (
        probes.select("*", word_index)
        .join(broadcast(bitmap), "word")
        .where(col("bits").bitwiseAND(bit_mask) != 0)
    )
    hits = join_lookup(
        checkpoint_and_release_shuffles(filtered_probes.select("doc_id", "hash")),
        sketches,
        ["hash"],
        "inner",
    )
    hit_counts = hits.groupBy("doc_id", "item_id", "least_hits").count()
    return hit_counts.where("count >= least_hits").select("doc_id", "item_id")
